"""Batch queries over the test tables, compared with their DuckDB statements.

Each query is run over the small scale and over the odd tables (nulls,
repeated rows, repeated keys) and must give the same multiset of rows.
"""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pytest

from ordertally.plans import landed_queries, log_queries, table_queries, topic_queries

CASES = [
    ("order_minute_totals", topic_queries.order_minute_totals, topic_queries.ORDER_MINUTE_TOTALS_SQL),
    ("order_hour_totals", topic_queries.order_hour_totals, topic_queries.ORDER_HOUR_TOTALS_SQL),
    ("order_day_totals", topic_queries.order_day_totals, topic_queries.ORDER_DAY_TOTALS_SQL),
    ("decode_order_messages", topic_queries.decode_order_messages, topic_queries.DECODE_ORDER_MESSAGES_SQL),
    ("quarantine_bad_messages", topic_queries.quarantine_bad_messages, topic_queries.QUARANTINE_BAD_MESSAGES_SQL),
    ("late_event_minutes", topic_queries.late_event_minutes, topic_queries.LATE_EVENT_MINUTES_SQL),
    ("province_minute_totals", topic_queries.province_minute_totals, topic_queries.PROVINCE_MINUTE_TOTALS_SQL),
    ("validate_order_messages", topic_queries.validate_order_messages, topic_queries.VALIDATE_ORDER_MESSAGES_SQL),
    ("encode_labelled_orders", topic_queries.encode_labelled_orders, topic_queries.ENCODE_LABELLED_ORDERS_SQL),
    ("publish_order_feed", topic_queries.publish_order_feed, topic_queries.PUBLISH_ORDER_FEED_SQL),
    ("topic_copy_report", topic_queries.topic_copy_report, topic_queries.TOPIC_COPY_REPORT_SQL),
    ("event_delay_profile", topic_queries.event_delay_profile, topic_queries.EVENT_DELAY_PROFILE_SQL),
    ("current_totals_from_delta_log", log_queries.current_totals_from_delta_log, log_queries.CURRENT_TOTALS_FROM_DELTA_LOG_SQL),
    ("current_totals_from_snapshot_log", log_queries.current_totals_from_snapshot_log, log_queries.CURRENT_TOTALS_FROM_SNAPSHOT_LOG_SQL),
    ("snapshot_log_to_changes", log_queries.snapshot_log_to_changes, log_queries.SNAPSHOT_LOG_TO_CHANGES_SQL),
    ("delta_log_running_totals", log_queries.delta_log_running_totals, log_queries.DELTA_LOG_RUNNING_TOTALS_SQL),
    ("find_lost_records", topic_queries.find_lost_records, topic_queries.FIND_LOST_RECORDS_SQL),
    ("message_shape_by_day", topic_queries.message_shape_by_day, topic_queries.MESSAGE_SHAPE_BY_DAY_SQL),
    ("order_status_at_event", topic_queries.order_status_at_event, topic_queries.ORDER_STATUS_AT_EVENT_SQL),
    ("check_feed_delivery", topic_queries.check_feed_delivery, topic_queries.CHECK_FEED_DELIVERY_SQL),
    ("roll_up_running_totals", log_queries.roll_up_running_totals, log_queries.ROLL_UP_RUNNING_TOTALS_SQL),
    ("compacted_result_table", log_queries.compacted_result_table, log_queries.COMPACTED_RESULT_TABLE_SQL),
    ("decode_delimited_orders", landed_queries.decode_delimited_orders_query, landed_queries.DECODE_DELIMITED_ORDERS_SQL),
    ("landed_minute_totals", landed_queries.landed_minute_totals, landed_queries.LANDED_MINUTE_TOTALS_SQL),
    ("load_intact_files", landed_queries.load_intact_files, landed_queries.LOAD_INTACT_FILES_SQL),
    ("inspect_orders_table", table_queries.inspect_orders_table, table_queries.INSPECT_ORDERS_TABLE_SQL),
]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    if type(v).__name__ == "Decimal":
        return str(v)
    return v


def _duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{name}')")
    rel = con.sql(sql)
    return rel.columns, Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())


@pytest.mark.parametrize("which", ["small_tables", "odd_tables"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, request, which, name, query, sql):
    tables_dir = request.getfixturevalue(which)
    df = query(spark, tables_dir)
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    want_cols, want = _duck(tables_dir, sql)
    assert df.columns == want_cols
    assert got == want


def test_inspect_order_table(spark, small_tables):
    df = table_queries.inspect_order_table(spark, small_tables)
    rows = df.collect()
    full = spark.read.parquet(f"{small_tables}/order_info.parquet")
    n = full.count()
    assert len(rows) == min(20, n)
    assert {r["n_rows"] for r in rows} == {n}
    cut = sorted(r["order_id"] for r in full.select("order_id").collect())[:20]
    assert sorted(r["order_id"] for r in rows) == cut
    assert df.columns == full.columns + ["n_rows"]


def test_late_event_minutes_decodes_the_topic_once(spark, small_tables):
    # The counts are read several times, so they must not come from the messages each time.
    read = topic_queries.late_event_minutes(spark, small_tables).inputFiles()
    assert read and not any("order_messages" in path for path in read)
