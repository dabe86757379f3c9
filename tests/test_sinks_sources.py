"""Sinks and sources: JDBC append, replace by day, compressed text files,
catalog tables and distributed sequence numbers."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
import uuid

import pytest
from pyspark.errors import AnalysisException
from collections import Counter

from pyspark.sql import functions as F

from ordertally.operators.sequence import with_sequence_number
from ordertally.plans.table_queries import inspect_orders_table
from ordertally.sinks.days import read_days, replace_days
from ordertally.sinks.tables import append_jdbc, replace_days_jdbc
from ordertally.sources.catalog import register_table

RESULT = "order_id string, order_minute string, total bigint, day string, create_time string"


def test_append_jdbc_round_trip(spark):
    url = f"jdbc:derby:memory:totals{uuid.uuid4().hex[:8]};create=true"
    rows = spark.createDataFrame(
        [("1", "2024-03-01 23:59", 3, "2024-03-02", "2024-03-02 00:00:04"), ("2", "2024-03-01 10:00", -1, "2024-03-02", "2024-03-02 00:00:04")],
        RESULT,
    )
    props = {
        "driver": "org.apache.derby.jdbc.EmbeddedDriver",
        "createTableColumnTypes": "order_id VARCHAR(64), order_minute VARCHAR(16), day VARCHAR(10), create_time VARCHAR(19)",
    }
    append_jdbc(rows, url, "order_totals", props, max_connections=2)
    append_jdbc(rows.limit(1), url, "order_totals", props)
    back = spark.read.format("jdbc").option("url", url).option("dbtable", "order_totals").option("driver", props["driver"]).load()
    assert Counter(tuple(r) for r in back.collect()) == Counter(
        [("1", "2024-03-01 23:59", 3, "2024-03-02", "2024-03-02 00:00:04")] * 2
        + [("2", "2024-03-01 10:00", -1, "2024-03-02", "2024-03-02 00:00:04")]
    )


DERBY = {
    "driver": "org.apache.derby.jdbc.EmbeddedDriver",
    "createTableColumnTypes": "order_id VARCHAR(64), order_minute VARCHAR(16), day VARCHAR(10), create_time VARCHAR(19)",
}


def _jdbc_rows(spark, url, table="order_totals"):
    back = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("driver", DERBY["driver"]).load()
    return Counter(tuple(r) for r in back.collect())


def test_replace_days_jdbc_replaces_only_its_days_and_repeats_safely(spark):
    url = f"jdbc:derby:memory:replace{uuid.uuid4().hex[:8]};create=true"
    old = [("1", "2024-03-01 10:00", 3, "2024-03-01", "2024-03-01 10:00:10"),
           ("1", "2024-03-02 10:00", 4, "2024-03-02", "2024-03-02 10:00:10"),
           ("2", "2024-03-02 11:00", 5, "2024-03-02", "2024-03-02 11:00:10")]
    append_jdbc(spark.createDataFrame(old, RESULT), url, "order_totals", DERBY)
    fresh = [("1", "2024-03-02 10:00", 9, "2024-03-02", "2024-03-03 00:00:01"),
             ("3", "2024-03-02 12:00", 1, "2024-03-02", "2024-03-03 00:00:01")]
    fresh_df = spark.createDataFrame(fresh, RESULT).repartition(2)
    replace_days_jdbc(fresh_df, url, "order_totals", properties=DERBY)
    replace_days_jdbc(fresh_df, url, "order_totals", properties=DERBY)
    assert _jdbc_rows(spark, url) == Counter([old[0]] + fresh)


def test_replace_days_jdbc_rolls_back_a_failed_copy(spark):
    url = f"jdbc:derby:memory:rollback{uuid.uuid4().hex[:8]};create=true"
    old = [("1", "2024-03-02 10:00", 4, "2024-03-02", "2024-03-02 10:00:10")]
    append_jdbc(spark.createDataFrame(old, RESULT), url, "order_totals", DERBY)
    # A column the target lacks makes the copy fail after the delete has run.
    bad = spark.createDataFrame([("9", "2024-03-02 10:00", 1, "2024-03-02", "x", 1)], RESULT + ", extra int")
    with pytest.raises(Exception):
        replace_days_jdbc(bad, url, "order_totals", properties=DERBY)
    assert _jdbc_rows(spark, url) == Counter(old)
    tables = spark.read.format("jdbc").option("url", url).option("driver", DERBY["driver"]).option(
        "query", "SELECT tablename FROM sys.systables WHERE tabletype = 'T'").load()
    assert [r[0] for r in tables.collect()] == ["ORDER_TOTALS"]


def test_replace_days_touches_only_its_days(spark, work_dir):
    target, schema = f"{work_dir}/totals", "n int, day string"
    replace_days(spark.createDataFrame([(1, "2024-03-01"), (2, "2024-03-02")], schema), target)
    fresh = spark.createDataFrame([(7, "2024-03-02"), (8, "2024-03-02"), (9, "2024-03-02")], schema).repartition(3)
    before = read_days(spark, target)
    replace_days(fresh, target)
    replace_days(fresh, target)
    kept = [(7, "2024-03-02"), (8, "2024-03-02"), (9, "2024-03-02")]
    assert sorted(map(tuple, read_days(spark, target).collect())) == [(1, "2024-03-01"), *kept]
    assert sorted(map(tuple, before.collect())) == [(1, "2024-03-01"), (2, "2024-03-02")]
    replace_days(fresh.limit(0), target, ["2024-03-01"])
    assert sorted(map(tuple, read_days(spark, target).collect())) == kept
    with pytest.raises(ValueError):
        replace_days(fresh, target, ["2024-03-01"])


def test_readers_never_see_a_mixed_day(spark, work_dir):
    target, schema = f"{work_dir}/totals", "n int, day string"
    replace_days(spark.createDataFrame([(0, "2024-03-01")] * 4, schema), target)

    def write(n: int) -> None:
        for _ in range(3):
            replace_days(spark.createDataFrame([(n, "2024-03-01")] * 4, schema).repartition(2), target)

    with ThreadPoolExecutor(2) as pool:
        writers = [pool.submit(write, n) for n in (1, 2)]
        while not all(w.done() for w in writers):
            seen = [r.n for r in read_days(spark, target).collect()]
            assert len(seen) == 4 and len(set(seen)) == 1
        for writer in writers:
            writer.result()


def test_registering_never_replaces_a_table(spark, small_tables):
    spark.sql("CREATE DATABASE IF NOT EXISTS keep_me")
    spark.range(3).write.saveAsTable("keep_me.orders")
    with pytest.raises(AnalysisException):
        register_table(spark, "keep_me.orders", f"{small_tables}/orders.parquet")
    assert spark.table("keep_me.orders").count() == 3


def test_sequence_numbers_follow_the_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"), F.col("id"))
    for parts in (1, 3, 8):
        numbered = with_sequence_number(df.repartition(5), ["k", "id"], partitions=parts)
        got = [(r.k, r.id, r.seq) for r in numbered.orderBy("seq").collect()]
        want = sorted((r.k, r.id) for r in df.collect())
        assert [(k, i) for k, i, _ in got] == want
        assert [s for _, _, s in got] == list(range(len(want)))


def test_inspection_leaves_no_database_behind(spark, small_tables):
    before = spark.catalog.listDatabases()
    assert inspect_orders_table(spark, small_tables).count() == 20
    assert spark.catalog.listDatabases() == before
