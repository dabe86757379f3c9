"""Batch queries over the captured order topic (table ``order_messages``).

Every query reads the topic's records (topic ``order-events``; captured copies
of one ``(topic_partition, msg_offset)`` count once) and decodes each record's
JSON value by the JSON rule of ``ordertally.functions.decoding``.

The ``*_SQL`` constants state the same results in DuckDB SQL over a view
named ``order_messages``; the tests compare the Spark queries with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.functions.encoding import labelled_text
from ordertally.operators.feed_quality import copy_report, delay_profile, late_minutes, minute_counts
from ordertally.operators.message_shape import message_shapes
from ordertally.operators.offsets import missing_ranges
from ordertally.operators.order_details import delivery_faults, with_status
from ordertally.operators.records import countable_records, decode_records, event_minutes, outcome_counts, rejected_records
from ordertally.operators.totals import bucket_totals, minute_totals
from ordertally.plans.jobs import publish_orders
from ordertally.plans.tables import read_table
from ordertally.session import new_work_dir
from ordertally.sinks.tables import write_text, write_topic_files
from ordertally.sources.topic import topic_records


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_records(read_table(spark, tables_dir, "order_messages"))


def decode_order_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with its decoded order id, time, minute and count, or its error."""
    decoded = decode_records(_records(spark, tables_dir))
    return decoded.select("topic_partition", "msg_offset", "order_id", "order_time", "order_minute", "cnt", "error")


def quarantine_bad_messages(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Records that fail decoding, with key, raw value, broker time and reason.

    They are written to the quarantine table at ``out`` (a new folder under
    the checkpoint folder when not given), where they can be inspected and
    replayed once fixed; decoded records go on to the totals. Returns the
    quarantine table as read back.
    """
    folder = out or new_work_dir(spark, "quarantine")
    rejected_records(_records(spark, tables_dir)).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def validate_order_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many records decode ('ok') and how many fail, per reason."""
    return outcome_counts(_records(spark, tables_dir))


def _bucket_totals(spark: SparkSession, tables_dir: str, grain: str) -> DataFrame:
    return bucket_totals(countable_records(_records(spark, tables_dir), grain), grain)


def order_minute_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed count per order id and event minute over the whole topic."""
    return _bucket_totals(spark, tables_dir, "minute")


def order_hour_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed count per order id and event hour over the whole topic."""
    return _bucket_totals(spark, tables_dir, "hour")


def order_day_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed count per order id and event day over the whole topic."""
    return _bucket_totals(spark, tables_dir, "day")


def topic_copy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: captured rows, records, and records delivered more than once.

    A feed that lands records twice inflates any total summed without removing
    copies; this shows how often that happens before totals are trusted.
    """
    return copy_report(read_table(spark, tables_dir, "order_messages"))


def event_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded records and summed count per class of delay between event and broker time.

    Running totals keep their state forever so that late events still count;
    this profile shows how far back events arrive, which sizes a watermark or
    state expiry before either is turned on.
    """
    decoded = decode_records(_records(spark, tables_dir), keep=["broker_time"])
    return delay_profile(decoded)


def late_event_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 10 seconds of the topic, the events that fell into a minute already closed, and how far back.

    This sizes how far back running totals must reach. The counts of each minute
    are written first, so that the topic is decoded once.
    """
    counts = new_work_dir(spark, "event-minutes")
    minute_counts(event_minutes(_records(spark, tables_dir))).write.parquet(counts)
    return late_minutes(spark.read.parquet(counts))


def province_minute_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed count per delivery province and event minute.

    An order's province is that of its latest version in the warehouse order
    table. Events are summed per order first, so that a hot order id joins as
    one row a minute. Events of orders without a province, or not in the table,
    count under null.
    """
    versions = read_table(spark, tables_dir, "order_info")
    latest = F.max(F.struct("updated_at", "province"))["province"].alias("province")
    orders = versions.groupBy(F.col("order_id").cast("string").alias("order_id")).agg(latest)
    joined = minute_totals(countable_records(_records(spark, tables_dir))).join(orders, "order_id", "left")
    return joined.groupBy("province", "order_minute").agg(F.sum("total").alias("total"))


def find_lost_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every range of offsets that the captures of the order topics and of the numbered feed miss.

    Totals of a topic can be trusted where nothing is missing, and the ranges say
    what to replay where something is.
    """
    cols = ["topic", "topic_partition", "msg_offset", "broker_time"]
    feed = read_table(spark, tables_dir, "feed_received").withColumn("topic", F.lit("numbered-feed"))
    return missing_ranges(read_table(spark, tables_dir, "order_messages").select(*cols).unionByName(feed.select(*cols)))


def message_shape_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's message fields with their types and counts.

    A producer that renames or retypes a field shows here before totals go wrong.
    """
    return message_shapes(_records(spark, tables_dir))


def order_status_at_event(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Every order event with the status that its warehouse order had at that time.

    The detail table is written to ``out`` (a new folder under the checkpoint
    folder when not given) and returned as read back.
    """
    events = countable_records(_records(spark, tables_dir))
    folder = out or new_work_dir(spark, "order-details")
    with_status(events, read_table(spark, tables_dir, "order_info")).write.parquet(folder)
    return spark.read.parquet(folder)


def check_feed_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events of the numbered feed that were lost, repeated or changed on the way, and records that nobody sent."""
    sent = read_table(spark, tables_dir, "feed_sent")
    return delivery_faults(sent, read_table(spark, tables_dir, "feed_received"))


def labelled_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded records as ``orderId:..,time:..,count:..`` lines, keyed by record."""
    decoded = decode_records(_records(spark, tables_dir)).filter(F.col("error").isNull())
    return decoded.select("topic_partition", "msg_offset", labelled_text().alias("line"))


def encode_labelled_orders(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the labelled lines to a text folder; returns them with their record keys.

    The keyed lines are written first, so that the topic is decoded once.
    """
    keyed = new_work_dir(spark, "labelled-lines")
    labelled_orders(spark, tables_dir).write.parquet(keyed)
    lines = spark.read.parquet(keyed)
    write_text(lines, "line", out or new_work_dir(spark, "labelled-orders"))
    return lines


def publish_order_feed(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Canonical JSON messages keyed by sequence number, written to a topic stand-in.

    Returns the published ``key, value`` rows as read back from the folder.
    """
    decoded = decode_records(_records(spark, tables_dir), keep=["broker_time"])
    feed = publish_orders(decoded)
    folder = out or new_work_dir(spark, "order-feed")
    write_topic_files(feed, folder, fmt="parquet")
    return spark.read.parquet(folder)


def json_rule_sql(records_sql: str, passthrough: str) -> str:
    """DuckDB CTEs applying the JSON rule to ``value`` of ``records_sql``.

    They end with a ``decoded`` relation: the ``passthrough`` columns followed
    by order_id, order_time, order_minute, cnt and error.
    """
    return f"""
WITH records AS ({records_sql}
), parsed AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value) THEN value::JSON END AS j FROM records
), typed AS (
  SELECT *, json_type(j) AS jt, json_type(j, '$.orderId') AS id_t,
         json_type(j, '$.time') AS time_t, json_type(j, '$.count') AS count_t
  FROM parsed
), fields AS (
  SELECT *,
    CASE WHEN id_t = 'VARCHAR' THEN json_extract_string(j, '$.orderId')
         WHEN id_t IS NULL OR id_t = 'NULL' THEN NULL
         ELSE CAST(json_extract(j, '$.orderId') AS VARCHAR) END AS w_id,
    CASE WHEN time_t = 'VARCHAR' THEN json_extract_string(j, '$.time') END AS w_time,
    CASE WHEN count_t IS NULL OR count_t = 'NULL' THEN '0'
         WHEN count_t = 'VARCHAR' THEN json_extract_string(j, '$.count')
         WHEN count_t IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.count') AS VARCHAR)
         ELSE 'x' END AS w_count
  FROM typed
), checked AS (
  SELECT *,
    CASE WHEN jt IS DISTINCT FROM 'OBJECT' THEN 'malformed'
         WHEN w_id IS NULL THEN 'missing_id'
         WHEN w_time IS NULL OR length(w_time) < 16 THEN 'bad_time'
         WHEN NOT regexp_full_match(w_count, '-?[0-9]+') OR try_cast(w_count AS INTEGER) IS NULL THEN 'bad_count'
    END AS error
  FROM fields
), decoded AS (
  SELECT {passthrough},
         CASE WHEN error IS NULL THEN w_id END AS order_id,
         CASE WHEN error IS NULL THEN w_time END AS order_time,
         CASE WHEN error IS NULL THEN substr(w_time, 1, 16) END AS order_minute,
         CASE WHEN error IS NULL THEN CAST(w_count AS INTEGER) END AS cnt,
         error
  FROM checked
)
"""


# The topic's records, one row per (topic_partition, msg_offset), decoded.
DECODED_RECORDS_SQL = json_rule_sql(
    """
  SELECT DISTINCT ON (topic_partition, msg_offset)
         topic_partition, msg_offset, msg_key, value, broker_time
  FROM order_messages WHERE topic = 'order-events'""",
    "topic_partition, msg_offset, msg_key, value, broker_time",
)

DECODE_ORDER_MESSAGES_SQL = DECODED_RECORDS_SQL + """
SELECT topic_partition, msg_offset, order_id, order_time, order_minute, cnt, error FROM decoded
"""

QUARANTINE_BAD_MESSAGES_SQL = DECODED_RECORDS_SQL + """
SELECT topic_partition, msg_offset, msg_key, value, broker_time, error FROM decoded WHERE error IS NOT NULL
"""

VALIDATE_ORDER_MESSAGES_SQL = DECODED_RECORDS_SQL + """
SELECT coalesce(error, 'ok') AS outcome, count(*) AS n_records FROM decoded GROUP BY 1
"""

ORDER_MINUTE_TOTALS_SQL = DECODED_RECORDS_SQL + """
SELECT order_id, order_minute, CAST(sum(cnt) AS BIGINT) AS total
FROM decoded WHERE error IS NULL GROUP BY 1, 2
"""

ORDER_HOUR_TOTALS_SQL = DECODED_RECORDS_SQL + """
SELECT order_id, substr(order_time, 1, 13) AS order_hour, CAST(sum(cnt) AS BIGINT) AS total
FROM decoded WHERE error IS NULL GROUP BY 1, 2
"""

ORDER_DAY_TOTALS_SQL = DECODED_RECORDS_SQL + """
SELECT order_id, substr(order_time, 1, 10) AS order_day, CAST(sum(cnt) AS BIGINT) AS total
FROM decoded WHERE error IS NULL GROUP BY 1, 2
"""

ENCODE_LABELLED_ORDERS_SQL = DECODED_RECORDS_SQL + """
SELECT topic_partition, msg_offset,
       'orderId:' || order_id || ',time:' || order_time || ',count:' || CAST(cnt AS VARCHAR) AS line
FROM decoded WHERE error IS NULL
"""

PUBLISH_ORDER_FEED_SQL = DECODED_RECORDS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY broker_time, topic_partition, msg_offset) - 1 AS VARCHAR) AS key,
       '{"orderId":' || to_json(order_id) || ',"time":' || to_json(order_time) || ',"count":' || CAST(cnt AS VARCHAR) || '}' AS value
FROM decoded WHERE error IS NULL
"""

TOPIC_COPY_REPORT_SQL = """
WITH per_record AS (
  SELECT topic, topic_partition, msg_offset, count(*) AS copies
  FROM order_messages GROUP BY 1, 2, 3
)
SELECT topic, topic_partition, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_records,
       count(*) FILTER (WHERE copies > 1) AS n_copied_records,
       CAST(sum(copies - 1) AS BIGINT) AS n_extra_copies
FROM per_record GROUP BY 1, 2
"""

EVENT_DELAY_PROFILE_SQL = DECODED_RECORDS_SQL + """, timed AS (
  SELECT cnt, broker_time,
         CASE WHEN regexp_full_match(order_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_cast(order_time AS TIMESTAMP) END AS event_time
  FROM decoded WHERE error IS NULL
), classed AS (
  SELECT cnt, CASE WHEN event_time IS NULL THEN 'unparsed_time'
                   WHEN date_diff('microsecond', event_time, broker_time) < 0 THEN 'before_event_time'
                   WHEN date_diff('microsecond', event_time, broker_time) <= 10000000 THEN 'within_10s'
                   WHEN date_diff('microsecond', event_time, broker_time) <= 60000000 THEN 'within_1m'
                   WHEN date_diff('microsecond', event_time, broker_time) <= 600000000 THEN 'within_10m'
                   WHEN date_diff('microsecond', event_time, broker_time) <= 3600000000 THEN 'within_1h'
                   WHEN date_diff('microsecond', event_time, broker_time) <= 86400000000 THEN 'within_1d'
                   ELSE 'over_1d' END AS delay_class
  FROM timed
)
SELECT delay_class, count(*) AS n_records, CAST(sum(cnt) AS BIGINT) AS total FROM classed GROUP BY 1
"""

LATE_EVENT_MINUTES_SQL = DECODED_RECORDS_SQL + """, events AS (
  SELECT time_bucket(INTERVAL 10 SECOND, broker_time::TIMESTAMP) AS batch_time,
         try_cast(replace(order_minute, 'T', ' ') || ':00' AS TIMESTAMP) AS minute
  FROM decoded WHERE error IS NULL
    AND regexp_full_match(order_minute, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}')
), batches AS (
  SELECT batch_time, max(max(minute)) OVER (ORDER BY batch_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS closed
  FROM events WHERE minute IS NOT NULL GROUP BY 1
)
SELECT batch_time, count(*) AS n_events, count(*) FILTER (WHERE minute < closed) AS n_late,
       coalesce(date_diff('minute', min(minute) FILTER (WHERE minute < closed), max(closed)), 0) AS minutes_back
FROM events JOIN batches USING (batch_time) WHERE minute IS NOT NULL GROUP BY 1
"""

PROVINCE_MINUTE_TOTALS_SQL = DECODED_RECORDS_SQL + """, orders_now AS (
  SELECT CAST(order_id AS VARCHAR) AS order_id, province FROM order_info
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, province DESC NULLS LAST) = 1
)
SELECT province, order_minute, CAST(sum(cnt) AS BIGINT) AS total
FROM decoded LEFT JOIN orders_now USING (order_id) WHERE error IS NULL GROUP BY 1, 2
"""

FIND_LOST_RECORDS_SQL = """
WITH records AS (
  SELECT topic, topic_partition, msg_offset, broker_time FROM order_messages
  UNION
  SELECT 'numbered-feed', topic_partition, msg_offset, broker_time FROM feed_received
), steps AS (
  SELECT *, lag(msg_offset) OVER w AS offset_before, lag(broker_time) OVER w AS seen_before
  FROM records WINDOW w AS (PARTITION BY topic, topic_partition ORDER BY msg_offset)
)
SELECT topic, topic_partition, offset_before + 1 AS first_offset, msg_offset - 1 AS last_offset,
       msg_offset - offset_before - 1 AS n_lost, seen_before, broker_time AS seen_after
FROM steps WHERE msg_offset - offset_before > 1
"""

MESSAGE_SHAPE_BY_DAY_SQL = """
WITH records AS (
  SELECT DISTINCT ON (topic_partition, msg_offset) topic_partition, msg_offset, broker_time,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j
  FROM order_messages WHERE topic = 'order-events'
), fields AS (
  SELECT DISTINCT topic_partition, msg_offset, broker_time, f.key AS field,
         CASE f.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                     WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type
  FROM records, json_each(j) f WHERE j IS NOT NULL
  UNION ALL
  SELECT topic_partition, msg_offset, broker_time, NULL, 'malformed' FROM records WHERE j IS NULL
)
SELECT strftime(broker_time, '%Y-%m-%d') AS day, field, json_type, count(*) AS n_records FROM fields GROUP BY 1, 2, 3
"""

ORDER_STATUS_AT_EVENT_SQL = DECODED_RECORDS_SQL + """, events AS (
  SELECT *, CASE WHEN regexp_full_match(order_minute, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}')
                 THEN try_cast(replace(order_minute, 'T', ' ') || ':00' AS TIMESTAMP) END AS minute
  FROM decoded WHERE error IS NULL
), orders AS (
  SELECT CAST(order_id AS VARCHAR) AS order_id, order_status, coalesce(updated_at, created_at)::TIMESTAMP AS since FROM order_info
)
SELECT topic_partition, msg_offset, e.order_id, order_minute, cnt, order_status
FROM events e LEFT JOIN orders o ON o.order_id = e.order_id AND since < minute + INTERVAL 1 MINUTE
QUALIFY row_number() OVER (PARTITION BY topic_partition, msg_offset ORDER BY since DESC, order_status DESC NULLS LAST) = 1
"""

CHECK_FEED_DELIVERY_SQL = json_rule_sql(
    """
  SELECT DISTINCT ON (topic_partition, msg_offset) run_id, msg_key, value FROM feed_received""",
    "run_id, msg_key",
) + """, found AS (
  SELECT coalesce(s.run_id, r.run_id) AS run_id, coalesce(CAST(s.seq AS VARCHAR), r.msg_key) AS msg_key, s.seq IS NOT NULL AS sent,
         r.run_id IS NOT NULL AS came,
         coalesce(r.order_id = s.order_id AND r.order_time = s.order_time AND r.cnt = s.cnt, false) AS intact
  FROM feed_sent s FULL JOIN decoded r ON r.run_id = s.run_id AND r.msg_key = CAST(s.seq AS VARCHAR)
)
SELECT run_id, msg_key, bool_or(sent) AS was_sent, count(*) FILTER (WHERE came) AS n_records,
       count(*) FILTER (WHERE intact) AS n_intact
FROM found GROUP BY 1, 2 HAVING NOT (was_sent AND n_records = 1 AND n_intact = 1)
"""
