"""Order events with what the warehouse and the producers know of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertally.functions.decoding import decode_json_orders
from ordertally.operators.feed_quality import real_minute


def with_status(events: DataFrame, orders: DataFrame, name: str = "order_status") -> DataFrame:
    """``events`` with the status that each one's order had when the event's minute ended.

    A row of ``orders (order_id, order_status, created_at, updated_at)`` holds from
    its last change on, or from its creation if it never changed, until the next
    one begins. Of rows that begin together, the last status in code point order
    counts. The status is null where the event has no real minute, or its order is
    unknown or not yet there. Every event stays exactly once.

    The rows of an order become periods without overlap first, so an event meets
    one of them at most, and nothing has to be chosen after the join.
    """
    since = F.coalesce("updated_at", "created_at").cast("timestamp_ntz").alias("since")
    starts = orders.groupBy(F.col("order_id").cast("string").alias("of_order"), since).agg(F.max("order_status").alias(name))
    until = F.lead("since").over(Window.partitionBy("of_order").orderBy("since")).alias("until")
    periods = starts.select("of_order", name, "since", until)

    end = real_minute(F.col("order_minute")) + F.expr("INTERVAL 1 MINUTE")
    holds = (F.col("since") < F.col("minute_end")) & (F.col("until").isNull() | (F.col("until") >= F.col("minute_end")))
    joined = events.withColumn("minute_end", end).join(periods, (F.col("order_id") == F.col("of_order")) & holds, "left")
    return joined.select(*events.columns, name)


def delivery_faults(sent: DataFrame, received: DataFrame) -> DataFrame:
    """``run_id, msg_key, was_sent, n_records, n_intact`` for all that did not arrive once and unchanged.

    ``sent (run_id, seq, order_id, order_time, cnt)`` is the producers' log, and
    ``received (run_id, topic_partition, msg_offset, msg_key, value)`` the topic.
    A record belongs to the event whose number is its key, and is intact if it
    decodes to the event's id, time and count. A row tells of a lost, repeated or
    changed event, or of records that nobody sent; those of a run without a key
    share one row. A record that was captured twice counts once.
    """
    cols = ["order_id", "order_time", "cnt"]
    records = decode_json_orders(received.select("run_id", "topic_partition", "msg_offset", "msg_key", "value"))
    records = records.select("run_id", "topic_partition", "msg_offset", "msg_key", *cols).distinct()
    records = records.select("run_id", "msg_key", F.struct(*cols).alias("got"))
    events = sent.select("run_id", F.col("seq").cast("string").alias("msg_key"), F.struct(*cols).alias("event"))

    event, got = F.col("event"), F.col("got")
    found = events.join(records, ["run_id", "msg_key"], "full").groupBy("run_id", "msg_key").agg(
        (F.count(event) > 0).alias("was_sent"), F.count(got).alias("n_records"), F.count(F.when(event == got, True)).alias("n_intact")
    )
    return found.where("not (was_sent and n_records = 1 and n_intact = 1)")
