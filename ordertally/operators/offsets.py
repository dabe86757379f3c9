"""Offsets that a capture of a topic missed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Offsets of a topic partition are sorted in blocks of this many, so that a busy partition is no single task.
BLOCK = 1_000_000


def missing_ranges(records: DataFrame, block: int = BLOCK) -> DataFrame:
    """Every unbroken range of missing offsets between two captured records.

    ``records`` has topic, topic_partition, msg_offset and broker_time; a record
    that was captured twice changes nothing. Returns ``topic, topic_partition,
    first_offset, last_offset, n_lost, seen_before, seen_after``, where the last
    two are the broker times of the captured records beside the range. What lies
    before a partition's first or after its last captured record is not known,
    and not reported.

    Only neighbours matter: they are compared inside each block of offsets, and
    then the first and last record of each block with those of the next one.
    """
    partition = ["topic", "topic_partition"]
    record = F.struct("msg_offset", "broker_time")
    blocks = records.select(*partition, F.expr(f"msg_offset div {block}").alias("block"), record.alias("record"))

    inside = Window.partitionBy(*partition, "block").orderBy("record.msg_offset")
    steps = blocks.select(*partition, F.lag("record").over(inside).alias("before"), F.col("record").alias("after"))

    edges = blocks.groupBy(*partition, "block").agg(F.min("record").alias("first"), F.max("record").alias("last"))
    across = Window.partitionBy(*partition).orderBy("block")
    borders = edges.select(*partition, F.lag("last").over(across).alias("before"), F.col("first").alias("after"))

    gaps = steps.unionByName(borders).where("after.msg_offset - before.msg_offset > 1")
    first, last = F.col("before.msg_offset") + 1, F.col("after.msg_offset") - 1
    return gaps.select(
        *partition,
        first.alias("first_offset"),
        last.alias("last_offset"),
        (last - first + 1).alias("n_lost"),
        F.col("before.broker_time").alias("seen_before"),
        F.col("after.broker_time").alias("seen_after"),
    )
