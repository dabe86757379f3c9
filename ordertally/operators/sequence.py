"""Distributed sequence numbers in a global order.

A window without a partition would pull every row into one task. Instead the
rows are range-partitioned on the ordering key and sorted inside each
partition; that layout is checkpointed to the shared checkpoint folder so a
lost executor cannot reshuffle rows between partitions; the per-partition row
counts (one number per partition) give each partition its starting number; and
each row adds its position within its partition.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertally.session import checkpoint_root


def with_sequence_number(
    df: DataFrame, order_by: list[str], name: str = "seq", partitions: int | None = None
) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... in the order of ``order_by``.

    ``order_by`` must identify each row, so that the numbering is repeatable.
    ``partitions`` defaults to the session's shuffle partition count.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    fixed = laid_out.checkpoint(eager=True)
    counted = fixed.groupBy(F.spark_partition_id().alias("p")).count().collect()
    sizes = dict((row["p"], row["count"]) for row in counted)
    parts = fixed.rdd.getNumPartitions()
    starts = [0] + list(accumulate(sizes.get(p, 0) for p in range(parts)))[:-1]
    pid = F.spark_partition_id()
    # monotonically_increasing_id is (partition id << 33) + position in partition.
    position = F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)
    start = F.element_at(F.array(*[F.lit(s) for s in starts]).cast("array<bigint>"), pid + 1)
    return fixed.withColumn(name, start + position)
