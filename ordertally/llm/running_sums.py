"""Running sums over a whole table, and groups of bounded bytes made from them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertally.session import checkpoint_root


def with_sum_before(df: DataFrame, order_by: list[str], amount: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` (a long, never null) over all rows before each one.

    ``order_by`` must identify each row. The rows are sorted into ranges, which
    are checkpointed, so that a lost executor can't move a row to another range;
    only the sum of each range passes through the driver.
    """
    checkpoint_root(df.sparkSession)
    fixed = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by).checkpoint(eager=True)
    place = F.spark_partition_id()
    sums = {row["p"]: row["s"] for row in fixed.groupBy(place.alias("p")).agg(F.sum(amount).alias("s")).collect()}
    starts = [0]
    for p in range(max(sums, default=0)):
        starts.append(starts[-1] + sums.get(p, 0))
    start = F.get(F.lit(np.array(starts, dtype=np.int64)), place).cast("long")
    at = df.columns.index(amount)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in batches:
            amounts = batch.column(at).to_numpy()
            sums = np.cumsum(amounts)
            before = pa.array(batch.column(batch.num_columns - 1).to_numpy() + seen + sums - amounts)
            seen += int(sums[-1]) if len(sums) else 0
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], before], names=batch.schema.names)

    ranges = fixed.withColumn(name, start)
    return ranges.mapInArrow(add, ranges.schema)


def in_blocks(df: DataFrame, within: list[str], row_id: str, amount: str, most: int) -> DataFrame:
    """Add ``block``: 0, 1, ... in each group of ``within``, cut so that ``amount`` adds up to about ``most``.

    A block has less than ``most`` without its last row, so only that row can
    take it beyond. ``within`` and ``row_id`` identify each row.
    """
    summed = with_sum_before(df, [*within, row_id], amount, "before")
    starts = summed.groupBy(*within).agg(F.min("before").alias("start"))
    block = F.floor((F.col("before") - F.col("start")) / most).cast("int")
    return summed.join(starts, within).withColumn("block", block).drop("before", "start")
