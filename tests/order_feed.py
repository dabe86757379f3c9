"""A repeatable order feed for tests.

Row ``i`` gets key ``i``, an id from a seeded hash of ``i`` (uniform on
1..``ids``), the time ``start + i * step_ms`` cut to the second, and count 1.
The id depends only on the seed and the row number, never on partitioning.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def generate_orders(
    spark: SparkSession,
    rows: int,
    seed: int = 42,
    start: datetime | str = "2024-03-01 10:00:00",
    ids: int = 9,
    step_ms: int = 500,
    partitions: int | None = None,
) -> DataFrame:
    """``key, order_id, order_time, cnt`` for ``rows`` generated events."""
    start_text = start.strftime("%Y-%m-%d %H:%M:%S") if isinstance(start, datetime) else start
    i = F.col("id")
    digest = F.md5(F.concat(F.lit(f"{seed}:"), i.cast("string")))
    order_id = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % ids + 1).cast("string")
    # Zone-free arithmetic: the time is never shifted by the session zone.
    at = F.expr(f"timestampadd(MILLISECOND, id * {int(step_ms)}, TIMESTAMP_NTZ '{start_text}')")
    base = spark.range(0, rows, 1, partitions) if partitions else spark.range(rows)
    return base.select(
        i.cast("string").alias("key"),
        order_id.alias("order_id"),
        # Text of the wall-clock time cut to the second; formatting through a
        # session zone would move times inside a daylight-saving gap.
        F.substring(at.cast("string"), 1, 19).alias("order_time"),
        F.lit(1).alias("cnt"),
    )
