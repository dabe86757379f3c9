"""Summed counts per order id and time bucket, row counts and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertally.functions.buckets import time_bucket


def bucket_totals(decoded: DataFrame, grain: str = "minute", keys: list[str] | None = None) -> DataFrame:
    """Sum ``cnt`` per ``order_id`` and event bucket over the decoded rows.

    Rows with an ``error`` are left out. The sum is 64-bit, so totals never wrap;
    a count of 0 still makes its row exist. The aggregate is partial before the
    shuffle and final after it, so a hot order id is pre-summed in every task
    and never gathers its raw rows in one place. ``keys`` adds leading grouping
    columns (a batch id, say).
    """
    bucket = f"order_{grain}"
    keys = keys or []
    good = decoded.filter(F.col("error").isNull()) if "error" in decoded.columns else decoded
    if bucket not in good.columns:
        good = good.withColumn(bucket, time_bucket("order_time", grain))
    return good.groupBy(*keys, "order_id", bucket).agg(F.sum("cnt").cast("bigint").alias("total"))


def minute_totals(decoded: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``order_id, order_minute, total`` (``keys`` first when given)."""
    return bucket_totals(decoded, "minute", keys)


def row_count(df: DataFrame) -> DataFrame:
    """One row, ``n``: the number of rows, repeated rows counted each time."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def preview(df: DataFrame, n: int = 20, order_by: list[str] | str | None = None) -> DataFrame:
    """The first ``n`` rows; by ``order_by`` when given, else any ``n`` rows.

    An ordered preview is a top-k: each task keeps its own ``n`` smallest rows
    and only those meet in the final merge.
    """
    if order_by:
        cols = [order_by] if isinstance(order_by, str) else list(order_by)
        return df.orderBy(*cols).limit(n)
    return df.limit(n)
