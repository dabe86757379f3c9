"""Loads that append to the result table as one batch of deltas.

The result table has the columns of ``RESULT_COLUMNS`` and ``query_id,
batch_id``. Its readers count a ``(query_id, batch_id, order_id, order_minute)``
once, so each load names its batches such that only a repeated load repeats
them.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertally.functions.stamps import load_stamps
from ordertally.operators.result_log import DELTA_WRITERS, current_totals_from_deltas
from ordertally.schemas import RESULT_COLUMNS
from ordertally.session import new_work_dir

FILE_LOADS = f"{DELTA_WRITERS}-files"


def _append(totals: DataFrame, target: str, query_id: str, batch_id: Column, at: datetime | None) -> None:
    day, create_time = load_stamps(at)
    rows = totals.select(
        "order_id", "order_minute", "total", day, create_time, F.lit(query_id).alias("query_id"), batch_id.alias("batch_id")
    )
    rows.select(*RESULT_COLUMNS, "query_id", "batch_id").write.mode("append").parquet(target)


def _settled(df: DataFrame, label: str) -> DataFrame:
    """``df`` as written once, so that the append and the report see the same rows."""
    folder = new_work_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def load_intact(files: DataFrame, decoded: DataFrame, target: str, at: datetime | None = None) -> DataFrame:
    """Append the minute totals of files without a bad record to the result table at ``target``.

    ``files (file_id, file_name)`` are the landed files and ``decoded (file_id,
    line_no, order_id, order_minute, cnt, error)`` their records. One bad record
    keeps its whole file out and touches no other file. The file's id is its
    batch id, so a file that is loaded again still counts once.

    Returns one row per file: ``file_id, file_name, n_records, bad_line, error,
    total``, with the first bad line and its error, or the file's summed count
    if it is intact. A file without records is intact and has the total 0.

    The records are summed once per file, order id and minute; all bad records
    of a file become one of these rows.
    """
    first_bad = F.min(F.when(F.col("error").isNotNull(), F.struct("line_no", "error")))
    sums = decoded.groupBy("file_id", "order_id", "order_minute").agg(
        F.count("*").alias("n"), F.sum("cnt").cast("bigint").alias("total"), first_bad.alias("bad")
    )
    sums = _settled(sums, "file-totals")
    report = sums.groupBy("file_id").agg(F.sum("n").alias("n"), F.min("bad").alias("bad"), F.sum("total").alias("total"))
    bad_files = sums.where("bad is not null").select("file_id")
    _append(sums.join(bad_files, "file_id", "left_anti"), target, FILE_LOADS, F.col("file_id").cast("bigint"), at)
    return files.join(report, "file_id", "left").select(
        "file_id",
        "file_name",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n_records"),
        F.col("bad.line_no").alias("bad_line"),
        F.col("bad.error").alias("error"),
        F.when(F.col("bad").isNull(), F.coalesce("total", F.lit(0))).alias("total"),
    )


def repair_totals(totals: DataFrame, log: DataFrame, target: str, at: datetime | None = None) -> DataFrame:
    """Append to the result table at ``target`` what its delta writers lost or wrote too much.

    ``totals (order_id, order_minute, total)`` are right, and ``log`` has the
    result table's rows; snapshot writers' rows are ignored. Returns ``order_id,
    order_minute, topic_total, logged_total, correction`` for every key whose
    totals differ, where a missing one counts 0. The corrections are one new
    batch of deltas under a query id of its own, after which the table's totals
    are right; a table without differences is left as it is.
    """
    key = ["order_id", "order_minute"]
    logged = current_totals_from_deltas(log).groupBy(*key).agg(F.sum("total").alias("logged_total"))
    both = totals.select(*key, F.col("total").alias("topic_total")).join(logged, key, "full")
    both = both.select(*key, *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("topic_total", "logged_total")))
    both = both.withColumn("correction", F.col("topic_total") - F.col("logged_total")).where("correction != 0")
    found = _settled(both, "corrections")
    if not found.isEmpty():
        query_id = f"{DELTA_WRITERS}-repair-{uuid.uuid4().hex[:12]}"
        _append(found.withColumn("total", F.col("correction")), target, query_id, F.lit(0).cast("bigint"), at)
    return found
