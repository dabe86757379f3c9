"""Landed files that can land again, renamed or corrected.

A ledger holds the content of every file name. Totals belong to contents, not to
names: a content counts while any name has it. So a renamed copy adds nothing,
and a corrected file takes back what its earlier lines had added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.folders import names_in
from ordertally.operators.landed import decode_landed

CONTENT = ["file_format", "digest"]
_SCHEMAS = {
    "ledger": "file_name string, file_format string, digest string, landing int",
    "contents": "file_format string, digest string, order_id string, order_minute string, total bigint, n_lines bigint, landing int",
    "changes": "order_id string, order_minute string, total bigint, n_lines bigint, landing int",
}


def load_landing(files: DataFrame, lines: DataFrame, store: str, landing: int) -> DataFrame:
    """Load the files of one landing on top of the earlier ones, and return how the totals change.

    ``files (file_name, file_format)`` are the landed files, JSON lines or CSV,
    and ``lines (file_name, line_no, line)`` their text, with lines counted from 1.
    Files of one format with the same lines in the same order count once,
    whatever their names. A name that landed before counts with its new lines only.
    Contents that were loaded before are not decoded again.

    Returns ``order_id, order_minute, total, n_lines``: the signed changes of totals
    and of the lines behind them, which a result table of deltas can take as batch
    ``landing``. Landings are numbered from 0. One that failed can be loaded again
    under its number, before the next one, and replaces what it had written.
    """
    spark = files.sparkSession
    # Each line's hash depends on its place, so the order of lines matters, and yet no task sees a whole file.
    marks = [F.bit_xor(F.xxhash64(F.lit(part), "line_no", "line")) for part in ("first half", "second half")]
    digests = lines.groupBy("file_name").agg(F.concat_ws("-", F.count("*"), *(F.hex(mark) for mark in marks)).alias("digest"))
    landed = files.join(digests, "file_name", "left").select("file_name", "file_format", F.coalesce("digest", F.lit("empty")).alias("digest"))
    landed.write.mode("overwrite").parquet(f"{store}/ledger/landing={landing}")

    ledger = _read(spark, store, "ledger", landing)
    before = ledger.where(F.col("landing") < landing)
    landed = ledger.where(F.col("landing") == landing)
    new = landed.join(before.select(*CONTENT).distinct(), CONTENT, "left_anti").groupBy(*CONTENT).agg(F.min("file_name").alias("file_name"))
    decoded = decode_landed(lines.join(new, "file_name")).where("error is null")
    totals = decoded.groupBy(*CONTENT, "order_id", "order_minute").agg(F.sum("cnt").alias("total"), F.count("*").alias("n_lines"))
    totals.write.mode("overwrite").parquet(f"{store}/contents/landing={landing}")

    was, now = (_counted(rows).withColumn(name, F.lit(1)) for name, rows in (("was", before), ("now", ledger)))
    turned = was.join(now, CONTENT, "full").select(*CONTENT, F.expr("coalesce(now, 0) - coalesce(was, 0)").alias("sign"))
    moved = _read(spark, store, "contents", landing).join(turned.where("sign != 0"), CONTENT)
    signed = (F.sum(F.col("sign") * F.col(c)).alias(c) for c in ("total", "n_lines"))
    moved.groupBy("order_id", "order_minute").agg(*signed).write.mode("overwrite").parquet(f"{store}/changes/landing={landing}")
    return _read(spark, store, "changes", landing).where(F.col("landing") == landing).drop("landing")


def landed_totals(spark: SparkSession, store: str) -> DataFrame:
    """``order_id, order_minute, total`` over all that counts after the last landing."""
    changes = _read(spark, store, "changes").groupBy("order_id", "order_minute").agg(F.sum("total").alias("total"), F.sum("n_lines").alias("n"))
    return changes.where("n > 0").drop("n")


def _counted(ledger: DataFrame) -> DataFrame:
    """The contents that at least one file name has now."""
    latest = ledger.groupBy("file_name").agg(F.max_by(F.struct(*CONTENT), "landing").alias("content"))
    return latest.select("content.*").distinct()


def _read(spark: SparkSession, store: str, name: str, upto: int | None = None) -> DataFrame:
    """One of the tables in ``store``, without landings after ``upto``."""
    if not names_in(spark, f"{store}/{name}"):
        return spark.createDataFrame([], _SCHEMAS[name])
    rows = spark.read.schema(_SCHEMAS[name]).parquet(f"{store}/{name}")
    return rows if upto is None else rows.where(F.col("landing") <= upto)
