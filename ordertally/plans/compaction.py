"""A result table whose old batches are kept short.

Snapshot writers add every key after every batch, so a result table grows with
the square of the time that they run. Its old batches are therefore written
again without the rows that no reader needs. Readers take these and what the
writers added since; a new compacted part counts from the moment that its entry
appears in its log, so they never see half of one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.folders import add_entry, log_entries
from ordertally.operators.result_log import is_batch_writer, needed_rows


def read_result_table(spark: SparkSession, table: str, compacted: str) -> DataFrame:
    """The rows of the result table at ``table``, with those before the last compaction from ``compacted``."""
    live = spark.read.parquet(table)
    entries = log_entries(spark, compacted)
    if not entries:
        return live
    folder = f"{compacted}/{entries[-1]['version']}"
    upto = spark.read.parquet(f"{folder}/upto")
    since = live.join(upto, "query_id", "left").where("last_batch is null or batch_id > last_batch").select(*live.columns)
    return spark.read.schema(live.schema).parquet(f"{folder}/rows").unionByName(since)


def compact_result_table(spark: SparkSession, table: str, compacted: str) -> None:
    """Write all finished batches of the result table to ``compacted`` without rows that no reader needs.

    Only what was added since the last time is read from ``table``, which itself
    stays as it is: batches up to the last compacted one of their writer can be
    deleted there. Rows of writers that don't number their batches are not
    compacted and always come from ``table``. Writers may go on meanwhile; each of
    their batches appears at once, and a batch that runs again has equal totals.
    """
    rows = read_result_table(spark, table, compacted).where(is_batch_writer())
    version = uuid.uuid4().hex
    needed_rows(rows).write.parquet(f"{compacted}/{version}/rows")
    rows.groupBy("query_id").agg(F.max("batch_id").alias("last_batch")).write.parquet(f"{compacted}/{version}/upto")
    add_entry(spark, compacted, {"version": version})
