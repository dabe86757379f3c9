"""Batch queries over the result table the stream writers append to.

The ``*_SQL`` constants state the same results in DuckDB SQL over a view
named ``order_totals_log``; the tests compare the Spark queries with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertally.operators.result_log import (
    current_totals_from_deltas,
    current_totals_from_snapshots,
    delta_running_totals,
    period_changes,
    snapshot_changes,
)
from ordertally.plans.compaction import compact_result_table, read_result_table
from ordertally.plans.tables import read_table, table_path
from ordertally.session import new_work_dir


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_totals_log")


def current_totals_from_delta_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current minute totals per delta writer: its batches' deltas summed, reruns once."""
    return current_totals_from_deltas(_log(spark, tables_dir))


def current_totals_from_snapshot_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current minute totals per snapshot writer: each key's row of the latest batch."""
    return current_totals_from_snapshots(_log(spark, tables_dir))


def snapshot_log_to_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows turned into a change log: only new or changed totals."""
    return snapshot_changes(_log(spark, tables_dir))


def delta_log_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running totals per batch rebuilt from the delta writers' rows."""
    return delta_running_totals(_log(spark, tables_dir))


def roll_up_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour and day totals per order id, as each batch of the snapshot writers changes them."""
    return period_changes(_log(spark, tables_dir))


def compacted_result_table(spark: SparkSession, tables_dir: str, compacted: str | None = None) -> DataFrame:
    """Compact the result table and return its rows as readers see them then.

    The rows that are still needed go to ``compacted`` (a new folder under the
    checkpoint folder when not given).
    """
    table = table_path(tables_dir, "order_totals_log")
    compacted = compacted or new_work_dir(spark, "compacted-totals")
    compact_result_table(spark, table, compacted)
    return read_result_table(spark, table, compacted)


_DELTA_BATCHES = """
WITH batches AS (
  SELECT query_id, batch_id, order_id, order_minute, max(total) AS total
  FROM order_totals_log WHERE starts_with(query_id, 'minute-deltas')
  GROUP BY 1, 2, 3, 4
)
"""

_SNAPSHOT_BATCHES = """
WITH batches AS (
  SELECT query_id, batch_id, order_id, order_minute, max(total) AS total
  FROM order_totals_log WHERE starts_with(query_id, 'minute-snapshots')
  GROUP BY 1, 2, 3, 4
)
"""

CURRENT_TOTALS_FROM_DELTA_LOG_SQL = _DELTA_BATCHES + """
SELECT query_id, order_id, order_minute, CAST(sum(total) AS BIGINT) AS total FROM batches GROUP BY 1, 2, 3
"""

CURRENT_TOTALS_FROM_SNAPSHOT_LOG_SQL = _SNAPSHOT_BATCHES + """
SELECT query_id, order_id, order_minute, CAST(arg_max(total, batch_id) AS BIGINT) AS total FROM batches GROUP BY 1, 2, 3
"""

SNAPSHOT_LOG_TO_CHANGES_SQL = _SNAPSHOT_BATCHES + """
SELECT query_id, batch_id, order_id, order_minute, CAST(total AS BIGINT) AS total FROM (
  SELECT *, lag(total) OVER (PARTITION BY query_id, order_id, order_minute ORDER BY batch_id) AS prev FROM batches
) WHERE prev IS NULL OR prev <> total
"""

DELTA_LOG_RUNNING_TOTALS_SQL = _DELTA_BATCHES + """
SELECT query_id, batch_id, order_id, order_minute,
       CAST(sum(total) OVER (PARTITION BY query_id, order_id, order_minute ORDER BY batch_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total
FROM batches
"""

# A period's total after a batch is the sum of its minutes' latest totals by then.
ROLL_UP_RUNNING_TOTALS_SQL = _SNAPSHOT_BATCHES + """, changes AS (
  SELECT *, total - coalesce(lag(total) OVER (PARTITION BY query_id, order_id, order_minute ORDER BY batch_id), 0) AS change
  FROM batches
), periods AS (
  SELECT query_id, batch_id, order_id, 'hour' AS grain, substr(order_minute, 1, 13) AS period, change FROM changes
  UNION ALL
  SELECT query_id, batch_id, order_id, 'day', substr(order_minute, 1, 10), change FROM changes
), totals AS (
  SELECT query_id, batch_id, order_id, grain, period,
         CAST(sum(sum(change)) OVER (PARTITION BY query_id, order_id, grain, period ORDER BY batch_id) AS BIGINT) AS period_total
  FROM periods GROUP BY 1, 2, 3, 4, 5
)
SELECT * FROM totals QUALIFY period_total IS DISTINCT FROM
  lag(period_total) OVER (PARTITION BY query_id, order_id, grain, period ORDER BY batch_id)
"""

COMPACTED_RESULT_TABLE_SQL = """
WITH once AS (
  SELECT * FROM order_totals_log WHERE starts_with(query_id, 'minute-deltas') OR starts_with(query_id, 'minute-snapshots')
  QUALIFY row_number() OVER (PARTITION BY query_id, batch_id, order_id, order_minute ORDER BY create_time, total DESC, day) = 1
)
SELECT order_id, order_minute, total, day, create_time, query_id, batch_id FROM once
QUALIFY starts_with(query_id, 'minute-deltas') OR total IS DISTINCT FROM
  lag(total) OVER (PARTITION BY query_id, order_id, order_minute ORDER BY batch_id)
UNION ALL
SELECT order_id, order_minute, total, day, create_time, query_id, batch_id FROM order_totals_log
WHERE NOT starts_with(query_id, 'minute-deltas') AND NOT starts_with(query_id, 'minute-snapshots')
"""
