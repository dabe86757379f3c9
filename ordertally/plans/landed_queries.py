"""Batch queries over the landed file feed (tables ``landed_files``, ``landed_lines``).

JSON-lines files are decoded by the JSON rule, CSV files by the delimited rule
(``ordertally.functions.decoding``); labelled files are not read. The file
listing joins the lines on ``file_id``; it has one row per file, so Spark
broadcasts it while its size stays under the broadcast threshold and falls
back to a shuffle join (with skew splitting for a huge file) beyond it.

The ``*_SQL`` constants state the same results in DuckDB SQL over views named
``landed_files`` and ``landed_lines``; the tests compare them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.functions.decoding import decode_delimited_orders, decode_json_orders
from ordertally.operators.landed import BLANK, decode_landed
from ordertally.operators.totals import minute_totals
from ordertally.plans.loads import load_intact
from ordertally.plans.tables import read_table
from ordertally.plans.topic_queries import json_rule_sql
from ordertally.session import new_work_dir

def landed_lines_of(spark: SparkSession, tables_dir: str, file_format: str) -> DataFrame:
    """``file_id, line_no, line`` of the files of one format."""
    files = read_table(spark, tables_dir, "landed_files").filter(F.col("file_format") == file_format)
    lines = read_table(spark, tables_dir, "landed_lines")
    return lines.join(files.select("file_id"), "file_id", "left_semi")


def decode_delimited_lines(lines: DataFrame) -> DataFrame:
    """Non-empty CSV lines decoded; keeps ``file_id`` and ``line_no``."""
    kept = lines.filter(F.col("line") != "")
    return decode_delimited_orders(kept.select("file_id", "line_no", "line")).drop("line")


def decode_json_lines(lines: DataFrame) -> DataFrame:
    """Non-blank JSON lines decoded; keeps ``file_id`` and ``line_no``."""
    kept = lines.filter(~F.col("line").rlike(BLANK))
    return decode_json_orders(kept.select("file_id", "line_no", "line"), "line").drop("line")


def decode_delimited_orders_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-empty line of the CSV files, decoded or tagged with its error."""
    return decode_delimited_lines(landed_lines_of(spark, tables_dir, "csv"))


def decoded_landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_id, line_no, order_id, order_minute, cnt, error`` of all JSON and CSV lines that hold a record."""
    files = read_table(spark, tables_dir, "landed_files").where(F.col("file_format").isin("json", "csv"))
    lines = read_table(spark, tables_dir, "landed_lines").join(files.select("file_id", "file_format"), "file_id")
    return decode_landed(lines).drop("file_format")


def landed_minute_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed count per order id and minute over all landed JSON and CSV lines."""
    return minute_totals(decoded_landed_lines(spark, tables_dir))


def load_intact_files(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Load the JSON and CSV files without a bad line, and report on every file.

    The minute totals of intact files are appended to the result table at
    ``target`` (a new folder under the checkpoint folder when not given). See
    ``ordertally.plans.loads.load_intact``.
    """
    files = read_table(spark, tables_dir, "landed_files").where(F.col("file_format").isin("json", "csv"))
    target = target or new_work_dir(spark, "order-totals")
    return load_intact(files.select("file_id", "file_name"), decoded_landed_lines(spark, tables_dir), target)


DECODE_DELIMITED_ORDERS_SQL = """
WITH lines AS (
  SELECT l.file_id, l.line_no, l.line, string_split(l.line, ',') AS f
  FROM landed_lines l JOIN landed_files USING (file_id)
  WHERE landed_files.file_format = 'csv' AND l.line <> ''
), checked AS (
  SELECT *, CASE WHEN len(f) < 3 THEN 'malformed'
                 WHEN f[1] = '' THEN 'missing_id'
                 WHEN length(f[2]) < 16 THEN 'bad_time'
                 WHEN NOT regexp_full_match(f[3], '-?[0-9]+') OR try_cast(f[3] AS INTEGER) IS NULL THEN 'bad_count'
            END AS error
  FROM lines
)
SELECT file_id, line_no,
       CASE WHEN error IS NULL THEN f[1] END AS order_id,
       CASE WHEN error IS NULL THEN f[2] END AS order_time,
       CASE WHEN error IS NULL THEN substr(f[2], 1, 16) END AS order_minute,
       CASE WHEN error IS NULL THEN CAST(f[3] AS INTEGER) END AS cnt,
       error
FROM checked
"""

# JSON lines decoded by the JSON rule, plus the CSV lines above, summed.
LANDED_MINUTE_TOTALS_SQL = json_rule_sql(
    """
  SELECT l.line AS value FROM landed_lines l JOIN landed_files f USING (file_id)
  WHERE f.file_format = 'json' AND NOT regexp_full_match(l.line, '[ \t\r\n]*')""",
    "value",
) + """, csv_decoded AS (""" + DECODE_DELIMITED_ORDERS_SQL + """)
SELECT order_id, order_minute, CAST(sum(cnt) AS BIGINT) AS total FROM (
  SELECT order_id, order_minute, cnt FROM decoded WHERE error IS NULL
  UNION ALL
  SELECT order_id, order_minute, cnt FROM csv_decoded WHERE error IS NULL
) GROUP BY 1, 2
"""

# What is known of each file: its records, its first bad line, and its total if it has none.
LOAD_INTACT_FILES_SQL = json_rule_sql(
    """
  SELECT l.file_id, l.line_no, l.line AS value FROM landed_lines l JOIN landed_files f USING (file_id)
  WHERE f.file_format = 'json' AND NOT regexp_full_match(l.line, '[ \t\r\n]*')""",
    "file_id, line_no",
) + """, csv_decoded AS (""" + DECODE_DELIMITED_ORDERS_SQL + """), lines AS (
  SELECT file_id, line_no, cnt, error FROM decoded UNION ALL SELECT file_id, line_no, cnt, error FROM csv_decoded
)
SELECT file_id, file_name, count(line_no) AS n_records,
       min(line_no) FILTER (WHERE error IS NOT NULL) AS bad_line,
       arg_min(error, line_no) FILTER (WHERE error IS NOT NULL) AS error,
       CASE WHEN count(error) = 0 THEN CAST(coalesce(sum(cnt), 0) AS BIGINT) END AS total
FROM landed_files LEFT JOIN lines USING (file_id) WHERE file_format IN ('json', 'csv') GROUP BY 1, 2
"""
