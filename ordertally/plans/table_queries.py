"""Warehouse table inspection: preview the first rows and count all rows.

The table is registered in the catalog over its files and read back by its
qualified name, the way a warehouse table is read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.plans.jobs import inspect_table
from ordertally.plans.tables import table_path
from ordertally.sources.catalog import register_table


def inspect_registered(
    spark: SparkSession, tables_dir: str, table: str, order_by: str, n: int = 20, show: bool = False
) -> DataFrame:
    """Register ``table``, preview ``n`` rows by ``order_by``, count it.

    The table is registered in a database of its own for each run, so that it
    never meets a table that is there already, and that database is dropped again;
    the files stay.
    Each preview row carries ``n_rows``, the row count of the whole table.
    """
    database = f"inspection_{uuid.uuid4().hex[:12]}"
    try:
        name = register_table(spark, f"{database}.{table}", table_path(tables_dir, table))
        head, n_rows = inspect_table(spark, name, n, order_by, show)
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
    return head.withColumn("n_rows", F.lit(n_rows).cast("bigint"))


def inspect_order_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview of the warehouse order table by order id (printed), with its row count."""
    return inspect_registered(spark, tables_dir, "order_info", "order_id", show=True)


def inspect_orders_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview of the shared orders table by order key (printed), with its row count."""
    return inspect_registered(spark, tables_dir, "orders", "o_orderkey", show=True)


INSPECT_ORDERS_TABLE_SQL = """
SELECT *, (SELECT count(*) FROM orders) AS n_rows FROM orders ORDER BY o_orderkey LIMIT 20
"""
