"""Warehouse tables read through the catalog by qualified name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def register_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> str:
    """Register the files at ``path`` as an external catalog table ``db.table``.

    The database is created when missing. Nothing is copied: the table points
    at the files, so scans keep filter pushdown and column pruning. A table of
    that name that is there already stays as it is, and an error is raised.
    """
    if "." in name:
        database = name.rsplit(".", 1)[0]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    spark.catalog.createTable(name, path=path, source=fmt)
    return name


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """All rows and columns of the catalog table ``name``, whatever its schema."""
    return spark.table(name)
