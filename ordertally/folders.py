"""Small text files beside a table, on any file system that Spark can write to.

A table that is replaced while others read it keeps a log. Each write goes to a
folder of its own and counts from the moment that its entry appears in the log,
by a rename in one step, so readers see the table before or after a write.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

LOG = "_log"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the class of its paths."""
    path_class = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return path_class(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path_class


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """The sorted names in ``folder``; none if it does not exist."""
    fs, path = file_system(spark, folder)
    return sorted(x.getPath().getName() for x in fs.listStatus(path(folder))) if fs.exists(path(folder)) else []


def read_text(spark: SparkSession, file: str) -> str:
    fs, path = file_system(spark, file)
    stream = fs.open(path(file))
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text_file(spark: SparkSession, file: str, text: str) -> None:
    """Write ``file``, or replace it."""
    fs, path = file_system(spark, file)
    stream = fs.create(path(file), True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def log_entries(spark: SparkSession, table: str) -> list[dict]:
    """The entries of the table's log, oldest first, each with its ``number``."""
    names = [name for name in names_in(spark, f"{table}/{LOG}") if name.endswith(".json")]
    return [json.loads(read_text(spark, f"{table}/{LOG}/{name}")) | {"number": int(name.split("-")[0])} for name in names]


def add_entry(spark: SparkSession, table: str, entry: dict) -> None:
    """Add ``entry`` after all others that are in the table's log by now."""
    numbers = [int(name.split("-")[0]) for name in names_in(spark, f"{table}/{LOG}") if name.endswith(".json")]
    name = uuid.uuid4().hex
    draft = f"{table}/{LOG}/.{name}"
    final = f"{table}/{LOG}/{max(numbers, default=0) + 1:012d}-{name}.json"
    write_text_file(spark, draft, json.dumps(entry))
    fs, path = file_system(spark, table)
    if not fs.rename(path(draft), path(final)):
        raise OSError(f"could not publish {final}")
