"""A table of load days whose days are replaced atomically.

Every write goes to a folder of its own, with one folder inside for each day,
and counts from the moment that its entry appears in the table's log. So a
reader sees a day as it was before or after, never a mix, and writers need no
lock. The latest entry that names a day has its rows; replaced ones stay on disk
until ``remove_replaced`` takes them away.
"""

from __future__ import annotations

import json
import time
import uuid
from datetime import timedelta
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ordertally.folders import add_entry, file_system, log_entries, names_in

#: The name that Spark gives to the folder of rows without a day.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"
#: Versions that this process wrote, and may therefore remove.
_OWN: set[str] = set()


def replace_days(df: DataFrame, target: str, days: list[str | None] | None = None, day_column: str = "day") -> None:
    """Replace the rows of ``days`` in the table at ``target`` by those of ``df``; other days stay.

    ``days`` are those that ``df`` has if not given. A given day without rows in
    ``df`` is empty afterwards; rows of other days are an error. Rows without a
    day form a day of their own, None; an empty text is an error. Of writers that
    replace the same day at the same time, one comes last and its rows count.
    """
    spark = df.sparkSession
    version = uuid.uuid4().hex
    _OWN.add(version)
    day = F.col(day_column)
    named = F.when(day.cast("string") == "", F.raise_error(F.lit("a day must not be an empty text"))).otherwise(day)
    df.withColumn(day_column, named.cast(df.schema[day_column].dataType)).write.partitionBy(day_column).parquet(
        f"{target}/version={version}"
    )

    folders = {}
    for name in names_in(spark, f"{target}/version={version}"):
        if name.startswith(f"{day_column}="):
            text = name.split("=", 1)[1]
            folders[None if text == NO_DAY else unquote(text)] = name
    if days is not None and set(folders) - set(days):
        _remove(spark, f"{target}/version={version}")
        raise ValueError(f"rows of days other than {days}: {sorted(set(folders) - set(days), key=str)}")
    named_days = [[day, folders.get(day)] for day in (folders if days is None else dict.fromkeys(days))]
    add_entry(spark, target, {"version": version, "days": named_days, "schema": df.schema.json(), "at": time.time()})


def read_days(
    spark: SparkSession, target: str, days: list[str | None] | None = None, day_column: str = "day"
) -> DataFrame:
    """The table at ``target`` as of now: each day's rows from the latest write that replaced it.

    All of it is one scan. ``days`` limits it to the files of those days, as does
    a filter on the day column.
    """
    entries = log_entries(spark, target)
    if not entries:
        raise ValueError(f"no day was ever written to {target}")
    latest = {day: f"{target}/version={entry['version']}/{name}" if name else None for entry in entries for day, name in entry["days"]}
    folders = [folder for day, folder in latest.items() if folder and (days is None or day in days)]
    schema = StructType.fromJson(json.loads(entries[-1]["schema"]))
    if not folders:
        return spark.createDataFrame([], schema)
    parts = StructType([*(f for f in schema if f.name != day_column), StructField("version", StringType()), schema[day_column]])
    return spark.read.schema(parts).option("basePath", target).parquet(*folders).select(*schema.names)


def remove_replaced(spark: SparkSession, target: str, older_than: timedelta = timedelta(days=1)) -> list[str]:
    """Remove the files of days that were replaced at least ``older_than`` ago.

    A reader goes on with the files that it found when it began, so
    ``older_than`` must exceed the longest read. Only what this process wrote is
    removed; the folders of other writers that could go are returned.
    """
    replaced, current = {}, {}
    for entry in log_entries(spark, target):
        for day, name in entry["days"]:
            if current.get(day):
                replaced[current[day]] = entry["at"]
            current[day] = (entry["version"], name) if name else None
    others = []
    for (version, name), at in replaced.items():
        folder = f"{target}/version={version}"
        if time.time() - at >= older_than.total_seconds() and name in names_in(spark, folder):
            if version in _OWN:
                _remove(spark, f"{folder}/{name}")
            else:
                others.append(f"{folder}/{name}")
    return others


def _remove(spark: SparkSession, folder: str) -> None:
    fs, path = file_system(spark, folder)
    fs.delete(path(folder), True)
