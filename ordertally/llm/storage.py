"""Tables that an operator writes for itself between its steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ordertally.session import new_work_dir


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    This cuts the lineage: later steps read files that every executor can
    reach, so a lost executor costs no recomputation and all steps see the
    same rows.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or one made from it that no column of ``df`` has."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"{name}_"
    return name
