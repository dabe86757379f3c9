"""Table writers: JDBC append, replace by load day (files or JDBC), topics and text folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def append_jdbc(
    df: DataFrame,
    url: str,
    table: str = "order_totals",
    properties: dict[str, str] | None = None,
    batch_size: int = 1000,
    max_connections: int | None = None,
) -> None:
    """Append rows to a JDBC table; never update.

    Each task inserts its rows in batches of ``batch_size`` inside one
    transaction; ``max_connections`` caps the number of writing tasks. Any
    failure raises, so the caller's batch fails instead of losing rows.
    """
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", str(batch_size))
    if max_connections:
        writer = writer.option("numPartitions", str(max_connections))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode("append").save()


def replace_days_jdbc(
    df: DataFrame,
    url: str,
    table: str = "order_totals",
    day_column: str = "day",
    properties: dict[str, str] | None = None,
    batch_size: int = 1000,
) -> None:
    """Replace, in the JDBC table ``table``, the rows of every day present in ``df``.

    Readers see either the old day or the new one, never a mix; see
    ``replace_keys_jdbc``.
    """
    replace_keys_jdbc(df, url, table, [day_column], properties, batch_size)


def replace_keys_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    key_columns: list[str],
    properties: dict[str, str] | None = None,
    batch_size: int = 1000,
) -> None:
    """Replace, in the JDBC table ``table``, the rows of every key present in ``df``.

    A key is a value of ``key_columns`` (a load day; a query and batch id).
    The new rows are first written in parallel by Spark's JDBC writer to a
    staging table of their own. One serializable transaction then deletes the
    target's rows of the staged keys and copies the staged rows in with
    ``INSERT ... SELECT``, so readers see either the old rows of a key or the
    new ones, never a mix, and the rows move inside the database, not through
    Spark's driver. Two writers replacing the same key are serialized by the
    database. Any error rolls the transaction back; the staging table is
    dropped then too; only if writing it fails does it stay behind. The target is created from ``df``'s schema if it
    does not exist.
    """
    props = dict(properties or {})
    staging = f"{table}_staging_{uuid.uuid4().hex[:12]}"
    cols = df.columns
    missing = [k for k in key_columns if k not in cols]
    if not key_columns or missing:
        raise ValueError(f"key columns {key_columns} must be among {cols}")
    append_jdbc(df.limit(0), url, table, props, batch_size)
    writer = df.write.format("jdbc").option("url", url).option("dbtable", staging)
    writer = writer.option("batchsize", str(batch_size))
    for key, value in props.items():
        writer = writer.option(key, value)
    writer.mode("overwrite").save()

    # Column names are quoted the way Spark's JDBC writer created them.
    mark = "`" if url.startswith(("jdbc:mysql:", "jdbc:mariadb:")) else '"'
    quoted = {c: f"{mark}{c}{mark}" for c in cols}
    column_list = ", ".join(quoted.values())
    same_key = " AND ".join(f"s.{quoted[k]} = t.{quoted[k]}" for k in key_columns)
    statements = [
        f"DELETE FROM {table} t WHERE EXISTS (SELECT 1 FROM {staging} s WHERE {same_key})",
        f"INSERT INTO {table} ({column_list}) SELECT {column_list} FROM {staging}",
    ]
    jvm = df.sparkSession.sparkContext._jvm
    if "driver" in props:
        jvm.java.lang.Class.forName(props["driver"])
    info = jvm.java.util.Properties()
    for key, value in props.items():
        if key != "driver":
            info.setProperty(key, value)
    conn = jvm.java.sql.DriverManager.getConnection(url, info)
    try:
        conn.setAutoCommit(False)
        conn.setTransactionIsolation(jvm.java.sql.Connection.TRANSACTION_SERIALIZABLE)
        try:
            stmt = conn.createStatement()
            try:
                for sql in statements:
                    stmt.executeUpdate(sql)
            finally:
                stmt.close()
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.setAutoCommit(True)
            drop = conn.createStatement()
            try:
                drop.executeUpdate(f"DROP TABLE {staging}")
            finally:
                drop.close()
    finally:
        conn.close()


def write_topic(df: DataFrame, servers: str, topic: str, options: dict[str, str] | None = None) -> None:
    """Publish ``key`` and ``value`` text columns to a Kafka topic."""
    writer = df.select("key", "value").write.format("kafka")
    writer = writer.option("kafka.bootstrap.servers", servers).option("topic", topic)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()


def write_topic_files(df: DataFrame, folder: str, fmt: str = "json") -> None:
    """Write ``key`` and ``value`` to a folder, standing in for a topic."""
    df.select("key", "value").write.mode("overwrite").format(fmt).save(folder)


def write_text(df: DataFrame, column: str, folder: str, compression: str | None = None) -> None:
    """Write one text column as lines (``\\n``-terminated) to ``folder``."""
    writer = df.select(column).write.mode("overwrite").option("lineSep", "\n")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(folder)
