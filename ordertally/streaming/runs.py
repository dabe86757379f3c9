"""Stream totals and how the streams run.

Three meanings share one row shape ``(order_id, order_minute, total)``:

* **deltas** - each micro-batch summed alone (stateless); a minute spread over
  several batches gives several rows, whose sum is the minute's total.
* **changes** - running totals of only the keys the batch touched.
* **snapshots** - running totals of every key ever seen, after every batch.

Running totals keep one state row per ``(order_id, order_minute)`` in the
state store, never expiring, so a late event still updates its own minute.
State and source offsets live in one checkpoint and restart together.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ordertally.folders import file_system
from ordertally.functions.decoding import decode_json_orders
from ordertally.operators.totals import minute_totals
from ordertally.session import ROCKSDB_STATE_STORE
from ordertally.sinks.batches import BatchSink

EMIT_MODES = {"snapshot": "complete", "changes": "update"}
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
FILE_MANAGER = "spark.sql.streaming.checkpointFileManagerClass"
#: On a local or mounted folder, the usual way to write checkpoint files starts several processes for each file.
PLAIN_FILES = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
#: Such a folder already has a checksum of every file, which Hadoop writes and checks; Spark would add a second one.
SECOND_CHECKSUM = "spark.sql.streaming.checkpoint.fileChecksum.enabled"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
SAVE_CHANGES_ONLY = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def decoded_stream(
    records: DataFrame,
    keep: list[str] | None = None,
    keep_value: bool = False,
    on_error: str = "tag",
) -> DataFrame:
    """Decode streaming topic records; columns as in ``decode_records``.

    A record that does not decode has its reason in ``error``; with
    ``on_error="fail"`` it stops the query instead.
    """
    if on_error not in ("tag", "fail"):
        raise ValueError(f"on_error must be 'tag' or 'fail', got {on_error!r}")
    keep = keep or []
    cols = ["topic_partition", "msg_offset", *keep, "value"]
    decoded = decode_json_orders(records.select(*cols))
    if on_error == "fail":
        where = F.concat_ws(" ", F.lit("order record"), "topic_partition", "msg_offset", F.lit("is"), "error")
        decoded = decoded.withColumn("error", F.when(F.col("error").isNotNull(), F.raise_error(where).cast("string")))
    return decoded if keep_value else decoded.drop("value")


def batch_totals(decoded: DataFrame, sink: BatchSink, keys: list[str] | None = None) -> DataStreamWriter:
    """Per-batch minute totals (deltas) of a decoded stream, handed to ``sink``.

    The stream itself is stateless; each micro-batch is summed as an ordinary
    batch query inside ``foreachBatch``, so it gets a partial and final
    aggregate around one shuffle.
    """

    def per_batch(df: DataFrame, batch_id: int) -> None:
        sink(minute_totals(df, keys), batch_id)

    return decoded.writeStream.outputMode("append").foreachBatch(per_batch)


def running_totals(decoded: DataFrame, sink: BatchSink, emit: str = "snapshot") -> DataStreamWriter:
    """Running minute totals of a decoded stream, handed to ``sink`` per batch.

    ``emit="snapshot"`` passes every key's total on every batch;
    ``emit="changes"`` passes only the keys updated by the batch.

    State never expires, so an event however late still updates its minute, and
    state grows with the number of minutes.
    """
    if emit not in EMIT_MODES:
        raise ValueError(f"emit must be one of {sorted(EMIT_MODES)}, got {emit!r}")
    return minute_totals(decoded).writeStream.outputMode(EMIT_MODES[emit]).foreachBatch(sink)


def state_totals(spark: SparkSession, checkpoint: str) -> DataFrame:
    """``order_id, order_minute, total`` as a ``running_totals`` stream holds them in its checkpoint.

    They are those after the last finished batch. Reading changes nothing, and the
    stream may run meanwhile.
    """
    state = spark.read.format("statestore").load(checkpoint)
    return state.select("key.*", "value.*").toDF("order_id", "order_minute", "total")


def start(
    writer: DataStreamWriter,
    checkpoint: str,
    every: str | None = "10 seconds",
    available_now: bool = False,
    name: str | None = None,
    partitions: int | None = None,
    lasting_state: bool = False,
) -> StreamingQuery:
    """Start a stream with its checkpoint and trigger.

    ``every`` is the processing-time trigger; ``available_now`` instead runs
    what is available now, in as many batches as the source's rate limit
    allows, and stops. ``partitions`` is the number of partitions that the stream
    shuffles into and keeps its state in, instead of the session's. With
    ``lasting_state`` the state is kept in RocksDB, unless the session names a store:
    Spark's usual store copies all its rows for every batch, however few of them change.
    A stream that goes on from its checkpoint keeps the number and the store that it
    began with.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif every:
        writer = writer.trigger(processingTime=every)
    spark = SparkSession.active()
    settings = {SHUFFLE_PARTITIONS: str(partitions)} if partitions else {}
    if file_system(spark, checkpoint)[0].getScheme() == "file":
        on_disk = {FILE_MANAGER: PLAIN_FILES, SECOND_CHECKSUM: "false"}
        settings |= {key: value for key, value in on_disk.items() if not spark.conf.get(key, None)}
    if lasting_state and not spark.conf.get(STATE_STORE, None):
        settings |= {STATE_STORE: ROCKSDB_STATE_STORE, SAVE_CHANGES_ONLY: "true"}
    # A stream takes a copy of the session's settings when it starts, but its sources read the session's own.
    usual = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        query = writer.start()
        while query.isActive and query.status["message"].startswith("Initializing"):
            time.sleep(0.01)
        return query
    finally:
        for key, value in usual.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait until the query has processed all available input, then stop it.

    A failure inside a batch is raised here.
    """
    try:
        if timeout_s is None:
            query.processAllAvailable()
        else:
            query.awaitTermination(timeout_s)
    finally:
        exc = query.exception()
        query.stop()
    if exc is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {exc}")
