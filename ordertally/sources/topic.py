"""Order topic records, as a stream or as a table of captured records.

Every reader returns the columns of ``MESSAGE_SCHEMA``: topic,
topic_partition, msg_offset, msg_key, value, broker_time, timestamp_type.
``(topic, topic_partition, msg_offset)`` identifies a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.schemas import MESSAGE_SCHEMA, ORDER_TOPIC
from ordertally.sources.files import NEVER_TOO_OLD


def read_topic(
    spark: SparkSession,
    servers: str,
    topic: str = ORDER_TOPIC,
    starting: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to one Kafka topic as a stream with string key and value.

    Offsets live in the query's checkpoint, together with its state, so no
    consumer group, auto-commit or offset-reset settings are passed.
    ``max_offsets_per_trigger`` bounds the size of one micro-batch.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    raw = reader.load()
    return raw.select(
        F.col("topic"),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").cast("timestamp_ntz").alias("broker_time"),
        F.col("timestampType").alias("timestamp_type"),
    )


def read_record_files(
    spark: SparkSession, folder: str, files_per_trigger: int = 1, fmt: str = "parquet"
) -> DataFrame:
    """Stream captured topic records landed as files, oldest file first.

    This stands in for the topic where no broker is reachable: each new file
    is a slice of the topic, ``files_per_trigger`` files make one micro-batch,
    and the checkpoint records which files were read.
    """
    return (
        spark.readStream.format(fmt)
        .schema(MESSAGE_SCHEMA)
        .option("maxFilesPerTrigger", str(files_per_trigger))
        .option("maxFileAge", NEVER_TOO_OLD)
        .load(folder)
    )


def topic_records(messages: DataFrame, topic: str = ORDER_TOPIC) -> DataFrame:
    """Records of one topic from a table of captured records (a batch read)."""
    return messages.filter(F.col("topic") == F.lit(topic))
