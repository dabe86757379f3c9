"""Schemas and fixed names shared by the sources, operators and sinks."""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# One record read from the order topic, with the names used throughout.
MESSAGE_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("topic_partition", IntegerType()),
        StructField("msg_offset", LongType()),
        StructField("msg_key", StringType()),
        StructField("value", StringType()),
        StructField("broker_time", TimestampNTZType()),
        StructField("timestamp_type", IntegerType()),
    ]
)

# Columns every decoder adds, in this order.
DECODED_COLUMNS = ["order_id", "order_time", "order_minute", "cnt", "error"]

# Result table rows, in the positional order the writers use.
RESULT_COLUMNS = ["order_id", "order_minute", "total", "day", "create_time"]

# Decoding outcomes. A record takes the first failing check in this order.
MALFORMED = "malformed"
MISSING_ID = "missing_id"
BAD_TIME = "bad_time"
BAD_COUNT = "bad_count"
OK = "ok"
ERROR_ORDER = [MALFORMED, MISSING_ID, BAD_TIME, BAD_COUNT]

# The topic the order feed publishes to.
ORDER_TOPIC = "order-events"

# Prefix lengths of the event-time text for each bucket grain.
GRAIN_PREFIX = {"minute": 16, "hour": 13, "day": 10}
