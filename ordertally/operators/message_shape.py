"""Which fields the order messages have, and of which types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertally.functions.decoding import END_MARK, with_end_mark
from ordertally.operators.records import RECORD_KEY
from ordertally.schemas import MALFORMED

# Types as the parser names them, by their beginning; all others are numbers.
_JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}


def message_shapes(records: DataFrame) -> DataFrame:
    """``day, field, json_type, n_records``: the records of each day that have a field of a type.

    ``records`` has one topic's topic_partition, msg_offset, value and
    broker_time; a record that was captured twice counts once, and so does a field
    that an object repeats with one type. Only top-level fields count. A value that
    is no JSON object counts under no field as ``malformed``.

    Most messages of a day have the same shape, so whole shapes are counted
    before they are taken apart.
    """
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(with_end_mark(F.col("value")), "ARRAY<MAP<STRING, VARIANT>>", options)
    day = F.to_date("broker_time").cast("string").alias("day")
    # The generator keeps the parser from being copied into each expression that uses its result.
    rows = records.select(*RECORD_KEY, day, F.explode(F.array(parsed)).alias("parts"))

    fields, mark = F.get("parts", F.lit(0)), F.try_element_at(F.get("parts", F.lit(1)), F.lit("orderId"))
    is_object = (F.size("parts") == 2) & fields.isNotNull() & (F.try_variant_get(mark, "$", "string") == END_MARK)
    pairs = F.transform(F.map_entries(fields), lambda x: F.struct(x["key"].alias("field"), _json_type(x["value"]).alias("json_type")))
    malformed = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit(MALFORMED).alias("json_type")))
    shape = F.when(F.coalesce(is_object, F.lit(False)), F.array_sort(F.array_distinct(pairs))).otherwise(malformed)

    shapes = rows.select(*RECORD_KEY, "day", shape.alias("shape")).distinct().groupBy("day", "shape").agg(F.count("*").alias("n"))
    parts = shapes.select("day", "n", F.explode("shape").alias("part")).select("day", "part.*", "n")
    return parts.groupBy("day", "field", "json_type").agg(F.sum("n").alias("n_records"))


def _json_type(value):
    name = F.schema_of_variant(value)
    found = F.when(value.isNull(), "null")
    for start, json_type in _JSON_TYPES.items():
        found = found.when(name.startswith(start), json_type)
    return found.otherwise("number")
