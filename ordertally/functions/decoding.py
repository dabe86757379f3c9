"""Message text to order records, with a reason for every record that fails.

Both decoders keep the input columns and add ``order_id``, ``order_time``,
``order_minute``, ``cnt`` and ``error``. ``error`` is null for a decoded record
and otherwise names the first failing check, in the order ``malformed``,
``missing_id``, ``bad_time``, ``bad_count``; the four decoded columns are then
null. Everything runs as built-in expressions inside the JVM.

JSON rule
    The value must be a JSON object. Field names match exactly and other
    fields are ignored. ``orderId`` must be present and not null; a string is
    kept as it is and a number becomes its JSON text. ``time`` must be text of
    at least 16 characters; it is kept unchanged and never parsed. ``count``
    absent or null counts 0; a JSON integer, or a string of an optional ``-``
    and digits, within the 32-bit range gives that value.

Delimited rule
    The line is split at every comma, with no quoting or trimming. It needs at
    least three fields: a non-empty id, a time of at least 16 characters and a
    count as above. Later fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertally.functions.buckets import time_bucket
from ordertally.schemas import BAD_COUNT, BAD_TIME, MALFORMED, MISSING_ID

# The value is read as the first element of an array that ends with a mark, so
# that any text after the object is an error. Ids and counts are read as text so
# that quoted counts and numeric ids survive; the time keeps its type, since only
# text is a time.
_WIRE_SCHEMA = "ARRAY<STRUCT<orderId: STRING, time: VARIANT, count: STRING>>"
_WIRE_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
END_MARK = "end of value"
_INT_TEXT = r"\A-?[0-9]+\z"
# How the parser writes a number with a fraction or an exponent, and such a number as an unquoted id.
_DECIMAL_TEXT = r"\A-?[0-9]+([.][0-9]+)?(E-?[0-9]+)?\z"
_NUMERIC_ID = r'"orderId"\s*:\s*(-?[0-9][0-9.eE+-]*)'

_TMP = ["_w_id", "_w_time", "_w_count", "_w_ok"]


def _count_value(text: Column) -> Column:
    """The count as INT when the text is an optional '-' and digits in range, else null."""
    return F.when(text.rlike(_INT_TEXT), text.try_cast("int"))


def _exact_id(value: Column, parsed: Column) -> Column:
    """The id as the text has it: the parser rewrites numbers such as ``1.50`` and ``1e3``.

    Quotes inside a text are escaped, so only a field can match. Of several, as
    in a nested object, the last one with the parsed value is taken.
    """
    same = F.filter(F.regexp_extract_all(value, F.lit(_NUMERIC_ID)), lambda x: x.try_cast("double") == parsed.try_cast("double"))
    is_decimal = (parsed.contains(".") | parsed.contains("E")) & parsed.rlike(_DECIMAL_TEXT)
    return F.when(is_decimal, F.coalesce(F.get(F.reverse(same), F.lit(0)), parsed)).otherwise(parsed)


def _finish(df: DataFrame, error: Column, order_id: Column, order_time: Column, count_text: Column) -> DataFrame:
    """Add the error, then the decoded columns, which stay null on error."""
    keep = [c for c in df.columns if not c.startswith("_w_")]
    staged = df.withColumn("error", error)
    good = F.col("error").isNull()
    return staged.select(
        *keep,
        F.when(good, order_id).alias("order_id"),
        F.when(good, order_time).alias("order_time"),
        F.when(good, time_bucket(order_time, "minute")).alias("order_minute"),
        F.when(good, F.coalesce(_count_value(count_text), F.lit(0))).alias("cnt"),
        "error",
    )


def with_end_mark(value: Column) -> Column:
    """An array of the JSON value and, if nothing but that value is in the text, an object with ``END_MARK``."""
    return F.concat(F.lit("["), value, F.lit(f',{{"orderId":"{END_MARK}"}}]'))


def decode_json_orders(df: DataFrame, value: str = "value") -> DataFrame:
    """Decode the JSON order event in column ``value`` by the JSON rule.

    The parse runs once per row: it is placed in a generator so that later
    filters on the decoded columns do not copy the parser into the plan.
    """
    wrapped = with_end_mark(F.col(value))
    parsed = df.select("*", F.explode(F.array(F.from_json(wrapped, _WIRE_SCHEMA, _WIRE_OPTIONS))).alias("_w_all"))
    order = F.get("_w_all", F.lit(0))
    is_text = F.schema_of_variant(order["time"]) == "STRING"
    fields = [
        order["orderId"],
        F.when(is_text, F.try_variant_get(order["time"], "$", "string")),
        order["count"],
        (F.size("_w_all") == 2) & order.isNotNull() & (F.get("_w_all", F.lit(1))["orderId"] == END_MARK),
    ]
    parsed = parsed.select(*df.columns, *(field.alias(name) for field, name in zip(fields, _TMP, strict=True)))
    wid, wtime, wcount, ok = (F.col(c) for c in _TMP)
    error = (
        F.when(~F.coalesce(ok, F.lit(False)), F.lit(MALFORMED))
        .when(wid.isNull(), F.lit(MISSING_ID))
        .when(wtime.isNull() | (F.length(wtime) < 16), F.lit(BAD_TIME))
        .when(wcount.isNotNull() & _count_value(wcount).isNull(), F.lit(BAD_COUNT))
    )
    return _finish(parsed, error, _exact_id(F.col(value), wid), wtime, wcount)


def decode_delimited_orders(df: DataFrame, line: str = "line") -> DataFrame:
    """Decode a comma-delimited ``id,time,count`` line by the delimited rule."""
    parsed = df.withColumn("_w_fields", F.split(F.col(line), ",", -1))
    fields = F.col("_w_fields")
    parsed = parsed.withColumns(
        {
            "_w_id": F.get(fields, 0),
            "_w_time": F.get(fields, 1),
            "_w_count": F.get(fields, 2),
            "_w_n": F.size(fields),
        }
    )
    wid, wtime, wcount = F.col("_w_id"), F.col("_w_time"), F.col("_w_count")
    error = (
        F.when(F.col(line).isNull() | (F.col("_w_n") < 3), F.lit(MALFORMED))
        .when(wid == "", F.lit(MISSING_ID))
        .when(F.length(wtime) < 16, F.lit(BAD_TIME))
        .when(_count_value(wcount).isNull(), F.lit(BAD_COUNT))
    )
    return _finish(parsed, error, wid, wtime, wcount)
