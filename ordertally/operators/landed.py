"""Lines of landed order files to order records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertally.functions.decoding import decode_delimited_orders, decode_json_orders

BLANK = r"^[ \t\r\n]*$"


def decode_landed(lines: DataFrame) -> DataFrame:
    """Lines of JSON and CSV files, decoded by the rule of their format.

    ``lines`` has file_format and line. Its other columns stay, and order_id,
    order_minute, cnt and error are added. Lines without a record, blank ones in
    JSON files and empty ones in CSV files, are left out.
    """
    is_csv = F.col("file_format") == "csv"
    # One scan: each line goes through the decoder of its file's format, the other one gets null.
    lines = lines.where(F.when(is_csv, F.col("line") != "").otherwise(~F.col("line").rlike(BLANK)))
    kept = [c for c in lines.columns if c != "line"]
    texts = F.when(~is_csv, F.col("line")).alias("json_line"), F.when(is_csv, F.col("line")).alias("csv_line")
    cols = ["order_id", "order_minute", "cnt", "error"]
    decoded = decode_json_orders(lines.select(*kept, *texts), "json_line")
    decoded = decode_delimited_orders(decoded.withColumnsRenamed({c: f"json_{c}" for c in [*cols, "order_time"]}), "csv_line")
    is_csv = F.col("csv_line").isNotNull()
    return decoded.select(*kept, *(F.when(is_csv, F.col(c)).otherwise(F.col(f"json_{c}")).alias(c) for c in cols))
