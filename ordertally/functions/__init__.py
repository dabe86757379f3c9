"""Column expressions used by the operators: all built-in Spark functions."""

from ordertally.functions.buckets import time_bucket
from ordertally.functions.decoding import decode_delimited_orders, decode_json_orders

__all__ = [
    "decode_delimited_orders",
    "decode_json_orders",
    "time_bucket",
]
