"""Event-time buckets taken from the event time as text.

Event times carry no zone and are never validated, so a bucket is a prefix of
the text: no parsing, no rounding and no session time zone can shift it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordertally.schemas import GRAIN_PREFIX


def time_bucket(order_time: Column | str, grain: str = "minute") -> Column:
    """The first 16 (minute), 13 (hour) or 10 (day) characters of the time."""
    if grain not in GRAIN_PREFIX:
        raise ValueError(f"grain must be one of {sorted(GRAIN_PREFIX)}, got {grain!r}")
    col = F.col(order_time) if isinstance(order_time, str) else order_time
    return F.substring(col, 1, GRAIN_PREFIX[grain])
