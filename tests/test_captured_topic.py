"""Topic captures that repeat records, miss some, or are cut into batches anyhow."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from ordertally.functions.decoding import decode_json_orders
from ordertally.operators.offsets import missing_ranges
from ordertally.streaming.copies import merge_ranges

KEY = ["order_id", "order_minute"]


def land(df, folder: str, number: int) -> None:
    """One file, newer than those with smaller numbers."""
    df.coalesce(1).write.mode("append").parquet(folder)
    new = [f"{folder}/{x}" for x in os.listdir(folder) if x.startswith("part-") and os.stat(f"{folder}/{x}").st_mtime > 1_750_000_000]
    for file in new:
        os.utime(file, (1_700_000_000 + number, 1_700_000_000 + number))


def totals_of(records) -> dict:
    rows = decode_json_orders(records).groupBy(*KEY).agg(F.sum("cnt").alias("total")).collect()
    return {(r[0], r[1]): r[2] for r in rows}


@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 6)), min_size=1))
def test_merged_ranges_cover_the_same_numbers(ranges):
    first = np.array([a for a, _ in ranges], dtype="int64")
    last = np.array([a + n for a, n in ranges], dtype="int64")
    low, high = merge_ranges(first, last)
    numbers = sorted({x for a, n in ranges for x in range(a, a + n + 1)})
    assert [x for a, b in zip(low, high, strict=True) for x in range(a, b + 1)] == numbers
    assert all(b + 1 < a for a, b in zip(low[1:], high, strict=False))


def brute_settled(records, lateness: int = 60) -> dict:
    """Settled and late totals, event by event in the order of broker time."""
    events = defaultdict(list)
    for r in decode_json_orders(records).collect():
        start = r.broker_time.replace(second=r.broker_time.second // 10 * 10, microsecond=0)
        events[start].append((r.order_id, r.order_minute, r.cnt))
    latest, out = None, {}
    for start in sorted(events):
        real = []
        for order_id, text, cnt in events[start]:
            try:
                minute = datetime.fromisoformat(text)
                real.append(minute)
            except ValueError:
                minute = None
            late = minute is None or (latest is not None and minute < latest - timedelta(minutes=lateness))
            sums = out.setdefault((order_id, text), [None, None])
            sums[late] = (sums[late] or 0) + cnt
        latest = max([*real, *([latest] if latest else [])], default=None)
    return {key: tuple(sums) for key, sums in out.items()}


@pytest.mark.parametrize("block", [1, 7, 1_000])
def test_missing_offsets(spark, block):
    offsets = {("a", 0): [3, 4, 4, 6, 7, 20, 21, 50], ("a", 1): [0, 1, 2, 3], ("b", 0): [9]}
    at = lambda offset: datetime(2026, 3, 1) + timedelta(seconds=offset)
    rows = [(*part, x, at(x)) for part, xs in offsets.items() for x in xs]
    df = spark.createDataFrame(rows, "topic string, topic_partition int, msg_offset bigint, broker_time timestamp_ntz")
    got = sorted(map(tuple, missing_ranges(df, block).collect()))
    assert got == [("a", 0, low, high, high - low + 1, at(low - 1), at(high + 1)) for low, high in ((5, 5), (8, 19), (22, 49))]
