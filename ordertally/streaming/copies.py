"""Records of a captured topic stream, each of them once.

A capture can deliver a record again, in the same micro-batch or days later.
What was delivered is kept as ranges of offsets. Offsets of a topic partition
are consecutive, so the ranges grow together, and the state is a few numbers
for each block of offsets where a state row per record would grow with the topic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

#: Offsets of a topic partition with a common state. The blocks of a busy partition are spread over the tasks.
BLOCK = 65_536


def merge_ranges(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fewest ranges ``first`` to ``last`` (inclusive) that cover the same whole numbers, in order."""
    order = np.argsort(first, kind="stable")
    first, reach = first[order], np.maximum.accumulate(last[order])
    apart = first[1:] > reach[:-1] + 1
    return first[np.append(True, apart)], reach[np.append(apart, True)]


def _unseen(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The rows of one block of offsets whose offset is in no range of the state, which then has it."""
    first, last = (np.array(x, dtype="int64") for x in (state.get if state.exists else ([], [])))
    for frame in frames:
        frame = frame.drop_duplicates("msg_offset")
        offsets = frame["msg_offset"].to_numpy()
        # The last range that starts at or before each offset; -1 stands for none.
        at = np.searchsorted(first, offsets, side="right") - 1
        seen = offsets <= np.append(last, -1)[at]
        yield frame[~seen].drop(columns="offset_block")
        if len(offsets):
            first, last = merge_ranges(np.append(first, offsets), np.append(last, offsets))
    state.update((first.tolist(), last.tolist()))


def first_deliveries(records: DataFrame, block: int = BLOCK) -> DataFrame:
    """The stream ``records`` without records that it delivered before.

    ``(topic, topic_partition, msg_offset)`` identifies a record; all copies are
    equal, so any of them may stay. What was seen lives in the query's checkpoint
    and restarts with it. A record under a new offset is a new one, also if a
    producer sent the same event again.

    The result appends rows, so totals of each batch can follow it. Spark runs
    no second state behind it in the modes that running totals need: land its
    records first (``ordertally.plans.jobs.land_records``) and stream those.
    """
    blocks = records.withColumn("offset_block", F.expr(f"msg_offset div {block}"))
    return blocks.groupBy("topic", "topic_partition", "offset_block").applyInPandasWithState(
        _unseen, records.schema, "first array<bigint>, last array<bigint>", "append", "NoTimeout"
    )
