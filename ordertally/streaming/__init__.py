"""Micro-batch streams of order totals: deltas, changes and snapshots."""

from ordertally.streaming.runs import (
    batch_totals,
    decoded_stream,
    run_to_end,
    running_totals,
    start,
)

__all__ = ["batch_totals", "decoded_stream", "run_to_end", "running_totals", "start"]
