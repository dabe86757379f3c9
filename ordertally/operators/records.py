"""Topic records to decoded orders, rejected records and decode outcomes.

A record is identified by ``(topic_partition, msg_offset)`` within its topic;
captured copies of one record are identical in every column and count once, so
``distinct`` removes them, which hashes where a choice by key would sort.
A producer retry is a new record under a new offset and counts again.

Decoding is a narrow, per-row step, so it runs before the copies are removed:
the de-duplicating shuffle then moves only the few decoded columns, never the
message text (which can carry kilobytes of notes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertally.functions.buckets import time_bucket
from ordertally.functions.decoding import decode_json_orders
from ordertally.schemas import OK

RECORD_KEY = ["topic_partition", "msg_offset"]


def decode_records(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per record: key, ``keep`` columns and the decoded columns.

    ``records`` holds one topic. Columns: topic_partition, msg_offset, *keep,
    order_id, order_time, order_minute, cnt, error.
    """
    keep = keep or []
    narrow = records.select(*RECORD_KEY, *keep, "value")
    decoded = decode_json_orders(narrow).drop("value")
    return decoded.distinct()


def event_minutes(records: DataFrame) -> DataFrame:
    """Key, ``broker_time, order_minute`` of every record that decodes, one row each."""
    decoded = decode_json_orders(records.select(*RECORD_KEY, "broker_time", "value")).where("error is null")
    return decoded.select(*RECORD_KEY, "broker_time", "order_minute").distinct()


def countable_records(records: DataFrame, grain: str = "minute") -> DataFrame:
    """Key, ``order_id, order_<grain>, cnt`` of every record that decodes, one row each.

    This is what totals need, so that no more travels to remove the copies.
    """
    decoded = decode_json_orders(records.select(*RECORD_KEY, "value")).where("error is null")
    bucket = time_bucket("order_time", grain).alias(f"order_{grain}")
    return decoded.select(*RECORD_KEY, "order_id", bucket, "cnt").distinct()


def rejected_records(records: DataFrame) -> DataFrame:
    """Records that fail decoding, unchanged, with the reason in ``error``.

    Only failing rows carry their raw text through the de-duplicating shuffle.
    """
    decoded = decode_json_orders(records.select(*RECORD_KEY, "msg_key", "value", "broker_time"))
    failed = decoded.filter(F.col("error").isNotNull())
    return failed.select(*RECORD_KEY, "msg_key", "value", "broker_time", "error").distinct()


def outcome_counts(records: DataFrame) -> DataFrame:
    """``outcome, n_records``: 'ok' or the error of each record, counted."""
    decoded = decode_records(records)
    outcome = F.coalesce(F.col("error"), F.lit(OK)).alias("outcome")
    return decoded.groupBy(outcome).agg(F.count(F.lit(1)).alias("n_records"))
