"""Message decoding and encoding: every coercion and every rejection."""

from __future__ import annotations

import json

import pytest
from hypothesis import strategies as st

from ordertally.functions.decoding import decode_delimited_orders, decode_json_orders

T = '"time":"2024-03-01 10:00:05"'
M = "2024-03-01 10:00"

# (value, expected (order_id, order_minute, cnt) or the error name)
JSON_CASES = [
    ('{"orderId":"1",' + T + ',"count":1}', ("1", M, 1)),
    ('{"orderId":42,' + T + ',"count":1}', ("42", M, 1)),
    ('{"orderId":"1",' + T + ',"count":"3"}', ("1", M, 3)),
    ('{"orderId":"1",' + T + "}", ("1", M, 0)),
    ('{"count":2,"x":[1],' + T + ',"orderId":"1"}', ("1", M, 2)),
    ('{"orderId":"a*b",' + T + ',"count":1}', ("a*b", M, 1)),
    ('{"orderId":"1","time":"2024-13-45 99:99:99","count":1}', ("1", "2024-13-45 99:99", 1)),
    ('{"orderId":" 42",' + T + ',"count":-1}', (" 42", M, -1)),
    ('{"orderId":"1",' + T + ',"count":null}', ("1", M, 0)),
    ('{"orderId":"1",' + T + ',"count":"-7"}', ("1", M, -7)),
    ('{"orderId":"1",' + T + ',"count":2147483647}', ("1", M, 2147483647)),
    ('  {\n "orderId" : "é1",\n ' + T + ' ,"count":1 }\n', ("é1", M, 1)),
    ('{"orderId":"1","time":"2026-03-01T10:00:05.123Z","count":1}', ("1", "2026-03-01T10:00", 1)),
    ("{" + T + ',"count":1}', "missing_id"),
    ('{"orderId":null,' + T + ',"count":1}', "missing_id"),
    ('{"OrderId":"1",' + T + ',"count":1}', "missing_id"),
    ('{"orderId":"1","time":"2024-03-01","count":1}', "bad_time"),
    ('{"orderId":"1","count":1}', "bad_time"),
    ('{"orderId":"1","time":20240301100005,"count":1}', "bad_time"),
    ('{"orderId":"1",' + T + ',"count":"x"}', "bad_count"),
    ('{"orderId":"1",' + T + ',"count":1.5}', "bad_count"),
    ('{"orderId":"1",' + T + ',"count":3000000000}', "bad_count"),
    ('{"orderId":"1",' + T + ',"count":" 3"}', "bad_count"),
    ('{"orderId":"1",', "malformed"),
    ("null", "malformed"),
    ("", "malformed"),
    ("   ", "malformed"),
    ("[1,2]", "malformed"),
    (None, "malformed"),
    ('{"orderId":"1","count":"x"}', "bad_time"),
]


def _check(rows, cases):
    for (value, want), row in zip(cases, rows):
        if isinstance(want, str):
            assert row["error"] == want, (value, row)
            assert (row["order_id"], row["order_minute"], row["cnt"]) == (None, None, None)
        else:
            assert row["error"] is None, (value, row)
            assert (row["order_id"], row["order_minute"], row["cnt"]) == want, (value, row)


def test_json_rule(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(JSON_CASES)], "i int, value string")
    rows = decode_json_orders(df).orderBy("i").collect()
    assert len(rows) == len(JSON_CASES)
    _check(rows, JSON_CASES)


def test_json_rule_keeps_time_text(spark):
    df = spark.createDataFrame([('{"orderId":"1","time":"2024-03-10 02:30:00","count":1}',)], "value string")
    row = decode_json_orders(df).first()
    assert row["order_time"] == "2024-03-10 02:30:00"
    assert row["order_minute"] == "2024-03-10 02:30"


DELIMITED_CASES = [
    ("7,2024-03-01 10:00:05,1", ("7", M, 1)),
    ("7,2024-03-01 10:00:05,1,extra,fields", ("7", M, 1)),
    ("7,2024-03-01 10:00:05,-2", ("7", M, -2)),
    ('"7",2024-03-01 10:00:05,1', ('"7"', M, 1)),
    (" 7,2024-03-01 10:00:05,1", (" 7", M, 1)),
    ("orderId,time,count", "bad_time"),
    ("7,2024-03-01 10:00:05", "malformed"),
    ("7", "malformed"),
    (",2024-03-01 10:00:05,1", "missing_id"),
    ("7,2024-03-01,1", "bad_time"),
    ("7,2024-03-01 10:00:05,x", "bad_count"),
    ("7,2024-03-01 10:00:05, 1", "bad_count"),
    ("7,2024-03-01 10:00:05,", "bad_count"),
    ("7,2024-03-01 10:00:05,3000000000", "bad_count"),
    ("orderId:7,time:2024-03-01 10:00:05,count:1", "bad_count"),
]


def test_delimited_rule(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(DELIMITED_CASES)], "i int, line string")
    rows = decode_delimited_orders(df).orderBy("i").collect()
    _check(rows, DELIMITED_CASES)


ids = st.text(min_size=1, max_size=12)
times = st.text(min_size=16, max_size=24)
counts = st.integers(min_value=-(2**31), max_value=2**31 - 1)


@pytest.mark.parametrize(
    ("text", "error"),
    [  # Deliberately broken messages, made up for this test.
        ('{"orderId":"1","time":"2026-03-01 10:00:00","count":1}xyz', "malformed"),
        ('{"orderId":"1","time":"2026-03-01 10:00:00"}{"a":1}', "malformed"),
        ('{"orderId":"1","time":"2026-03-01 10:00:00"},{"a":1}', "malformed"),
        ("{'orderId':'1','time':'2026-03-01 10:00:00'}", "malformed"),
        ('{"orderId":"1","time":20260301100000000000}', "bad_time"),
        ('{"orderId":"1","time":{"at":"2026-03-01 10:00:00"}}', "bad_time"),
        ('{"orderId":"1","time":"2026-03-01 10:00:00","count":"3\\n"}', "bad_count"),
        ('{"orderId":"1","time":"2026-03-01 10:00:00","count":"3"}', None),
    ],
)
def test_only_whole_objects_with_text_times_decode(spark, text, error):
    df = spark.createDataFrame([(text,)], "value string")
    assert decode_json_orders(df).first().error == error


def test_a_carriage_return_is_no_part_of_a_count(spark):
    df = spark.createDataFrame([("1,2026-03-01 10:00:00,3\r",), ("1,2026-03-01 10:00:00,3\n",)], "line string")
    assert [r.error for r in decode_delimited_orders(df).collect()] == ["bad_count"] * 2


@pytest.mark.parametrize("text", ['{"orderId":"1","time":"2024-03-01 10:00:05"}' + x for x in ("] foo", "],[", ",{}", "{}", "]")])
def test_text_after_the_object_is_an_error(spark, text):
    assert decode_json_orders(spark.createDataFrame([(text,)], "value string")).first()["error"] == "malformed"


def test_numeric_ids_keep_their_text(spark):
    ids = {
        "1.50": "1.50",
        "1e3": "1e3",
        "-0.10E+2": "-0.10E+2",
        "12345678901234567890.123456789": "12345678901234567890.123456789",
        "12345678901234567890123": "12345678901234567890123",
        '"1.50"': "1.50",
        '"1.5"': "1.5",
    }
    # A note and a nested object that have the same field name don't matter.
    text = '{"note":"\\"orderId\\": 1.5","x":{"orderId":7.0}, "orderId" : %s,"time":"2024-03-01 10:00:05"}'
    rows = spark.createDataFrame([(text % x,) for x in ids], "value string")
    assert [r.order_id for r in decode_json_orders(rows).collect()] == list(ids.values())
