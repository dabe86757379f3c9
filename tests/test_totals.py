"""Totals per order id and time bucket, row counts and previews, checked by brute force."""

from __future__ import annotations

from collections import defaultdict

from ordertally.operators.totals import bucket_totals, minute_totals, preview, row_count

ROWS = [
    # order_id, order_time, cnt, error
    ("1", "2024-03-01 10:00:05", 1, None),
    ("1", "2024-03-01 10:00:59", 2, None),
    ("1", "2024-03-01 10:01:00", 1, None),
    (" 1", "2024-03-01 10:00:05", 1, None),
    ("2", "2024-03-01 10:00:30", 0, None),
    ("3", "2024-03-01 11:59:59", 2147483647, None),
    ("3", "2024-03-01 11:00:00", 1, None),
    ("4", "2024-03-02 00:00:00", -1, None),
    ("4", "2024-03-02 00:00:10", 1, None),
    (None, None, None, "bad_count"),
]
SCHEMA = "order_id string, order_time string, cnt int, error string"


def _brute(rows, width):
    out = defaultdict(int)
    for oid, t, c, err in rows:
        if err is None:
            out[(oid, t[:width])] += c
    return dict(out)


def test_bucket_totals_match_brute_force(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    for grain, width in (("minute", 16), ("hour", 13), ("day", 10)):
        got = {(r[0], r[1]): r[2] for r in bucket_totals(df, grain).collect()}
        assert got == _brute(ROWS, width), grain


def test_totals_are_64_bit_and_keep_zero_rows(spark):
    got = {(r[0], r[1]): r[2] for r in minute_totals(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    assert got[("3", "2024-03-01 11:59")] == 2147483647
    assert got[("2", "2024-03-01 10:00")] == 0
    assert got[("4", "2024-03-02 00:00")] == 0
    big = spark.createDataFrame([("1", "2024-03-01 10:00:00", 2147483647, None), ("1", "2024-03-01 10:00:01", 1, None)], SCHEMA)
    assert minute_totals(big).first()["total"] == 2147483648
    assert dict(minute_totals(big).dtypes)["total"] == "bigint"


def test_totals_do_not_depend_on_partitioning(spark):
    df = spark.createDataFrame(ROWS * 7, SCHEMA)
    one = sorted(minute_totals(df.coalesce(1)).collect())
    many = sorted(minute_totals(df.repartition(13)).collect())
    assert one == many


def test_row_count_and_preview(spark):
    df = spark.createDataFrame([(i % 5, str(i)) for i in range(50)] + [(0, "0")], "k int, v string")
    assert row_count(df).first()["n"] == 51
    head = preview(df, 3, ["k", "v"]).collect()
    assert [(r.k, r.v) for r in head] == [(0, "0"), (0, "0"), (0, "10")]
    assert preview(df, 100).count() == 51
