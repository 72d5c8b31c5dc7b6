"""Time functions on edge cases, evaluated in a session whose time zone has a daylight-saving gap."""

import datetime as dt
import hashlib


from radiuslens.functions import add_one_month, minutes_between, nearest_hour, surrogate_key


def one(spark, expr, *values, schema):
    df = spark.createDataFrame([values], schema)
    return df.select(expr.alias("x")).first()["x"]


def test_nearest_hour(spark):
    cases = [
        (dt.datetime(2025, 3, 1, 10, 29, 59, 999999), dt.datetime(2025, 3, 1, 10)),
        (dt.datetime(2025, 3, 1, 10, 30), dt.datetime(2025, 3, 1, 11)),
        (dt.datetime(2025, 3, 1, 23, 45), dt.datetime(2025, 3, 2, 0)),
        (dt.datetime(2025, 3, 30, 3, 20), dt.datetime(2025, 3, 30, 3)),
        (None, None),
    ]
    for value, expected in cases:
        assert one(spark, nearest_hour("t"), value, schema="t timestamp_ntz") == expected


def test_minutes_between_counts_boundaries(spark):
    cases = [
        (dt.datetime(2025, 1, 1, 10, 0, 59), dt.datetime(2025, 1, 1, 10, 1), 1),
        (dt.datetime(2025, 1, 1, 10, 0), dt.datetime(2025, 1, 1, 10, 0, 59), 0),
        (dt.datetime(2025, 1, 1, 0, 0), dt.datetime(2025, 1, 2, 0, 0, 59), 1440),
        (dt.datetime(2025, 1, 1, 0, 0, 59), dt.datetime(2025, 1, 2, 0, 1), 1441),
        (dt.datetime(2025, 3, 30, 2, 50), dt.datetime(2025, 3, 30, 3, 10), 20),
        (dt.datetime(2025, 1, 1, 10, 5), dt.datetime(2025, 1, 1, 10, 0), -5),
    ]
    for a, b, expected in cases:
        assert one(spark, minutes_between("a", "b"), a, b, schema="a timestamp_ntz, b timestamp_ntz") == expected


def test_add_one_month_clamps(spark):
    cases = [
        (dt.datetime(2025, 5, 31, 8), dt.datetime(2025, 6, 30, 8)),
        (dt.datetime(2024, 1, 31), dt.datetime(2024, 2, 29)),
        (dt.datetime(2025, 3, 30, 3, 20, 0, 500), dt.datetime(2025, 4, 30, 3, 20, 0, 500)),
    ]
    for value, expected in cases:
        assert one(spark, add_one_month("t"), value, schema="t timestamp_ntz") == expected


def test_surrogate_key_text(spark):
    got = one(spark, surrogate_key("a", "t"), "x", dt.datetime(2025, 1, 1, 1, 2, 3, 500000),
              schema="a string, t timestamp_ntz")
    assert got == hashlib.md5(b"x-2025-01-01 01:02:03.5").hexdigest()
    got_null = one(spark, surrogate_key("a", "t"), None, dt.datetime(2025, 1, 1), schema="a string, t timestamp_ntz")
    assert got_null == hashlib.md5(b"_dbt_utils_surrogate_key_null_-2025-01-01 00:00:00").hexdigest()
