"""Column expressions on small hand-made rows, including awkward values."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from tarmac.functions import (
    destination_type,
    fill_delay,
    parse_date,
    parse_instant,
    parse_number,
    utc_date,
    utc_hour,
    week_start,
    weekday_label,
)


def test_weekday_label_covers_week_and_null(spark):
    days = [(dt.date(2024, 4, 1) + dt.timedelta(days=i),) for i in range(7)] + [(None,)]
    df = spark.createDataFrame(days, "d date")
    got = [r[0] for r in df.select(weekday_label("d")).collect()]
    assert got == ["1_Monday", "2_Tuesday", "3_Wednesday", "4_Thursday", "5_Friday", "6_Saturday", "7_Sunday", None]


def test_week_start_is_monday_on_or_before(spark):
    df = spark.createDataFrame([(dt.date(2024, 4, 7),), (dt.date(2024, 4, 8),), (None,)], "d date")
    got = [r[0] for r in df.select(week_start("d")).collect()]
    assert got == [dt.date(2024, 4, 1), dt.date(2024, 4, 8), None]


def test_hour_and_date_are_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame([("2024-04-01T03:30:00+05:00",), ("2024-04-01T23:59:00Z",), (None,)], "s string")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Almaty")
    try:
        rows = df.select(utc_hour(parse_instant("s")), utc_date(parse_instant("s"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [tuple(r) for r in rows] == [(22, dt.date(2024, 3, 31)), (23, dt.date(2024, 4, 1)), (None, None)]


def test_fill_delay_zeroes_null_and_nan_keeps_negatives(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (-3.0,), (0.0,), (45.0,)], "x double")
    assert [r[0] for r in df.select(fill_delay("x")).collect()] == [0.0, 0.0, -3.0, 0.0, 45.0]


def test_destination_type_is_case_sensitive_and_never_null(spark):
    df = spark.createDataFrame([("ALA",), ("sco",), (None,), ("IST",), ("UZR",)], "c string")
    got = [r[0] for r in df.select(destination_type("c")).collect()]
    assert got == ["Kazakhstan", "International", "International", "International", "Kazakhstan"]


def test_parsers_reject_what_cannot_be_typed(spark):
    df = spark.createDataFrame(
        [("0871", "2024-04-01", "2024-04-01T06:00:00+00:00"),
         ("871A", "2024-02-30", "2024-04-01T06:00:00"),
         (None, "01/04/2024", "2024-13-01T06:00:00+00:00")],
        "n string, d string, t string",
    )
    rows = df.select(parse_number("n"), parse_date("d"), parse_instant("t")).collect()
    assert rows[0][0] == 871 and rows[0][1] == dt.date(2024, 4, 1) and rows[0][2] is not None
    assert [r[0] for r in rows[1:]] == [None, None]
    assert [r[1] for r in rows[1:]] == [None, None]
    assert [r[2] for r in rows[1:]] == [None, None]


def test_nan_is_not_null_for_helpers(spark):
    df = spark.createDataFrame([(float("nan"),)], "x double")
    assert math.isnan(df.select(F.col("x")).collect()[0][0])
