"""Column functions: datetime parsing, durations, rounding and text helpers."""

from datetime import datetime

from strata.functions.numeric import round_half_away, whole_number_between
from strata.functions.text import full_name, replace_dots, slice_text, text_to_whole_number
from strata.functions.timeparse import minutes_between, parse_datetime_text, parse_month_first_text
from strata.functions.udfs import minutes_between_udf


def test_parse_datetime_text(spark):
    cases = {
        "2009-05-30 08:04:04": datetime(2009, 5, 30, 8, 4, 4),
        "2009-05-30 08:04:04.851": datetime(2009, 5, 30, 8, 4, 4, 851000),
        "2009-02-30 08:04:04": None,
        "2009-05-30 24:00:00": None,
        "2009-05-30 8:04:04": None,
        "2009-05-30T08:04:04": None,
        "01/15/2009 08:00": None,
        "NULL": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.p for r in df.select("t", parse_datetime_text("t").alias("p")).collect()}
    assert got == cases


def test_parse_month_first(spark):
    cases = {
        "12-31-2026 23:59:59": datetime(2026, 12, 31, 23, 59, 59),
        "02-30-2026 10:00:00": None,
        "12-05-2026 8:00:00": None,
        "12/05/2026 08:00": None,
        "2026-12-05T10:00:00": None,
        "N/A": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.p for r in df.select("t", parse_month_first_text("t").alias("p")).collect()}
    assert got == cases


def test_minutes_native_equals_udf(spark):
    rows = [
        ("2009-01-01 00:00:00.900", "2009-01-01 00:01:00.100"),
        ("2009-01-01 10:00:00", "2009-01-01 09:00:00"),
        ("2009-01-01 10:00:00", None),
        (None, None),
    ]
    df = spark.createDataFrame(rows, "a string, b string").select(
        parse_datetime_text("a").alias("a"), parse_datetime_text("b").alias("b")
    )
    out = df.select(minutes_between("a", "b").alias("n"), minutes_between_udf("a", "b").alias("u")).collect()
    assert [r.n for r in out] == [1.0, -60.0, None, None]
    assert [r.n for r in out] == [r.u for r in out]


def test_round_half_away(spark):
    df = spark.createDataFrame([(1.00005,), (-1.00005,), (-73.99999,), (40.123449,), (None,)], "x double")
    got = [r.r for r in df.select(round_half_away("x", 4).alias("r")).collect()]
    assert got == [1.0001, -1.0001, -74.0, 40.1234, None]


def test_whole_number_between(spark):
    df = spark.createDataFrame([(v,) for v in [None, 0.0, 1.0, 10.0, 10.9, 11.0, 5.5, -1.0]], "x double")
    got = [r.k for r in df.select(whole_number_between("x", 1, 10).alias("k")).collect()]
    assert got == [False, False, True, True, False, False, False, False]


def test_text_helpers(spark):
    df = spark.createDataFrame(
        [("Ann", "Lee", "10.0.0.1"), (None, "Lee", None), ("", "Lee", "1.2"), (None, None, "..")],
        "f string, l string, ip string",
    )
    out = df.select(full_name("f", "l").alias("n"), replace_dots("ip").alias("m")).collect()
    assert [r.n for r in out] == ["Ann Lee", "Lee", " Lee", ""]
    assert [r.m for r in out] == ["10-0-0-1", None, "1-2", "--"]
    s = spark.createDataFrame([("Żółw",), ("Ab",), (None,)], "x string")
    assert [r.y for r in s.select(slice_text("x", 1, 3).alias("y")).collect()] == ["Żół", "Ab", None]


def test_text_to_whole_number(spark):
    vals = [" 20", "20", "n/a", "", None, "990", "1e2", "2.0", "+30", "99999999999999999999"]
    df = spark.createDataFrame([(v,) for v in vals], "x string")
    got = [r.k for r in df.select(text_to_whole_number("x").alias("k")).collect()]
    assert got == [20, 20, None, None, None, 990, None, None, 30, None]


def test_keys_fractions_and_dates_do_not_depend_on_length_or_zone(spark):
    from strata.functions.text import text_to_whole_number
    from strata.functions.timeparse import date_of_month_first_text, parse_datetime_text, year_of_datetime_text

    keys = spark.createDataFrame([("1000000000000000000",), ("00000000000000000020",), ("20\n",), (" 20 ",), ("9" * 30,)], "k string")
    assert [r[0] for r in keys.select(text_to_whole_number("k")).collect()] == [10**18, 20, None, 20, None]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        row = spark.createDataFrame([("2009-12-31 20:00:00.12345678901", "12-31-2026 20:00:00")], "a string, b string")
        year, day, parsed = row.select(year_of_datetime_text("a"), date_of_month_first_text("b").cast("string"), parse_datetime_text("a").isNotNull()).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (year, day, parsed) == (2009, "2026-12-31", True)
