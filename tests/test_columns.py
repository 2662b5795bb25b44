"""Hand-worked cases for the cleaning and measure expressions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import columns as C


def test_trim_key_strips_unicode_spaces_but_keeps_tabs(spark):
    rows = [("C1　",), ("   ",), (" P2 ",), ("a\t",), (None,), (" x ",)]
    df = spark.createDataFrame(rows, "v string")
    got = [r[0] for r in df.select(C.trim_key("v")).collect()]
    assert got == ["C1", "", "P2", "a\t", None, "x"]
    got_col = [r[0] for r in df.select(C.trim_key(F.col("v"))).collect()]
    assert got_col == got


def test_fare_rounds_half_away_from_zero(spark):
    schema = T.StructType([T.StructField("f", T.DecimalType(18, 3))])
    vals = [Decimal("2250.500"), Decimal("-0.500"), Decimal("4500.499"), None]
    df = spark.createDataFrame([(v,) for v in vals], schema)
    assert [r[0] for r in df.select(C.fare_to_int("f")).collect()] == [2251, -1, 4500, None]


def test_passenger_type_codes_are_exact(spark):
    df = spark.createDataFrame([(v,) for v in ["ADULT", "CHILD", "INFANT", "adult", "ADULT ",
                                               "SENIOR", None]], "t string")
    got = [r[0] for r in df.select(C.passenger_type_code("t")).collect()]
    assert got == ["2", "1", "0", "99", "99", "99", "99"]


def test_weekday_names(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 4, 4, 23, 45),), (dt.datetime(2026, 4, 5, 3, 0),),
                                (None,)], "t timestamp_ntz")
    got = [r[0] for r in df.select(C.day_of_week("t")).collect()]
    assert got == ["Saturday", "Sunday", None]


def test_rates_round_the_double_to_four_places(spark):
    rows = [(1, 22), (14, 20), (0, 0), (7, 6), (57, 800), (None, 12)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r[0] for r in df.select(C.rate("n", "d")).collect()]
    assert got == [0.0455, 0.7, None, 1.1667, 0.0712, None]


def test_sold_out_only_at_exactly_zero(spark):
    df = spark.createDataFrame([(0,), (-1,), (None,), (3,)], "r long")
    assert [r[0] for r in df.select(C.sold_out_flag("r")).collect()] == [True, False, False, False]


def test_date_diff_units(spark):
    rows = [(dt.date(2024, 1, 31), dt.date(2024, 2, 1)), (dt.date(2024, 1, 14), dt.date(2024, 1, 1)),
            (dt.date(2024, 1, 6), dt.date(2024, 1, 8)), (dt.date(2023, 12, 31), dt.date(2024, 1, 1)),
            (None, dt.date(2024, 1, 1))]
    df = spark.createDataFrame(rows, "s date, e date")
    got = df.select(*[C.date_diff("e", "s", u).alias(u)
                      for u in ("day", "week", "month", "quarter", "year")]).collect()
    assert [tuple(r) for r in got] == [(1, 0, 1, 0, 0), (-13, -1, 0, 0, 0), (2, 0, 0, 0, 0),
                                       (1, 0, 1, 1, 1), (None, None, None, None, None)]


def test_age_band(spark):
    rows = [(dt.date(1988, 6, 1),), (dt.date(1900, 1, 1),), (dt.date(2030, 1, 1),), (None,),
            (dt.date(1996, 1, 1),), (dt.date(1996, 1, 2),)]
    df = spark.createDataFrame(rows, "b date")
    got = [r[0] for r in df.select(C.age_band("b", dt.date(2026, 1, 1))).collect()]
    assert got == [30, 120, None, None, 30, 20]


def test_one_row_per_key_is_deterministic(spark):
    rows = [("R1", "1", None, 5), ("R1", "1", "X", 3), ("R1", "1", "A", 9), ("R2", "1", "B", 1)]
    df = spark.createDataFrame(rows, "r string, d string, v string, n long")
    got = sorted(tuple(r) for r in C.one_row_per_key(df, ["r", "d"]).collect())
    assert got == [("R1", "1", None, 5), ("R2", "1", "B", 1)]
