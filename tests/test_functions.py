"""Scalar expressions on hand-made values."""

import datetime

import pytest
from pyspark.sql import functions as F

from hoopframe import functions as H
from hoopframe.plans.reports import box_season, rating_season


def one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("year,label", [(2021, "2021-22"), (1999, "1999-00"), (2009, "2009-10")])
def test_season_label(spark, year, label):
    assert one(spark, H.season_label(F.col("y")), year, "y int") == label


@pytest.mark.parametrize("raw,canon", [("22100001", "0022100001"), ("12345678901", "12345678901"),
                                       ("0022100001", "0022100001"), ("7", "0000000007")])
def test_canonical_game_id(spark, raw, canon):
    assert one(spark, H.canonical_game_id("g"), raw, "g string") == canon


def test_canonical_is_idempotent(spark):
    df = spark.createDataFrame([("22150017",), ("123456789012",)], "g string")
    once = df.select(H.canonical_game_id("g").alias("g"))
    twice = once.select(H.canonical_game_id("g").alias("g"))
    assert once.collect() == twice.collect()


@pytest.mark.parametrize("text,cm", [("6-7", 200.66), ("7-0", 213.36), (None, None), ("6", None),
                                     ("-7", None), ("6-", None), ("a-b", None)])
def test_height_cm(spark, text, cm):
    got = one(spark, H.height_cm("h"), text, "h string")
    assert (got is None and cm is None) or got == pytest.approx(cm)


@pytest.mark.parametrize("text,mins", [("34:30", 34.5), ("34.000000:30", 34.5), ("12", None),
                                       (None, None), (":30", None), ("5:", None), ("1:2:3", None),
                                       ("9:06", 9.1)])
def test_clock_minutes(spark, text, mins):
    got = one(spark, H.clock_minutes("m"), text, "m string")
    assert (got is None and mins is None) or got == pytest.approx(mins)


@pytest.mark.parametrize("wl,flag", [("W", 1), ("L", 0), (None, 0), ("w", 0)])
def test_win_flag(spark, wl, flag):
    assert one(spark, H.win_flag("wl"), wl, "wl string") == flag


def test_ratios(spark):
    df = spark.createDataFrame(
        [(24, 40, 12, 10, 36, 9, 30, 10, 80, 25, 110), (24, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0)],
        "AST long, FGM long, TOV long, OREB long, DREB long, OPP_OREB long, OPP_DREB long, "
        "FG3M long, FGA long, FTA long, PTS long")
    r = df.select(H.ast_pct().alias("a"), H.ast_to().alias("b"), H.oreb_pct().alias("c"),
                  H.dreb_pct().alias("d"), H.efg_pct().alias("e"), H.ts_pct().alias("f")).collect()
    assert r[0]["a"] == pytest.approx(0.6) and r[0]["b"] == pytest.approx(2.0)
    assert r[0]["c"] == pytest.approx(0.25) and r[0]["d"] == pytest.approx(0.8)
    assert r[0]["e"] == pytest.approx(0.5625) and r[0]["f"] == pytest.approx(0.604396, abs=1e-6)
    assert all(v is None for v in r[1])


def test_season_windows(spark):
    rows = [(datetime.date(2021, 10, 1),), (datetime.date(2022, 6, 1),), (datetime.date(2022, 8, 1),),
            (datetime.date(2022, 5, 31),), (datetime.date(2021, 10, 2),)]
    got = (spark.createDataFrame(rows, "GAME_DATE date")
           .select(box_season().alias("b"), rating_season().alias("r")).collect())
    assert [(g["b"], g["r"]) for g in got] == [(2021, None), (2021, None), (None, None),
                                               (2021, 2021), (2021, 2021)]


def test_lookback_bounds(spark):
    start, end = H.lookback_bounds(datetime.date(2023, 4, 15), 10)
    r = spark.range(1).select(start.alias("s"), end.alias("e")).first()
    assert (r["s"], r["e"]) == ("04/17/2013", "04/15/2023")
