"""Player operators on hand-made box rows (all players are made up)."""

import datetime

import pytest

from hoopframe.operators import players as P
from hoopframe.operators.cleaning import distinct_player_rows
from hoopframe.schemas import PLAYER_BIO, PLAYER_BOX, PLAYER_CAREER

TS = datetime.datetime(2022, 1, 1)


def box_row(gid, team, player, minutes, comment="", pts=10):
    vals = {f.name: None for f in PLAYER_BOX.fields}
    vals.update(GAME_ID=gid, TEAM_ID=team, TEAM_ABBREVIATION="AAA", PLAYER_ID=player,
                PLAYER_NAME=f"P{player}", START_POSITION="", COMMENT=comment, MIN=minutes,
                PTS=pts if minutes else None, ingested_at=TS)
    return tuple(vals[f.name] for f in PLAYER_BOX.fields)


def side(spark, extra=()):
    rows = [box_row("0022100001", 1, 9, "35:00"), box_row("0022100001", 1, 4, "30:30"),
            box_row("0022100001", 1, 7, "20:00"), box_row("0022100001", 1, 8, "20:00"),
            box_row("0022100001", 1, 2, None, "DNP - Rest"), *extra]
    return spark.createDataFrame(rows, PLAYER_BOX)


def test_top_k_with_ties_and_nulls(spark):
    top = P.top_k_players(side(spark), 3).orderBy("RANK").collect()
    assert [(t["PLAYER_ID"], t["RANK"]) for t in top] == [(9, 1), (4, 2), (7, 3)]
    everyone = P.top_k_players(side(spark), 8).orderBy("RANK").collect()
    assert [t["PLAYER_ID"] for t in everyone] == [9, 4, 7, 8, 2]


def test_top_k_dedupes_repeats_and_stripped_ids(spark):
    extra = [box_row("22100001", 1, 9, "35:00"), box_row("0022100001", 1, None, "40:00")]
    top = P.top_k_players(side(spark, extra), 3).collect()
    assert sorted(t["PLAYER_ID"] for t in top) == [4, 7, 9]


def test_player_minutes_flags(spark):
    got = {r["PLAYER_ID"]: r for r in P.player_minutes(side(spark)).collect()}
    assert got[4]["MINUTES"] == pytest.approx(30.5) and got[4]["DID_PLAY"]
    assert got[2]["MINUTES"] is None and not got[2]["DID_PLAY"]


def career_row(player, season, team, pts):
    vals = {f.name: None for f in PLAYER_CAREER.fields}
    vals.update(PLAYER_ID=player, SEASON_ID=season, LEAGUE_ID="00", TEAM_ID=team,
                TEAM_ABBREVIATION="TOT" if team == 0 else "AAA", PTS=pts)
    return tuple(vals[f.name] for f in PLAYER_CAREER.fields)


def bio_row(player, height, weight, fetched):
    vals = {f.name: None for f in PLAYER_BIO.fields}
    vals.update(PERSON_ID=player, FIRST_NAME="F", LAST_NAME="L", HEIGHT=height, WEIGHT=weight,
                SEASON_EXP=3, fetched_at=fetched)
    return tuple(vals[f.name] for f in PLAYER_BIO.fields)


def test_specs_prefer_season_total_and_latest_profile(spark):
    career = spark.createDataFrame([career_row(1, "2021-22", 5, 100), career_row(1, "2021-22", 6, 50),
                                    career_row(1, "2021-22", 0, 150), career_row(2, "2021-22", 5, 70),
                                    career_row(2, "2021-22", 5, 70)], PLAYER_CAREER)
    bio = spark.createDataFrame([bio_row(1, "6-7", "220", datetime.datetime(2020, 1, 1)),
                                 bio_row(1, "6-8", " 225 ", datetime.datetime(2021, 1, 1)),
                                 bio_row(2, None, "", datetime.datetime(2020, 1, 1))], PLAYER_BIO)
    specs = {r["PLAYER_ID"]: r for r in P.season_specs(career, bio).collect()}
    assert specs[1]["PTS"] == 150 and specs[1]["TEAM_ID"] == 0
    assert specs[1]["HEIGHT_CM"] == pytest.approx(6 * 30.48 + 8 * 2.54)
    assert specs[1]["WEIGHT"] == 225.0
    assert specs[2]["PTS"] == 70 and specs[2]["HEIGHT_CM"] is None and specs[2]["WEIGHT"] is None


def test_side_lists_keep_nulls_aligned(spark):
    rows = spark.createDataFrame(
        [("g", "HOME", 7, None, 30.0, 200.0), ("g", "HOME", 3, 12, None, None),
         ("g", "HOME", 5, 8, 25.0, 190.0)],
        "GAME_ID string, SIDE string, PLAYER_ID long, PTS long, MIN double, HEIGHT_CM double")
    r = P.side_player_lists(rows).first()
    assert list(r["PLAYER_IDS"]) == [3, 5, 7]
    assert list(r["PTS"]) == [12, 8, None]
    assert list(r["MIN"]) == [None, 25.0, 30.0]
    assert list(r["HEIGHT_CM"]) == [None, 190.0, 200.0]


def test_distinct_rows_compare_every_column_but_shuffle_few(spark):
    """Null and zero, joined texts and a column that isn't asked for keep rows apart; repeats and -0.0 don't."""
    moment = datetime.datetime(2021, 1, 1)
    rows = [("21", 1, None, 5, "a", "bc", 0.0, moment), ("0000000021", 1, None, 5, "a", "bc", -0.0, moment),
            ("21", 1, 5, None, "a", "bc", 0.0, moment), ("21", 1, None, 5, "ab", "c", 0.0, moment), ("21", 1, None, 5, None, "bc", 0.0, moment),
            ("21", 1, None, 5, "", "bc", 0.0, moment), ("21", 1, None, 5, "a", "bc", 0.0, moment + datetime.timedelta(microseconds=1))]
    box = spark.createDataFrame(rows, "GAME_ID string, PLAYER_ID long, A long, B long, C string, D string, E double, F timestamp")
    found = distinct_player_rows(box, ["GAME_ID", "PLAYER_ID"])
    assert [tuple(r) for r in found.collect()] == [("0000000021", 1)] * 6
    grouped = found._jdf.queryExecution().optimizedPlan().toString().split("Aggregate")[1].split("\n")[0]
    assert "_digest" in grouped and " D#" not in grouped
