"""Exact-repeat detection against a brute-force count, with hot groups."""

import collections
import datetime
import math

from hoopframe.operators.cleaning import extra_copies
from hoopframe.plans.quality import flag_player_box, flag_team_game_log
from hoopframe.schemas import PLAYER_BOX
from tests.builders import game, log_df, team_row


def _key(row):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row)


def _brute(rows):
    counts = collections.Counter(_key(r) for r in rows)
    return collections.Counter({k: n - 1 for k, n in counts.items() if n > 1})


def test_extra_copies_matches_brute_force(spark):
    rows = ([("a", 1, 1.5)] * 11            # hot group: spans several chunks
            + [("b", None, 2.0)] * 4          # null field inside a repeated row
            + [("c", 3, float("nan"))] * 3    # NaN equal to NaN
            + [("d", 4, 0.0), ("e", 5, None), ("a", 1, 2.5)])
    df = spark.createDataFrame(rows, "k string, n int, x double").repartition(3)
    for chunk in (1, 3, 100):
        got = collections.Counter(_key(tuple(r)) for r in extra_copies(df, chunk_rows=chunk).collect())
        assert got == _brute(rows), chunk


def test_extra_copies_without_repeats_is_empty(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "v int")
    assert extra_copies(df).count() == 0


def _box_row(gid, player, minutes, pts=10, fgm=4, fga=8, ts=datetime.datetime(2021, 1, 1)):
    vals = {"GAME_ID": gid, "TEAM_ID": 1, "TEAM_ABBREVIATION": "AAA", "TEAM_CITY": "A",
            "PLAYER_ID": player, "PLAYER_NAME": "P", "START_POSITION": "F", "COMMENT": "",
            "MIN": minutes, "FGM": fgm, "FGA": fga, "FG_PCT": 0.5, "FG3M": 1, "FG3A": 2,
            "FG3_PCT": 0.5, "FTM": 1, "FTA": 2, "FT_PCT": 0.5, "OREB": 1, "DREB": 2, "REB": 3,
            "AST": 1, "STL": 0, "BLK": 0, "TO": 1, "PF": 2, "PTS": pts, "PLUS_MINUS": 0.0,
            "ingested_at": ts}
    return tuple(vals[f.name] for f in PLAYER_BOX.fields)


def test_box_rules_one_row_per_failed_rule(spark):
    # Made-up players and games.
    rows = [_box_row("0022100001", 7, "30:00"),                     # clean
            _box_row("0022100001", 8, "12:30"), _box_row("0022100001", 8, "12:30"),  # repeat
            _box_row("0022100001", None, "5:00"),                   # no player
            _box_row("0022100001", 9, "abc", fgm=9, fga=3),         # bad minutes and bad counts
            _box_row("0022100001", 10, None),                       # stats without minutes
            _box_row("22100099", 11, "10:00")]                      # orphan, stripped id
    box = spark.createDataFrame(rows, PLAYER_BOX)
    log = log_df(spark, game("0022100001", datetime.date(2021, 11, 1), (1, "AAA"), (2, "BBB")))
    got = collections.Counter((r["rule"], r["PLAYER_ID"]) for r in flag_player_box(box, log).collect())
    assert got == collections.Counter({("repeat", 8): 1, ("no_player", None): 1,
                                       ("bad_minutes", 9): 1, ("bad_counts", 9): 1,
                                       ("no_minutes", 10): 1, ("orphan", 11): 1})


def test_team_log_rules(spark):
    d = datetime.date(2021, 11, 1)
    rows = game("0022100001", d, (1, "AAA"), (2, "BBB"))
    rows.append(rows[0])                                                          # repeat
    rows.append(team_row("0022100001", 1, "AAA", "BBB", True, d, "W", {"AST": 30},
                         datetime.datetime(2021, 3, 1)))                          # restatement
    rows.append(team_row("22100002", 3, "CCC", "AAA", True, d, None))             # short id, no result, unpaired
    got = collections.Counter((r["rule"], r["TEAM_ID"], r["AST"])
                              for r in flag_team_game_log(log_df(spark, rows)).collect())
    assert got == collections.Counter({("repeat", 1, 20): 1, ("superseded", 1, 20): 1,
                                       ("short_id", 3, 20): 1, ("missing_result", 3, 20): 1,
                                       ("unpaired", 3, 20): 1})
