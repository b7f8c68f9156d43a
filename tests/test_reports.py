"""Season records and load-by-load key counts: hand-worked cases and reference SQL on feed copies."""

import datetime
import glob
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hoopframe.operators.cleaning import current_team_rows
from hoopframe.operators.games import pair_sides, team_season_records
from hoopframe.plans.games import load_games
from hoopframe.plans.reports import (
    TEAM_SEASON_RECORDS_SQL, add_monthly_loads, busiest_team, key_counts_by_load, store_by_team, team_game_history,
    team_season_records_job,
)
from hoopframe.schemas import PLAYER_BOX
from tests.builders import game, log_df, team_row
from tests.oracle import assert_same, duck

A, B = (1, "AAA"), (2, "BBB")
D1, D2, D3 = datetime.date(2021, 11, 1), datetime.date(2021, 12, 1), datetime.date(2022, 1, 5)


def test_records_hand_worked(spark):
    rows = (game("0022100001", D1, A, B, home_stats={"PTS": 110}, away_stats={"PTS": 100})
            + game("0022100002", D2, B, A, home_wins=False,
                   home_stats={"PTS": 90}, away_stats={"PTS": 99}))
    # A game without a result: played, neither won nor lost.
    rows += [team_row("0022100003", 1, "AAA", "BBB", True, D3, None, {"PTS": 100}),
             team_row("0022100003", 2, "BBB", "AAA", False, D3, None, {"PTS": 100})]
    rows.append(rows[0])                                                 # exact repeat
    got = {r["TEAM_ID"]: r for r in
           team_season_records(pair_sides(current_team_rows(log_df(spark, rows)))).collect()}
    a, b = got[1], got[2]
    assert (a["GAMES"], a["WINS"], a["LOSSES"], a["HOME_GAMES"], a["HOME_WINS"]) == (3, 2, 0, 2, 1)
    assert (a["AWAY_GAMES"], a["AWAY_WINS"]) == (1, 1) and a["WIN_PCT"] == 1.0
    assert a["AVG_MARGIN"] == pytest.approx((10 + 9 + 0) / 3)
    assert (b["WINS"], b["LOSSES"], b["WIN_PCT"]) == (0, 2, 0.0)
    assert b["PTS_AGAINST"] == pytest.approx(a["PTS_FOR"])


def test_records_without_decided_games_have_no_share(spark):
    rows = [team_row("0022100003", 1, "AAA", "BBB", True, D3, None),
            team_row("0022100003", 2, "BBB", "AAA", False, D3, None)]
    got = team_season_records(pair_sides(current_team_rows(log_df(spark, rows)))).collect()
    assert {r["WIN_PCT"] for r in got} == {None}


@pytest.mark.parametrize("copy", ["odd", "sf0.01"])
def test_records_match_sql(spark, data_root, copy):
    root = f"{data_root}/{copy}"
    assert_same(team_season_records_job(spark, root), TEAM_SEASON_RECORDS_SQL, root)


def test_loads_added_one_by_one_or_at_once_count_alike_and_old_rows_are_not_needed(spark):
    """Made-up player rows in four months; the third brings only known keys, one is without a player."""
    def row(month, game_id, team, player):
        values = {"GAME_ID": game_id, "TEAM_ID": team, "PLAYER_ID": player, "TEAM_ABBREVIATION": "T",
                  "ingested_at": datetime.datetime(2021, month, 15)}
        return tuple(values.get(f.name) for f in PLAYER_BOX.fields)

    rows = [row(1, "22100001", 1, 10), row(1, "0022100001", 1, 11), row(2, "0022100002", 2, 10), row(2, "0022100002", 2, None),
            row(3, "0022100001", 1, 10), row(5, "0022100003", 3, 12)]
    want = [(1, 2, 1, 1, 2), (2, 2, 2, 2, 2), (3, 1, 2, 2, 2), (5, 1, 3, 3, 3)]
    keys = ("GAMES", "TEAMS", "PLAYERS")
    for loads in ([rows], [rows[:2], rows[2:4], rows[4:5], rows[5:]], [rows[:4], rows, rows]):
        path = tempfile.mkdtemp(prefix="loads-") + "/t"
        for part in loads:
            stored = add_monthly_loads(spark, spark.createDataFrame(part, PLAYER_BOX), path)
        counts = stored.select("LOAD", "ROWS", *[F.theta_sketch_estimate(k).alias(k) for k in keys])
        assert sorted((r["LOAD"].month, r["ROWS"], *[r[k] for k in keys]) for r in counts.collect()) == want


def test_load_counts_are_close_to_exact_ones(spark, sf001):
    exact = duck(sf001).execute("""
        WITH b AS (SELECT lpad(GAME_ID, CAST(greatest(length(GAME_ID), 10) AS INTEGER), '0') AS G, TEAM_ID AS T, PLAYER_ID AS P,
                          date_trunc('month', ingested_at)::DATE AS LOAD FROM player_box)
        SELECT LOAD, count(*), (SELECT count(DISTINCT G) FROM b x WHERE x.LOAD <= b.LOAD),
               (SELECT count(DISTINCT T) FROM b x WHERE x.LOAD <= b.LOAD), (SELECT count(DISTINCT P) FROM b x WHERE x.LOAD <= b.LOAD)
        FROM b GROUP BY LOAD ORDER BY LOAD""").fetchall()
    got = sorted(map(tuple, key_counts_by_load(spark, sf001).collect()))
    assert [(r[0], r[1]) for r in got] == [(r[0], r[1]) for r in exact]
    for one, other in zip(got, exact):
        assert one[2:] == pytest.approx(other[2:], rel=0.03)


def test_one_teams_history_opens_few_files(spark, sf001):
    path = tempfile.mkdtemp(prefix="teams-") + "/t"
    games = load_games(spark, sf001)
    stored = store_by_team(games, path, files=16)
    team = busiest_team(stored)
    one = stored.where(F.col("TEAM_ID") == team)
    assert f"EqualTo(TEAM_ID,{team})" in one._jdf.queryExecution().executedPlan().toString()
    ranges = [pq.ParquetFile(f).metadata.row_group(0).column(0).statistics for f in glob.glob(f"{path}/*.parquet")]
    opened = sum(r.min <= team <= r.max for r in ranges)
    assert len(ranges) == 16 and opened <= 5
    assert sorted(team_game_history(one, team).collect()) == sorted(team_game_history(games, team).collect())
