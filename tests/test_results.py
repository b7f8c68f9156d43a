"""Series winners, round tallies and shares on hand-made games."""

import datetime

import pytest

from hoopframe.operators.results import round_win_counts, round_win_shares, series_winners

SCHEMA = "SEASON int, GAME_ID string, GAME_DATE date, HOME_TEAM_ID long, AWAY_TEAM_ID long, HOME_TEAM_WIN int"


def series_games(first_game, season, t1, t2, t1_wins, start):
    rows = []
    for i, w in enumerate(t1_wins):
        home, away = (t1, t2) if i % 2 == 0 else (t2, t1)
        home_win = w if home == t1 else 1 - w
        rows.append((season, f"004{season % 100:02d}{first_game + i:05d}", start + datetime.timedelta(days=i),
                     home, away, home_win))
    return rows


def test_first_to_four(spark):
    d = datetime.date(2022, 4, 20)
    rows = (series_games(0, 2021, 1, 2, [1, 0, 1, 0, 1, 0, 1], d)
            + series_games(10, 2021, 3, 4, [1, 1, 1, 0, 0, 0, 0], d))
    got = {r["TEAM1"]: r for r in series_winners(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[1]["WINNER"] == 1 and got[1]["TEAM1_WINS"] == 4 and got[1]["GAMES"] == 7
    assert got[3]["WINNER"] == 4 and got[3]["TEAM2"] == 4


def test_groups_of_seven_and_short_tail(spark):
    d = datetime.date(2022, 4, 20)
    rows = series_games(0, 2021, 1, 2, [1] * 9, d)
    got = sorted(series_winners(spark.createDataFrame(rows, SCHEMA)).collect(), key=lambda r: r["SERIES"])
    assert [(r["SERIES"], r["GAMES"]) for r in got] == [(0, 7), (1, 2)]
    assert got[1]["WINNER"] == got[1]["TEAM2"]


def test_counts_and_shares(spark):
    series = spark.createDataFrame(
        [(2021, 0, 1, 2, 7, 4, 1), (2021, 0, 3, 4, 7, 4, 3), (2021, 0, 1, 3, 7, 4, 1),
         (2021, 0, 5, 1, 7, 2, 1), (2021, 0, 5, 3, 7, 4, 5), (2021, 0, 1, 5, 6, 4, 1),
         (2021, 0, 3, 5, 5, 4, 3), (2021, 0, 1, 4, 4, 4, 1)],
        "SEASON int, SERIES int, TEAM1 long, TEAM2 long, GAMES long, TEAM1_WINS long, WINNER long")
    counts = {r["TEAM_ID"]: r["WINS"] for r in round_win_counts(series).collect()}
    assert counts == {1: 5, 2: 0, 3: 2, 4: 0, 5: 1}
    shares = {r["TEAM_ID"]: r["SHARE"] for r in round_win_shares(round_win_counts(series)).collect()}
    assert sum(shares.values()) == pytest.approx(1.0) and shares[2] == 0


def test_shares_example(spark):
    counts = spark.createDataFrame([(1, 1, 3), (1, 2, 1), (1, 3, 4), (1, 4, 0)],
                                   "SEASON int, TEAM_ID long, WINS long")
    got = [r["SHARE"] for r in round_win_shares(counts).orderBy("TEAM_ID").collect()]
    assert got == pytest.approx([0.375, 0.125, 0.5, 0.0])
