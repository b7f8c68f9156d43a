"""Games: pairing, current rows, stacking and the game-level reports."""

import datetime

from pyspark.sql import functions as F

from hoopframe.operators.cleaning import current_team_rows
from hoopframe.operators.games import build_games, pair_sides, team_game_rows
from hoopframe.plans.reports import (
    check_team_count, earliest_games, head_to_head, home_win_baseline, team_game_history,
    unpaired_games,
)
from hoopframe.schemas import PLAYER_BOX
from hoopframe.plans.games import load_games
from tests.builders import game, log_df, team_row

A, B, C = (1, "AAA"), (2, "BBB"), (3, "CCC")
D1, D2, D3 = datetime.date(2021, 11, 1), datetime.date(2021, 12, 1), datetime.date(2022, 1, 5)
LATER = datetime.datetime(2021, 3, 1)


def rows_fixture():
    rows = game("0022100001", D1, A, B) + game("0022100002", D2, B, C, home_wins=False)
    rows += game("0022100003", D3, C, A)
    rows.append(rows[0])                                                # exact repeat
    rows.append(team_row("22100002", 2, "BBB", "CCC", True, D2, "L", {"AST": 31}, LATER))  # restated, stripped id
    rows.append(team_row("0022100004", 1, "AAA", "BBB", True, D3, "W"))  # home row only
    return rows


def test_build_games_pairs_and_cleans(spark):
    games = build_games(log_df(spark, rows_fixture())).orderBy("GAME_ID").collect()
    assert [g["GAME_ID"] for g in games] == ["0022100001", "0022100002", "0022100003"]
    g2 = games[1]
    assert g2["HOME_AST"] == 31 and g2["HOME_TEAM_WIN"] == 0 and g2["SEASON"] == 2021
    assert games[0]["HOME_TEAM_WIN"] == 1 and games[0]["AWAY_TEAM_ID"] == 2


def test_build_games_ignores_order_and_repeats(spark):
    rows = rows_fixture()
    a = build_games(log_df(spark, rows)).collect()
    b = build_games(log_df(spark, list(reversed(rows + rows))).repartition(5)).collect()
    assert sorted(a) == sorted(b)


def test_null_result_is_a_home_loss(spark):
    rows = [team_row("0022100009", 1, "AAA", "BBB", True, D1, None),
            team_row("0022100009", 2, "BBB", "AAA", False, D1, "W")]
    g = build_games(log_df(spark, rows)).first()
    assert g["HOME_TEAM_WIN"] == 0


def test_team_game_rows_use_own_result_and_opponent_rebounds(spark):
    games = pair_sides(current_team_rows(log_df(spark, game(
        "0022100001", D1, A, B, home_stats={"OREB": 10, "DREB": 36},
        away_stats={"OREB": 9, "DREB": 30}))))
    rows = {r["TEAM_ID"]: r for r in team_game_rows(games).collect()}
    assert rows[1]["WIN"] == 1 and rows[2]["WIN"] == 0
    assert abs(rows[1]["OREB_PCT"] - 0.25) < 1e-12 and abs(rows[1]["DREB_PCT"] - 0.8) < 1e-12
    assert rows[1]["IS_HOME"] and not rows[2]["IS_HOME"] and rows[2]["OPPONENT_ID"] == 1


def test_unpaired_games_reasons(spark):
    log = log_df(spark, rows_fixture())
    box = spark.createDataFrame([("0022100077",) + (None,) * (len(PLAYER_BOX.fields) - 2)
                                 + (datetime.datetime(2021, 1, 1),)], PLAYER_BOX)
    got = {r["GAME_ID"]: r for r in unpaired_games(current_team_rows(log), box).collect()}
    assert set(got) == {"0022100004", "0022100077"}
    assert got["0022100004"]["REASON"] == "NO_AWAY" and got["0022100004"]["LOG_ROWS"] == 1
    assert got["0022100077"]["REASON"] == "NO_LOG" and got["0022100077"]["BOX_ROWS"] == 1
    assert got["0022100077"]["GAME_DATE"] is None


def test_head_to_head_laws(spark):
    rows = []
    for i in range(7):
        rows += game(f"00221000{i + 10}", D1 + datetime.timedelta(days=i), A if i % 2 else B,
                     B if i % 2 else A, home_wins=i % 3 == 0)
    h = {(r["TEAM_ID"], r["OPPONENT_ID"]): r for r in head_to_head(build_games(log_df(spark, rows))).collect()}
    ab, ba = h[(1, 2)], h[(2, 1)]
    assert ab["HOME_GAMES"] == ba["AWAY_GAMES"] and ab["AWAY_GAMES"] == ba["HOME_GAMES"]
    total = ab["HOME_GAMES"] + ab["AWAY_GAMES"]
    assert ab["HOME_WINS"] + ab["AWAY_WINS"] + ba["HOME_WINS"] + ba["AWAY_WINS"] == total == 7


def test_pooled_win_rate_example(spark):
    rows = []
    n = 0
    for i in range(35):
        rows += game(f"0022{n:06d}", D1, A, B, home_wins=i < 18)
        n += 1
    for i in range(36):
        rows += game(f"0022{n:06d}", D1, B, A, home_wins=i >= 16)
        n += 1
    r = head_to_head(build_games(log_df(spark, rows))).where("TEAM_ID = 1").first()
    assert abs(r["WIN_RATE"] - 34 / 71) < 1e-12


def test_history_baseline_preview_and_team_count(spark):
    games = build_games(log_df(spark, rows_fixture()))
    hist = team_game_history(games, 1).collect()
    assert [h["GAME_ID"] for h in hist] == ["0022100001", "0022100003"]
    assert [h["T_WIN"] for h in hist] == [1, 0]
    pair = team_game_history(games, 2, 3).collect()
    assert [p["GAME_ID"] for p in pair] == ["0022100002"] and pair[0]["T_WIN"] == 0
    base = {r["SEASON"]: r for r in home_win_baseline(games).collect()}
    assert base[None]["GAMES"] == 3 and base[None]["HOME_WINS"] == 2
    assert abs(base[None]["MAJORITY_SCORE"] - 2 / 3) < 1e-12
    first = earliest_games(games, 2).collect()
    assert [(f["POS"], f["GAME_ID"]) for f in first] == [(1, "0022100001"), (2, "0022100002")]
    chk = check_team_count(games, 3, 2021).first()
    assert chk["TEAMS"] == 3 and chk["GAMES"] == 3 and chk["OK"]
    assert not check_team_count(games, 30, 2021).first()["OK"]


def test_pairing_drops_ambiguous_games(spark):
    rows = game("0022100001", D1, A, B)
    # Two current home rows (different teams) and one away row: not a game.
    rows += game("0022100005", D2, A, B) + [team_row("0022100005", 3, "CCC", "BBB", True, D2, "W")]
    # The away row carries neither marker: no away side, not a game.
    bad = list(team_row("0022100006", 2, "BBB", "AAA", False, D3, "L"))
    bad[[f.name for f in log_df(spark, rows).schema.fields].index("MATCHUP")] = "BBB v AAA"
    rows += [team_row("0022100006", 1, "AAA", "BBB", True, D3, "W"), tuple(bad)]
    games = build_games(log_df(spark, rows)).collect()
    assert [g["GAME_ID"] for g in games] == ["0022100001"]
    box = spark.createDataFrame([], PLAYER_BOX)
    got = {r["GAME_ID"] for r in unpaired_games(current_team_rows(log_df(spark, rows)), box).collect()}
    # Only ids missing a side are listed; two home rows still leave both sides present.
    assert got == {"0022100006"}
    assert not got & {g["GAME_ID"] for g in games}


def test_game_ids_alone_read_few_columns_and_versions_are_resolved_before_rows_move(spark, sf001):
    games = load_games(spark, sf001).select("GAME_ID")
    plan = games._jdf.queryExecution().executedPlan().toString()
    read = plan[plan.index("ReadSchema: struct<"):].split(">")[0]
    assert {c.split(":")[0] for c in read.split("struct<")[1].split(",")} == {"GAME_ID", "TEAM_ID", "MATCHUP", "ingested_at"}
    # A record sent very often must not reach its game's task row by row.
    lines = plan.splitlines()
    moved = [below.strip(" +-:") for line, below in zip(lines, lines[1:]) if "Exchange hashpartitioning" in line]
    assert moved and all(below.split("(")[0].endswith("Aggregate") for below in moved)
