"""Player slots, stored seasons, corrections and players' pre-game form.

All teams, players and games are made up.
"""

import datetime

import pytest

from hoopframe.operators import players as P
from hoopframe.operators.form import player_form, player_sides
from hoopframe.operators.games import build_games
from hoopframe.plans import ingest, players
from hoopframe.plans.models import walk_forward_predictions
from hoopframe.schemas import FORM_FEATURES, PLAYER_BOX
from hoopframe.sources.sinks import merge_latest, newest_values, read_seasons, write_partitioned
from tests.builders import game, log_df
from tests.oracle import assert_same

DAY = datetime.datetime(2022, 1, 1)
A, B = (1, "AAA"), (2, "BBB")


def box(spark, *rows):
    """Rows of game, team, player, minutes, points and day of arrival."""
    full = []
    for gid, team, player, minutes, pts, day in rows:
        vals = {f.name: None for f in PLAYER_BOX.fields}
        vals.update(GAME_ID=gid, TEAM_ID=team, TEAM_ABBREVIATION="X", PLAYER_ID=player, MIN=minutes, PTS=pts,
                    ingested_at=DAY + datetime.timedelta(days=day))
        full.append(tuple(vals[f.name] for f in PLAYER_BOX.fields))
    return spark.createDataFrame(full, PLAYER_BOX)


def three_games(spark):
    day = datetime.date
    return log_df(spark, game("0022000001", day(2021, 1, 5), A, B) + game("0022100001", day(2021, 11, 5), A, B)
                  + game("0022100002", day(2021, 11, 7), B, A, home_wins=False))


def test_slots_are_always_k_per_side_and_hold_zeros_where_nobody_is(spark):
    top = spark.createDataFrame(
        [("g", 1, "HOME", 7, 1, 30.0, 12), ("g", 1, "HOME", 3, 2, None, 8), ("g", 1, "AWAY", 5, 1, 20.0, 4),
         ("alone", 0, "HOME", 7, 1, 30.0, 12)],
        "GAME_ID string, HOME_TEAM_WIN int, SIDE string, PLAYER_ID long, RANK int, MIN double, PTS long")
    row, = P.player_slots(top, 3, ["MIN", "PTS"]).collect()
    assert row.asDict() == {
        "GAME_ID": "g", "HOME_TEAM_WIN": 1, "MIN_HOME_0": 0.0, "MIN_HOME_1": 30.0, "MIN_HOME_2": 0.0,
        "PTS_HOME_0": 8.0, "PTS_HOME_1": 12.0, "PTS_HOME_2": 0.0, "MIN_AWAY_0": 20.0, "MIN_AWAY_1": 0.0,
        "MIN_AWAY_2": 0.0, "PTS_AWAY_0": 4.0, "PTS_AWAY_1": 0.0, "PTS_AWAY_2": 0.0}
    assert P.player_slots(top, 3, ["PTS"], order="RANK").first()["PTS_HOME_0"] == 12.0


def test_slot_datasets_have_their_columns_and_seasons_add_up(spark, odd):
    assert len(players.player_slot_dataset(spark, odd).columns) == 1 + 369
    both = players.multi_season_dataset(spark, odd, (2020, 2021))
    assert len(both.columns) == 1 + 103
    each = [players.player_slot_dataset(spark, odd, y, 3, P.CORE_ATTRIBUTES) for y in (2020, 2021)]
    assert sorted(both.collect()) == sorted(each[0].unionByName(each[1]).collect())


def test_top_players_take_the_newest_minutes_and_the_games_own_season(spark):
    rows = box(spark, ("22100001", 1, 10, "10:00", 1, 0), ("0022100001", 1, 10, "30:00", 1, 1),
               ("0022100001", 1, 11, "20:00", 1, 0), ("0022000001", 1, 11, "5:00", 1, 0))
    specs = spark.createDataFrame([(p, s, 1) + (float(s[:4]),) * len(P.PLAYER_ATTRIBUTES) for p in (10, 11) for s in ("2020-21", "2021-22")],
                                  "PLAYER_ID long, SEASON_ID string, TEAM_ID long, " + ", ".join(f"{c} double" for c in P.PLAYER_ATTRIBUTES))
    top = P.season_top_players(build_games(three_games(spark)), rows, specs, [2020, 2021], 1).collect()
    assert sorted((r.SEASON, r.PLAYER_ID, r.MINUTES, r.PTS) for r in top) == [(2020, 11, 5.0, 2020.0), (2021, 10, 30.0, 2021.0)]


def test_player_form_looks_back_only_and_skips_games_not_played(spark):
    rows = box(spark, ("0022000001", 1, 10, "10:00", 4, 0), ("0022100001", 1, 10, None, None, 0),
               ("0022100002", 1, 10, "20:30", 9, 0))
    form = {r.GAME_ID: r for r in player_form(build_games(three_games(spark)), rows).collect()}
    assert [(form[g].GAMES_PLAYED, form[g].PTS, form[g].MIN, form[g].SIDE) for g in sorted(form)] == [
        (0, 0.0, 0.0, "HOME"), (1, 4.0, 10.0, "HOME"), (1, 4.0, 10.0, "AWAY")]


def test_player_rows_move_once_to_their_game(spark):
    games = build_games(three_games(spark))
    games = spark.createDataFrame(games.collect(), games.schema)
    sides = player_sides(games, box(spark, ("0022000001", 1, 10, "10:00", 4, 0)))
    assert sides._jdf.queryExecution().sparkPlan().toString().count("Aggregate") == 2
    assert sides._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2


def test_newest_values_take_the_greatest_of_equally_new_rows(spark):
    rows = spark.createDataFrame([(1, 1, 9, "z"), (1, 2, None, "b"), (1, 2, 3, "a"), (2, 1, None, None)], "K int, V int, N int, S string")
    assert sorted(newest_values(rows, ["K"], "V").collect()) == [(1, 2, 3, "b"), (2, 1, None, None)]


def test_merged_corrections_equal_one_load_in_any_order(spark, tmp_path):
    log = three_games(spark)
    first = box(spark, ("0022000001", 1, 10, "10:00", 4, 0), ("0022100001", 1, 10, "12:00", 5, 5), ("0022100001", 1, 11, None, None, 0))
    fixes = box(spark, ("22100001", 1, 10, "13:00", 6, 1), ("0022100001", 1, 11, "2:00", 1, 3), ("0022100002", 2, 12, "9:00", 2, 0),
                ("0099999999", 2, 12, "9:00", 2, 0))
    want = sorted(ingest.season_box_rows(first.unionByName(fixes), log).collect())
    path = str(tmp_path / "t")
    write_partitioned(ingest.season_box_rows(first, log), path, ["SEASON"])
    untouched = sorted(f.name for f in (tmp_path / "t" / "SEASON=2020").iterdir())
    for part in ("PTS = 1", "PTS <> 1", "true"):
        merged = merge_latest(spark, path, ingest.season_box_rows(fixes.where(part), log), ["GAME_ID", "PLAYER_ID"], "ingested_at", ["SEASON"])
    assert sorted(merged.select(*ingest.BOX_COLUMNS, "ingested_at").collect()) == want
    assert sorted(f.name for f in (tmp_path / "t" / "SEASON=2020").iterdir()) == untouched
    one = read_seasons(spark, path, merged.schema, [2020, 1990])
    assert [r.PLAYER_ID for r in one.collect()] == [10]
    assert "PartitionFilters: [SEASON" in one._jdf.queryExecution().toString()


def test_an_empty_table_takes_a_first_batch(spark, tmp_path):
    rows = ingest.season_box_rows(box(spark, ("0022000001", 1, 10, "10:00", 4, 0)), three_games(spark))
    write_partitioned(rows.limit(0), str(tmp_path / "t"), ["SEASON"])
    assert merge_latest(spark, str(tmp_path / "t"), rows, ["GAME_ID", "PLAYER_ID"], "ingested_at", ["SEASON"]).count() == 1


def test_a_season_is_predicted_from_earlier_ones_only(spark):
    names = ", ".join(f"{c} double" for c in FORM_FEATURES)
    rows = [(f"{y}{i}", y, datetime.date(y, 2, 1), float((i % 2) ^ (y == 2022)), *[float(i % 2)] * len(FORM_FEATURES))
            for y in (2020, 2021, 2022) for i in range(20)]
    table = spark.createDataFrame(rows, "GAME_ID string, SEASON int, GAME_DATE date, LABEL double, " + names)
    scored = walk_forward_predictions(table).collect()
    right = {y: sum(r.PREDICTION == r.LABEL for r in scored if r.SEASON == y) for y in (2020, 2021, 2022)}
    assert right == {2020: 0, 2021: 20, 2022: 0} and len(scored) == 40
    assert walk_forward_predictions(table.where("SEASON = 2020")).count() == 0


@pytest.mark.parametrize("copy", ["odd", "sf0.001"])
@pytest.mark.parametrize("job, sql", [
    (players.player_pregame_form, players.PLAYER_PREGAME_FORM_SQL), (ingest.upsert_box_scores, ingest.UPSERT_BOX_SCORES_SQL),
    (ingest.read_stored_seasons, ingest.READ_STORED_SEASONS_SQL), (ingest.ingest_box_scores_job, ingest.INGEST_BOX_SCORES_SQL),
    (players.top_player_stats_job, players.TOP_PLAYER_STATS_SQL)])
def test_jobs_match_their_sql(spark, data_root, copy, job, sql):
    found = job(spark, f"{data_root}/{copy}")
    assert_same(found, sql, f"{data_root}/{copy}")
