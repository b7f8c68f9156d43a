"""Pre-game form: hand-worked means, the no-look-ahead law and block splitting."""

import datetime
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from hoopframe.operators.form import id_prefix_block, prior_means, pregame_form, team_averages
from hoopframe.operators.games import build_games
from hoopframe.plans.form import refresh_form
from hoopframe.plans.games import regular_season
from tests.builders import game, log_df

A, B, C = (1, "AAA"), (2, "BBB"), (3, "CCC")


def s(fga, ast, tov):
    return {"FGA": fga, "AST": ast, "TOV": tov}


def hand_games(spark):
    rows = (game("0022100001", datetime.date(2021, 11, 1), A, B, s(80, 20, 10), s(90, 24, 8))
            + game("0022100002", datetime.date(2021, 12, 1), B, C, s(70, 30, 30), s(84, 18, 12))
            + game("0022100003", datetime.date(2022, 1, 5), C, A, s(88, 25, 10), s(100, 20, 5))
            + game("0022200004", datetime.date(2023, 1, 5), A, B, s(96, 27, 9), s(86, 20, 10)))
    return build_games(log_df(spark, rows))


def test_hand_worked_means(spark):
    got = {r["GAME_ID"]: r for r in pregame_form(hand_games(spark), months=None).collect()}
    assert got["0022100001"]["HOME_FGA"] == 0 and got["0022100001"]["HOME_GAMES_PLAYED"] == 0
    assert got["0022100002"]["HOME_FGA"] == 90 and got["0022100002"]["HOME_AST_TO"] == 3
    assert got["0022100002"]["AWAY_FGA"] == 0
    g3, g4 = got["0022100003"], got["0022200004"]
    assert (g3["HOME_FGA"], g3["HOME_AST_TO"], g3["AWAY_FGA"], g3["AWAY_AST_TO"]) == (84, 1.5, 80, 2)
    assert (g4["HOME_FGA"], g4["HOME_AST_TO"], g4["AWAY_FGA"], g4["AWAY_AST_TO"]) == (90, 3, 80, 2)
    assert (g4["HOME_GAMES_PLAYED"], g4["AWAY_GAMES_PLAYED"]) == (2, 2)


def test_month_filter_keeps_later_values(spark):
    games = hand_games(spark)
    kept = {r["GAME_ID"]: r for r in pregame_form(games).collect()}
    assert set(kept) == {"0022100003", "0022200004"}
    assert kept["0022200004"]["HOME_AST_TO"] == 3


def test_season_reset(spark):
    got = {r["GAME_ID"]: r for r in pregame_form(hand_games(spark), reset_by_season=True,
                                                 months=None).collect()}
    assert got["0022200004"]["HOME_GAMES_PLAYED"] == 0 and got["0022200004"]["HOME_FGA"] == 0
    assert got["0022100003"]["AWAY_FGA"] == 80


def test_zero_denominator_is_skipped(spark):
    rows = (game("0022100001", datetime.date(2021, 11, 1), A, B, s(80, 20, 0), s(90, 24, 8))
            + game("0022100002", datetime.date(2021, 11, 2), A, B, s(80, 30, 10), s(90, 24, 8))
            + game("0022100003", datetime.date(2021, 11, 3), A, B))
    got = {r["GAME_ID"]: r for r in pregame_form(build_games(log_df(spark, rows)), months=None).collect()}
    assert got["0022100002"]["HOME_AST_TO"] == 0          # only a null ratio before
    assert got["0022100003"]["HOME_AST_TO"] == 3          # mean of the non-null ratio
    assert got["0022100003"]["HOME_GAMES_PLAYED"] == 2


def random_log(spark, seed, n_games=60):
    rnd = random.Random(seed)
    teams = [(i, f"T{i:02d}") for i in range(1, 6)]
    rows = []
    for g in range(n_games):
        h, a = rnd.sample(teams, 2)
        d = datetime.date(2021, 10, 1) + datetime.timedelta(days=rnd.randrange(300))
        rows += game(f"0022{g:06d}", d, h, a,
                     {"FGA": rnd.randrange(70, 100), "AST": rnd.randrange(10, 35),
                      "TOV": rnd.randrange(0, 20)},
                     {"FGA": rnd.randrange(70, 100), "AST": rnd.randrange(10, 35),
                      "TOV": rnd.randrange(0, 20)}, home_wins=rnd.random() < 0.6)
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_blocks_equal_single_window(spark, seed):
    games = build_games(log_df(spark, random_log(spark, seed)))
    blocked = pregame_form(games, months=None).collect()
    from hoopframe.operators.form import regroup_sides
    from hoopframe.operators.games import stack_sides, with_ratios
    from hoopframe.schemas import FORM19
    rows = with_ratios(stack_sides(games, keep=("GAME_ID", "GAME_DATE", "SEASON", "HOME_TEAM_WIN")))
    single = regroup_sides(prior_means(rows, ["TEAM_ID"], ["GAME_DATE", "GAME_ID"], FORM19, block=None))
    a = {r["GAME_ID"]: r for r in blocked}
    b = {r["GAME_ID"]: r for r in single.collect()}
    assert a.keys() == b.keys()
    for k in a:
        for c in a[k].asDict():
            x, y = a[k][c], b[k][c]
            if isinstance(x, float):
                assert x == pytest.approx(y, rel=1e-9, abs=1e-9), (k, c)
            else:
                assert x == y, (k, c)


def test_no_look_ahead(spark):
    rows = random_log(spark, 3)
    games = build_games(log_df(spark, rows))
    base = {r["GAME_ID"]: r for r in pregame_form(games, months=None).collect()}
    target = sorted(base.values(), key=lambda r: (r["GAME_DATE"], r["GAME_ID"]))[30]
    changed = [tuple(v * 3 if isinstance(v, int) and i > 8 and r[4] == target["GAME_ID"] else v
                     for i, v in enumerate(r)) for r in rows]
    after = {r["GAME_ID"]: r for r in pregame_form(build_games(log_df(spark, changed)), months=None).collect()}
    for gid, r in base.items():
        if (r["GAME_DATE"], gid) <= (target["GAME_DATE"], target["GAME_ID"]):
            assert after[gid] == r


def test_id_order_variant_matches_when_orders_agree(spark):
    games = hand_games(spark)
    by_date = sorted(pregame_form(games, months=None).collect())
    by_id = sorted(pregame_form(games, order=("GAME_ID",), block=id_prefix_block(), months=None).collect())
    assert by_date == by_id


def test_team_averages_equal_next_game_means(spark):
    games = hand_games(spark)
    avgs = {r["TEAM_ID"]: r for r in team_averages(games).collect()}
    assert avgs[1]["GAMES_PLAYED"] == 3 and avgs[1]["FGA"] == pytest.approx((80 + 100 + 96) / 3)
    assert avgs[1]["AST_TO"] == pytest.approx((2 + 4 + 3) / 3)


def test_the_games_are_built_once(spark):
    """The plan reads the written sides and nothing of the log behind them."""
    form = pregame_form(hand_games(spark), months=None)
    files = {f.rsplit("/", 2)[1].split("-")[0] for f in form.inputFiles()}
    assert files == {"game_sides"}


def test_a_refresh_lists_corrected_games_and_those_after_them_once(spark):
    """Made-up corrections: one game's figures, one game withdrawn, one added."""
    a, b, c, d = (1, "A"), (2, "B"), (3, "C"), (4, "D")
    day = lambda n: datetime.date(2022, 1, n)
    later = datetime.datetime(2022, 6, 1)
    old = (game("0022100001", day(1), a, b) + game("0022100002", day(2), a, b) + game("0022100003", day(3), c, d)
           + game("0022100004", day(4), a, c))
    new = (old + game("0022100001", day(1), a, b, {"AST": 31}, ingested=later)
           + game("0022100003", day(3), c, d, ingested=later, season_type="Pre Season") + game("0022100005", day(5), b, d))
    path = tempfile.mkdtemp(prefix="form-") + "/t"
    first = refresh_form(spark, log_df(spark, old), path)
    assert sorted((r["GAME_ID"][-1], r["CHANGE"]) for r in first.collect()) == [(i, "added") for i in "1234"]
    found = {r["GAME_ID"][-1]: r for r in refresh_form(spark, log_df(spark, new + new[:3]), path).collect()}
    # The corrected game's own row holds what came before it, so it doesn't change.
    assert {i: r["CHANGE"] for i, r in found.items()} == {"2": "changed", "3": "removed", "4": "changed", "5": "added"}
    assert found["2"]["COLUMNS_CHANGED"] == 3 and found["3"]["COLUMNS_CHANGED"] is None   # AST, AST_PCT and AST_TO at home
    assert refresh_form(spark, log_df(spark, new), path).count() == 0
    want = pregame_form(regular_season(build_games(log_df(spark, new))))
    assert sorted(spark.read.parquet(path).select(*want.columns).collect()) == sorted(want.collect())
