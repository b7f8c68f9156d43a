"""Small hand-built feed rows for tests. All teams, players and games are made up."""

import datetime

from hoopframe.schemas import BOX18, TEAM_GAME_LOG

BASE_TS = datetime.datetime(2021, 1, 1)


def team_row(game_id, team, abbr, opp_abbr, home, date, wl, stats=None, ingested=None,
             season_type="Regular Season", season_id=None, league="00"):
    """One team_game_log row; ``stats`` overrides the default box values."""
    box = {"FGM": 40, "FGA": 80, "FG_PCT": 0.5, "FG3M": 10, "FG3A": 30, "FG3_PCT": 0.333,
           "FTM": 15, "FTA": 20, "FT_PCT": 0.75, "OREB": 10, "DREB": 30, "REB": 40, "AST": 20,
           "STL": 7, "BLK": 5, "TOV": 10, "PF": 18, "PTS": 105}
    box.update(stats or {})
    year = date.year if date.month >= 10 else date.year - 1
    matchup = f"{abbr} vs. {opp_abbr}" if home else f"{abbr} @ {opp_abbr}"
    vals = {"SEASON_ID": season_id or f"2{year}", "TEAM_ID": team, "TEAM_ABBREVIATION": abbr,
            "TEAM_NAME": f"Team {abbr}", "GAME_ID": game_id, "GAME_DATE": date, "MATCHUP": matchup,
            "WL": wl, "MIN": 240, **box, "PLUS_MINUS": 0.0, "SEASON_TYPE": season_type,
            "LEAGUE_ID": league, "ingested_at": ingested or BASE_TS}
    return tuple(vals[f.name] for f in TEAM_GAME_LOG.fields)


def game(game_id, date, home, away, home_stats=None, away_stats=None, home_wins=True, **kw):
    """Both rows of one game; teams are (id, abbreviation) pairs."""
    return [team_row(game_id, home[0], home[1], away[1], True, date, "W" if home_wins else "L",
                     home_stats, **kw),
            team_row(game_id, away[0], away[1], home[1], False, date, "L" if home_wins else "W",
                     away_stats, **kw)]


def log_df(spark, rows):
    return spark.createDataFrame(rows, TEAM_GAME_LOG)


__all__ = ["team_row", "game", "log_df", "BOX18"]
