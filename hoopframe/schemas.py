"""Declared schemas of the raw feeds and the column groups used by features.

Raw tables are always read with these schemas so that no type is inferred.
"""

from pyspark.sql import types as T

_L = T.LongType()
_D = T.DoubleType()
_S = T.StringType()
_TS = T.TimestampType()
_DT = T.DateType()


def _struct(fields):
    return T.StructType([T.StructField(name, typ, True) for name, typ in fields])


# Box-score counting columns in the order the team game log delivers them.
BOX18 = [
    "FGM", "FGA", "FG_PCT", "FG3M", "FG3A", "FG3_PCT", "FTM", "FTA", "FT_PCT",
    "OREB", "DREB", "REB", "AST", "STL", "BLK", "TOV", "PF", "PTS",
]
BOX18_DOUBLE = {"FG_PCT", "FG3_PCT", "FT_PCT"}

# The 13 per-game box values that pre-game form averages.
FORM13 = [
    "FGA", "FG_PCT", "FG3A", "FG3_PCT", "FTA", "FT_PCT",
    "OREB", "DREB", "AST", "STL", "BLK", "TOV", "PF",
]
# The six per-game shooting and possession ratios.
RATIO6 = ["AST_PCT", "AST_TO", "OREB_PCT", "DREB_PCT", "EFG_PCT", "TS_PCT"]
FORM19 = FORM13 + RATIO6
# 38 feature columns of the pre-game form table, home block then away block.
FORM_FEATURES = [f"HOME_{c}" for c in FORM19] + [f"AWAY_{c}" for c in FORM19]

# Eleven advanced team ratings attached to games.
RATING11 = [
    "OFF_RATING", "DEF_RATING", "AST_PCT", "AST_TO", "OREB_PCT", "DREB_PCT",
    "TM_TOV_PCT", "EFG_PCT", "TS_PCT", "PACE", "PIE",
]

# Same-game figures used by the linear SVM and the distribution fits.
SVM5 = ["FG_PCT", "FT_PCT", "FG3_PCT", "AST", "REB"]

# Player season attributes carried by top-player tables.
SPEC_ATTRS = [
    "PLAYER_AGE", "MIN", "FGM", "FGA", "FG_PCT", "FG3M", "FG3A", "FG3_PCT",
    "FTM", "FTA", "FT_PCT", "OREB", "DREB", "REB", "AST", "STL", "BLK", "TOV",
    "PF", "PTS", "HEIGHT_CM", "WEIGHT", "SEASON_EXP",
]

TEAM_GAME_LOG = _struct(
    [("SEASON_ID", _S), ("TEAM_ID", _L), ("TEAM_ABBREVIATION", _S), ("TEAM_NAME", _S),
     ("GAME_ID", _S), ("GAME_DATE", _DT), ("MATCHUP", _S), ("WL", _S), ("MIN", _L)]
    + [(c, _D if c in BOX18_DOUBLE else _L) for c in BOX18]
    + [("PLUS_MINUS", _D), ("SEASON_TYPE", _S), ("LEAGUE_ID", _S), ("ingested_at", _TS)]
)

PLAYER_BOX = _struct(
    [("GAME_ID", _S), ("TEAM_ID", _L), ("TEAM_ABBREVIATION", _S), ("TEAM_CITY", _S),
     ("PLAYER_ID", _L), ("PLAYER_NAME", _S), ("START_POSITION", _S), ("COMMENT", _S),
     ("MIN", _S)]
    + [(("TO" if c == "TOV" else c), _D if c in BOX18_DOUBLE else _L) for c in BOX18]
    + [("PLUS_MINUS", _D), ("ingested_at", _TS)]
)

PLAYER_DIRECTORY = _struct(
    [("PERSON_ID", _L), ("DISPLAY_LAST_COMMA_FIRST", _S), ("DISPLAY_FIRST_LAST", _S),
     ("ROSTERSTATUS", _L), ("FROM_YEAR", _S), ("TO_YEAR", _S), ("PLAYERCODE", _S),
     ("TEAM_ID", _L), ("GAMES_PLAYED_FLAG", _S)]
)

PLAYER_BIO = _struct(
    [("PERSON_ID", _L), ("FIRST_NAME", _S), ("LAST_NAME", _S), ("BIRTHDATE", _TS),
     ("SCHOOL", _S), ("COUNTRY", _S), ("HEIGHT", _S), ("WEIGHT", _S), ("SEASON_EXP", _L),
     ("JERSEY", _S), ("POSITION", _S), ("DRAFT_YEAR", _S), ("fetched_at", _TS)]
)

PLAYER_CAREER = _struct(
    [("PLAYER_ID", _L), ("SEASON_ID", _S), ("LEAGUE_ID", _S), ("TEAM_ID", _L),
     ("TEAM_ABBREVIATION", _S), ("PLAYER_AGE", _D), ("GP", _L), ("GS", _L), ("MIN", _D)]
    + [(c, _D if c in BOX18_DOUBLE else _L) for c in
       ["FGM", "FGA", "FG_PCT", "FG3M", "FG3A", "FG3_PCT", "FTM", "FTA", "FT_PCT",
        "OREB", "DREB", "REB", "AST", "STL", "BLK", "TOV", "PF", "PTS"]]
)

TEAM_RATINGS = _struct(
    [("TEAM_ID", _L), ("TEAM_NAME", _S), ("SEASON_ID", _S), ("GP", _L), ("W", _L),
     ("L", _L), ("W_PCT", _D), ("OFF_RATING", _D), ("DEF_RATING", _D), ("NET_RATING", _D),
     ("AST_PCT", _D), ("AST_TO", _D), ("AST_RATIO", _D), ("OREB_PCT", _D), ("DREB_PCT", _D),
     ("REB_PCT", _D), ("TM_TOV_PCT", _D), ("EFG_PCT", _D), ("TS_PCT", _D), ("PACE", _D),
     ("PIE", _D)]
)

TEAMS = _struct(
    [("TEAM_ID", _L), ("ABBREVIATION", _S), ("NICKNAME", _S), ("CITY", _S), ("STATE", _S),
     ("FULL_NAME", _S), ("YEAR_FOUNDED", _L), ("LEAGUE_ID", _S)]
)

SEASONS = _struct(
    [("SEASON_ID", _S), ("SEASON_YEAR", _L), ("PRESEASON_START", _DT),
     ("REGULAR_START", _DT), ("PLAYOFF_START", _DT), ("SEASON_END", _DT)]
)

PLAYOFF_LOG = T.StructType([*TEAM_GAME_LOG.fields, T.StructField("BRACKET_ID", _L)])

PLAYOFF_BRACKET = _struct(
    [("BRACKET_ID", _L), ("SLOT", _L), ("SEASON_ID", _S), ("LEAGUE_ID", _S), ("TEAM1_ID", _L),
     ("TEAM2_ID", _L)]
)

RAW_SCHEMAS = {
    "team_game_log": TEAM_GAME_LOG,
    "player_box": PLAYER_BOX,
    "player_box_fixes": PLAYER_BOX,
    "player_directory": PLAYER_DIRECTORY,
    "player_bio": PLAYER_BIO,
    "player_career": PLAYER_CAREER,
    "team_ratings": TEAM_RATINGS,
    "teams": TEAMS,
    "seasons": SEASONS,
    "playoff_log": PLAYOFF_LOG,
    "playoff_bracket": PLAYOFF_BRACKET,
}
