"""Scalar Column expressions: id repair, text parsing, labels and ratios."""

from hoopframe.functions.columns import (
    ast_pct,
    ast_to,
    canonical_game_id,
    clock_minutes,
    dreb_pct,
    efg_pct,
    height_cm,
    lookback_bounds,
    oreb_pct,
    parse_number,
    season_from_id,
    season_label,
    season_window_year,
    ts_pct,
    win_flag,
)

__all__ = [
    "ast_pct", "ast_to", "canonical_game_id", "clock_minutes", "dreb_pct", "efg_pct",
    "height_cm", "lookback_bounds", "oreb_pct", "parse_number", "season_from_id",
    "season_label", "season_window_year", "ts_pct", "win_flag",
]
