"""Scalar Column expressions.

All are built from native Spark SQL functions so they stay inside whole-stage
code generation. Divisions use ``try_divide`` (a zero or null denominator gives
null) and text is read with ``try_cast`` so malformed values become null
instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GAME_ID_WIDTH = 10


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def canonical_game_id(col="GAME_ID") -> Column:
    """Left-pad a game id with '0' to ten characters; longer ids stay whole."""
    c = _c(col)
    return F.lpad(c, F.greatest(F.length(c), F.lit(GAME_ID_WIDTH)), "0")


def season_from_id(col="SEASON_ID") -> Column:
    """Season start year from a season id such as '22021' (last four characters)."""
    return F.substring(_c(col), -4, 4).try_cast("int")


def season_label(year) -> Column:
    """Season label of a start year: 2021 gives '2021-22', 1999 gives '1999-00', null gives null."""
    y = _c(year)
    return F.when(y.isNotNull(), F.format_string("%d-%02d", y, F.pmod(y + 1, F.lit(100))))


def parse_number(col) -> Column:
    """Text read as a double after trimming; empty or non-numeric text gives null."""
    return F.trim(_c(col)).try_cast("double")


def clock_minutes(col="MIN") -> Column:
    """Clock text 'm:s' as m + s/60; m may read '34.000000'.

    Null when the text is null, has no ':', or either part is empty or not
    numeric. A bare '34' is null, as the box-score convention requires a clock.
    """
    parts = F.split(_c(col), ":", 2)
    m = F.get(parts, 0).try_cast("double")
    s = F.get(parts, 1).try_cast("double")
    return m + s / F.lit(60.0)


def height_cm(col="HEIGHT") -> Column:
    """Height text 'feet-inches' in centimetres; null if missing or malformed."""
    parts = F.split(_c(col), "-", 2)
    feet = F.get(parts, 0).try_cast("double")
    inches = F.get(parts, 1).try_cast("double")
    return feet * F.lit(30.48) + inches * F.lit(2.54)


def win_flag(col="WL") -> Column:
    """1 when the result text is 'W', 0 otherwise, null included."""
    return _c(col).eqNullSafe(F.lit("W")).cast("int")


def ast_pct(ast="AST", fgm="FGM") -> Column:
    """Share of made field goals that were assisted: AST / FGM."""
    return F.try_divide(_c(ast).cast("double"), _c(fgm).cast("double"))


def ast_to(ast="AST", tov="TOV") -> Column:
    """Assist to turnover ratio: AST / TOV."""
    return F.try_divide(_c(ast).cast("double"), _c(tov).cast("double"))


def oreb_pct(oreb="OREB", opp_dreb="OPP_DREB") -> Column:
    """Offensive rebound share: OREB / (OREB + opponent DREB)."""
    o = _c(oreb).cast("double")
    return F.try_divide(o, o + _c(opp_dreb).cast("double"))


def dreb_pct(dreb="DREB", opp_oreb="OPP_OREB") -> Column:
    """Defensive rebound share: DREB / (DREB + opponent OREB)."""
    d = _c(dreb).cast("double")
    return F.try_divide(d, d + _c(opp_oreb).cast("double"))


def efg_pct(fgm="FGM", fg3m="FG3M", fga="FGA") -> Column:
    """Effective field-goal share: (FGM + 0.5 * FG3M) / FGA."""
    return F.try_divide(_c(fgm).cast("double") + F.lit(0.5) * _c(fg3m).cast("double"),
                        _c(fga).cast("double"))


def ts_pct(pts="PTS", fga="FGA", fta="FTA") -> Column:
    """True shooting share: PTS / (2 * (FGA + 0.44 * FTA))."""
    denom = F.lit(2.0) * (_c(fga).cast("double") + F.lit(0.44) * _c(fta).cast("double"))
    return F.try_divide(_c(pts).cast("double"), denom)


def season_window_year(date_col, start_month: int, start_day: int, end_month: int,
                       end_day: int, start_closed: bool, end_closed: bool) -> Column:
    """Start year y of the season window holding a date, else null.

    The window runs from (start_month, start_day) of y to (end_month, end_day)
    of y + 1, each bound open or closed. The box-score window is Oct 1 (closed)
    to Aug 1 (open); the ratings window is Oct 1 to Jun 1, both open.
    """
    d = _c(date_col)
    y = F.year(d)
    cand = F.when(
        (F.month(d) > start_month) | ((F.month(d) == start_month) & (F.dayofmonth(d) >= start_day)),
        y,
    ).otherwise(y - 1)
    start = F.make_date(cand, F.lit(start_month), F.lit(start_day))
    end = F.make_date(cand + 1, F.lit(end_month), F.lit(end_day))
    after = (d >= start) if start_closed else (d > start)
    before = (d <= end) if end_closed else (d < end)
    return F.when(after & before, cand)


def lookback_bounds(as_of, years: int) -> tuple[Column, Column]:
    """Start and end of a look-back of 365 * years days, both as 'MM/dd/yyyy' text."""
    a = F.lit(as_of).cast("date") if not isinstance(as_of, Column) else as_of
    return (F.date_format(F.date_sub(a, 365 * years), "MM/dd/yyyy"),
            F.date_format(a, "MM/dd/yyyy"))
