"""Scalar column expressions used by the staging and feature jobs.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchside.schema import (
    BRIEF_APPEARANCE,
    FULL_GAME,
    NO_APPEARANCE,
    PARTIAL_GAME,
    POSITION_CODES,
    POSITION_FORM_THRESHOLDS,
)


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_fill(c: str | Column) -> Column:
    """NULL becomes 0."""
    return F.coalesce(col_(c), F.lit(0))


def home_away(was_home: str | Column) -> Column:
    """'home', 'away', or 'unknown' for a NULL venue."""
    w = col_(was_home)
    return F.when(w, "home").when(~w, "away").otherwise("unknown")


def flag_above(c: str | Column, bound: int) -> Column:
    """True when the value exceeds ``bound``; false for NULL."""
    return F.coalesce(col_(c) > bound, F.lit(False))


def flag_below(c: str | Column, bound: int) -> Column:
    """True when the value is below ``bound``; false for NULL."""
    return F.coalesce(col_(c) < bound, F.lit(False))


def appearance_type(minutes: str | Column) -> Column:
    """Band of an appearance by (zero-filled) minutes."""
    m = col_(minutes)
    return (
        F.when(m >= 60, FULL_GAME)
        .when(m >= 30, PARTIAL_GAME)
        .when(m > 15, BRIEF_APPEARANCE)
        .otherwise(NO_APPEARANCE)
    )


def match_result(was_home: str | Column, home_score: str | Column, away_score: str | Column) -> Column:
    """'win', 'draw' or 'loss' from the player's side; NULL scores give 'loss'."""
    w, h, a = col_(was_home), col_(home_score), col_(away_score)
    won = (w & (h > a)) | (~w & (a > h))
    return F.when(won, "win").when(h == a, "draw").otherwise("loss")


def per_90(points: str | Column, minutes: str | Column) -> Column:
    """Points per 90 minutes of the current row; 0 unless minutes are positive."""
    p, m = col_(points), col_(minutes)
    return F.when(m > 0, p / m * 90.0).otherwise(F.lit(0.0))


def per_game(total: str | Column, games: str | Column) -> Column:
    """A total divided by games; 0 unless games are positive."""
    t, g = col_(total), col_(games)
    return F.when(g > 0, t / g).otherwise(F.lit(0.0))


def as_flag(cond: Column) -> Column:
    """1 when the condition holds, else 0 (also for NULL)."""
    return F.when(cond, 1).otherwise(0).cast("int")


def encode_position(position: str | Column) -> Column:
    """GK 1, DEF 2, MID 3, FWD 4, any other label 0."""
    p = col_(position)
    expr = None
    for label, code in POSITION_CODES.items():
        expr = F.when(p == label, code) if expr is None else expr.when(p == label, code)
    return expr.otherwise(0).cast("int")


def decode_position(code: str | Column) -> Column:
    """Inverse of :func:`encode_position`; other codes give 'Unknown'."""
    c = col_(code)
    expr = None
    for label, value in POSITION_CODES.items():
        expr = F.when(c == value, label) if expr is None else expr.when(c == value, label)
    return expr.otherwise("Unknown")


def above_position_threshold(position: str | Column, form: str | Column) -> Column:
    """1 when the 5-game form beats the position's bar; 0 otherwise and for other labels."""
    p, f = col_(position), col_(form)
    expr = None
    for label, bound in POSITION_FORM_THRESHOLDS.items():
        cond = (p == label) & (f > bound)
        expr = F.when(cond, 1) if expr is None else expr.when(cond, 1)
    return expr.otherwise(0).cast("int")


def value_per_point(price: str | Column, form: str | Column) -> Column:
    """Price over 5-game form when form is positive, else 999; a NULL price gives NULL."""
    v, f = col_(price), col_(form)
    return F.when(f > 0, v.cast("double") / f).otherwise(F.lit(999.0))


def share_pct(part: str | Column, total: str | Column) -> Column:
    """A count as a percentage of a total; NULL when the total is 0."""
    return F.try_divide(col_(part).cast("double"), col_(total)) * 100.0


def period_key(season: str | Column, gameweek: str | Column) -> Column:
    """'season-gameweek' text; a NULL gameweek leaves 'season-'."""
    return F.concat_ws("", col_(season), F.lit("-"), col_(gameweek).cast("string"))


def abbreviate(text: str | Column, width: int = 50) -> Column:
    """The first ``width`` characters, plus '...' when the text is longer."""
    t = col_(text)
    return F.when(F.length(t) > width, F.concat(F.substring(t, 1, width), F.lit("..."))).otherwise(t)


def sorted_id_list(ids: str | Column) -> Column:
    """Aggregate: the distinct ids in ascending numeric order as text joined by ', '."""
    return F.array_join(F.transform(F.array_sort(F.collect_set(col_(ids))), lambda x: x.cast("string")), ", ")


def sorted_text_list(values: str | Column) -> Column:
    """Aggregate: the distinct values sorted ascending and joined by ', '."""
    return F.array_join(F.array_sort(F.collect_set(col_(values))), ", ")
