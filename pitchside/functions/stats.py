"""Aggregate expressions: guarded correlation and exact or approximate quantiles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative accuracy of approximate quantiles: 1 / 10,000 of the group size,
# well inside a one-percent rank tolerance.
APPROX_ACCURACY = 10_000


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over rows where both are non-null.

    NULL when either side has zero variance or fewer than two rows, instead of
    the division-by-zero error that ``corr`` raises under ANSI mode.
    """
    x, y = F.col(x) if isinstance(x, str) else x, F.col(y) if isinstance(y, str) else y
    sxy = F.regr_sxy(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    denom = F.sqrt(sxx * syy)
    return F.when(denom > 0, sxy / denom)


def quantiles(c: str | Column, probs: list[float], approximate: bool = False) -> Column:
    """Quantiles of a column as an array.

    Exact quantiles interpolate linearly between order statistics; Spark
    aggregates them partially as (value, count) maps, which stays small for
    columns with few distinct values.  The approximate form uses a mergeable
    sketch whose memory does not grow with the data.
    """
    c = F.col(c) if isinstance(c, str) else c
    if approximate:
        return F.percentile_approx(c.cast("double"), probs, APPROX_ACCURACY)
    return F.percentile(c, F.array(*[F.lit(float(p)) for p in probs]))
