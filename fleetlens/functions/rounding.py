"""Percentages rounded to two decimals exactly as decimal rounding of the binary value.

Spark's ``round`` rounds half up on a decimal conversion and ``bround`` rounds
half even on the already-rounded product, so both disagree with rounding the
exact binary value of ``x`` (1/32 * 100 = 3.125 exactly gives 3.12, while
0.285 - stored just under - gives 0.28). This rebuilds the exact product
``x * 100`` from its floating-point approximation and the rounding error of
that multiplication (Dekker's 1971 splitting), and only uses the error to
break apparent ties.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITTER = 134217729.0  # 2**27 + 1: splits a double into two 26-bit halves


def round_half_even_2(x: Column) -> Column:
    """Round a double to two decimals the way correctly rounded decimal formatting does."""
    p = x * 100.0
    c = x * _SPLITTER
    hi = c - (c - x)
    lo = x - hi
    err = (hi * 100.0 - p) + lo * 100.0  # exact x*100 = p + err
    floor_p = F.floor(p).cast("double")
    is_tie = (p - floor_p) == 0.5
    tie_rounded = (
        F.when(err > 0, floor_p + 1.0)
        .when(err < 0, floor_p)
        .otherwise(F.rint(p))  # an exact tie: half to even
    )
    return F.when(x.isNull(), F.lit(None).cast("double")) \
        .otherwise(F.when(is_tie, tie_rounded).otherwise(F.rint(p)) / 100.0)


def share_pct(part: Column, total: Column) -> Column:
    """``part / total * 100`` rounded to two decimals; 0.0 when the total is 0."""
    return F.when(total == 0, F.lit(0.0)).otherwise(
        round_half_even_2(part.cast("double") / total.cast("double") * 100.0))
