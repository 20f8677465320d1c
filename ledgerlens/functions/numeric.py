"""Roundings and guarded ratios.

Three rounding rules appear in the jobs and give different answers on ties:

- ``round_half_even``: scale by 10^d, round half to even, scale back. This is how array
  libraries round doubles, so a value such as 0.125 (exactly representable) goes to 0.12.
- ``round_exact``: the exact binary value of the double is rounded to d places, half to even,
  as Python's built-in ``round`` does. 1.235 is stored as 1.23499999..., so it goes to 1.23.
- ``round_half_up``: half away from zero, Spark's ``round``; used on decimals, where the value
  is exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, places: int = 2) -> Column:
    """rint(x * 10^d) / 10^d on doubles."""
    scale = float(10**places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def round_half_up(c: Column | str, places: int = 2) -> Column:
    """Half away from zero (Spark ``round``)."""
    return F.round(_col(c), places)


def round_exact(c: Column | str, places: int = 2) -> Column:
    """Round the exact binary value of a double to ``places`` decimals, ties to even.

    With p = fl(x * 10^d) and e its exact error (Dekker's product, done with a Veltkamp split
    so that no fused multiply-add is needed), x * 10^d = p + e exactly. Every rounding boundary
    n + 0.5 is itself a double, and correct rounding is monotonic, so p lies on the same side of
    every boundary as the exact product unless p is the boundary itself; only then does the sign
    of e decide. The decimal result is returned as the nearest double, r / 10^d.
    """
    x = _col(c)
    k = float(10**places)
    p = x * F.lit(k)
    split = x * F.lit(134217729.0)  # 2^27 + 1
    hi = split - (split - x)
    lo = x - hi
    err = (hi * F.lit(k) - p) + lo * F.lit(k)
    r = F.rint(p)
    tie = F.abs(p - F.floor(p)) == F.lit(0.5)
    rounded = (
        F.when(tie & (err > 0), F.floor(p) + F.lit(1.0))
        .when(tie & (err < 0), F.floor(p))
        .otherwise(r)
    )
    finite = ~F.isnan(x) & (F.abs(x) < F.lit(1e300))
    return F.when(finite, rounded / F.lit(k)).otherwise(x)


def safe_pct_change(cur: Column | str, base: Column | str) -> Column:
    """100 * (cur / base - 1); NULL when either side is NULL or the base is 0."""
    b = _col(base)
    return F.when(b != 0, (_col(cur) / b - F.lit(1.0)) * F.lit(100.0))
