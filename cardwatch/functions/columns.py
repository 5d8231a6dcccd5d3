"""Column expressions shared by every job: time buckets, spend tier, risk rule, money and rates.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# Spend-tier edges: below 10 micro, below 100 small, below 1000 medium, else large.
TIER_EDGES = ((10, "micro"), (100, "small"), (1000, "medium"))
TIER_DEFAULT = "large"

# Risk rule thresholds: HIGH when velocity > 10 and amount > 500;
# MEDIUM when velocity > 5 or amount > 200; else LOW. All bounds are strict.
HIGH_VELOCITY = 10
HIGH_AMOUNT = 500
MEDIUM_VELOCITY = 5
MEDIUM_AMOUNT = 200


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; every other value, null included, passes unchanged."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def hour_bucket(seconds: str | Column) -> Column:
    """Whole elapsed hours, floor(seconds / 3600), as int. Does not wrap at 24; null stays null."""
    return F.floor(_col(seconds) / F.lit(SECONDS_PER_HOUR)).cast("int")


def day_bucket(seconds: str | Column) -> Column:
    """Whole elapsed days, floor(seconds / 86400), as int; null stays null."""
    return F.floor(_col(seconds) / F.lit(SECONDS_PER_DAY)).cast("int")


def hour_of_day(seconds: str | Column) -> Column:
    """Elapsed hour folded onto a 24-hour clock, always in 0..23 (also for negative times)."""
    return F.pmod(F.floor(_col(seconds) / F.lit(SECONDS_PER_HOUR)), F.lit(24)).cast("int")


def amount_bucket(amount: str | Column, edges=TIER_EDGES, default: str = TIER_DEFAULT) -> Column:
    """Spend tier; the first matching edge wins. Negative amounts are the lowest tier and a null
    amount falls through to the default tier."""
    a = _col(amount)
    expr = None
    for edge, label in edges:
        expr = F.when(a < edge, label) if expr is None else expr.when(a < edge, label)
    return expr.otherwise(default)


def risk_score(
    velocity: str | Column,
    amount: str | Column,
    high_velocity: float = HIGH_VELOCITY,
    high_amount: float = HIGH_AMOUNT,
    medium_velocity: float = MEDIUM_VELOCITY,
    medium_amount: float = MEDIUM_AMOUNT,
) -> Column:
    """Rule-based score. A null amount fails both amount tests, so the score is never null."""
    v, a = _col(velocity), _col(amount)
    high = F.coalesce((v > high_velocity) & (a > high_amount), F.lit(False))
    medium = F.coalesce(v > medium_velocity, F.lit(False)) | F.coalesce(a > medium_amount, F.lit(False))
    return F.when(high, "HIGH").when(medium, "MEDIUM").otherwise("LOW")


def money(amount: str | Column, scale: int = 2) -> Column:
    """Amount as an exact decimal, rounded half up to ``scale`` places (whole cents by default)."""
    return _col(amount).cast(f"decimal(18,{scale})")


def _half_up_quotient(numer: Column, denom: Column) -> Column:
    """round(numer / denom) half away from zero, in integers; numer and denom are integral, denom > 0."""
    # Precisions are chosen so that Spark keeps 14 decimals in the quotient: the floor below is
    # exact for any denominator under 10**14.
    n = numer.cast("decimal(24,0)")
    d = denom.cast("decimal(19,0)")
    q = F.floor((F.abs(n) * 2 + d).cast("decimal(24,0)") / (d * 2).cast("decimal(19,0)"))
    return F.when(n < 0, -q).otherwise(q)


def exact_ratio(numer: str | Column, denom: str | Column, factor: int = 1, scale: int = 4) -> Column:
    """factor * numer / denom rounded half up to ``scale`` decimals, computed exactly.

    ``numer`` is an integral count or sum, ``denom`` a count. The result is null when the
    denominator is 0 or null, and is a ``decimal(38, scale)``.
    """
    n, d = _col(numer), _col(denom)
    unit = 10**scale
    q = _half_up_quotient(n.cast("decimal(38,0)") * F.lit(factor * unit), d)
    return F.when(d > 0, (q / F.lit(unit)).cast(f"decimal(38,{scale})"))


def rate_pct(frauds: str | Column, labelled: str | Column, scale: int = 4) -> Column:
    """100 * frauds / labelled, half up to four decimals; null when nothing is labelled."""
    return exact_ratio(frauds, labelled, factor=100, scale=scale)


def exact_mean(total: str | Column, count: str | Column, scale: int = 2) -> Column:
    """Mean of decimals with ``scale`` places, total / count, half up at the same scale.

    ``total`` must be a decimal with exactly ``scale`` places (a money sum); null when count is 0.
    """
    t, n = _col(total), _col(count)
    unit = 10**scale
    units = (t * F.lit(unit)).cast("decimal(38,0)")
    q = _half_up_quotient(units, n)
    return F.when(n > 0, (q / F.lit(unit)).cast(f"decimal(38,{scale})"))


def count_where(cond: Column) -> Column:
    """Rows for which ``cond`` is true (null counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def key_struct(cols: list[str]) -> Column:
    """A struct whose natural order is ascending on ``cols`` with nulls last.

    Each column becomes (is_null, value): the flag puts nulls last, and a null value is only
    ever compared with another null.
    """
    fields = []
    for i, c in enumerate(cols):
        fields.append(F.col(c).isNull().alias(f"n{i}"))
        fields.append(F.col(c).alias(f"v{i}"))
    return F.struct(*fields)
