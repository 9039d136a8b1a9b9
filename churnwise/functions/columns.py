"""Column expressions shared by every operator.

All helpers return ``pyspark.sql.Column`` objects so they stay inside
whole-stage code generation; nothing here runs Python per row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Risk tiers of the campaign reports and the dashboard: lower cut of each tier,
# lowest tier first.  A score equal to a cut belongs to the higher tier.
RISK_TIER_CUTS = (0.15, 0.30, 0.50)
RISK_TIER_NAMES = ("Low Risk", "Medium Risk", "High Risk", "Very High Risk")

# The coarse four-band scheme of the model-comparison study and its cuts.
RISK_BAND_CUTS = (0.2, 0.4, 0.7)
RISK_BAND_NAMES = ("VERY LOW", "LOW RISK", "MEDIUM RISK", "HIGH RISK")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(num: str | Column, den: str | Column) -> Column:
    """``num / den`` with null for a zero denominator (NaN and null propagate)."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def zero_div(num: str | Column, den: str | Column) -> Column:
    """``num / den`` that is 0 when the denominator is 0 (metric convention)."""
    den_c = col_of(den).cast("double")
    return F.when(den_c == 0, F.lit(0.0)).otherwise(F.try_divide(col_of(num).cast("double"), den_c))


def is_missing(c: str | Column, is_double: bool = True) -> Column:
    """Null, or NaN for floating columns."""
    cc = col_of(c)
    return (cc.isNull() | F.isnan(cc)) if is_double else cc.isNull()


def clamp(c: str | Column, lower: str | Column, upper: str | Column) -> Column:
    """Clamp to [lower, upper]; null and NaN stay as they are (``least`` and
    ``greatest`` would skip a null and return a fence, and NaN sorts above every number)."""
    cc, lo, hi = col_of(c), col_of(lower), col_of(upper)
    return F.when(cc < lo, lo).when((cc > hi) & ~F.isnan(cc.cast("double")), hi).otherwise(cc)


def tier(p: str | Column, cuts: Sequence[float], names: Sequence[str]) -> Column:
    """Ordered binning: ``names[i]`` for ``cuts[i-1] <= p < cuts[i]``; null stays null."""
    if len(names) != len(cuts) + 1:
        raise ValueError("need one more name than cuts")
    pc = col_of(p)
    expr = F.when(pc.isNull(), F.lit(None).cast("string"))
    for cut, name in zip(cuts, names[:-1]):
        expr = expr.when(pc < F.lit(float(cut)), F.lit(name))
    return expr.otherwise(F.lit(names[-1]))


def risk_tier(p: str | Column) -> Column:
    return tier(p, RISK_TIER_CUTS, RISK_TIER_NAMES)


def risk_band(p: str | Column) -> Column:
    return tier(p, RISK_BAND_CUTS, RISK_BAND_NAMES)


def status_label(y: str | Column) -> Column:
    yc = col_of(y)
    return F.when(yc == 1, F.lit("Churned")).when(yc == 0, F.lit("Not Churned"))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / micros_per_day).cast("int"))


def exact_grid(start_bp: int, stop_bp: int, step_bp: int) -> list[float]:
    """Thresholds from integer basis points.  ``k / 10000`` is correctly rounded,
    so 3500 gives the same double as the literal 0.35 (no accumulated sum)."""
    return [k / 10000 for k in range(start_bp, stop_bp + 1, step_bp)]


def count_at_or_above(p: str | Column, thresholds: Sequence[float]) -> Column:
    """Number of thresholds that ``p`` reaches (``p >= t``); 0 for null ``p``.
    Thresholds must be ascending, so the count is the index of the highest one met."""
    pc = col_of(p)
    terms = [F.when(pc >= F.lit(float(t)), 1).otherwise(0) for t in thresholds]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def normal_two_sided(z: str | Column) -> Column:
    """Probability that a standard normal variable is at least as far from zero as ``z``; null stays null.

    Up to 3, by the series of the error function, whose terms are all positive; beyond, by the continued fraction of its
    complement, so that small probabilities keep their relative precision."""
    x = F.abs(col_of(z))
    # The integral from 0 to x is density(x) * (x + x^3/3 + x^5/(3*5) + ...).
    start = F.struct(x.alias("term"), x.alias("total"))
    step = lambda s, n: F.struct((s["term"] * x * x / (2 * n + 1)).alias("term"), (s["total"] + s["term"] * x * x / (2 * n + 1)).alias("total"))
    series = F.aggregate(F.sequence(F.lit(1), F.lit(60)), start, step)["total"]
    fraction = F.aggregate(F.sequence(F.lit(100), F.lit(1)), x, lambda below, n: x + n / below)
    density = F.exp(-x * x / 2) * (2 * math.pi) ** -0.5
    return F.when(x <= 3, F.greatest(F.lit(0.0), 1 - 2 * density * series)).when(x > 3, 2 * density / fraction)


def seeded_unit(seed: int | str, key: str | Column, salt: str = "") -> Column:
    """Deterministic draw in [0, 1) from md5(seed:salt:key); the same in any
    engine that has md5, and independent of partitioning."""
    text = F.concat(F.lit(f"{seed}:{salt}:"), col_of(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("double") / float(16 ** 13)


def seeded_hash(seed: int | str, key: str | Column, salt: str = "") -> Column:
    """Deterministic 52-bit integer from md5(seed:salt:key), for total orders."""
    text = F.concat(F.lit(f"{seed}:{salt}:"), col_of(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("long")
