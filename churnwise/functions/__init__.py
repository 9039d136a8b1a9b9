"""Column-level helpers: safe arithmetic, tiers, dates, seeded draws and small
closed-form statistics used on aggregated rows."""

from churnwise.functions.columns import (
    RISK_BAND_CUTS,
    RISK_BAND_NAMES,
    RISK_TIER_CUTS,
    RISK_TIER_NAMES,
    clamp,
    count_at_or_above,
    exact_grid,
    is_missing,
    risk_band,
    risk_tier,
    safe_div,
    seeded_hash,
    seeded_unit,
    status_label,
    tier,
    utc_date,
    zero_div,
)

__all__ = [
    "RISK_BAND_CUTS",
    "RISK_BAND_NAMES",
    "RISK_TIER_CUTS",
    "RISK_TIER_NAMES",
    "clamp",
    "count_at_or_above",
    "exact_grid",
    "is_missing",
    "risk_band",
    "risk_tier",
    "safe_div",
    "seeded_hash",
    "seeded_unit",
    "status_label",
    "tier",
    "utc_date",
    "zero_div",
]
