"""Declared schemas of the input tables.

Reading with a declared schema (rather than inferring one) keeps types stable
across deliveries and lets Parquet scans prune to the columns a job uses.
"""

from __future__ import annotations

from pyspark.sql import types as T

CATEGORY_COLUMNS = ["activity_new", "channel_sales", "origin_up", "campaign_disc_ele"]
DATE_COLUMNS = ["date_activ", "date_end", "date_first_activ", "date_modif_prod", "date_renewal"]

# The 20 numeric customer columns (18 double, 2 int), in table order.
NUMERIC_COLUMNS = [
    "cons_12m",
    "cons_gas_12m",
    "cons_last_month",
    "imp_cons",
    "nb_prod_act",
    "num_years_antig",
    "net_margin",
    "margin_gross_pow_ele",
    "margin_net_pow_ele",
    "pow_max",
    "forecast_price_energy_p1",
    "forecast_price_energy_p2",
    "forecast_price_pow_p1",
    "forecast_meter_rent_12m",
    "forecast_cons_12m",
    "forecast_cons_year",
    "forecast_base_bill_ele",
    "forecast_base_bill_year",
    "forecast_cons",
    "forecast_discount_energy",
]
INT_COLUMNS = ["nb_prod_act", "num_years_antig"]

# The twelve heavy-tailed columns that are clamped to their interquartile fences.
CAPPED_COLUMNS = [
    "cons_12m",
    "cons_gas_12m",
    "cons_last_month",
    "imp_cons",
    "forecast_cons_12m",
    "forecast_cons_year",
    "forecast_cons",
    "forecast_discount_energy",
    "net_margin",
    "margin_gross_pow_ele",
    "margin_net_pow_ele",
    "pow_max",
]

PRICE_COLUMNS = [
    "price_p1_var",
    "price_p2_var",
    "price_p3_var",
    "price_p1_fix",
    "price_p2_fix",
    "price_p3_fix",
]

_D = T.DoubleType()
_S = T.StringType()


def _fields(spec: list[tuple[str, T.DataType]], required: tuple[str, ...] = ()) -> T.StructType:
    return T.StructType([T.StructField(n, t, n not in required) for n, t in spec])


ACCOUNTS_RAW = _fields(
    [("id", _S)]
    + [(c, _S) for c in CATEGORY_COLUMNS]
    + [(c, _D) for c in ["cons_12m", "cons_gas_12m", "cons_last_month", "imp_cons"]]
    + [(c, _S) for c in DATE_COLUMNS]
    + [("has_gas", T.BooleanType()), ("nb_prod_act", T.IntegerType()), ("num_years_antig", T.IntegerType())]
    + [
        (c, _D)
        for c in [
            "net_margin",
            "margin_gross_pow_ele",
            "margin_net_pow_ele",
            "pow_max",
            "forecast_price_energy_p1",
            "forecast_price_energy_p2",
            "forecast_price_pow_p1",
            "forecast_meter_rent_12m",
            "forecast_cons_12m",
            "forecast_cons_year",
            "forecast_base_bill_ele",
            "forecast_base_bill_year",
            "forecast_cons",
            "forecast_discount_energy",
        ]
    ]
)

PRICE_HISTORY = _fields([("id", _S), ("price_date", T.DateType())] + [(c, _D) for c in PRICE_COLUMNS])

CHURN_OUTCOMES = _fields([("id", _S), ("churn", T.IntegerType())])

CHURN_SCORES = _fields(
    [
        ("score_id", T.LongType()),
        ("id", _S),
        ("model_name", _S),
        ("scored_at", T.TimestampType()),
        ("churn_prob", _D),
    ]
)

CAMPAIGNS = _fields(
    [
        ("campaign_id", T.LongType()),
        ("campaign_name", _S),
        ("wave", T.IntegerType()),
        ("discount_pct", _D),
        ("contact_cost", _D),
        ("start_date", T.DateType()),
        ("end_date", T.DateType()),
        ("channel", _S),
    ]
)

RETENTION_PLAYBOOK = _fields(
    [("risk_segment", _S), ("lower_cut", _D), ("discount_strategy", _S), ("campaign_focus", _S)]
)

OFFER_EVENTS = _fields(
    [
        ("event_id", T.LongType()),
        ("id", _S),
        ("campaign_id", T.LongType()),
        ("event_type", _S),
        ("event_time", T.TimestampType()),
        ("ingest_time", T.TimestampType()),
        ("channel", _S),
        ("detail", _S),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "accounts": ACCOUNTS_RAW,
    "price_history": PRICE_HISTORY,
    "churn_outcomes": CHURN_OUTCOMES,
    "churn_scores": CHURN_SCORES,
    "campaigns": CAMPAIGNS,
    "retention_playbook": RETENTION_PLAYBOOK,
    "offer_events": OFFER_EVENTS,
}
