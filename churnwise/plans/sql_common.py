"""Reference SQL (DuckDB dialect) shared by the query definitions.

Each job module keeps, beside its code, a plain SQL statement of what the job
returns, written against views named after the input tables.  The test suite
runs those statements in DuckDB over the same Parquet files and compares the
results with the Spark jobs.  The fragments below are the common building
blocks: the cleaned snapshot, the distinct price rows, the scored set and the
revenue baseline.
"""

from __future__ import annotations

ISO_DATE_SQL = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"
)


def _clean_text(c: str) -> str:
    return f"NULLIF(trim({c}), '') AS {c}"


def _iso_date(c: str) -> str:
    return ISO_DATE_SQL.format(c=c) + f" AS {c}"


# Cleaned snapshot: one row per id, trimmed codes, strict ISO dates.
CLEAN_ACCOUNTS_SQL = f"""
clean_accounts AS (
  SELECT id,
    {_clean_text('activity_new')}, {_clean_text('channel_sales')}, {_clean_text('origin_up')},
    {_clean_text('campaign_disc_ele')},
    cons_12m, cons_gas_12m, cons_last_month, imp_cons,
    {_iso_date('date_activ')}, {_iso_date('date_end')}, {_iso_date('date_first_activ')},
    {_iso_date('date_modif_prod')}, {_iso_date('date_renewal')},
    has_gas, nb_prod_act, num_years_antig, net_margin, margin_gross_pow_ele, margin_net_pow_ele, pow_max,
    forecast_price_energy_p1, forecast_price_energy_p2, forecast_price_pow_p1, forecast_meter_rent_12m,
    forecast_cons_12m, forecast_cons_year, forecast_base_bill_ele, forecast_base_bill_year, forecast_cons,
    forecast_discount_energy
  FROM (SELECT *, row_number() OVER (PARTITION BY id) AS copy_no FROM accounts)
  WHERE copy_no = 1
)"""

DISTINCT_PRICES_SQL = """
distinct_prices AS (SELECT DISTINCT * FROM price_history)"""


def scored_set_sql(model: str | None = "gbt_tuned") -> str:
    """CTE ``scored(model_name, id, p, y)``."""
    where = f"WHERE model_name = '{model}'" if model else ""
    return f"""
current_rows AS (
  SELECT model_name, id, churn_prob FROM (
    SELECT model_name, id, churn_prob,
      row_number() OVER (PARTITION BY model_name, id ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM churn_scores {where})
  WHERE rn = 1
),
scored AS (
  SELECT c.model_name, c.id, c.churn_prob AS p, o.churn AS y
  FROM current_rows c JOIN churn_outcomes o ON c.id = o.id
)"""


BASELINE_SQL = """
baseline AS (
  SELECT a.avg_cons_12m, a.avg_cons_gas_12m, h.avg_price_p1_fix, h.avg_price_p2_fix,
    a.avg_cons_12m * h.avg_price_p1_fix + a.avg_cons_gas_12m * h.avg_price_p2_fix + 70.3 * 12
      AS revenue_per_customer,
    0.919 * (a.avg_cons_12m * h.avg_price_p1_fix + a.avg_cons_gas_12m * h.avg_price_p2_fix + 70.3 * 12)
      AS loss_per_churner
  FROM (SELECT avg(cons_12m) AS avg_cons_12m, avg(cons_gas_12m) AS avg_cons_gas_12m FROM clean_accounts) a,
       (SELECT avg(price_p1_fix) AS avg_price_p1_fix, avg(price_p2_fix) AS avg_price_p2_fix FROM distinct_prices) h
)"""


def thresholds_sql(values: list[str], name: str = "thresholds") -> str:
    rows = ", ".join(f"({v})" for v in values)
    return f"{name} AS (SELECT CAST(t AS DOUBLE) AS threshold FROM (VALUES {rows}) v(t))"


def target_counts_sql(thresholds_cte: str = "thresholds") -> str:
    return f"""
counts AS (
  SELECT t.threshold,
    CAST(count(s.id) AS BIGINT) AS targeted,
    CAST(count(s.id) FILTER (WHERE s.y = 1) AS BIGINT) AS churners
  FROM {thresholds_cte} t LEFT JOIN scored s ON s.p >= t.threshold
  GROUP BY t.threshold
)"""


GRID_SQL = """
grid AS (
  SELECT c.threshold, d.discount_pct, r.success_rate_pct,
    c.targeted AS customers_targeted, c.churners,
    50.0 * c.targeted AS campaign_cost,
    c.churners * (r.success_rate_pct / 100) * b.loss_per_churner AS revenue_saved,
    c.targeted * (r.success_rate_pct / 100) * b.revenue_per_customer * (d.discount_pct / 100) AS discount_cost
  FROM counts c
  CROSS JOIN (SELECT CAST(x AS DOUBLE) AS discount_pct FROM (VALUES (5), (10), (15), (20), (25), (30)) v(x)) d
  CROSS JOIN (SELECT CAST(x AS DOUBLE) AS success_rate_pct FROM (VALUES (30), (40), (50), (60), (70)) v(x)) r
  CROSS JOIN baseline b
),
grid_full AS (
  SELECT threshold, discount_pct, success_rate_pct, customers_targeted, churners, campaign_cost,
    revenue_saved, discount_cost,
    revenue_saved - discount_cost - campaign_cost AS net_benefit,
    CASE WHEN campaign_cost = 0 THEN 0.0
         ELSE (revenue_saved - discount_cost - campaign_cost) / campaign_cost * 100 END AS roi_pct,
    CASE WHEN revenue_saved - discount_cost - campaign_cost > 0
         THEN campaign_cost / ((revenue_saved - discount_cost - campaign_cost) / 12) END AS payback_months
  FROM grid
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes)


GRID_THRESHOLDS = ["0.25", "0.30", "0.35", "0.40"]
GRID_INPUT_SQL = with_ctes(
    CLEAN_ACCOUNTS_SQL,
    DISTINCT_PRICES_SQL,
    scored_set_sql(),
    BASELINE_SQL,
    thresholds_sql(GRID_THRESHOLDS),
    target_counts_sql(),
    GRID_SQL,
)
