"""Cleaned inputs shared by the jobs, built from a data folder.

Each function returns a lazy DataFrame; the cleaning rules live in
:mod:`churnwise.sources.ingest`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators.assemble import scored_set
from churnwise.sources.ingest import clean_accounts, clean_price_history
from churnwise.sources.tables import read_table

DEFAULT_MODEL = "gbt_tuned"


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct accounts after the cleaning rules (one row per id)."""
    return clean_accounts(read_table(spark, data_dir, "accounts"))


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct price-history rows."""
    return clean_price_history(read_table(spark, data_dir, "price_history"))


def outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "churn_outcomes")


def labelled_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean accounts inner-joined to their churn outcome."""
    return accounts(spark, data_dir).join(outcomes(spark, data_dir), "id", "inner")


def scored(spark: SparkSession, data_dir: str, model: str | None = DEFAULT_MODEL) -> DataFrame:
    """Current score of each customer for ``model`` joined to its outcome: ``(model_name, id, p, y)``."""
    return scored_set(read_table(spark, data_dir, "churn_scores"), outcomes(spark, data_dir), model)


def population(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the number of distinct account ids."""
    return (
        read_table(spark, data_dir, "accounts")
        .select("id")
        .agg(F.count_distinct("id").alias("population"))
    )
