"""Price histories of any size: counts without the joined rows, and months that several tasks write."""

from __future__ import annotations

from churnwise.operators import profiling
from churnwise.operators.assemble import join_history
from churnwise.plans import customer_data
from churnwise.sources.schemas import SCHEMAS
from churnwise.sources.storage import current_version, group_dir


def test_missing_values_are_counted_as_in_the_joined_rows(spark):
    accounts = spark.createDataFrame([("a", None, 1.0), ("b", "x", float("nan")), ("c", None, None)], "id string, channel string, margin double")
    history = spark.createDataFrame([("a", 1, None), ("a", 2, 3.0), ("a", None, 4.0), ("b", 1, None), ("z", None, None)], "id string, month int, price double")
    found = {r["var"]: r.missing for r in profiling.missing_after_join(accounts, history).collect()}
    joined = profiling.missing_counts(join_history(accounts, history))
    assert found == {r["var"]: r.missing for r in joined.collect()} == {"channel": 4, "margin": 2, "month": 2, "price": 3}


def test_several_tasks_write_a_large_month(spark, tmp_path):
    prices = spark.range(20_000).selectExpr("concat('c', id) AS id", "timestamp'2015-01-01' AS price_date", "rand(1) AS price_p1_var")
    names = [f.name for f in SCHEMAS["price_history"]]
    kinds = {f.name: f.dataType for f in SCHEMAS["price_history"]}
    full = prices.selectExpr("*", *[f"NULL AS {c}" for c in names if c not in prices.columns])
    full.select(*[full[c].cast(kinds[c]).alias(c) for c in names]).write.parquet(str(tmp_path / "price_history.parquet"))
    # Small parts stand for large ones here.
    settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        assert customer_data.ingest_price_history(spark, str(tmp_path)).count() == 20_000
    finally:
        for name in settings:
            spark.conf.unset(name)
    version = current_version(spark, group_dir(spark, str(tmp_path), "clean_price_history"))
    assert len(spark.read.parquet(f"{version}/price_history").inputFiles()) > 1
