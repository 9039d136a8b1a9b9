"""Training, evaluation and interpretation jobs.

``churn_model_training`` fits the feature recipe on the training side of a
stored stratified split, oversamples churners, trains boosted trees, saves
the recipe and classifier together and publishes hold-out scores and
metrics.  Later jobs (interpretation, scoring, explanations) reload the
saved model and split; when none exists yet for a data folder they run the
training job first.  Each job takes ``(spark, data_dir)``.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.operators import evaluation as ev
from churnwise.operators import features as fe
from churnwise.operators import models as md
from churnwise.operators import sampling as sp
from churnwise.operators import explain as ex
from churnwise.operators.recipe import RecipeState, apply_recipe, fit_recipe
from churnwise.operators.segments import risk_summary as _risk_summary
from churnwise.operators.stats import medians
from churnwise.plans import inputs
from churnwise.plans.feature_jobs import full_base, labelled_base
from churnwise.sources.schemas import NUMERIC_COLUMNS
from churnwise.sources.storage import (
    append_record,
    current_version,
    cut_lineage,
    group_dir,
    publish_tables,
    read_published,
)

SEED = 42
#: What the jobs change in the tuned preset, so that a run takes minutes; pass ``{}`` to train it in full.
SHORTENED = {"maxIter": 60, "maxDepth": 5}
#: Spark jobs that are started side by side, so that small ones fill the cluster.
TOGETHER = 8


def side_by_side(spark: SparkSession, work: Callable, tasks: Iterable) -> list:
    with ThreadPool(TOGETHER) as pool:
        return pool.map(inheritable_thread_target(spark)(work), list(tasks), chunksize=1)


# --- Split ----------------------------------------------------------------------

def _split_root(spark, data_dir):
    return group_dir(spark, data_dir, "split")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled customers split 80/20 within each class by a seeded hash of the
    id, which customers keep as long as their class's size allows; stored."""
    labelled = inputs.labelled_accounts(spark, data_dir).select("id", "churn")
    root = _split_root(spark, data_dir)
    publish_tables(spark, root, {"split": sp.stratified_split(labelled, seed=SEED)})
    return read_published(spark, root, "split")


def holdout_ids(spark: SparkSession, version: str) -> DataFrame:
    """Customers that were held out when this version of a model was trained."""
    return spark.read.parquet(f"{version}/holdout_scores").select("id")


def holdout_rows(spark: SparkSession, version: str) -> DataFrame:
    """The held-out customers of a model with label and price roll-up, as they were when it was trained."""
    return spark.read.parquet(f"{version}/holdout")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five balanced folds within each class of the training side."""
    train = stratified_split(spark, data_dir).filter(F.col("split") == "train")
    return sp.stratified_folds(train, v=5, seed=SEED)


# --- Training ---------------------------------------------------------------------

def train_and_holdout(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    base = labelled_base(spark, data_dir)
    split = stratified_split(spark, data_dir)
    joined = cut_lineage(base.join(split.select("id", "split"), "id"))
    return joined.filter(F.col("split") == "train").drop("split"), joined.filter(F.col("split") == "test").drop("split")


def prepare_training(train_base: DataFrame, k: int = 30) -> tuple[RecipeState, DataFrame]:
    """Fit the recipe on training rows, drop single-valued predictors, and
    return the state with the model-ready training table."""
    state = fit_recipe(train_base, "churn", k)
    table = cut_lineage(apply_recipe(train_base, state))
    varying = table.agg(*[(F.max(c) > F.min(c)).alias(c) for c in state.selected]).first() if state.selected else {}
    state.selected = [c for c in state.selected if varying[c]]
    return state, table.select("id", "churn", *state.selected)


def _model_root(spark, data_dir, name):
    return group_dir(spark, data_dir, f"model_{name}")


def _settings(estimator) -> dict:
    """Every setting of an estimator, for the record of a run."""
    return {param.name: estimator.getOrDefault(param) for param in estimator.params if estimator.hasDefault(param) or estimator.isSet(param)}


@dataclass(frozen=True)
class Prepared:
    """A fitted recipe, the oversampled training rows as model-ready features, and the hold-out as customer rows."""

    state: RecipeState
    table: DataFrame
    holdout: DataFrame


def prepare(train_base: DataFrame, holdout: DataFrame) -> Prepared:
    """Fit everything that comes before a classifier on training rows; models that share them can share the result."""
    state, table = prepare_training(train_base)
    return Prepared(state, cut_lineage(sp.smote(table, state.selected, seed=SEED).drop("synthetic")), holdout)


def train_and_save(
    spark: SparkSession, data_dir: str, name: str, estimator, standardize: bool = False, prepared: Prepared | None = None
) -> tuple[PipelineModel, str]:
    """Fit a classifier and save it with its recipe, its hold-out as customer rows and scores, and a record of the run."""
    given = prepared or prepare(*train_and_holdout(spark, data_dir))
    started = time.time()
    model = md.fit_pipeline(given.table, given.state, estimator, standardize)
    seconds = time.time() - started
    root = _model_root(spark, data_dir, name)
    scored = md.score(model, given.holdout)
    version = publish_tables(
        spark,
        root,
        {
            "holdout": given.holdout,
            "holdout_scores": scored.select(F.col("id"), F.col("y").alias("actual"), F.col("p").alias("probability"), F.col("predicted_class").alias("class")),
        },
        before_marking=lambda version: md.save_model(model, f"{version}/model"),
    )
    run = spark.createDataFrame(
        [(name, version, float(seconds), json.dumps(_settings(estimator)), time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime()))],
        "model_name string, version string, fit_seconds double, preset string, finished_at string",
    )
    append_record(spark, f"{root}/runs", run)
    return model, version


def train(spark: SparkSession, data_dir: str, name: str, prepared: Prepared | None = None) -> tuple[PipelineModel, str]:
    """Fit the model ``name`` on the labels as they are now, and save it."""
    estimators = {
        "gbt_tuned": (lambda: md.gbt("gbt_tuned", SEED, **SHORTENED), False),
        "gbt_quick": (lambda: md.gbt("gbt_quick", SEED), False),
        "forest": (lambda: md.forest(seed=SEED), False),
        "logit": (lambda: md.logistic(), True),
    }
    make, standardize = estimators[name]
    return train_and_save(spark, data_dir, name, make(), standardize=standardize, prepared=prepared)


def trained(spark: SparkSession, data_dir: str, name: str = "gbt_tuned") -> tuple[PipelineModel, str]:
    """The saved model ``name`` for this data folder, trained on first use: for scoring and explaining."""
    version = current_version(spark, _model_root(spark, data_dir, name))
    return train(spark, data_dir, name) if version is None else (md.load_model(f"{version}/model"), version)


def deployed(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, str]:
    """The model that scores customers: the tuned one, or what last beat it in a comparison.

    A comparison holds for the tuned model that it was made with; once that is trained again, the new one is in use."""
    tuned = current_version(spark, _model_root(spark, data_dir, "gbt_tuned"))
    choices = group_dir(spark, data_dir, "deployed_model")
    if tuned is not None and current_version(spark, choices) is not None:
        choice = read_published(spark, choices, "choice").first()
        if choice["against"] == tuned:
            return md.load_model(f"{choice['version']}/model"), choice["version"]
    return trained(spark, data_dir, "gbt_tuned")


def holdout_scores(spark: SparkSession, version: str) -> DataFrame:
    """``(id, y, p, predicted_class)`` of the hold-out that was stored with a model."""
    return spark.read.parquet(f"{version}/holdout_scores").select(
        "id", F.col("actual").alias("y"), F.col("probability").alias("p"), F.col("class").alias("predicted_class")
    )


def churn_model_training(spark: SparkSession, data_dir: str, changes: dict = SHORTENED) -> DataFrame:
    """Train and save the tuned boosted-tree model; five hold-out metrics."""
    _, version = train_and_save(spark, data_dir, "gbt_tuned", md.gbt("gbt_tuned", SEED, **changes))
    scored = spark.read.parquet(f"{version}/holdout_scores").select(F.col("actual").alias("y"), F.col("probability").alias("p"))
    metrics = ev.metrics_report(scored, "gbt_tuned", 0.5)
    root = group_dir(spark, data_dir, "training_metrics")
    publish_tables(spark, root, {"metrics": metrics})
    return read_published(spark, root, "metrics")


def train_gbt_quick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quick boosted-tree preset: five hold-out metrics."""
    return ev.metrics_report(holdout_scores(spark, train(spark, data_dir, "gbt_quick")[1]), "gbt_quick", 0.5)


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest (200 trees, at least 10 rows per leaf, square-root feature sampling): hold-out scores."""
    return holdout_scores(spark, train(spark, data_dir, "forest")[1]).select("id", F.col("p").alias("churn_prob"), "predicted_class")


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised logistic regression on standardised features: coefficients."""
    model, _ = train(spark, data_dir, "logit")
    state = model.stages[0].state()
    lr = md.classifier_stage(model)
    coefs = [float(c) for c in lr.coefficients.toArray()]
    rows = [("(intercept)", float(lr.intercept))] + list(zip(state.selected, coefs))
    return spark.createDataFrame(rows, "term string, coefficient double")


def model_comparison(spark: SparkSession, data_dir: str, threshold: float = 0.35, prepared: Prepared | None = None) -> DataFrame:
    """Logistic regression, random forest and boosted trees on one split, one
    recipe and standardised features: hold-out AUC and metrics at ``threshold``."""
    estimators = {"logit": md.logistic(), "forest": md.forest(seed=SEED), "gbt": md.gbt("gbt_tuned", SEED, **SHORTENED)}
    prepared = prepared or prepare(*train_and_holdout(spark, data_dir))
    parts = []
    for label, estimator in estimators.items():
        _, version = train_and_save(spark, data_dir, f"compared_{label}", estimator, standardize=True, prepared=prepared)
        parts.append(holdout_scores(spark, version).withColumn("model", F.lit(label)))
    allrows = reduce(DataFrame.unionByName, parts)
    auc = ev.roc_auc(allrows, by=["model"]).select("model", "roc_auc")
    m = ev.classification_metrics(allrows, threshold, 1, by=["model"])
    return auc.join(m, "model")


def cross_validate(spark: SparkSession, data_dir: str, v: int = 5) -> DataFrame:
    """Refit recipe, oversampling and boosted trees on four folds, score the
    fifth; mean, n and standard error of four metrics over folds.  The
    out-of-fold predictions are published."""
    train_base, _ = train_and_holdout(spark, data_dir)
    folds = sp.stratified_folds(train_base.select("id", "churn"), v=v, seed=SEED).select("id", "fold")
    with_fold = cut_lineage(train_base.join(folds, "id"))

    def scored(fold: int) -> DataFrame:
        held = with_fold.filter(F.col("fold") == fold).drop("fold")
        given = prepare(with_fold.filter(F.col("fold") != fold).drop("fold"), held)
        model = md.fit_pipeline(given.table, given.state, md.gbt("gbt_tuned", SEED, **SHORTENED))
        return md.score(model, held).withColumn("fold", F.lit(fold))

    preds = reduce(DataFrame.unionByName, side_by_side(spark, scored, range(1, v + 1)))
    root = group_dir(spark, data_dir, "cross_validation")
    publish_tables(spark, root, {"out_of_fold": preds})
    preds = read_published(spark, root, "out_of_fold")
    auc = ev.roc_auc(preds, by=["fold"]).select("fold", "roc_auc")
    m = ev.classification_metrics(preds, 0.5, 1, by=["fold"]).select("fold", "accuracy", "precision", "recall")
    per_fold = auc.join(m, "fold").unpivot(["fold"], ["roc_auc", "accuracy", "precision", "recall"], "metric", "value")
    return per_fold.groupBy("metric").agg(
        F.avg("value").alias("mean"),
        F.count(F.lit(1)).cast("int").alias("n"),
        (F.stddev_samp("value") / F.sqrt(F.count(F.lit(1)))).alias("std_err"),
    )


# --- Interpretation ---------------------------------------------------------------

def holdout_interpretation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the saved model, rescore the stored hold-out, and summarise it by
    risk tier; publishes the scored hold-out, the threshold sweep and the
    top-20 gain importance with percent shares."""
    model, version = trained(spark, data_dir, "gbt_tuned")
    scored = md.score(model, holdout_rows(spark, version))
    summary = _risk_summary(scored)
    root = group_dir(spark, data_dir, "holdout_interpretation")
    publish_tables(
        spark,
        root,
        {
            "risk_summary": summary,
            "scored_holdout": scored,
            "threshold_sweep": ev.threshold_sweep(scored),
            "importance": importance_share(spark, data_dir, shown=20),
        },
    )
    return read_published(spark, root, "risk_summary")


def gain_importance(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Top ``k`` features of the saved boosted trees by share of total split gain."""
    model, version = trained(spark, data_dir, "gbt_tuned")
    names = model.stages[0].state().selected
    detail = md.importance_detail(spark, f"{version}/model", names)
    w = Window.orderBy(F.col("gain").desc(), F.col("feature").asc())
    # One row per feature: a small window.
    return detail.select("feature", F.col("gain").alias("importance"), F.row_number().over(w).cast("int").alias("rank")).filter(
        F.col("rank") <= k
    )


def importance_share(spark: SparkSession, data_dir: str, k: int = 20, shown: int = 15) -> DataFrame:
    """Top-``k`` gain shares restated as percent of their own total; the top ``shown`` rows."""
    top = gain_importance(spark, data_dir, k)
    total = top.agg(F.sum("importance").alias("t"))
    return (
        top.crossJoin(F.broadcast(total))
        .select("feature", "importance", (F.col("importance") / F.col("t") * 100).alias("importance_pct"), "rank")
        .filter(F.col("rank") <= shown)
    )


def tree_importance_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gain, cover and frequency shares per feature from the saved model's node table."""
    model, version = trained(spark, data_dir, "gbt_tuned")
    return md.importance_detail(spark, f"{version}/model", model.stages[0].state().selected)


def holdout_features(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, str, DataFrame]:
    """The saved model and the hold-out rows as model-ready features."""
    model, version = trained(spark, data_dir, "gbt_tuned")
    return model, version, model.stages[0].transform(holdout_rows(spark, version))


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop in hold-out AUC when one feature's values are permuted among hold-out rows."""
    from churnwise.operators.explain import permutation_importance as _perm

    model, _, feats = holdout_features(spark, data_dir)
    return _perm(model, cut_lineage(feats), model.stages[0].state().selected, SEED)


def batch_score_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every current account with the model in use; publish the scored
    table and append a run record with the model version and row count."""
    model, version = deployed(spark, data_dir)
    base = full_base(spark, data_dir).drop("churn")
    scored = md.score(model, base).select("id", F.col("p").alias("churn_prob"), "predicted_class", F.lit("gbt_tuned").alias("model_name"))
    root = group_dir(spark, data_dir, "batch_scores")
    out_version = publish_tables(spark, root, {"scores": scored})
    stored = read_published(spark, root, "scores")
    rows = stored.count()
    run = spark.createDataFrame(
        [(version, out_version, int(rows), time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime()))],
        "model_version string, output_version string, rows long, finished_at string",
    )
    append_record(spark, f"{root}/runs", run)
    return stored


# --- Preparation steps on their own ------------------------------------------------

def drop_zero_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null values of every candidate predictor on the imputed
    training rows; single-valued predictors are not kept."""
    train_base, _ = train_and_holdout(spark, data_dir)
    state = fit_recipe(train_base, "churn", None)
    table = apply_recipe(train_base, state)
    return fe.distinct_value_counts(table, state.candidates).withColumn("kept", F.col("distinct_values") > 1)


def _imputed_from_train(spark: SparkSession, data_dir: str) -> DataFrame:
    acc = inputs.accounts(spark, data_dir).select("id", *[F.col(c).cast("double").alias(c) for c in NUMERIC_COLUMNS])
    split = stratified_split(spark, data_dir).select("id", "split")
    both = acc.join(split, "id")
    med = medians(both.filter(F.col("split") == "train"), NUMERIC_COLUMNS)
    return fe.impute_median(both, med, zero_infinite=False)


def impute_from_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medians fitted on training rows only, applied to training and hold-out rows."""
    return _imputed_from_train(spark, data_dir).select("id", "split", "cons_12m", "net_margin", "pow_max")


def standardize_from_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores with the training mean and sample deviation (0 when constant)."""
    df = _imputed_from_train(spark, data_dir)
    cols = ["cons_12m", "net_margin", "pow_max"]
    stats = df.filter(F.col("split") == "train").agg(
        *[F.avg(c).alias(f"{c}__m") for c in cols], *[F.stddev_samp(c).alias(f"{c}__s") for c in cols]
    )
    j = df.crossJoin(F.broadcast(stats))
    return j.select(
        "id",
        "split",
        *[
            F.when(F.col(f"{c}__s") > 0, (F.col(c) - F.col(f"{c}__m")) / F.col(f"{c}__s")).otherwise(0.0).alias(f"{c}_z")
            for c in cols
        ],
    )


def encode_nominal_from_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators for the three category columns with levels fitted on training
    rows; values first seen outside training fall into the reserved ``new`` level."""
    acc = inputs.accounts(spark, data_dir).select("id", *fe.ENCODED_COLUMNS)
    split = stratified_split(spark, data_dir).select("id", "split")
    both = acc.join(split, "id")
    levels = fe.fit_levels(both.filter(F.col("split") == "train"), fe.ENCODED_COLUMNS)
    return fe.dummy_encode(both, levels, reserved="new")


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training feature rows plus synthetic churners, in long form."""
    train_base, _ = train_and_holdout(spark, data_dir)
    state, table = prepare_training(train_base)
    over = sp.smote(table, state.selected, seed=SEED)
    return over.select(F.col("id").alias("row_id"), "churn", "synthetic", *state.selected).unpivot(
        ["row_id", "churn", "synthetic"], list(state.selected), "feature", "value"
    )


# --- Shapley explanations ----------------------------------------------------------

def shap_table(spark: SparkSession, data_dir: str, nsim: int = 50) -> DataFrame:
    """Shapley values of the hold-out under the saved model, computed once per
    model version and published; later calls read the stored table."""
    model, version, feats = holdout_features(spark, data_dir)
    root = f"{version}-explanations"
    if current_version(spark, root) is None:
        names = model.stages[0].state().selected
        values = ex.shap_values(model, cut_lineage(feats), names, nsim, SEED)
        publish_tables(spark, root, {"shap_values": values})
    return read_published(spark, root, "shap_values")


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monte Carlo Shapley value of every hold-out row and feature (50 draws)."""
    return shap_table(spark, data_dir)


def customer_risk_drivers(spark: SparkSession, data_dir: str, threshold: float = 0.35, shown: int = 3, nsim: int = 50) -> DataFrame:
    """For every account with a churn probability of at least ``threshold``, the features that raise it most.

    Contributions are Shapley values against all accounts: with those of the features not shown they add up to the
    customer's probability less the mean of all accounts.  Features that lower it are never shown."""
    model, _ = trained(spark, data_dir, "gbt_tuned")
    names = model.stages[0].state().selected
    accounts = cut_lineage(model.stages[0].transform(full_base(spark, data_dir)).select("id", *names))
    scores = cut_lineage(md.score_features(model, accounts).select("id", F.col("p").alias("churn_prob")))
    risky = accounts.join(scores.where(F.col("churn_prob") >= threshold), "id", "left_semi")
    values = cut_lineage(ex.shap_values(model, risky, names, nsim, SEED, background=accounts))
    totals = values.groupBy("id").agg(F.sum("shap_value").alias("total_contribution"))
    # A customer has one row per feature, so its window is small.
    order = Window.partitionBy("id").orderBy(F.desc("shap_value"), "feature")
    top = values.where(F.col("shap_value") > 0).withColumn("position", F.row_number().over(order).cast("int")).where(F.col("position") <= shown)
    return top.join(totals, "id").join(scores, "id").select(
        "id", "position", "churn_prob", "feature", "feature_value", F.col("shap_value").alias("contribution"), "total_contribution"
    )


def shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by mean absolute Shapley value, with the signed mean."""
    return ex.shap_importance(shap_table(spark, data_dir))


def shap_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributions beside feature values for the top 15 features."""
    values = shap_table(spark, data_dir)
    return ex.shap_long(values, ex.shap_importance(values), 15)


def shap_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed attribution against value for the top five features."""
    values = shap_table(spark, data_dir)
    return ex.shap_dependence(ex.shap_long(values, ex.shap_importance(values), 15), 5)


def shap_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether higher values of each top-five feature raise or lower churn risk."""
    values = shap_table(spark, data_dir)
    return ex.shap_direction(ex.shap_long(values, ex.shap_importance(values), 15), 5)


def model_comparison_notebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model-comparison study in one table: the three models compared on the
    hold-out, the top Shapley features and the flat-value ROI of the boosted
    trees, as ``(section, name, metric, value)`` rows."""
    from churnwise.operators.economics import flat_value_roi

    # The explained model shares the preparation with the compared ones, unless it is there already.
    prepared = prepare(*train_and_holdout(spark, data_dir))
    if current_version(spark, _model_root(spark, data_dir, "gbt_tuned")) is None:
        train(spark, data_dir, "gbt_tuned", prepared)
    comp = model_comparison(spark, data_dir, prepared=prepared).unpivot(
        ["model"], ["roc_auc", "accuracy", "precision", "recall", "f1"], "metric", "value"
    ).select(F.lit("comparison").alias("section"), F.col("model").alias("name"), "metric", "value")
    shap = shap_importance(spark, data_dir).filter(F.col("rank") <= 10).select(
        F.lit("shap").alias("section"), F.col("feature").alias("name"), F.lit("mean_abs_shap").alias("metric"),
        F.col("mean_abs_shap").alias("value"),
    )
    roi = flat_value_roi(holdout_scores(spark, trained(spark, data_dir, "gbt_tuned")[1])).select(
        F.lit("flat_value_roi").alias("section"), F.format_number("threshold", 2).alias("name"),
        F.lit("net").alias("metric"), F.col("net").alias("value"),
    )
    return comp.unionByName(shap).unionByName(roi)
