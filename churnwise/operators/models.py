"""Churn classifiers on Spark ML: training presets, scoring, persistence and
importance read from the saved model's node table.

The fitted feature recipe, the vector assembler and the classifier are saved
together as one ``PipelineModel``, so scoring a new table reapplies exactly
the training statistics.  Oversampling is done before fitting and is never a
stage of the saved model, so it cannot run at scoring time.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators.recipe import FeatureRecipeModel, RecipeState
from churnwise.operators.tree_paths import Tree
from churnwise.sources.storage import new_version, output_root

#: Boosted-tree presets, both with row and column sampling of 0.8 and at least five rows per leaf.
GBT_PRESETS = {
    "gbt_tuned": {"maxIter": 1100, "maxDepth": 14, "stepSize": 0.1},
    "gbt_quick": {"maxIter": 200, "maxDepth": 6, "stepSize": 0.05},
}


def gbt(preset: str = "gbt_tuned", seed: int = 42, **changes: float) -> GBTClassifier:
    """Boosted trees by a preset; ``changes`` replaces single settings.

    Trees are grown one after the other and level by level, each level in a pass over the data, so the time grows
    with trees times depth."""
    return GBTClassifier(
        featuresCol="features",
        labelCol="churn",
        seed=seed,
        cacheNodeIds=False,
        checkpointInterval=10,
        maxBins=64,
        subsamplingRate=0.8,
        featureSubsetStrategy="0.8",
        minInstancesPerNode=5,
        **(GBT_PRESETS[preset] | changes),
    )


def forest(trees: int = 200, min_n: int = 10, depth: int = 10, seed: int = 42) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol="features",
        labelCol="churn",
        numTrees=trees,
        minInstancesPerNode=min_n,
        maxDepth=depth,
        featureSubsetStrategy="sqrt",
        seed=seed,
        cacheNodeIds=True,
    )


def logistic() -> LogisticRegression:
    return LogisticRegression(featuresCol="features", labelCol="churn", regParam=0.0, fitIntercept=True, maxIter=200)


def in_few_parts(train: DataFrame, at_once: int = 1) -> DataFrame:
    """Training rows in as many parts as the cluster has cores for each of ``at_once`` models.

    For every level of a tree each part sums up all nodes, features and bins and sends that on, however few its rows."""
    return train.coalesce(math.ceil(train.sparkSession.sparkContext.defaultParallelism / at_once))


def fit_pipeline(
    train: DataFrame,
    state: RecipeState,
    estimator,
    standardize: bool = False,
) -> PipelineModel:
    """Fit the assembler (and optional scaler) and the estimator on model-ready
    training rows; return the whole scoring pipeline including the recipe."""
    assembler = VectorAssembler(inputCols=list(state.selected), outputCol="raw_features" if standardize else "features", handleInvalid="keep")
    assembled = assembler.transform(in_few_parts(train))
    stages = [FeatureRecipeModel(recipe=state.to_json()), assembler]
    if standardize:
        scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True).fit(assembled)
        assembled = scaler.transform(assembled)
        stages.append(scaler)
    model = estimator.fit(assembled.withColumn("churn", F.col("churn").cast("double")))
    stages.append(model)
    return PipelineModel(stages=stages)


def classifier_stage(model: PipelineModel):
    return model.stages[-1]


def score(model: PipelineModel, base: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``(id, y, p, predicted_class)`` for any fitted pipeline; ``y`` is null when unlabelled."""
    keep = base if "churn" in base.columns else base.withColumn("churn", F.lit(None).cast("int"))
    out = model.transform(keep)
    p = vector_to_array("probability")[1]
    return out.select(
        "id",
        F.col("churn").cast("int").alias("y"),
        p.alias("p"),
        (p >= F.lit(threshold)).cast("int").alias("predicted_class"),
    )


def score_features(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Score a table that already holds the model-ready feature columns."""
    stages = model.stages[1:]
    out = features
    for s in stages:
        out = s.transform(out)
    return out.withColumn("p", vector_to_array("probability")[1])


def save_model(model: PipelineModel, path: str) -> None:
    model.write().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def boosted_trees(model: GBTClassificationModel) -> list[Tree] | None:
    """The trees of a fitted classifier as arrays, or None if it splits on categories.  Reads its nodes as Spark ML saves them."""
    spark = SparkSession.active()
    path = f"{output_root(spark)}/nodes/{new_version()}"
    model.write().save(path)
    nodes = spark.read.parquet(f"{path}/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.leftChild", "nodeData.rightChild", "nodeData.split.*"
    ).toPandas()
    if (nodes["numCategories"] >= 0).any():
        return None
    trees = []
    for number, tree in nodes.sort_values(["treeID", "id"]).groupby("treeID"):
        cuts = np.array([cut[0] if len(cut) else np.nan for cut in tree["leftCategoriesOrThreshold"]])
        value = tree["prediction"].to_numpy() * model.treeWeights[number]
        trees.append(Tree(tree["featureIndex"].to_numpy(), cuts, tree["leftChild"].to_numpy(), tree["rightChild"].to_numpy(), value))
    return trees


def node_table(spark: SparkSession, model_path: str) -> DataFrame:
    """The saved classifier's nodes, one row per node: tree, feature index,
    gain, rows reaching the node and whether it splits."""
    import os

    stages_dir = os.path.join(model_path, "stages") if "://" not in model_path else f"{model_path}/stages"
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(stages_dir)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(st.getPath().getName() for st in fs.listStatus(jpath))
    last = names[-1]
    data = spark.read.parquet(f"{stages_dir}/{last}/data")
    if "treeID" in data.columns:
        nd = data.select("treeID", "nodeData.*")
    else:
        nd = data.select(F.lit(0).alias("treeID"), "nodeData.*")
    return nd.select(
        "treeID",
        F.col("id").alias("node_id"),
        F.col("split.featureIndex").alias("feature_index"),
        "gain",
        F.col("rawCount").alias("rows"),
        (F.col("leftChild") >= 0).alias("is_split"),
    )


def importance_detail(spark: SparkSession, model_path: str, features: Sequence[str]) -> DataFrame:
    """Per feature used in a split: share of total weighted split gain, of rows
    passing through its splits (cover) and of split count (frequency)."""
    nodes = node_table(spark, model_path).filter(F.col("is_split"))
    names = spark.createDataFrame([(i, f) for i, f in enumerate(features)], "feature_index int, feature string")
    per = nodes.groupBy("feature_index").agg(
        F.sum(F.col("gain") * F.col("rows")).alias("g"), F.sum("rows").alias("c"), F.count(F.lit(1)).alias("f")
    )
    tot = per.agg(F.sum("g").alias("tg"), F.sum("c").alias("tc"), F.sum("f").alias("tf"))
    # ``names`` has one row per feature and ``tot`` one row: bounded broadcasts.
    return per.join(F.broadcast(names), "feature_index").crossJoin(F.broadcast(tot)).select(
        "feature",
        (F.col("g") / F.col("tg")).alias("gain"),
        (F.col("c") / F.col("tc")).alias("cover"),
        (F.col("f") / F.col("tf")).alias("frequency"),
    )
