"""Evaluation of churn scores: confusion counts, metrics, exact and
histogram ROC AUC, ROC curves, threshold sweeps, calibration.

Input is a *scored* table with a score column ``p`` (probability of churn,
nullable) and a 0/1 label ``y``, optionally with grouping columns such as
``model_name`` or ``fold``.

Scale notes.  Metrics at fixed cuts are single conditional aggregates.  The
exact AUC and ROC curve need, for every distinct score, the number of
negatives scored below it.  Instead of one window over all scores of a model
(a single task), scores are first aggregated to distinct values, then grouped
into narrow score buckets: a window over the (small) bucket totals gives each
bucket's offset, and a window inside each bucket finishes the running sum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.operators.stats import exact_quantiles
from churnwise.functions.columns import count_at_or_above, exact_grid, zero_div

# 2**20 buckets over [0, 1]: the bucket table stays around a million rows per
# group, while each bucket spans a score range of about 1e-6.
RANK_BUCKETS = 1 << 20


def _counts(y: str = "y") -> list:
    return [
        F.sum(F.col(y)).cast("long").alias("n1"),
        (F.count(F.lit(1)) - F.sum(F.col(y))).cast("long").alias("n0"),
    ]


def confusion_matrix(scored: DataFrame, threshold: float = 0.5, by: Sequence[str] = ()) -> DataFrame:
    """``(predicted, actual, n)`` for all four cells, empty cells included."""
    s = scored.filter(F.col("p").isNotNull())
    pred = (F.col("p") >= F.lit(float(threshold))).cast("int")
    wide = s.groupBy(*by).agg(
        *[
            F.count_if((pred == a) & (F.col("y") == b)).alias(f"c{a}{b}")
            for a in (0, 1)
            for b in (0, 1)
        ]
    )
    long = wide.select(
        *by,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(a).alias("predicted"), F.lit(b).alias("actual"), F.col(f"c{a}{b}").alias("n"))
                    for a in (0, 1)
                    for b in (0, 1)
                ]
            )
        ).alias("cell"),
    )
    out = long.select(*by, "cell.predicted", "cell.actual", F.col("cell.n").cast("long").alias("n"))
    if not by:
        # A global aggregate always yields one row, so every cell is present even for empty input.
        out = out.withColumn("n", F.coalesce("n", F.lit(0).cast("long")))
    return out


def classification_metrics(
    scored: DataFrame, threshold: float = 0.5, positive: int = 1, by: Sequence[str] = ()
) -> DataFrame:
    """Accuracy, precision, recall and F1 with ``positive`` as the event class;
    a zero denominator gives 0.  Rows with a null score are left out."""
    s = scored.filter(F.col("p").isNotNull())
    event_pred = (F.col("p") >= F.lit(float(threshold))) if positive == 1 else (F.col("p") < F.lit(float(threshold)))
    event_true = F.col("y") == positive
    agg = s.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(event_pred & event_true).alias("tp"),
        F.count_if(event_pred & ~event_true).alias("fp"),
        F.count_if(~event_pred & event_true).alias("fn"),
        F.count_if(~event_pred & ~event_true).alias("tn"),
    )
    precision = zero_div("tp", F.col("tp") + F.col("fp"))
    recall = zero_div("tp", F.col("tp") + F.col("fn"))
    return agg.select(
        *by,
        zero_div(F.col("tp") + F.col("tn"), "n").alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        zero_div(2 * precision * recall, precision + recall).alias("f1"),
    )


def score_value_counts(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., p, n1, n0)`` per distinct non-null score."""
    return scored.filter(F.col("p").isNotNull()).groupBy(*by, "p").agg(*_counts())


def below_counts(value_counts: DataFrame, by: Sequence[str] = (), buckets: int = RANK_BUCKETS) -> DataFrame:
    """Add ``below1``/``below0``: positives and negatives with a strictly lower
    score in the same group, computed with bucketed two-level windows."""
    vc = value_counts.withColumn("bucket", F.floor(F.col("p") * buckets).cast("long"))
    totals = vc.groupBy(*by, "bucket").agg(F.sum("n1").alias("b1"), F.sum("n0").alias("b0"))
    w_b = Window.partitionBy(*by).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by,
        "bucket",
        F.coalesce(F.sum("b1").over(w_b), F.lit(0)).alias("off1"),
        F.coalesce(F.sum("b0").over(w_b), F.lit(0)).alias("off0"),
    )
    joined = vc.join(offsets, [*by, "bucket"], "inner")
    w_s = Window.partitionBy(*by, "bucket").orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    return joined.select(
        *by,
        "p",
        "n1",
        "n0",
        (F.col("off1") + F.coalesce(F.sum("n1").over(w_s), F.lit(0))).alias("below1"),
        (F.col("off0") + F.coalesce(F.sum("n0").over(w_s), F.lit(0))).alias("below0"),
    )


def roc_auc(scored: DataFrame, by: Sequence[str] = (), positive: int = 1) -> DataFrame:
    """Exact ROC AUC per group: the probability that a random event row scores
    above a random non-event row, ties counting one half.  Null when a group
    has only one class.  Also returns ``n``, the rows used."""
    s = scored if positive == 1 else scored.withColumn("y", 1 - F.col("y")).withColumn("p", 1 - F.col("p"))
    ranked = below_counts(score_value_counts(s, by), by)
    agg = ranked.groupBy(*by).agg(
        F.sum(F.col("n1") * (F.col("below0") + 0.5 * F.col("n0"))).alias("num"),
        F.sum("n1").alias("tot1"),
        F.sum("n0").alias("tot0"),
    )
    return agg.select(
        *by,
        (F.col("tot1") + F.col("tot0")).cast("long").alias("n"),
        F.when((F.col("tot1") > 0) & (F.col("tot0") > 0), F.col("num") / (F.col("tot1") * F.col("tot0"))).alias("roc_auc"),
    )


def roc_curve(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """True and false positive rates with ``p >= s`` as positive, at every
    distinct score ``s`` of each group (null when a class is empty)."""
    ranked = below_counts(score_value_counts(scored, by), by)
    totals = ranked.groupBy(*by).agg(F.sum("n1").alias("tot1"), F.sum("n0").alias("tot0"))
    j = ranked.join(totals, list(by), "inner") if by else ranked.crossJoin(totals)
    return j.select(
        *by,
        F.col("p").alias("score"),
        F.when(F.col("tot1") > 0, (F.col("tot1") - F.col("below1")) / F.col("tot1")).alias("tpr"),
        F.when(F.col("tot0") > 0, (F.col("tot0") - F.col("below0")) / F.col("tot0")).alias("fpr"),
    )


def approx_roc_auc(scored: DataFrame, by: Sequence[str] = (), bins: int = 10_000) -> DataFrame:
    """ROC AUC from fixed-width score histograms: one aggregate to at most
    ``bins + 1`` rows per group, then a running sum over that small table.
    Pairs within one bin count as ties, so the error is at most half the share
    of positive-negative pairs that share a bin."""
    s = scored.filter(F.col("p").isNotNull())
    hist = s.groupBy(*by, F.least(F.floor(F.col("p") * bins), F.lit(bins)).cast("long").alias("bin")).agg(*_counts())
    w = Window.partitionBy(*by).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    ranked = hist.withColumn("below0", F.coalesce(F.sum("n0").over(w), F.lit(0)))
    agg = ranked.groupBy(*by).agg(
        F.sum(F.col("n1") * (F.col("below0") + 0.5 * F.col("n0"))).alias("num"),
        F.sum("n1").alias("tot1"),
        F.sum("n0").alias("tot0"),
    )
    return agg.select(
        *by,
        (F.col("tot1") + F.col("tot0")).cast("long").alias("n"),
        F.when((F.col("tot1") > 0) & (F.col("tot0") > 0), F.col("num") / (F.col("tot1") * F.col("tot0"))).alias("roc_auc"),
    )


def metrics_report(scored: DataFrame, method: str, threshold: float = 0.5) -> DataFrame:
    """Five ``(metric, value, method)`` rows: roc_auc, accuracy, precision, recall, f1."""
    auc = roc_auc(scored).select(F.col("roc_auc"))
    m = classification_metrics(scored, threshold)
    wide = auc.crossJoin(m)
    names = ["roc_auc", "accuracy", "precision", "recall", "f1"]
    return wide.unpivot([], names, "metric", "value").select(
        "metric", F.col("value").cast("double"), F.lit(method).alias("method")
    )


def score_summary_by_class(scored: DataFrame) -> DataFrame:
    """n, mean, median (linear interpolation), sample sd, min and max of the score per class."""
    rows = scored.filter(F.col("p").isNotNull()).select("y", "p", F.coalesce(F.col("y").cast("string"), F.lit("")).alias("class"))
    median = exact_quantiles(rows.select("class", F.col("p").alias("value")), [0.5], ["class"])
    return (
        rows.groupBy("class", F.col("y").alias("actual"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("p").alias("mean"),
            F.stddev_samp("p").alias("sd"),
            F.min("p").alias("min"),
            F.max("p").alias("max"),
        )
        .join(median.select("class", F.col("quantile").alias("median")), "class")
        .select("actual", F.col("rows").alias("n"), "mean", "median", "sd", "min", "max")
    )


def score_histogram(scored: DataFrame, bins: int = 20) -> DataFrame:
    """Counts per equal-width score bin (1-based, p = 1 in the last bin) and
    actual class; all ``bins x 2`` cells are present."""
    spark = scored.sparkSession
    s = scored.filter(F.col("p").isNotNull())
    b = F.least(F.floor(F.col("p") * bins) + 1, F.lit(bins)).cast("int")
    counts = s.groupBy(b.alias("bin"), F.col("y").alias("actual")).agg(F.count(F.lit(1)).alias("n"))
    cells = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(
        spark.createDataFrame([(0,), (1,)], "actual int")
    )
    return (
        F.broadcast(cells)
        .join(counts, ["bin", "actual"], "left")
        .select(
            "bin",
            ((F.col("bin") - 1) / F.lit(float(bins))).alias("bin_low"),
            "actual",
            F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        )
    )


def calibration_table(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Mean score and observed churn rate per non-empty equal-width bin."""
    s = scored.filter(F.col("p").isNotNull())
    b = F.least(F.floor(F.col("p") * bins) + 1, F.lit(bins)).cast("int")
    return s.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("p").alias("mean_score"),
        F.avg(F.col("y").cast("double")).alias("churn_rate"),
    )


def _level_counts(scored: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Rows per (number of thresholds reached, class): at most (k+1) x 2 rows."""
    level = count_at_or_above("p", thresholds)
    return scored.groupBy(level.alias("level"), F.col("y").alias("yy")).agg(F.count(F.lit(1)).alias("n"))


def _threshold_frame(spark, thresholds: Sequence[float]) -> DataFrame:
    return spark.createDataFrame([(i + 1, float(t)) for i, t in enumerate(thresholds)], "idx int, threshold double")


def target_counts(scored: DataFrame, thresholds: Sequence[float] | None = None) -> DataFrame:
    """Per threshold: rows with ``p >= t`` (null never) and the churners among
    them.  One aggregate buckets every row by the highest threshold it reaches;
    the per-threshold totals are then summed on that tiny table."""
    ths = list(thresholds) if thresholds is not None else exact_grid(500, 9500, 500)
    levels = _level_counts(scored, ths)
    tf = _threshold_frame(scored.sparkSession, ths)
    # Both sides are bounded by the number of thresholds: a broadcast is safe.
    j = tf.crossJoin(F.broadcast(levels))
    reached = F.col("level") >= F.col("idx")
    agg = j.groupBy("idx", "threshold").agg(
        F.sum(F.when(reached, F.col("n")).otherwise(0)).cast("long").alias("targeted"),
        F.sum(F.when(reached & (F.col("yy") == 1), F.col("n")).otherwise(0)).cast("long").alias("churners"),
        F.sum(F.when(F.col("yy") == 1, F.col("n")).otherwise(0)).cast("long").alias("positives"),
        F.sum(F.col("n")).cast("long").alias("rows"),
    )
    # Thresholds with no scored rows at all still get a row.
    return tf.join(F.broadcast(agg), ["idx", "threshold"], "left").select(
        "idx",
        "threshold",
        F.coalesce("targeted", F.lit(0).cast("long")).alias("targeted"),
        F.coalesce("churners", F.lit(0).cast("long")).alias("churners"),
        F.coalesce("positives", F.lit(0).cast("long")).alias("positives"),
        F.coalesce("rows", F.lit(0).cast("long")).alias("rows"),
    )


def threshold_sweep(scored: DataFrame, thresholds: Sequence[float] | None = None) -> DataFrame:
    """Targeted, TP, FP, FN, TN, precision, recall and F1 at each threshold;
    a null score is never positive but still counts as an actual row."""
    tc = target_counts(scored, thresholds)
    tp, targeted = F.col("churners"), F.col("targeted")
    fp = targeted - tp
    fn = F.col("positives") - tp
    tn = F.col("rows") - targeted - fn
    precision = zero_div(tp, targeted)
    recall = zero_div(tp, tp + fn)
    return tc.select(
        "threshold",
        targeted.alias("targeted"),
        tp.alias("tp"),
        fp.alias("fp"),
        fn.alias("fn"),
        tn.alias("tn"),
        precision.alias("precision"),
        recall.alias("recall"),
        zero_div(2 * precision * recall, precision + recall).alias("f1"),
    ).orderBy("threshold")


def operating_points(scored: DataFrame, at: Sequence[float] = (0.30, 0.35, 0.40)) -> DataFrame:
    """Targeted, churners caught and churners missed (null scores included) at chosen cuts."""
    tc = target_counts(scored, sorted(at))
    return tc.select(
        "threshold",
        "targeted",
        F.col("churners").alias("churners_caught"),
        (F.col("positives") - F.col("churners")).alias("churners_missed"),
    ).orderBy("threshold")
