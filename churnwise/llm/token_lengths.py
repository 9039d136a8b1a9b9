"""Exact token counts for every context limit from a histogram of lengths.

Encoded texts are reduced to their lengths at once, and documents of equal
length share a row.  Running sums over that histogram, which has no more rows
than the longest document has tokens, answer any question on totals, quantiles
and truncation without another pass over the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.byte_bpe import encode_texts
from churnwise.sources.storage import cut_lineage

#: Lengths that are summed up together before sums run across them.
STRIDE = 1024


def length_histogram(docs: DataFrame, ranks_path: str | None = None, text_col: str = "text") -> DataFrame:
    """Return ``n_tokens, documents``: how many texts have each encoded length.
    A null text has length 0.  The counts are stored, so texts are encoded once."""
    encoded = encode_texts(docs.select(F.col(text_col).alias("text")), ranks_path, ids_col="ids")
    return cut_lineage(encoded.groupBy((F.octet_length("ids") / 4).cast("long").alias("n_tokens")).agg(F.count("*").alias("documents")))


def context_limits(histogram: DataFrame) -> DataFrame:
    """Totals at every length that occurs, taken as a context limit.

    ``documents, tokens``: of exactly this length; ``documents_over,
    tokens_over``: of greater length; ``truncated_tokens``: what remains if every
    text is cut at the limit; ``lost_tokens``: what that cuts off; ``quantile``:
    share of documents that fit.

    Sums run within strides of lengths, and from stride to stride over one row
    for each, so no task holds the whole histogram.
    """
    sized = histogram.withColumn("tokens", F.col("n_tokens") * F.col("documents")).withColumn("stride", F.floor(F.col("n_tokens") / STRIDE))
    strides = sized.groupBy("stride").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    after = Window.orderBy(F.desc("stride")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    later = strides.select(
        "stride", *(F.coalesce(F.sum(c).over(after), F.lit(0)).alias(f"{c}_later") for c in "dt"), *(F.sum(c).over(every).alias(f"{c}_all") for c in "dt")
    )
    longer = Window.partitionBy("stride").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    over = {c: F.coalesce(F.sum(c).over(longer), F.lit(0)) for c in ("documents", "tokens")}
    sums = sized.join(later, "stride").withColumn("documents_over", over["documents"] + F.col("d_later")).withColumn("tokens_over", over["tokens"] + F.col("t_later"))
    kept = F.col("t_all") - F.col("tokens_over") + F.col("n_tokens") * F.col("documents_over")
    return sums.select(
        "n_tokens", "documents", "tokens", "documents_over", "tokens_over", kept.alias("truncated_tokens"),
        (F.col("t_all") - kept).alias("lost_tokens"), (1 - F.col("documents_over") / F.col("d_all")).alias("quantile"),
    )
