"""From raw documents to encoded training text.

Each stage takes the documents that the stage before it kept.  It is written
to Parquet and read again before the next one starts, so a run survives lost
executors and can be inspected stage by stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.byte_bpe import encode_texts
from churnwise.llm.jobs import GOOD, TOXIC
from churnwise.llm.labelled import labelled_texts
from churnwise.llm.mixing import count_words, mix_documents, token_targets
from churnwise.llm.near_duplicates import near_duplicate_groups
from churnwise.llm.quality import fit_quality, score_quality
from churnwise.llm.toxicity import fit_toxicity, score_toxicity
from churnwise.sources.storage import group_dir, new_version


def _labelled(spark: SparkSession, texts: DataFrame, sf_dir: str, column: str) -> DataFrame:
    return labelled_texts(texts, spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet"), column)


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Each row as one value, to be scored under: ids may be missing or repeated, and every row is decided by itself."""
    return docs.select(F.struct("*").alias("row"), "text")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    texts = docs.select("doc_id", "text")
    model = fit_quality(texts, _labelled(spark, texts, sf_dir, "quality"))
    return score_quality(_whole_rows(docs), model, id_col="row").where(F.col("quality") >= GOOD).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxic passages."""
    texts = docs.select("doc_id", "text")
    model = fit_toxicity(_labelled(spark, texts, sf_dir, "toxic"))
    return score_toxicity(_whole_rows(docs), model, id_col="row").where(F.col("toxicity") < TOXIC).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies (five-word shingles, similarity 0.8): the one with the smallest id.

    Ids may be missing or repeated, so rows are stored with a number of their own first."""
    folder = f"{group_dir(spark, sf_dir, 'numbered_documents')}/{new_version()}"
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")).write.parquet(folder)
    numbered = spark.read.parquet(folder)
    groups = near_duplicate_groups(numbered.select("row", "document.text"), id_col="row").select("row", "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    kept = groups.join(numbered.select("row", "document.doc_id"), "row").groupBy("component_id").agg(F.min_by("row", order).alias("row"))
    return numbered.join(kept, "row", "left_semi").select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their token targets.

    Which documents get another copy depends on id and text together, as ids may be missing or repeated."""
    sized = docs.select(
        F.struct("*").alias("document"), F.xxhash64("doc_id", "text").alias("row"), "source", count_words(F.col("text")).alias("size")
    )
    mixed = mix_documents(sized, {"source": token_targets(sized)}, id_col="row")
    return mixed.select("document", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, as little-endian unsigned 32-bit integers."""
    encoded = encode_texts(docs.select("doc_id", "source", "text")).drop("text")
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; return the last one's result."""
    folder = f"{group_dir(spark, sf_dir, 'corpus_pipeline')}/{new_version()}"
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
