"""Corpus jobs: each applies one operator to a whole table of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.byte_bpe import encode_and_decode
from churnwise.llm.labelled import labelled_texts
from churnwise.llm.language_model import fit_language_model, score_texts
from churnwise.llm.mixing import count_words, mix_documents, token_targets
from churnwise.llm.near_duplicates import near_duplicate_groups
from churnwise.llm.near_vectors import near_duplicate_vectors
from churnwise.llm.quality import fit_quality, score_quality
from churnwise.llm.token_lengths import context_limits, length_histogram
from churnwise.llm.toxicity import fit_toxicity, score_toxicity
from churnwise.llm.url_rules import judge_urls
from churnwise.sources.storage import cut_lineage

#: Scores from which a document counts as good, and as toxic.
GOOD = 0.3
TOXIC = 0.7
#: Sites whose pages are always taken or left; the longest rule that fits wins.
SITE_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def held_out(doc_id: str, parts: int, part: int) -> Column:
    """Whether a document belongs to the part that labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % parts == part


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes that holds every source at its target."""
    docs = cut_lineage(_table(spark, data_dir, "documents").select(
        "doc_id", F.col("source").cast("string").alias("source"), count_words(F.col("text")).alias("size")
    ))
    targets = token_targets(docs)
    mixed = mix_documents(docs, {"source": targets})
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    return mixed.withColumn("key", key).join(targets, "key").select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"), "source"
    )


def context_limit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals, quantiles and truncation losses of the corpus at every encoded length."""
    return context_limits(length_histogram(_table(spark, data_dir, "documents")))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"), shingle=4)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to take or leave each crawled page, by its URL."""
    return judge_urls(_table(spark, data_dir, "pages"), SITE_RULES)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out to measure it."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    apart = held_out("doc_id", 3, 1)
    labels = _table(spark, data_dir, "labels").select("doc_id", "toxic").where(~apart)
    scores = score_toxicity(docs, fit_toxicity(labelled_texts(docs, labels, "toxic")))
    return scores.select("doc_id", apart.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out to measure it."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    apart = held_out("doc_id", 5, 0)
    labels = _table(spark, data_dir, "labels").select("doc_id", "quality").where(~apart)
    scores = score_quality(docs, fit_quality(docs, labelled_texts(docs, labels, "quality")))
    return scores.select("doc_id", apart.alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= GOOD).cast("int").alias("predicted"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    coded = encode_and_decode(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return coded.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embedding vectors with a cosine of 0.9 or more."""
    return near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; a seventh of the documents is held out from training to measure it."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    apart = held_out("doc_id", 7, 2)
    model = fit_language_model(docs.where(~apart))
    return score_texts(docs, model).select(
        "doc_id", apart.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
