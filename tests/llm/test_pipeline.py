"""Stages of the corpus pipeline on rows whose ids are missing or repeated."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

WORDS = "river stone letter garden winter paper bridge silver morning window candle market silent harbour".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _sentence(rng: random.Random) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(40))


def _rows(spark, rows: list[tuple[int | None, str | None]]):
    return spark.createDataFrame([(i, text, None, "web", 1) for i, text in rows], SCHEMA)


@pytest.mark.parametrize("stage", [corpus_pipeline.keep_good, corpus_pipeline.drop_toxic])
def test_every_row_is_judged_by_its_own_text(spark, tmp_path, stage):
    rng = random.Random(10)
    # Made-up insults and junk, planted in half of the documents.
    spoil = lambda t: t.replace(" ", " zorgblat ", 3) if stage is corpus_pipeline.drop_toxic else t.replace(" ", "%%% ")
    labelled = [(i, spoil(_sentence(rng)) if i % 2 else _sentence(rng)) for i in range(300)]
    spark.createDataFrame([(i, 1 - i % 2, i % 2) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    clean, bad = _sentence(rng), spoil(_sentence(rng))
    odd = [(None, clean), (None, clean), (None, bad), (900, clean), (900, clean), (900, bad), (901, bad)]
    kept = stage(spark, _rows(spark, labelled + odd), str(tmp_path))
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert Counter((r.doc_id, r.text) for r in kept.where("doc_id is null or doc_id >= 900").collect()) == {(None, clean): 2, (900, clean): 2}


def test_one_row_of_each_group_of_copies_stays(spark, tmp_path):
    rng = random.Random(11)
    one, two, three = (_sentence(rng) for _ in range(3))
    rows = [(None, one), (5, one), (5, one), (4, one + " end"), (5, two), (None, three), (None, three), (None, None), (None, None), (6, "")]
    kept = corpus_pipeline.drop_near_duplicates(spark, _rows(spark, rows), str(tmp_path))
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == {(4, one + " end"): 1, (5, two): 1, (None, three): 1, (None, None): 2, (6, ""): 1}


def test_mixing_meets_its_targets_without_ids(spark, tmp_path):
    rng = random.Random(12)
    rows = [(None if i % 3 else 1, _sentence(rng), None, rng.choice(["a", "b", "c", None]), 1) for i in range(3000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    given, taken = Counter(r[3] for r in rows), Counter(r.source for r in corpus_pipeline.mix_sources(spark, docs, str(tmp_path)).collect())
    # All texts are equally long.  Shares of 3, 1, 2 and 3 ninths of 1.5 times all; what a source cannot take goes to the others.
    sources, weights = ["a", "b", "c", None], {"a": 3, "b": 1, "c": 2, None: 3}
    target, free = {}, list(sources)
    while free:
        rest = 1.5 * len(rows) - sum(target.values())
        share = {k: rest * weights[k] / sum(weights[x] for x in free) for k in free}
        full = [k for k in free if share[k] > 2 * given[k]]
        target |= {k: 2 * given[k] for k in full} if full else share
        free = [k for k in free if k not in target]
    assert all(abs(taken[k] - target[k]) <= 0.03 * target[k] for k in sources)


def test_stages_keep_columns_of_any_name(spark, tmp_path):
    rng = random.Random(14)
    names = ["copies", "cut", "whole", "_size", "size", "row", "_row", "cell", "document", "label", "two words", "a-b", "component_id"]
    texts = [(i, _sentence(rng) if i % 2 else _sentence(rng).replace(" ", "%%% "), None, "web", 1, *range(len(names))) for i in range(80)]
    docs = spark.createDataFrame(texts, f"{SCHEMA}, " + ", ".join(f"`{n}` int" for n in names))
    spark.createDataFrame([(i, i % 2, 1 - i % 2) for i in range(80)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        assert {tuple(r)[5:] for r in kept.collect()} == {tuple(range(len(names)))}
        assert stage(spark, docs.limit(0), str(tmp_path)).collect() == []
    assert corpus_pipeline.encode(spark, docs.limit(0), str(tmp_path)).collect() == []


def test_the_whole_pipeline_on_odd_rows(spark, tmp_path):
    rng = random.Random(15)
    # Made-up junk and insults, which the first two stages drop.
    good = [_sentence(rng) for _ in range(200)]
    texts = good + [_sentence(rng).replace(" ", "%%% ") for _ in range(60)] + [_sentence(rng).replace(" ", " zorgblat ", 4) for _ in range(60)]
    rows = [(i, text, None, "web" if i % 2 else None, 1) for i, text in enumerate(texts)] + [(None, good[0], None, None, None), (3, good[3], None, "web", 1), (None, None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(not 200 <= i < 260), int(i >= 260)) for i in range(320)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    kept = [r.doc_id for r in result.where("doc_id is not null").collect()]
    assert set(kept) <= set(range(260)) and len(set(kept) & set(range(200))) > 180 and len(set(kept) - set(range(200))) < 10
    assert max(Counter(kept).values()) <= 2


def test_encoding_takes_rows_without_an_id(spark, tmp_path):
    rng = random.Random(12)
    docs = _rows(spark, [(None, _sentence(rng)), (1, _sentence(rng)), (1, _sentence(rng)), (None, None)])
    encoded = corpus_pipeline.encode(spark, docs, str(tmp_path)).collect()
    assert sorted((r.doc_id is None, r.n_tokens > 0) for r in encoded) == [(False, True), (False, True), (True, False), (True, True)]
