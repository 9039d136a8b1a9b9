"""Corpus operators on small tables with odd rows, against brute force or by round trip."""

from __future__ import annotations

import hashlib
import os
import random
import sys

import pytest
import tiktoken
from pyspark.sql import functions as F

from churnwise.llm import byte_bpe, fingerprints, labelled, mixing, near_duplicates, quality, token_lengths, toxicity

WORDS = "river stone letter garden winter paper bridge silver morning window candle market silent harbour".split()


def _sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(words))


# Odd texts, all made up for the tests.
ODD_TEXTS = [None, "", "   \n", "one", "One", "a b c", "é" * 5000, "\x00 \x1c \u00a0 x", "word " * 30_000, "🙂  🙂 \n\n don't"]


def _documents(spark, texts: list[str | None]):
    rows = [(i, text, "s" + str(i % 3) if i % 7 else None, "en", 5) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string, component long")


def _sets(texts: list[str | None], shingle: int) -> list[set]:
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        runs = {tuple(words[i : i + shingle]) for i in range(len(words) - shingle + 1)}
        sets.append(runs or ({tuple(words)} if words else set()))
    return sets


def _groups(texts: list[str | None], shingle: int) -> list[int]:
    """Smallest index reachable by links, comparing every pair."""
    sets = _sets(texts, shingle)
    lowest = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, one in enumerate(sets):
            for j, other in enumerate(sets):
                if one and other and 100 * len(one & other) >= 80 * len(one | other) and lowest[j] < lowest[i]:
                    lowest[i], changed = lowest[j], True
    return lowest


def test_near_duplicates_match_comparing_every_pair(spark):
    rng = random.Random(1)
    texts = list(ODD_TEXTS)
    for _ in range(6):
        base = _sentence(rng, rng.randrange(5, 90)).split()
        for edits in range(12):
            copy = list(base)
            for _ in range(edits // 3):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(" ".join(copy))
    rows = near_duplicates.near_duplicate_groups(_documents(spark, texts), shingle=4).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(_groups(texts, 4)))
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_large_families_are_cut_into_chunks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CHUNK_DOCUMENTS", 8)
    rng = random.Random(2)
    base = _sentence(rng, 60).split()
    texts = []
    for i in range(60):
        copy = list(base)
        for _ in range(i % 5):
            copy[rng.randrange(60)] = rng.choice(WORDS)
        texts.append(" ".join(copy))
    rows = near_duplicates.near_duplicate_groups(_documents(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(_groups(texts, 5)))


@pytest.mark.parametrize("chunk", [4, 16])
def test_parts_of_a_family_find_each_other(spark, monkeypatch, chunk):
    monkeypatch.setattr(near_duplicates, "CHUNK_DOCUMENTS", chunk)
    rng = random.Random(5)
    text, texts = _sentence(rng, 120).split(), []
    for i in range(120):  # a chain whose ends have little in common, broken in a few places
        for at in rng.sample(range(120), 6 if i % 25 == 0 else 2):
            text[at] = _sentence(rng, 1)
        texts += [" ".join(text)] * (1 + (i == 40) * 20)
    rng.shuffle(texts)
    expected = _groups(texts, 5)
    assert 2 < len(set(expected)) < 60
    rows = near_duplicates.near_duplicate_groups(_documents(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(expected))


def test_sketch_agreement_estimates_similarity():
    import numpy as np

    values = np.sort(near_duplicates.mix(np.arange(1500, dtype=np.uint64)))
    one, other = near_duplicates.mix(np.arange(1000, dtype=np.uint64)), near_duplicates.mix(np.arange(500, 1500, dtype=np.uint64))
    sets = near_duplicates.ShingleSets(np.array([0, 1000, 2000, 2003, 2003]), np.concatenate([one, other, values[:3]]))
    sketch = near_duplicates.similarity_sketch(sets, 512)
    assert abs((sketch[0] == sketch[1]).mean() - 1 / 3) < 0.08
    assert (sketch[2] < sketch[3]).all()  # a set of three fills every coordinate, an empty one none


def test_fingerprints_and_similar_documents(spark):
    rng = random.Random(3)
    base = _sentence(rng, 200)
    texts = [*ODD_TEXTS, base, base, base + " tail", _sentence(rng, 200)]
    docs = _documents(spark, texts)
    prints = [r.p for r in docs.orderBy("doc_id").select(fingerprints.fingerprint("text").alias("p")).collect()]
    assert prints[0] == prints[1] == prints[2] and len(set(map(len, prints))) == 1
    n = len(ODD_TEXTS)
    assert prints[n] == prints[n + 1] != prints[n + 3]
    near = fingerprints.compare_versions(docs.withColumn("same", F.col("text")), "text", ["same", "source"]).collect()
    assert {r.near_same for r in near} == {1.0} and {r.text for r in near} == set(prints)
    assert all(r.near_source < 0.1 for r in near if r.doc_id >= n)
    pairs = {(r.low, r.high): r.similarity for r in fingerprints.similar_documents(docs).collect()}
    assert pairs == {(3, 4): 1.0, (n, n + 2): pytest.approx(196 / 197)}  # "one" and "One" are the same words


def test_similar_documents_match_comparing_every_pair(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CHUNK_DOCUMENTS", 16)
    rng = random.Random(8)
    base = _sentence(rng, 220).split()
    texts = []
    for i in range(70):
        copy = list(base)
        for at in rng.sample(range(220), 2 + i % 2):
            copy[at] = _sentence(rng, 1)
        texts.append(" ".join(copy))
    sets = _sets(texts, 5)
    shares = {(i, j): len(sets[i] & sets[j]) / len(sets[i] | sets[j]) for j in range(70) for i in range(j)}
    expected = {pair: share for pair, share in shares.items() if share >= 0.8}
    assert 100 < len(expected) < len(shares)
    rows = fingerprints.similar_documents(_documents(spark, texts)).collect()
    assert len(rows) == len(expected)
    assert {(r.low, r.high): r.similarity for r in rows} == pytest.approx(expected)


def test_similar_documents_with_missing_and_repeated_ids(spark):
    base = _sentence(random.Random(9), 100)
    rows = [(3, base), (2, base), (None, base), (2, base + " a"), (None, base + " b"), (None, None), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    pairs = [(r.low, r.high) for r in fingerprints.similar_documents(docs).collect()]
    assert sorted(pairs, key=str) == [(2, 2), (None, 2), (None, 2)]
    copies = [tuple(r) for r in fingerprints.exact_copies(docs).collect()]
    assert sorted(copies, key=str) == [(2, 2), (2, 2), (3, 2), (7, 7), (None, 2), (None, 7), (None, None)]


def test_byte_bpe_encodes_like_the_public_library_and_decodes_back(spark):
    tokens = byte_bpe.read_ranks(byte_bpe.default_ranks_path())
    expected = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    space = [f"a{c} b {c}c{c}{c} d" for c in " \t\n\r\x0b\x0c\x1c\x1f\x85\xa0\u2003\u3000\u200b"]
    texts = [*(t for t in ODD_TEXTS), *space, " lead", "trail ", "x  y", "it's 's 12 34", "<|endoftext|>"]
    docs = _documents(spark, texts)
    apart, together = byte_bpe.decode_ids(byte_bpe.encode_texts(docs)).collect(), byte_bpe.encode_and_decode(docs).collect()
    assert len(apart) == len(together) == len(texts)
    for row in apart + together:
        text = texts[row.doc_id] or ""
        assert memoryview(bytes(row.token_ids)).cast("I").tolist() == expected.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_remembered_words_stay_within_their_bytes():
    codec = byte_bpe.ByteBpe(byte_bpe.read_ranks(byte_bpe.default_ranks_path()))
    rng = random.Random(9)
    for _ in range(20):
        long = ["".join(rng.choice("abcdefgh") for _ in range(20_000)) for _ in range(5)]
        short = [str(rng.randrange(10**12)) for _ in range(30_000)]
        texts = [" ".join(long), " ".join(short)]
        assert [codec.decode(ids).decode() for ids in codec.encode(texts)] == texts
        held = sum(sys.getsizeof(k) + sys.getsizeof(v) for known in (codec._words, codec._cuts) for k, v in known.items())
        assert held <= codec.remembered_bytes <= byte_bpe.REMEMBERED_BYTES + (16 << 20)
        assert max(map(len, codec._words)) <= byte_bpe.REMEMBERED_LENGTH


def test_context_limits_match_direct_sums(spark):
    lengths = [0, 0, 3, 3, 7, 1500, 1500, 90_000]
    histogram = spark.createDataFrame([(n,) for n in lengths], "n_tokens long").groupBy("n_tokens").agg(F.count("*").alias("documents"))
    for row in token_lengths.context_limits(histogram).collect():
        assert row.truncated_tokens == sum(min(n, row.n_tokens) for n in lengths)
        assert row.lost_tokens == sum(lengths) - row.truncated_tokens
        assert row.quantile == pytest.approx(sum(n <= row.n_tokens for n in lengths) / len(lengths))
        assert row.tokens_over == sum(n for n in lengths if n > row.n_tokens)
    assert token_lengths.context_limits(histogram.limit(0)).collect() == []


def test_mixing_meets_targets(spark):
    rng = random.Random(4)
    docs = spark.createDataFrame(
        [(i, rng.choice(["a", "b", "c", "d", None]), rng.choice(["en", "fr"]), rng.randrange(0, 900)) for i in range(4000)],
        "doc_id long, source string, lang string, size long",
    )
    targets = mixing.token_targets(docs)
    by_key = {r.key: r for r in targets.collect()}
    assert sum(r.target for r in by_key.values()) == pytest.approx(1.5 * sum(r.source_size for r in by_key.values()))
    # Weights 3, 1, 2, 3, 1 in order, null last; sources of weight 3 stop at twice their size.
    assert all(by_key[k].target == 2 * by_key[k].source_size for k in ("=a", "=d"))
    assert by_key["=c"].target == pytest.approx(2 * by_key["=b"].target) and by_key[""].target == by_key["=b"].target
    mixed = mixing.mix_documents(docs, {"source": targets}).collect()
    for key, row in by_key.items():
        taken = sum(r.copies * r["size"] for r in mixed if (("=" + r.source) if r.source else "") == key)
        assert taken == pytest.approx(row.target, rel=0.005)
    assert {r.copies for r in mixed} <= {0, 1, 2}
    again = mixing.mix_documents(docs.repartition(5), {"source": targets}).collect()
    assert {r.doc_id: r.copies for r in again} == {r.doc_id: r.copies for r in mixed}


def test_balance_meets_targets_of_two_columns_at_once(spark, monkeypatch):
    monkeypatch.setattr(mixing, "TOLERANCE", 1e-4)
    cells = spark.createDataFrame([("a", "x", 100.0), ("a", "y", 300.0), ("b", "x", 200.0), ("b", "y", 50.0)], "p string, q string, size double")
    wanted = {
        "p": spark.createDataFrame([("a", 300.0), ("b", 250.0)], "key string, target double"),
        "q": spark.createDataFrame([("x", 320.0), ("y", 230.0)], "key string, target double"),
    }
    rows = mixing.balance(cells, wanted).collect()
    for column, table in wanted.items():
        for key, target in table.collect():
            assert sum(r["size"] * r.rate for r in rows if r[column] == key) == pytest.approx(target, rel=1e-3)


def test_mixing_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, size long")
    assert mixing.mix_documents(docs, {"source": mixing.token_targets(docs)}).collect() == []


@pytest.mark.parametrize("kind", ["toxicity", "quality"])
def test_classifiers_tell_held_out_documents_apart(spark, kind):
    rng = random.Random(5)
    # Made-up insults and junk, planted in half of the documents.
    planted = (lambda t: t.replace(" ", " zorgblat ", 3)) if kind == "toxicity" else (lambda t: t.replace(" ", "%%% "))
    texts = [planted(_sentence(rng, 40)) if i % 2 else _sentence(rng, 40) for i in range(400)]
    docs = _documents(spark, texts + ODD_TEXTS)
    marked = F.col("doc_id") % 2 == 1
    train = docs.where("doc_id < 200").withColumn("label", (marked if kind == "toxicity" else ~marked).cast("int"))
    if kind == "toxicity":
        rows = toxicity.score_toxicity(docs, toxicity.fit_toxicity(train, label_col="label")).collect()
        right = [(r.toxicity >= 0.7) == (r.doc_id % 2 == 1) for r in rows if 200 <= r.doc_id < 400]
        passage = next(r for r in rows if r.doc_id == 201).passages
        assert any("zorgblat" in texts[201][p.start : p.start + p.length] for p in passage)
    else:
        rows = quality.score_quality(docs, quality.fit_quality(docs, train, label_col="label")).collect()
        right = [(r.quality >= 0.3) == (r.doc_id % 2 == 0) for r in rows if 200 <= r.doc_id < 400]
    assert sum(right) / len(right) > 0.95
    assert len(rows) == len(texts) + len(ODD_TEXTS)


def test_good_texts_alone_teach_quality(spark):
    rng = random.Random(7)
    # Made-up junk makes up 30 % of the documents; none of it is labelled.
    junk = [i % 10 < 3 for i in range(2000)]
    docs = _documents(spark, [_sentence(rng, 40).replace(" ", "%%% ") if bad else _sentence(rng, 40) for bad in junk])
    trusted = docs.where("doc_id < 800 and doc_id % 10 >= 3").withColumn("quality", F.lit(1))
    model = quality.fit_quality(docs, trusted)
    assert model.prior == pytest.approx(0.7, abs=0.05)
    found = [(r.quality < 0.3) == junk[r.doc_id] for r in quality.score_quality(docs, model).collect()]
    assert sum(found) / len(found) > 0.97


def test_equal_texts_are_equally_toxic_whatever_stands_before_them(spark):
    rng = random.Random(13)
    # A made-up insult, planted in half of the documents.
    train = _documents(spark, [("zorgblat " if i % 2 else "") + _sentence(rng, 20) for i in range(200)]).withColumn("toxic", F.col("doc_id") % 2)
    docs = _documents(spark, ["zorgblat"] * 50 + ["harmless"]).coalesce(1)
    scores = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(train)).collect()}
    assert len({scores[i] for i in range(50)}) == 1 and scores[0] > scores[50]


def test_classifiers_without_labels_give_a_half(spark):
    docs = _documents(spark, ["some text", None])
    none = docs.limit(0).withColumn("toxic", F.lit(1)).withColumn("quality", F.lit(1))
    assert {r.toxicity for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(none)).collect()} == {0.5}
    assert {r.quality for r in quality.score_quality(docs, quality.fit_quality(docs, none)).collect()} == {0.5}


def test_labels_are_bounded_and_count_once(spark):
    docs = _documents(spark, ["a"] * 2000)
    labels = spark.createDataFrame([(i, i % 2 if i % 5 else None, "x") for i in [*range(3000), *range(3000)]], "doc_id long, toxic int, text string")
    assert labelled.labelled_texts(docs, labels, "toxic").count() == 1600
    few = labelled.labelled_texts(docs, labels, "toxic", most=600)
    assert 300 < few.count() < 500 and few.columns == ["doc_id", "text", "toxic"]


def test_near_copies_share_one_vote(spark):
    kin = [1] * 1500 + [2] * 2 + list(range(10, 1510))
    rows = spark.createDataFrame([(i, "x", i % 2, k) for i, k in enumerate(kin)], "spread long, text string, label long, kin long")
    votes = toxicity._with_votes(rows, len(kin)).groupBy("vote").count().collect()
    assert {round(1 / r.vote): r["count"] for r in votes} == {1500: 1500, 2: 2, 1: 1500}


def test_maximal_segments_match_their_definition():
    import numpy as np

    assert [(a, b) for a, b, _ in toxicity.maximal_segments(np.array([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5]))] == [(0, 1), (2, 3), (4, 11)]
    assert toxicity.maximal_segments(np.array([-1.0, -2.0])) == []


def test_digest_of_an_empty_text_is_that_of_nothing(spark):
    row = byte_bpe.encode_texts(_documents(spark, [None])).select(F.sha2("token_ids", 256).alias("d")).first()
    assert row.d == hashlib.sha256(b"").hexdigest()


def test_default_ranks_path_follows_the_environment(monkeypatch):
    monkeypatch.setitem(os.environ, "TOKENIZER_DIR", "/somewhere")
    assert byte_bpe.default_ranks_path() == "/somewhere/byte_bpe_50k.tiktoken"
