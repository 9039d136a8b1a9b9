"""Language model, whitening and manifest against direct calculations on small tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.llm import language_model, manifest, whitening

WORDS = "river stone letter garden winter paper bridge silver morning window candle market".split()


def _tokens(text: str | None) -> list[str | None]:
    return [*(text or "").lower().split(), None]


def test_base_scores_match_counts_and_probabilities_sum_to_one(spark):
    rng = random.Random(1)
    texts = [None, "", "  ", "River RIVER river", *(" ".join(rng.choice(WORDS) for _ in range(rng.randrange(60))) for _ in range(300))]
    docs = spark.createDataFrame([(i if i % 5 else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n string")
    model = language_model.fit_language_model(docs)
    counts = Counter(w for t in texts for w in _tokens(t))
    assert (model.tokens, model.distinct) == (sum(counts.values()), len(counts))
    # Every known word, the end, and an unseen word after the end of a text, each as a text of its own.
    asked = [*(w for w in counts if w), None, "never-seen", "river never-seen stone"]
    rows = language_model.score_texts(spark.createDataFrame([(i, t) for i, t in enumerate(asked)], "doc_id long, text string"), model).collect()
    for row in rows:
        own = _tokens(asked[row.doc_id])
        assert (row.n_tokens, row.n_known) == (len(own), sum(w in counts for w in own))
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (model.tokens + model.distinct + 1)) for w in own))
        assert row.score < 0
    assert 10 ** model.log_chance.astype(float) @ np.ones(len(model.log_chance)) == pytest.approx(1, abs=1e-4)
    assert language_model.score_texts(docs.limit(0), model).collect() == []
    assert len(language_model.score_texts(docs, language_model.fit_language_model(docs.limit(0))).collect()) == len(texts)


def test_the_model_learns_which_word_follows_which(spark):
    rng = random.Random(2)

    def text() -> str:
        place = rng.randrange(12)
        return " ".join(WORDS[(place + k + (rng.random() < 0.1)) % 12] for k in range(40))

    docs = lambda n: spark.createDataFrame([(i, text()) for i in range(n)], "doc_id long, text string")
    scores = language_model.score_texts(docs(50), language_model.fit_language_model(docs(500))).toPandas()
    # A dozen equally frequent words cost log10(12) each; the right next one is nearly certain.
    assert (scores.base_score / scores.n_tokens).mean() < -1.0 and (scores.score / scores.n_tokens).mean() > -0.45


def test_contrastive_training_finds_the_conditional_shares():
    pairs = np.random.default_rng(3).integers(1, 30, (12, 12)) * 1000.0
    scores = language_model.contrastive_fit(pairs)
    chances = np.exp(scores) / np.exp(scores).sum(axis=1, keepdims=True)
    assert np.abs(chances - pairs / pairs.sum(axis=1, keepdims=True)).max() < 0.01


def test_whitened_vectors_match_a_direct_decomposition(spark):
    random_ = np.random.default_rng(4)
    values = np.floor(64 * random_.standard_normal((500, 6)) @ random_.standard_normal((6, 6))).astype(int) + 1_000_000
    values[:, 5] = 2 * values[:, 1] - values[:, 2]  # one direction without variance
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(900, None), (901, []), (902, [1, None, 2, 3, 4, 5]), (903, [1, 2])] + [(0, values[0].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<long>")
    got = whitening.whitened_coordinates(table).toPandas()
    kept = np.vstack([values, values[:1]])
    n, centred = len(kept), kept - kept.mean(axis=0)
    eigenvalues = np.linalg.eigvalsh(centred.T @ centred / n)[::-1][:5]
    assert len(got) == n * 5 and set(got.vec_id) == set(range(500)) and got.identity_error.max() < 1e-9
    assert got[got.vec_id == 7].explained.to_numpy() == pytest.approx(eigenvalues / eigenvalues.sum())
    deviation = {i: sum((n * int(x) - int(s)) ** 2 for x, s in zip(v, kept.sum(axis=0))) for i, v in enumerate(values)}
    assert dict(zip(got.vec_id, got.deviation)) == deviation
    whitened = got[got.vec_id != 0].pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    # Distances between whitened vectors do not depend on the components' signs.
    inverse = np.linalg.pinv(centred.T @ centred / n, rcond=1e-12)
    for i, j in ((0, 1), (5, 400)):
        difference = values[i + 1] - values[j + 1]
        assert ((whitened[i] - whitened[j]) ** 2).sum() == pytest.approx(difference @ inverse @ difference, rel=1e-6)
    assert whitening.whitened_coordinates(table.limit(0)).collect() == []


def test_factor_and_rotation_keep_small_eigenvalues():
    matrix = np.diag([1e8, 1.0, 1e-6, 0.0])
    order, factor = whitening.pivoted_cholesky(matrix)
    norms = np.linalg.norm(whitening.orthogonal_columns(factor), axis=0)
    assert sorted(norms**2, reverse=True)[:3] == pytest.approx([1e8, 1.0, 1e-6])


def _direct_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root and every leaf's proof, level by level."""
    paths: list[list[tuple[str, str]]] = [[] for _ in nodes]
    stride = 1
    while len(nodes) > 1:
        for leaf, path in enumerate(paths):
            at = leaf // stride
            run = nodes[at // 16 * 16 : at // 16 * 16 + 16]
            path.append(("".join(run[: at % 16]), "".join(run[at % 16 + 1 :])))
        nodes = [hashlib.sha256("".join(nodes[i : i + 16]).encode()).hexdigest() for i in range(0, len(nodes), 16)]
        stride *= 16
    return nodes[0], paths


def test_proofs_match_trees_hashed_directly(spark):
    # The largest group needs three pieces of the log, so its proofs cross from one to the next.
    sizes = {None: 1, "": 16, "b": 17, "É": 300, "big": 2 * 4096 + 1}
    rows = [(i, source) for source, n in sizes.items() for i in range(n)]
    random.Random(5).shuffle(rows)
    digest = lambda i, source: hashlib.sha256(f"{i}{source}".encode()).hexdigest()
    records = spark.createDataFrame([(i, source, digest(i, source), i) for i, source in rows], "doc_id long, source string, leaf string, index long")
    got = manifest.prove_records(records).withColumn("folded", manifest.folded(F.col("leaf"), F.col("proof"))).collect()
    keys = sorted(sizes, key=lambda k: (k is not None, (k or "").encode()))
    trees = {k: _direct_tree([digest(i, k) for i in range(sizes[k])]) for k in keys}
    root, tops = _direct_tree([trees[k][0] for k in keys])
    assert Counter((r.doc_id, r.source) for r in got) == Counter(rows)
    for row in got:
        subroot, paths = trees[row.source]
        assert (row.subroot, row.root, row.folded, row["index"]) == (subroot, root, root, row.doc_id)
        assert [tuple(run) for run in row.proof] == paths[row.doc_id] + tops[keys.index(row.source)]


def test_manifests_of_repeated_single_and_missing_records(spark):
    schema = "doc_id long, source string, leaf string, proof int"
    got = manifest.prove_records(spark.createDataFrame([(None, "a", "0" * 64, 1), (1, "a", "1" * 64, 1), (1, "a", "1" * 64, 1)], schema))
    folded = got.select("root", manifest.folded(F.col("leaf"), F.col("proof")).alias("folded")).collect()
    assert len(folded) == 3 and all(r.root == r.folded for r in folded)
    single = manifest.prove_records(spark.createDataFrame([(1, None, "0" * 64, 1)], schema)).first()
    assert (single.subroot, single.root, single.proof) == ("0" * 64, "0" * 64, [])
    assert manifest.prove_records(spark.createDataFrame([], schema)).collect() == []


def test_every_node_stands_at_its_position():
    for leaves, levels in ((1, 0), (5, 1), (16, 1), (17, 2), (300, 3), (4096, 3), (1, 3), (257, 3)):
        nodes = [str(i) for i in range(leaves)]
        log = manifest.completed(nodes, levels)
        at = [manifest.positions(level, leaves, levels) for level in range(levels + 1)]
        assert sorted(np.concatenate(at)) == list(range(len(log)))
        for level in range(levels + 1):
            assert [log[p] for p in at[level]] == nodes
            nodes = [hashlib.sha256("".join(nodes[i : i + 16]).encode()).hexdigest() for i in range(0, len(nodes), 16)]


def test_record_digests_tell_nulls_and_borders_apart(spark):
    rows = [(1, "é", None), (1, None, "é"), (None, "ab", "c"), (None, "a", "bc")]
    got = [r.d for r in spark.createDataFrame(rows, "a long, b string, c string").select(manifest.record_digest(F.col("a"), F.col("b"), F.col("c")).alias("d")).collect()]
    spelled = ["1:12:é-", "1:1-2:é", "-2:ab1:c", "-1:a2:bc"]
    assert got == [hashlib.sha256(s.encode()).hexdigest() for s in spelled]
