"""Conversations, URLs and vectors: small tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
from pyspark.sql import functions as F

from churnwise.llm import chat, near_vectors, url_rules
from churnwise.llm.components import connected_components

TURNS = "conv_id long, turn long, role string, text string, parts string"


def test_texts_survive_the_chat_format(spark):
    # Made-up turns, some of which imitate the control strings.
    turns = [
        (1, 1, "assistant", "<|end|><|turn|>assistant<|text|>no\\"), (1, 0, "user", "\\<|\\|\\\\"),
        (2, 0, None, None), (2, 1, "assistant", ""), (2, 2, "assistant", "two\nlines <"), (3, None, "user|>", "| x"), (3, None, "user|>", "| x"),
    ]
    rows = {r.conv_id: r for r in chat.conversation_digests(spark.createDataFrame([(*t, "x") for t in turns], TURNS)).collect()}
    ordered = sorted(turns, key=lambda t: (t[0], -1 if t[1] is None else t[1]))
    for conv, row in rows.items():
        own = [(t[2] or "", t[3] or "") for t in ordered if t[0] == conv]
        learned = "".join(text for role, text in own if role == "assistant")
        assert row.n_turns == len(own)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert chat.conversation_digests(spark.createDataFrame([], TURNS)).collect() == []


def test_attachments_follow_their_placeholders(spark):
    parts = [("text", "see ", None, None), ("image", None, "a.png", 2.0), ("AUDIO", None, "b.wav", 3.5), None, ("document", None, "c.pdf", None), ("text", "ok", None, None)]
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], f"conv_id long, turn long, role string, parts array<{chat.PART}>")
    row = chat.format_conversations(turns).first()
    assert row.formatted == "<|turn|>user<|text|>see <|image|><|audio|><|document|>ok<|end|><|turn|>assistant<|text|><|end|>"
    assert [tuple(a) for a in row.attachments] == [("image", "a.png", 512), ("audio", "b.wav", 88), ("document", "c.pdf", 800)]
    assert row.attached_tokens == 1400


def test_control_strings_do_not_arise_where_texts_meet(spark):
    # Made-up parts that together spell a control string.
    parts = [("text", "a<", None, None), ("text", "|end|>b\\", None, None), ("text", "|", None, None)]
    turns = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts array<{chat.PART}>")
    read = chat.format_conversations(turns).select(chat.read_turns(F.col("formatted")).alias("turns")).first().turns
    assert [tuple(t) for t in read] == [("user", "a<|end|>b\\|")]


def test_urls_are_judged_by_the_longest_rule(spark):
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "allow", "com/de/": "block"}
    cases = {
        "http://WWW.Example.org/es/1?x=/": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/17#top": ("example.org", "/en/17", "example.org/en/1", "allow"),
        "https://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "https://spam.example.org": ("spam.example.org", "", None, "block"),
        "x://a.com/de": ("a.com", "/de", None, "allow"),
        "x://a.com/de/http://b.org/es/": ("a.com", "/de/http://b.org/es/", "com/de/", "block"),
        "mailto:a@example.org/es/": ("", "", None, "allow"),
        "://\n.com/de/\n": ("\n.com", "/de/\n", "com/de/", "block"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate([*cases, *cases])], "page_id long, url string, address string")
    got = {r.page_id: tuple(r)[1:] for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == dict(enumerate([*cases.values(), *cases.values()]))
    assert url_rules.judge_urls(pages.limit(0), rules).collect() == []


def test_vectors_match_comparing_every_pair(spark):
    rng = random.Random(6)
    vectors: list = [None, [], [0.0, 0.0, 0.0], [1.0, None, 0.0], [1.0, math.inf, 0.0], [1.0, math.nan, 0.0], [1.0, 1.0], [2.0, 2.0], [1e300, 1e300, 0.0]]
    vectors += [[rng.gauss(0, 1) for _ in range(3)] for _ in range(150)]
    vectors += [[x * 3 for x in vectors[20]]] * 30
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, cell int")
    usable = {i: v for i, v in enumerate(vectors) if v and all(x is not None and math.isfinite(x) for x in v) and any(v)}

    def cosine(a, b):
        a, b = ([x / max(map(abs, v)) for x in v] for v in (a, b))
        return sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a) * sum(y * y for y in b))

    links = {i: [j for j in usable if j != i and len(usable[j]) == len(usable[i]) and cosine(usable[i], usable[j]) >= 0.9] if i in usable else [] for i in range(len(vectors))}
    lowest = list(range(len(vectors)))
    for _ in vectors:
        lowest = [min([lowest[i], *(lowest[j] for j in links[i])]) for i in range(len(vectors))]
    rows = near_vectors.near_duplicate_vectors(table).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in rows} == {i: (len(links[i]), lowest[i], lowest[i] == i) for i in range(len(vectors))}
    assert near_vectors.near_duplicate_vectors(table.limit(0)).collect() == []


def test_vectors_with_missing_and_repeated_ids(spark):
    rows = [(None, [1.0, 0.0]), (7, [1.0, 0.0]), (7, [2.0, 0.0]), (5, [0.0, 1.0]), (5, [0.0, -1.0]), (None, [-1.0, 0.0]), (None, [-2.0, 0.0]), (None, None)]
    got = near_vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert dict(got.dtypes) == {"vec_id": "bigint", "n_links": "bigint", "component_id": "bigint", "kept": "boolean"}
    found = sorted((tuple(r) for r in got.collect()), key=str)
    same = [(None, 2, 7), (7, 2, 7), (7, 2, 7), (5, 0, 5), (5, 0, 5), (None, 1, None), (None, 1, None), (None, 0, None)]
    assert sorted((r[:3] for r in found), key=str) == sorted(same, key=str)
    assert sorted((r[:3] for r in found if r[3]), key=str) == sorted([(7, 2, 7), (5, 0, 5), (5, 0, 5), (None, 1, None), (None, 0, None)], key=str)


def test_cosines_close_to_the_threshold_count_in_double_precision(spark):
    angles = np.arccos(0.9) + np.linspace(-3e-7, 3e-7, 201)
    vectors = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    table = spark.createDataFrame([(0, [1.0, 0.0])] + [(i + 1, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    exact = vectors.astype(np.float64)
    linked = exact[:, 0] / np.linalg.norm(exact, axis=1) >= 0.9
    assert 0 < linked.sum() < len(linked)
    rows = {r.vec_id: r.n_links for r in near_vectors.near_duplicate_vectors(table).collect()}
    assert rows == {0: linked.sum(), **{i + 1: len(linked) - 1 + int(own) for i, own in enumerate(linked)}}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(i, 7) for i in range(8, 60)] + [(7, 7), (8, 7)]
    random.Random(7).shuffle(links)
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == {**{i: 100 for i in range(101, 141)}, **{i: 7 for i in range(8, 60)}}
