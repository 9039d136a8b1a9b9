"""Formatting conversations of typed content parts into training text.

A turn is a list of parts: text, image, audio or document.  Each kind has its
own rule for what it leaves in the text and how many tokens it will take up
there once expanded; all others become a placeholder and an entry in the list of
attachments, in the same order.  Everything is built-in Spark functions.

The format is ``<|turn|>role<|text|>content<|end|>`` for each turn.  Control
strings hold bare ``|``; inside texts a backslash stands before each ``|`` and
each backslash, so whatever texts contain, even where two of them meet, can be
read back unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
PART = "struct<kind: string, text: string, uri: string, amount: double>"
#: Tokens for each unit of ``amount``: image tiles, seconds of audio, document pages.
EXPANDED = {"image": 256, "audio": 25, "document": 800}


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def text_parts(text: Column) -> Column:
    """The content of a plain text turn: one text part."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("uri"), F.lit(None).cast("double").alias("amount")))


def visit(part: Column, text: Callable[[Column], Column], attachment: Callable[[Column, str, int], Column]) -> Column:
    """Apply to a part the rule for its kind; a part of unknown kind counts as text."""
    chosen = None
    for kind, tokens in EXPANDED.items():
        is_kind = F.lower(part["kind"]) == kind
        chosen = F.when(is_kind, attachment(part, kind, tokens)) if chosen is None else chosen.when(is_kind, attachment(part, kind, tokens))
    return chosen.otherwise(text(part))


def format_conversations(turns: DataFrame, conversation_col: str = "conv_id", learned_role: str = "assistant") -> DataFrame:
    """One row per conversation from rows ``<conversation_col>, turn, role, parts``.

    Returns ``formatted``; ``loss_mask``, the start and length in characters of
    each text of ``learned_role``; ``attachments`` with kind, reference and
    expanded tokens in placeholder order; and their sum, ``attached_tokens``.
    Turns are ordered by ``turn``, nulls first, then by role and content.  Null
    roles, texts and parts count as empty; equal rows stay separate turns.
    """
    parts = F.filter(F.coalesce(F.col("parts").cast(f"array<{PART}>"), F.array().cast(f"array<{PART}>")), lambda p: p.isNotNull())
    content = F.array_join(F.transform(parts, lambda p: visit(
        p, lambda p: escape(F.coalesce(p["text"], F.lit(""))), lambda p, kind, tokens: F.lit(f"<|{kind}|>")
    )), "")
    attached = F.filter(F.transform(parts, lambda p: visit(
        p,
        lambda p: F.lit(None).cast("struct<kind: string, uri: string, tokens: long>"),
        lambda p, kind, tokens: F.struct(
            F.lit(kind).alias("kind"), p["uri"].alias("uri"), F.ceil(F.coalesce(p["amount"], F.lit(1.0)) * tokens).cast("long").alias("tokens")
        ),
    )), lambda a: a.isNotNull())
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    head = F.concat(F.lit(TURN), escape(role), F.lit(TEXT))
    order = Window.partitionBy(conversation_col).orderBy("turn", "role", "content")
    rows = (
        turns.select(conversation_col, "turn", role.alias("role"), head.alias("head"), content.alias("content"), attached.alias("attached"))
        .withColumn("size", F.length("head") + F.length("content") + len(END))
        .withColumn("position", F.row_number().over(order))
        .withColumn("start", F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + F.length("head"))
    )
    ordered = F.array_sort(F.collect_list(F.struct(
        "position", F.concat("head", "content", F.lit(END)).alias("piece"), "role", "start", F.length("content").cast("long").alias("length"), "attached"
    )))
    formatted = rows.groupBy(conversation_col).agg(ordered.alias("turns")).select(
        conversation_col,
        F.array_join("turns.piece", "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["role"] == learned_role), lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("loss_mask"),
        F.flatten("turns.attached").alias("attachments"),
    )
    return formatted.withColumn("attached_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]))


def read_turns(formatted: Column) -> Column:
    """Roles and texts back from formatted text."""
    pieces = F.filter(F.split(formatted, r"<\|end\|>"), lambda piece: piece != "")
    return F.transform(pieces, lambda piece: F.struct(
        unescape(F.substring_index(F.substring(piece, len(TURN) + 1, 2**31 - 1), TEXT, 1)).alias("role"),
        unescape(F.substring_index(piece, TEXT, -1)).alias("text"),
    ))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format plain text turns ``conv_id, turn, role, text`` and sum up what is read back.

    ``turns_sha256`` covers role and text of each turn, a line feed after each;
    ``loss_chars`` and ``loss_sha256`` all text under the loss mask.
    """
    formatted = format_conversations(turns.withColumn("parts", text_parts(F.col("text"))))
    learned = F.array_join(F.transform("loss_mask", lambda m: unescape(F.substring(F.col("formatted"), (m["start"] + 1).cast("int"), m["length"].cast("int")))), "")
    digest = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (
        formatted.withColumn("read", read_turns(F.col("formatted"))).withColumn("learned", learned)
        .select(
            "conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(digest, 256).alias("turns_sha256"),
            F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
