"""Allow and block rules for URLs, found by their rarest literal token.

Running every rule's regular expression on every URL costs rules times URLs.
Instead each rule is filed under one token that any matching URL must contain:
of the literal tokens in its pattern, the one fewest URLs have.  A URL's own
tokens fetch the rules filed under them, and only those patterns are run.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RULE_SCHEMA = "rule string, action string, pattern string, tokens array<string>"
#: Rules up to which their index is broadcast (some 20 MB).
BROADCAST_RULES = 100_000
#: Words that mark unwanted hosts when they stand alone or between punctuation.
UNWANTED_HOST_WORDS = (
    "ad", "ads", "adult", "adserver", "bet", "bets", "betting", "casino", "doubleclick", "gambling", "malware",
    "phishing", "pills", "poker", "porn", "sex", "spam", "track", "tracker", "viagra", "warez", "xxx",
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(address: str) -> list[str]:
    return re.findall(r"[^\W_]+", address, re.ASCII)


def site_rule(action: str, site: str) -> tuple[str, str, str, list[str]]:
    """A rule for ``host/path``: the host with all its subdomains, paths that start like this.

    The last word of the path is open-ended unless punctuation follows it, so it
    cannot serve as a token."""
    closed = site[: len(site) - len(re.search(r"[A-Za-z0-9]*$", site)[0])]
    return site, action, rf"(?s)^(?:[^/]*\.)?{re.escape(site)}", _tokens(closed)


def host_word_rule(action: str, word: str) -> tuple[str, str, str, list[str]]:
    """A rule for hosts that contain the word between punctuation; it never looks past the host's end."""
    return word, action, rf"(?s)^(?:[^/]*[^a-z0-9/])?{re.escape(word)}(?:[^a-z0-9]|$)", [word]


def match_rules(addresses: DataFrame, rules: Iterable[tuple[str, str, str, list[str]]] | DataFrame) -> DataFrame:
    """Return ``address, rule, action`` for every address that a rule fits; the longest rule wins.

    ``addresses`` has distinct values in ``address``, host followed by path.
    Between equally long rules the first in code-point order wins.  A rule
    without any literal token is tried on every address.
    """
    if not isinstance(rules, DataFrame):
        rules = addresses.sparkSession.createDataFrame(list(rules), RULE_SCHEMA)
    words = F.array_distinct(F.concat(F.array(F.lit("")), F.regexp_extract_all("address", F.lit("([A-Za-z0-9]+)"), 1)))
    tokens = addresses.select("address", F.explode(words).alias("token"))
    literals = rules.select("rule", "pattern", F.explode(F.when(F.size("tokens") > 0, F.col("tokens")).otherwise(F.array(F.lit("")))).alias("token"))
    wanted = literals.select("token").distinct()
    counts = tokens.join(_small(wanted, rules), "token").groupBy("token").count()
    # A token that no address has rules its pattern out, so it is the rarest of all.
    rarest = (
        literals.join(counts, "token", "left").groupBy("rule", "pattern")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)), "token")).alias("rarest")).select("rule", "pattern", "rarest.token")
    )
    index = rarest.join(rules.select("rule", "pattern", "action"), ["rule", "pattern"])
    return (
        tokens.join(_small(index, rules), "token").where(F.expr("address rlike pattern"))
        .groupBy("address").agg(F.min(F.struct(-F.length("rule"), "rule", "action")).alias("best"))
        .select("address", "best.rule", "best.action")
    )


def _small(table: DataFrame, rules: DataFrame) -> DataFrame:
    return F.broadcast(table) if rules.count() <= BROADCAST_RULES else table


def judge_urls(
    pages: DataFrame, site_rules: dict[str, str], id_col: str = "page_id", url_col: str = "url",
    host_words: Iterable[str] = UNWANTED_HOST_WORDS,
) -> DataFrame:
    """Return ``<id_col>, host, path, rule, verdict`` for every page.

    ``site_rules`` maps ``host/path`` to ``allow`` or ``block``.  Where none fits,
    ``rule`` is null, and hosts with an unwanted word are blocked, all others
    allowed.  A null url, or one without ``://``, has an empty host and path.
    Equal addresses are judged once.
    """
    url = F.col(url_col).cast("string")
    parted = pages.select(F.col(id_col), host_of(url).alias("host"), path_of(url).alias("path")).withColumn("address", F.concat("host", "path"))
    addresses = parted.select("address").distinct()
    by_site = match_rules(addresses, [site_rule(action, site) for site, action in site_rules.items()])
    by_word = match_rules(addresses, [host_word_rule("block", word) for word in host_words])
    return (
        parted.join(by_site, "address", "left")
        .join(by_word.select("address", F.col("action").alias("fallback")), "address", "left")
        .select(id_col, "host", "path", "rule", F.coalesce("action", "fallback", F.lit("allow")).alias("verdict"))
    )
