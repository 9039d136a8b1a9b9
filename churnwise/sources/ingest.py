"""Cleaning rules applied to the raw snapshot and price history.

* Category codes: surrounding white space removed; an empty result is null;
  case is kept.
* Date text becomes a date only when it is a valid ISO ``yyyy-MM-dd`` calendar
  date; anything else (``""``, ``NA``, ``31/12/2014``, ``2015-02-30``) is null.
* Re-delivered exact copies of an account count once (one row per ``id``).
* Price history: exact repeats count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.sources.schemas import CATEGORY_COLUMNS, DATE_COLUMNS

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
#: Every character that Unicode counts as white space.
WHITE_SPACE = "".join(map(chr, [*range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def clean_text(c: str | Column) -> Column:
    """Trim white space of any kind; an empty result becomes null."""
    cc = F.col(c) if isinstance(c, str) else c
    t = F.btrim(cc, F.lit(WHITE_SPACE))
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def parse_iso_date(c: str | Column) -> Column:
    """ISO date text to a date; unparsable or impossible dates give null, never an error."""
    cc = F.col(c) if isinstance(c, str) else c
    return F.when(cc.rlike(ISO_DATE_PATTERN), cc.try_cast("date"))


def clean_accounts_rows(raw: DataFrame) -> DataFrame:
    """Apply the text and date rules row by row (no de-duplication)."""
    replacements = {c: clean_text(c) for c in CATEGORY_COLUMNS if c in raw.columns}
    replacements.update({c: parse_iso_date(c) for c in DATE_COLUMNS if c in raw.columns})
    return raw.withColumns(replacements)


def clean_accounts(raw: DataFrame) -> DataFrame:
    """One row per distinct ``id`` after the cleaning rules, input column order kept.

    Rows that share an ``id`` are re-delivered copies, so keeping any one of them
    is exact.  ``dropDuplicates`` is a hash aggregate with a map-side partial
    step, so a heavily repeated id is collapsed before the shuffle.
    """
    return clean_accounts_rows(raw).dropDuplicates(["id"])


def unparsable_date_counts(raw: DataFrame) -> DataFrame:
    """Per date column: rows whose text is non-empty (after trimming) yet not a valid ISO date."""
    aggs = [
        F.count_if(F.trim(F.col(c)).cast("string").isNotNull() & (F.trim(F.col(c)) != "") & parse_iso_date(c).isNull()).alias(c)
        for c in DATE_COLUMNS
    ]
    wide = raw.agg(*aggs)
    return wide.unpivot([], DATE_COLUMNS, "column_name", "unparsable")


def clean_price_history(raw: DataFrame) -> DataFrame:
    """Distinct rows: two nulls in the same column count as equal."""
    return raw.distinct()
