"""Headered CSV source and sink.

A delivery may be one file or a folder of many, and each file may have its columns
in an order of its own: they are found by name.  Fields may hold quotes (doubled),
separators and line breaks.  Reading keeps every field as text first, maps the
missing-value markers (empty and ``NA``) to null and then casts to the declared
types with ``try_cast``, so a malformed value becomes null instead of failing the job.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.sources.ingest import parse_iso_date

MISSING_MARKERS = ("", "NA")
#: A quote inside a field is doubled; white space belongs to the field.
DIALECT = {
    "header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}
#: Headers that are read at the same time.
TOGETHER = 8


def _by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """Files of a delivery by the names in their first row."""
    files = spark.read.text(path).inputFiles()
    header = lambda file: tuple(spark.read.options(**DIALECT, multiLine=True).csv(file).columns)
    found = defaultdict(list)
    with ThreadPool(TOGETHER) as pool:
        for file, names in zip(files, pool.map(inheritable_thread_target(spark)(header), files)):
            found[names].append(file)
    return found


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    missing: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Scan a headered CSV file or folder.  With ``schema``, columns are cast to
    its types (dates parsed strictly as ISO ``yyyy-MM-dd``); without, every
    column is text.  Missing markers become null, and so do columns that a file lacks.

    A file with line breaks inside fields cannot be split, so one task reads each file."""
    parts = [
        spark.read.options(**DIALECT, multiLine=True).schema(T.StructType([T.StructField(n, T.StringType()) for n in names])).csv(files)
        for names, files in _by_header(spark, path).items()
    ]
    raw = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    text = raw.select(
        [F.when(F.col(f"`{c}`").isin(list(missing)), F.lit(None).cast("string")).otherwise(F.col(f"`{c}`")).alias(c) for c in raw.columns]
    )
    if schema is None:
        return text
    cols = []
    for f in schema.fields:
        if f.name not in text.columns:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(parse_iso_date(f.name).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(F.col(f.name))
        else:
            cols.append(F.expr(f"try_cast(`{f.name}` AS {f.dataType.simpleString()})").alias(f.name))
    return text.select(cols)


def parse_dates(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """ISO date text to dates; unparsable values become null."""
    return df.withColumns({c: parse_iso_date(c) for c in cols})


def write_csv_table(df: DataFrame, path: str, missing: str = "NA") -> None:
    """Headered CSV sink in a new folder ``path``; nulls are written as ``missing``."""
    df.write.options(**DIALECT, nullValue=missing, emptyValue="").csv(path)
