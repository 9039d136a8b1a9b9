"""Scans of the input tables, always with a declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from churnwise.sources.schemas import SCHEMAS

#: Files that one micro-batch of a stream takes together.
BATCH_BYTES = 1024**3


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a data folder (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir else f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Parquet scan of one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Streaming scan of an input table with its declared schema.  The table
    may be one Parquet file or a folder of them; a glob covers both, since the
    file source only accepts folders or patterns.

    A micro-batch takes files up to ``BATCH_BYTES``, however many they are:
    sinks look up what earlier batches landed, so many small batches would read
    it again and again."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(table_path(data_dir, name) + "*")
