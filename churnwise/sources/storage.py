"""Where jobs keep their outputs, and how they replace them atomically.

Output root, in order of preference:

1. ``spark.churnwise.outputDir`` if the session sets it;
2. ``<spark.checkpoint.dir>/churnwise`` — the shared folder the cluster names;
3. ``<spark.sql.warehouse.dir>/churnwise``.

Each input data folder gets its own sub-folder, so results computed from one
data set never mix with another.  A group of tables is written under a fresh
version folder and then made current by creating a completion marker, so
readers see either the old group or the new one, never a mix.
Old versions are left in place; nothing here deletes data.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.churnwise.outputDir"
#: Largest generated method, in bytes, that Spark runs as one.  The JVM never compiles longer ones than this.
METHOD_LIMIT_CONF, METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit", "8000"


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/")] + [p.strip("/") for p in parts])


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
        root = _join(ckpt, "churnwise") if ckpt else _join(spark.conf.get("spark.sql.warehouse.dir"), "churnwise")
    return root


def dataset_root(spark: SparkSession, data_dir: str) -> str:
    """Output folder for results derived from ``data_dir``."""
    norm = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    tag = hashlib.sha1(norm.encode()).hexdigest()[:12]
    base = os.path.basename(norm.rstrip("/")) or "data"
    return _join(output_root(spark), f"{base}-{tag}")


def new_version() -> str:
    """Version names sort by creation time (microseconds), then by a random suffix."""
    return f"v{time.time_ns() // 1000:020d}-{uuid.uuid4().hex[:8]}"


# --- Hadoop file system access (works for local, HDFS and object stores) ----

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (a single atomic create)."""
    fs, jpath = _fs(spark, path)
    fs.create(jpath, False).close()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    if not path_exists(spark, path):
        return []
    fs, jpath = _fs(spark, path)
    return [st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()]


# --- Table groups ----------------------------------------------------------

def publish_tables(
    spark: SparkSession,
    group_root: str,
    tables: dict[str, DataFrame],
    partition_by: dict[str, list[str]] | None = None,
    before_marking: Callable[[str], None] | None = None,
) -> str:
    """Write every table of a group under a new version folder, then mark the
    version complete with one atomic file create.  Readers only see complete
    versions, so they never mix tables of two runs.  ``before_marking`` gets the
    version folder and may add to it before it counts as complete.  Returns the
    version folder."""
    version_dir = _join(group_root, "versions", new_version())
    for name, df in tables.items():
        writer = df.write.mode("errorifexists")
        if partition_by and name in partition_by:
            writer = writer.partitionBy(*partition_by[name])
        writer.parquet(_join(version_dir, name))
    if before_marking:
        before_marking(version_dir)
    write_marker(spark, _join(version_dir, "_COMPLETE"))
    return version_dir


def current_version(spark: SparkSession, group_root: str) -> str | None:
    """Newest complete version folder of a group, or None."""
    versions_root = _join(group_root, "versions")
    for name in sorted(list_dirs(spark, versions_root), reverse=True):
        candidate = _join(versions_root, name)
        if path_exists(spark, _join(candidate, "_COMPLETE")):
            return candidate
    return None


def read_published(spark: SparkSession, group_root: str, name: str) -> DataFrame:
    version_dir = current_version(spark, group_root)
    if version_dir is None:
        raise FileNotFoundError(f"nothing published under {group_root}")
    return spark.read.parquet(_join(version_dir, name))


def append_record(spark: SparkSession, table_dir: str, record: DataFrame) -> None:
    """Append rows to a run-record table (one small file per run)."""
    record.coalesce(1).write.mode("append").parquet(table_dir)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's shared checkpoint folder, so later
    stages re-read it instead of recomputing its lineage (and survive the loss
    of the executors that computed it).  Falls back to a written table under
    the output root when no checkpoint folder is set.

    Sessions that do not set a limit for generated methods get one: a table of
    many derived columns would otherwise be computed by one that is interpreted."""
    spark = df.sparkSession
    if spark.conf.get(METHOD_LIMIT_CONF, None) is None:
        spark.conf.set(METHOD_LIMIT_CONF, METHOD_LIMIT)
    if spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None):
        return df.checkpoint(eager=True)
    path = _join(output_root(spark), "lineage", new_version())
    df.write.parquet(path)
    return spark.read.parquet(path)


def group_dir(spark: SparkSession, data_dir: str, group: str) -> str:
    return _join(dataset_root(spark, data_dir), group)
