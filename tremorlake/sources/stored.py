"""Stored tables: the overwritten batch view, versioned snapshots and per-year extracts.

Tables are published as numbered complete versions (``v=00000001-<id>``, ...): a new version
is written next to the old ones and becomes visible only once its write job commits
(``_SUCCESS``), so readers see either the old or the new version, never a mix, and a load can
read the current version while writing the next. Overwriting the named batch view writes a new
version and points the table at it; nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tremorlake.sources import fs

VERSION_PREFIX = "v="


def _attempt(prefix: str, number: int) -> str:
    return f"{prefix}{number:08d}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, root: str) -> dict[int, str]:
    """Committed versions of a snapshot table, by version number."""
    return fs.committed_attempts(spark, root, VERSION_PREFIX)


def latest_version(spark: SparkSession, root: str) -> tuple[int, str] | None:
    versions = committed_versions(spark, root)
    if not versions:
        return None
    n = max(versions)
    return n, versions[n]


def read_latest(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame | None:
    """The newest committed version of a snapshot table, or None when it has none."""
    latest = latest_version(spark, root)
    return None if latest is None else spark.read.schema(schema).parquet(latest[1])


def write_version(df: DataFrame, root: str, fmt: str = "parquet") -> str:
    """Write ``df`` as the next version under ``root``; returns its folder once committed.

    Each attempt writes a new folder, so nothing is overwritten or removed: an attempt that
    failed half-way is simply never committed and never read.
    """
    latest = latest_version(df.sparkSession, root)
    target = f"{root.rstrip('/')}/{_attempt(VERSION_PREFIX, (latest[0] if latest else 0) + 1)}"
    df.write.mode("errorifexists").options(**fs.COMMIT_MARKER).format(fmt).save(target)
    return target


def publish_version(df: DataFrame, root: str, schema: T.StructType) -> DataFrame:
    """Write ``df`` as the next complete version of the table at ``root`` and read it back."""
    return df.sparkSession.read.schema(schema).parquet(write_version(df, root))


def overwrite_table(df: DataFrame, name: str, root: str, fmt: str = "orc") -> DataFrame:
    """Replace the named table's content with ``df`` and return the table read by name.

    The rows go to a new version folder under ``root`` and the external table ``name`` is
    then pointed at it, so readers switch from the old content to the new at once and no
    earlier file is deleted; only a change of columns makes the table anew. A managed table of that name is refused rather than dropped.
    """
    spark = df.sparkSession
    folder = write_version(df, root, fmt)
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType.upper() != "EXTERNAL":
            raise ValueError(f"{name} is a managed table; store the view under another name")
        if spark.table(name).schema == df.schema:
            location = folder.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            spark.catalog.refreshTable(name)
            return spark.table(name)
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=folder, source=fmt, schema=df.schema)
    return spark.table(name)


def write_by_year(df: DataFrame, folder: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Write rows into one sub-folder per ``year`` value and read them back with ``schema``.

    The schema keeps ``year`` as text when it is read back from the folder names.
    """
    # Rows of a year are brought together, and large years split, so files don't multiply by tasks.
    df.hint("rebalance", "year").write.mode("errorifexists").format(fmt).partitionBy("year").save(folder)
    return df.sparkSession.read.schema(schema).format(fmt).load(folder)
