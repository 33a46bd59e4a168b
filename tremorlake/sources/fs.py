"""Small file-system helpers over Hadoop's FileSystem API, for folder metadata only.

They work the same on a local disk, HDFS or an object store, and never read table data.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

# The number at the start of an attempt folder name, before the attempt's id.
_ATTEMPT = re.compile(r"^(-?[0-9]+)-")


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the plain files directly inside ``path``."""
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().toString() for s in fs.listStatus(p) if s.isFile()]


def rename(spark: SparkSession, source: str, target: str) -> bool:
    p, fs = _path(spark, source)
    q, _ = _path(spark, target)
    return bool(fs.rename(p, q))


def mkdirs(spark: SparkSession, path: str) -> None:
    p, fs = _path(spark, path)
    fs.mkdirs(p)


def is_file(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


# Writer option that makes a write job leave its ``_SUCCESS`` marker whatever the cluster's
# default, since readers count a folder only once the marker is there.
COMMIT_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def committed_attempts(spark: SparkSession, root: str, prefix: str) -> dict[int, str]:
    """Committed write attempts under ``root`` named ``<prefix><number>-<id>``, by number.

    One glob call finds every ``_SUCCESS`` marker. When a number has several committed
    attempts, the first by name is taken, so every reader picks the same one.
    """
    p, fs = _path(spark, f"{root.rstrip('/')}/{prefix}*/_SUCCESS")
    found: dict[int, str] = {}
    for status in fs.globStatus(p) or []:
        folder = status.getPath().getParent()
        name = folder.getName()
        match = _ATTEMPT.match(name[len(prefix):])
        if not match:
            continue
        n = int(match.group(1))
        path = folder.toString()
        if n not in found or path < found[n]:
            found[n] = path
    return found
