"""Small storage helpers on top of the Hadoop FileSystem that Spark already uses.

Stored tables are written as numbered snapshot folders ``v00000001`` under a
table folder. Spark's commit protocol writes ``_SUCCESS`` only after every
task committed, so the newest folder with that marker is the table; a
folder left by a stopped job is ignored and a rerun writes a new number.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

_VERSION = re.compile(r"^v(\d{8})$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its scheme and full folder, the same from any working directory."""
    fs, p, _ = _fs(spark, path)
    return fs.makeQualified(p).toString()


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` completed (its _SUCCESS marker exists)."""
    fs, p, jvm = _fs(spark, path)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


def versions(spark: SparkSession, table: str) -> list[int]:
    """Numbers of the committed snapshot folders of a stored table, ascending."""
    fs, p, _ = _fs(spark, table)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        m = _VERSION.match(st.getPath().getName())
        if m and st.isDirectory() and committed(spark, st.getPath().toString()):
            out.append(int(m.group(1)))
    return sorted(out)


def all_version_numbers(spark: SparkSession, table: str) -> list[int]:
    fs, p, _ = _fs(spark, table)
    if not fs.exists(p):
        return []
    return sorted(int(m.group(1)) for st in fs.listStatus(p) if (m := _VERSION.match(st.getPath().getName())))


def version_path(table: str, n: int) -> str:
    return f"{table.rstrip('/')}/v{n:08d}"


def latest_path(spark: SparkSession, table: str) -> str | None:
    v = versions(spark, table)
    return version_path(table, v[-1]) if v else None


def next_path(spark: SparkSession, table: str) -> str:
    v = all_version_numbers(spark, table)
    return version_path(table, (v[-1] + 1) if v else 1)
