"""Raw-table ingest: typed read, a cached columnar copy per table, registration.

A cached copy is used when it is readable, has the declared schema and as
many rows as the source (ingest drops nothing, so any other count means an
interrupted or damaged write). Otherwise it is rebuilt from the source. A
failed cache write is reported and the job goes on reading the source.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import SCHEMAS, TABLE_NAMES
from .storage import committed
from .tables import read_table


def cache_path(cache_root: str, name: str) -> str:
    return os.path.join(cache_root, name + ".parquet")


def _read_cache(spark: SparkSession, path: str, name: str, n_source: int) -> DataFrame | None:
    try:
        if not committed(spark, path):
            return None
        df = spark.read.schema(SCHEMAS[name]).parquet(path)
        if df.count() != n_source:
            return None
        return df
    except Exception:
        return None


def cached_table(spark: SparkSession, source_root: str, cache_root: str, name: str, fmt: str = "parquet"
                 ) -> tuple[DataFrame, int, int, bool]:
    """(table, rows read from source, rows in the cached copy, whether a copy was written)."""
    src = read_table(spark, source_root, name, fmt)
    n_source = src.count()
    path = cache_path(cache_root, name)
    df = _read_cache(spark, path, name, n_source)
    if df is not None:
        return df, n_source, n_source, False
    try:
        src.write.mode("overwrite").parquet(path)
        df = _read_cache(spark, path, name, n_source)
    except Exception:
        df = None
    if df is None:
        return src, n_source, 0, False
    return df, n_source, df.count(), True


def raw_table_ingest(spark: SparkSession, source_root: str, cache_root: str, fmt: str = "parquet",
                     names=TABLE_NAMES) -> DataFrame:
    """Ingest every raw table, register it by name and report the row counts."""
    rows = []
    for name in names:
        df, n_read, n_written, _ = cached_table(spark, source_root, cache_root, name, fmt)
        df.createOrReplaceTempView(name)
        rows.append((name, n_read, n_written, len(SCHEMAS[name].fields)))
    return (spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_written bigint, n_columns int")
            .select("table_name", "rows_read", "rows_written", F.col("n_columns").cast("int")))
