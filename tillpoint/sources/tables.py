"""Typed reads of the raw tables and a lazy catalog of them.

``Tables`` opens each raw table on first use with its declared schema, so a
job only scans the tables and columns its plan needs (Catalyst prunes the
rest). Dimension tables are broadcast in joins only after their row count is
checked against ``broadcast_rows``; beyond that they join by shuffle.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import DIMENSIONS, SCHEMAS, TABLE_NAMES


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    ext = {"parquet": ".parquet", "csv": ".csv"}[fmt]
    return os.path.join(root, name + ext)


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table with its declared schema.

    For CSV the header row is used and a field that is empty or cannot be
    parsed as its declared type becomes null instead of failing the job.
    """
    schema = SCHEMAS[name]
    path = table_path(root, name, fmt)
    if fmt == "csv":
        return (spark.read.schema(schema)
                .option("header", True).option("mode", "PERMISSIVE")
                .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
                .csv(path))
    df = spark.read.parquet(path)
    # Align to the declared schema: fixed column order and types.
    return df.select([F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """Lazy name-to-DataFrame catalog over one root folder."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", broadcast_rows: int = 2_000_000):
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self.broadcast_rows = broadcast_rows
        self._frames: dict[str, DataFrame] = {}
        self._small: dict[str, bool] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name, self.fmt)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def dim(self, name: str) -> DataFrame:
        """A dimension table, marked for broadcast when its checked size allows."""
        df = self[name]
        if name not in DIMENSIONS:
            return df
        if name not in self._small:
            # A count over Parquet reads no column data; the result is cached per catalog.
            self._small[name] = df.count() <= self.broadcast_rows
        return F.broadcast(df) if self._small[name] else df

    def register(self) -> None:
        """Register every table as a temporary view under its own name."""
        for name in TABLE_NAMES:
            self[name].createOrReplaceTempView(name)
