"""Samples of a fixed size that depend on nothing but the rows and a seed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_rows(df: DataFrame, n: int, keys, seed: int = 42) -> DataFrame:
    """``n`` rows of ``df``, or all if it has fewer, each equally likely.

    Rows are ranked by a hash of the seed and their ``keys``, which tell them
    apart, so neither order nor partitioning nor files change the sample.
    """
    return df.orderBy(F.xxhash64(F.lit(seed), *keys), *keys).limit(n)
