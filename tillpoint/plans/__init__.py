"""Named jobs: each takes (spark, root) and returns the lazy result DataFrame.

``root`` is a folder holding the raw tables as ``<name>.parquet``. The jobs
compose the cleaned views of ``operators.prep`` with the domain operators,
so a job only reads the tables and columns its plan needs.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

from ..operators.prep import Prepared
from ..session import checkpoint_dir
from ..sources import storage
from ..sources.tables import Tables


def context(spark: SparkSession, root: str) -> tuple[Tables, Prepared]:
    tables = Tables(spark, root)
    return tables, Prepared(tables)


def saved_path(spark, root: str, kind: str) -> str:
    """Shared folder for what the jobs over ``root`` save, by kind."""
    tag = hashlib.sha1(storage.qualified(spark, root).encode()).hexdigest()[:12]
    return os.path.join(checkpoint_dir(spark), "tillpoint", kind, tag)
