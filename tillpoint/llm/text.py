"""Helpers the text operators share: word hashes in NumPy, stored results, free column names.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, so words are cut alike in every language and UTF-8
characters are never split.
"""

from __future__ import annotations

import ctypes
import gc
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.session import checkpoint_dir

WORD_PATTERN = r"[^ \t-\r]+"
BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_rng = np.random.default_rng(20240229)
_BYTE_VALUE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_VALUE = _BYTE_VALUE.copy()
_FOLDED_VALUE[65:91] = _BYTE_VALUE[97:123]
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until ``df`` has no column of that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def _shared_folder(spark: SparkSession) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/tillpoint-llm"


def stored(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and return the stored rows.

    Later stages then read files that every executor can reach, so a lost
    executor never makes the work before this point run again. The shuffle
    files of the write are deleted when it ends, so disks hold those of one step.
    """
    path = f"{folder or _shared_folder(df.sparkSession)}/{uuid.uuid4().hex}"
    with setting(df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A ``stored`` whose tables are deleted at the end of the block, for steps that nothing reads later."""
    folder = f"{_shared_folder(spark)}/{uuid.uuid4().hex}"
    try:
        yield lambda df: stored(df, folder)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def give_back_memory() -> None:
    """Return freed memory to the system, as Spark's Python workers live on after a partition that needed much."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU library has it
    if trim:
        trim(0)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Run queries with another value of a session setting."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def in_slices(values: pa.Array, rows: int = 256) -> Iterator:
    """Python values of an array, made a few rows at a time, as a batch of long texts would need much memory at once."""
    for first in range(0, len(values), rows):
        yield from values.slice(first, rows).to_pylist()


def crc32_of_id(doc_id: str | Column) -> Column:
    """Checksum of an id written as text; a stable way to deal documents into folds."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string"))


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        for key, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[key] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string array into runs of whole rows of about ``BLOCK_BYTES``.

    Yields the first row, the UTF-8 bytes of the run and each row's start in
    them (with the end added). A null row has no bytes.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def hash_words(data: np.ndarray, rows: np.ndarray, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hashes of all words of a block, their byte lengths, and where each row's words begin.

    ``fold_case`` treats A-Z as a-z. Equal words have equal hashes in every
    process, so the hashes can be joined and counted across the cluster.
    """
    n = len(data)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(rows), np.int64)
    inside = ~_SPACE[data]
    cut = np.zeros(n + 1, bool)
    cut[rows] = True
    before = np.empty(n, bool)
    before[0], before[1:] = False, inside[:-1]
    after = np.empty(n, bool)
    after[-1], after[:-1] = False, inside[1:]
    starts = np.flatnonzero(inside & (~before | cut[:-1]))
    ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
    up, down = _power_tables(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((_FOLDED_VALUE if fold_case else _BYTE_VALUE)[data] * up[:n], out=sums[1:])
    lengths = ends - starts
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + lengths.astype(np.uint64))
    return hashes, lengths, np.searchsorted(starts, rows)


def shingles(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every window of ``width`` words inside each row, and where each row's windows begin."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    total = words[:n].copy()
    for k in range(1, width):
        total = total * np.uint64(_BASE) + words[k : n + k]
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    starts = np.concatenate([[0], np.cumsum(counts)])
    index = np.arange(starts[-1]) + np.repeat(bounds[:-1] - starts[:-1], counts)
    return mix(total[index]), starts
