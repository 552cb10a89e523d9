"""Remove lines that many documents share, keeping them in one document only.

Every long enough line becomes a 128-bit key with its document and position.
The keys are range-partitioned and sorted by (key, document descending,
position), so one pass over each partition meets a key's documents largest id
first: the first one keeps the line, later ones lose it. A key that fills
several partitions is split among them; the few rows at the partition edges
whose fate depends on a neighbour are settled afterwards from one summary row
per edge. No text is shuffled for this: the pass yields positions, which
become one compressed keep bitmap per document.

Documents are matched by (doc_id, hash of text), so rows that repeat an id
with another text get bitmaps of their own; together they count as one
document. Rows without an id count as one document older than all others. A
null text has no lines to lose and stays null.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillpoint.llm.text import free_name, in_slices, stored

NO_ID = -(1 << 63)
DROP, OPEN, EDGE = 0, 1, 2
_LINES = "array<struct<high:bigint,low:bigint,position:int>>"
_FATES = "state int, high bigint, low bigint, doc bigint, tag int, position int, n_docs bigint"
_APPLIED = T.StructType().add("text", T.StringType()).add("n_lines", T.LongType()).add("n_dropped", T.LongType())


def line_keys(min_chars: int):
    """UDF: text to the keys and positions of its lines of at least ``min_chars`` characters."""

    @F.arrow_udf(_LINES)
    def keys(texts: pa.Array) -> pa.Array:
        digests, positions, ends = [], [], [0]
        for text in in_slices(texts):
            for i, line in enumerate((text or "").encode().split(b"\n")):
                line = line.strip(b" \t\n\x0b\x0c\r")
                if len(line) >= min_chars and len(line.decode()) >= min_chars:
                    digests.append(hashlib.blake2b(line.lower(), digest_size=16).digest())
                    positions.append(i)
            ends.append(len(positions))
        halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        items = pa.StructArray.from_arrays(
            [pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(positions, pa.int32())], ["high", "low", "position"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), items)

    return keys


def _fates(min_docs: int):
    """Pass over sorted (high, low, doc desc, position) rows of one partition.

    Holds back only rows of the first ``min_docs - 1`` documents of the key at
    hand; every later document of a key loses its lines at once.
    """
    sure = max(min_docs - 1, 1)
    names = ["high", "low", "doc", "tag", "position"]

    def rows(state, cols, n_docs=None):
        n = len(cols[0])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(n, state, np.int32)), *(pa.array(c) for c in cols),
             pa.array(np.full(n, 0, np.int64) if n_docs is None else n_docs)],
            names=["state", *names, "n_docs"])

    def summary(key, doc, n_docs):
        return rows(EDGE, [np.array([key[0]]), np.array([key[1]]), np.array([doc]),
                           np.zeros(1, np.int32), np.zeros(1, np.int32)], np.array([n_docs], np.int64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = doc = top = None
        seen, first = 0, True
        held, held_rank = None, np.zeros(0, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            cols = [batch.column(batch.schema.get_field_index(c)).to_numpy(zero_copy_only=False) for c in names]
            high, low, docs = cols[:3]
            n = len(high)
            new_key = np.ones(n, bool)
            new_key[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
            new_key[0] = key is None or (high[0], low[0]) != key
            new_doc = new_key.copy()
            new_doc[1:] |= docs[1:] != docs[:-1]
            new_doc[0] |= docs[0] != doc
            group, count = np.cumsum(new_key), np.cumsum(new_doc)
            starts = np.flatnonzero(new_key)
            rank = count - 1 - np.concatenate([[-seen], count[starts] - 1])[group]
            gone = rank >= sure
            if gone.any():
                yield rows(DROP, [c[gone] for c in cols])
            rest, rest_rank, rest_group = [c[~gone] for c in cols], rank[~gone], group[~gone]
            if held is not None:
                rest = [np.concatenate(x) for x in zip(held, rest)]
                rest_rank = np.concatenate([held_rank, rest_rank])
                rest_group = np.concatenate([np.zeros(len(held_rank), np.int64), rest_group])
            totals = np.full(group[-1] + 1, seen, np.int64)
            totals[group] = rank + 1  # the last row of a group has its largest rank
            closed = rest_group < group[-1]
            # The partition's first key may have begun in the partition before.
            edge = np.full(len(rest_group), False)
            if first and group[-1] > (0 if key is not None else 1):
                number = 0 if key is not None else 1
                edge = rest_group == number
                at = (key, top) if key is not None else ((high[starts[0]], low[starts[0]]), docs[starts[0]])
                yield summary(*at, totals[number])
                yield rows(OPEN, [c[edge] for c in rest])
                first = False
            lost = closed & ~edge & (rest_rank >= 1) & (totals[rest_group] >= min_docs)
            if lost.any():
                yield rows(DROP, [c[lost] for c in rest])
            held, held_rank = [c[~closed] for c in rest], rest_rank[~closed]
            if len(starts):
                top = docs[starts[-1]]
            key, doc, seen = (high[-1], low[-1]), docs[-1], int(rank[-1]) + 1
        if key is not None:
            yield summary(key, top, seen)
            yield rows(OPEN, held)

    return run


@F.arrow_udf(T.BinaryType())
def _bitmap(positions: pa.Array) -> pa.Array:
    out = []
    for dropped in positions:
        dropped = dropped.values.to_numpy(zero_copy_only=False)
        keep = np.ones((int(dropped.max()) // 8 + 1) * 8, bool)
        keep[dropped] = False
        out.append(zlib.compress(np.packbits(keep, bitorder="little").tobytes(), 1))
    return pa.array(out, pa.binary())


@F.arrow_udf(_APPLIED)
def _apply(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    kept, n_lines, n_dropped = [], [], []
    for text, bitmap in zip(in_slices(texts), in_slices(bitmaps)):
        total, gone = (text or "").count("\n") + 1, 0
        if bitmap is not None:
            keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8), bitorder="little")
            dropped = set(np.flatnonzero(keep == 0).tolist())
            gone = len(dropped)
            text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in dropped)
        kept.append(text)
        n_lines.append(total)
        n_dropped.append(gone)
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
        ["text", "n_lines", "n_dropped"])


def keep_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Keep bitmaps of the documents that lose lines: doc bigint, tag int, keep binary.

    A line's key is the line without surrounding ASCII white space and with
    A-Z lower-cased. Keys of at least ``min_chars`` characters found in at
    least ``min_docs`` documents survive only in the largest doc_id. Bit i of
    the decompressed bitmap (least significant first) says whether line i
    stays; lines beyond its end stay.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lines = docs.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc"), F.hash("text").alias("tag"),
        F.inline(line_keys(min_chars)("text")))
    ordered = lines.repartitionByRange(parts, "high", "low", F.desc("doc")).sortWithinPartitions(
        "high", "low", F.desc("doc"), "position")
    fates = stored(ordered.mapInArrow(_fates(min_docs), _FATES))
    # At most two summary rows per partition, whatever the input holds.
    edges = fates.where(F.col("state") == EDGE).groupBy("high", "low").agg(
        F.sum("n_docs").alias("total"), F.max("doc").alias("top"))
    settled = fates.where(F.col("state") == OPEN).join(F.broadcast(edges), ["high", "low"]).where(
        (F.col("total") >= min_docs) & (F.col("doc") < F.col("top")))
    dropped = fates.where(F.col("state") == DROP).select("doc", "tag", "position").unionByName(
        settled.select("doc", "tag", "position"))
    positions = dropped.groupBy("doc", "tag").agg(F.collect_set("position").alias("positions"))
    return positions.select("doc", "tag", _bitmap("positions").alias("keep"))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame, out: str) -> DataFrame:
    """Add column ``out``, a struct of the kept text, n_lines before and n_dropped, to every document."""
    same_row = (F.coalesce(docs["doc_id"].cast("bigint"), F.lit(NO_ID)) == bitmaps["doc"]) & (
        F.hash(docs["text"]) == bitmaps["tag"])
    return docs.join(bitmaps, same_row, "left").select(
        *(docs[c] for c in docs.columns), _apply(docs["text"], bitmaps["keep"]).alias(out))


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """The documents, same columns, with shared lines gone from their text.

    A document may end up with an empty text; none is removed.
    """
    out = free_name(docs, "applied")
    applied = apply_bitmaps(docs, keep_bitmaps(docs, min_chars, min_docs), out)
    return applied.select(*(F.col(out)["text"].alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns))


def line_dedup(spark, root: str) -> DataFrame:
    """Per document: lines before, lines dropped, and a digest of the text that stays."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    applied = apply_bitmaps(docs, keep_bitmaps(docs), "kept")
    return applied.select(
        "doc_id", F.col("kept.n_lines").alias("n_lines"), F.col("kept.n_dropped").alias("n_dropped"),
        F.sha2(F.coalesce(F.col("kept.text"), F.lit("")), 256).alias("kept_sha256"))
