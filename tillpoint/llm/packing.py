"""Pack tokenised documents into training windows of a fixed length.

Each partition keeps a fixed number of open windows. A document longer than a
window fills whole ones; what is left goes to the open window where it fits
best. When it fits nowhere, its head fills up the fullest window, which is
emitted, and its tail goes on. A partition ends with at most one window that
isn't full; those leftovers, one per partition, are joined end to end and cut
anew. The very last remainder is cut into power-of-two lengths, which need no
padding.

A null text is empty. Every document ends with ``end_id``, so each has at
least one piece. A special token spelled out in a text gets its own id.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.llm.text import give_back_memory, in_slices, stored
from tillpoint.llm.token_alignment import SPLIT, byte_level_alphabet

WINDOW = 1024
OPEN_WINDOWS = 64
#: Settings of a BPE model that change what its merges give.
_BPE_EXTRAS = ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges")
_PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, leftover boolean, ids binary"


def merge_ranks(spec: str) -> tuple[dict[bytes, int], dict[str, int]] | None:
    """Rank of every token's bytes, and the special tokens, if ranks tell all that a tokenizer file does; else None.

    They do for byte-level BPE without other steps whose merges make every token
    from its own bytes, in the order of the ids.
    """
    from tokenizers import Tokenizer

    known = json.loads(spec)
    model, split, added = known["model"], known["pre_tokenizer"] or {}, known["added_tokens"]
    plain = (model["type"] == "BPE" and not known["normalizer"] and split.get("type") == "ByteLevel" and split.get("use_regex", True)
             and not split["add_prefix_space"] and not any(model.get(k) for k in _BPE_EXTRAS)
             and not any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip", "normalized")))
    alphabet, special = byte_level_alphabet(), {t["content"]: t["id"] for t in added}
    tokens = {token: i for token, i in model["vocab"].items() if token not in special} if plain else {}
    merged = [tokens.get("".join(m.split(" ") if isinstance(m, str) else m), -1) for m in model["merges"]] if plain else []
    if not alphabet.keys() <= tokens.keys() or not all(alphabet.keys() >= set(token) for token in tokens) or merged != sorted(merged):
        return None
    merges_only = Tokenizer.from_str(json.dumps(known | {"pre_tokenizer": None, "post_processor": None, "added_tokens": []}))
    # One by one: the encodings of a whole vocabulary at once would take tens of MB of Spark's driver.
    if any(merges_only.encode(token).ids != [i] for token, i in tokens.items()):
        return None
    return {bytes(map(alphabet.__getitem__, token)): i for token, i in tokens.items()}, special


class TextEncoder:
    """Token ids of texts as little-endian unsigned 32-bit integers; tiktoken finds them from ``ranks`` in a third of the time."""

    def __init__(self, spec: str, ranks: tuple[dict[bytes, int], dict[str, int]] | None):
        if ranks:
            import tiktoken

            fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks[0], special_tokens=ranks[1])
            self.encode = lambda text: fast.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()
        else:
            from tokenizers import Tokenizer

            whole = Tokenizer.from_str(spec)
            self.encode = lambda text: np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


class OpenWindows:
    """At most ``limit`` unfinished windows, found by the room they have left."""

    def __init__(self, window: int, limit: int):
        self.window, self.limit = window, limit
        self.rooms: list[tuple[int, int]] = []  # (room, number), sorted
        self.pieces: dict[int, list[tuple]] = {}
        self.made = 0

    def add(self, piece: tuple, tokens: int) -> Iterator[list[tuple]]:
        """Place (doc, start, doc_tokens, ids); yields the windows that became full."""
        doc, start, total, ids = piece
        at = 0
        while at < tokens:
            left = tokens - at
            if left >= self.window:
                take, slot = self.window, self._open()
            else:
                best = bisect_left(self.rooms, (left, -1))
                if best < len(self.rooms):
                    take, slot = left, self.rooms.pop(best)
                elif len(self.rooms) < self.limit:
                    take, slot = left, self._open()
                else:
                    slot = self.rooms.pop(0)
                    take = slot[0]
            room, number = slot
            self.pieces[number].append((doc, start + at, total, ids[4 * at : 4 * (at + take)]))
            at += take
            if room == take:
                yield self.pieces.pop(number)
            else:
                insort(self.rooms, (room - take, number))

    def _open(self) -> tuple[int, int]:
        self.made += 1
        self.pieces[self.made] = []
        return self.window, self.made

    def close(self) -> Iterator[list[tuple]]:
        """Pour the open windows into each other; yields full ones and at last the one that isn't."""
        rest = [piece for _, number in self.rooms for piece in self.pieces[number]]
        joined = OpenWindows(self.window, 1)
        for piece in rest:
            yield from joined.add(piece, len(piece[3]) // 4)
        yield from joined.pieces.values()


def _rows(number: int, window: int, pieces: list[tuple]) -> list[tuple]:
    offset, rows = 0, []
    for doc, start, total, ids in pieces:
        rows.append((doc, start, len(ids) // 4, total, number, offset, None, ids))
        offset += len(ids) // 4
    return [(*r[:6], offset < window, r[7]) for r in rows]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 6 + [pa.bool_(), pa.binary()]
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "leftover", "ids"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def _pack(sent, end_id: int, window: int, open_windows: int):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers outlive their partitions, so what it remembers must go with this one.
        encoder, state = TextEncoder(*sent.value), OpenWindows(window, open_windows)
        number, rows = TaskContext.get().partitionId() << 36, []
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), in_slices(batch.column(1))):
                ids = encoder.encode(text or "") + end
                for full in state.add((doc, 0, len(ids) // 4, ids), len(ids) // 4):
                    rows += _rows(number, window, full)
                    number += 1
                if len(rows) > 4096:
                    yield _batch(rows)
                    rows = []
        for pieces in state.close():
            rows += _rows(number, window, pieces)
            number += 1
        if rows:
            yield _batch(rows)
        del encoder, state, rows
        give_back_memory()

    return run


def _cut_leftovers(pieces: DataFrame, window: int) -> DataFrame:
    """Join the leftover windows end to end and cut them at multiples of ``window``.

    There is one leftover window per partition, so the running sum over them is short.
    """
    upto = Window.orderBy("sequence_id").rowsBetween(Window.unboundedPreceding, -1)
    begins = pieces.groupBy("sequence_id").agg(F.sum("length").alias("size")).select(
        "sequence_id", F.coalesce(F.sum("size").over(upto), F.lit(0)).alias("begin"),
        F.sum("size").over(Window.partitionBy()).alias("all"))
    placed = pieces.join(F.broadcast(begins), "sequence_id").withColumn("at", F.col("begin") + F.col("offset"))
    # A piece meets two full windows at most, or the binary digits of what remains after them.
    whole, near = F.floor(F.col("all") / window) * window, F.floor(F.col("at") / window) * window
    digits = F.array(*(whole + F.pmod("all", F.lit(window)).bitwiseAND(F.lit(-(1 << b))) for b in range(window.bit_length())))
    ahead = F.filter(F.array(near, near + window, near + 2 * window), lambda c: c <= whole)
    cuts = F.sort_array(F.array_distinct(F.concat(ahead, digits)))
    spans = F.transform("cuts", lambda c, i: F.struct(c.alias("cut"), F.get(F.col("cuts"), i + 1).alias("next_cut")))
    cut = placed.withColumn("cuts", cuts).withColumn("cuts", spans).select("*", F.inline("cuts")).where(
        (F.col("cut") < F.col("at") + F.col("length")) & (F.col("next_cut") > F.col("at")))
    first, last = F.greatest("at", "cut"), F.least(F.col("at") + F.col("length"), F.col("next_cut"))
    return cut.select(
        "doc_id", (F.col("start") + first - F.col("at")).alias("start"), (last - first).alias("length"), "doc_tokens",
        (-1 - F.col("cut")).alias("sequence_id"), (first - F.col("cut")).alias("offset"),
        F.substring("ids", (4 * (first - F.col("at")) + 1).cast("int"), (4 * (last - first)).cast("int")).alias("ids"))


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 0, window: int = WINDOW,
                   open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """Pieces of documents (doc_id, text) in training windows of at most ``window`` tokens, a power of two.

    Columns: doc_id, start (tokens of the document before the piece), length,
    doc_tokens, sequence_id, offset in the sequence, and ids, the piece's
    tokens as little-endian unsigned 32-bit integers. Sequences shorter than
    ``window`` have power-of-two lengths.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = file.read()
    sent = docs.sparkSession.sparkContext.broadcast((spec, merge_ranks(spec)))
    give_back_memory()
    packed = stored(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(_pack(sent, end_id, window, open_windows), _PIECES))
    full = packed.where(~F.col("leftover")).drop("leftover")
    return full.unionByName(_cut_leftovers(packed.where("leftover").drop("leftover"), window))


def packed_sequences(spark, root: str) -> DataFrame:
    """Every document's pieces in windows of 1,024 tokens, with a checksum of each piece's ids."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    pieces = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
