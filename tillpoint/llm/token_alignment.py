"""Align the tokens of two tokenizers over the same texts and count which ids stand for each other.

Tokenizer A is a byte-level BPE file, B a sentencepiece BPE model with byte
fallback. B puts a space before every text, so A reads the text with one too.
Places where tokens of both end cut a text into groups; the last two tokens of a
group are linked. An identity map, from each A id to the B id of the same bytes,
is made once: groups of one token each that follow it are counted in a vector as
long as A's vocabulary, and only the other groups are counted pair by pair.

Both tokenizers cut a text before a single space or line feed between other
characters, so texts are read as such units, and a task aligns each distinct
unit once. The links of every text are stored, so nothing is tokenised again to
look up their counts. Pairs that hold at least one in ``FREQUENT`` of all
links are bounded in number, and their counts are sent to every task; texts with rarer pairs get their counts through a join.

Texts that are null or empty, or whose tokens don't spell the text with a space
before it, have no tokens. Repeated rows and ids count as texts of their own.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.text import give_back_memory, setting, stored

#: Units and characters of them that a task remembers before it starts anew.
UNITS_HELD, CHARS_HELD = 150_000, 1 << 24
FREQUENT = 200_000
#: A text may have thousands of links, so few rows go to a worker at once.
ROWS_A_BATCH = ("spark.sql.execution.arrow.maxRecordsPerBatch", "512")
UNITS_AT_ONCE = 4096
#: After an id: more of the group, the other side, the next group, the next unit.
MARKS = ",|;\0"
_UNIT_START = re.compile(r"(?<=\S)(?=[ \n]\S)")
#: Where byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A row for each text, and rows without a row number that hold counts of links: ``times`` for each of ``links``.
_TEXTS = ("row bigint, doc_id bigint, n_a bigint, n_b bigint, n_links bigint, groups_sha256 string, links array<bigint>, "
          "times array<bigint>")


def byte_level_alphabet() -> dict[str, int]:
    """Byte that each character of a byte-level vocabulary stands for: printable bytes are themselves, the others follow from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenizerPair:
    """Both tokenizers, the bytes of their ids and the identity map."""

    def __init__(self, spec_a: str, model_b: bytes):
        import sentencepiece
        import tiktoken

        alphabet, vocabulary = byte_level_alphabet(), json.loads(spec_a)["model"]["vocab"]
        ranks = {bytes(map(alphabet.__getitem__, token)): i for token, i in vocabulary.items() if alphabet.keys() >= set(token)}
        # Its ids are in the order of the merges, so they are the ranks; special tokens stay out and are read as plain text.
        special = {t["id"] for t in json.loads(spec_a)["added_tokens"]}
        ranks = {token: i for token, i in ranks.items() if i not in special}
        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model_b)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        ids, pieces = range(self.b.get_piece_size()), self.b.id_to_piece
        self.bytes_b = [bytes([int(pieces(i)[3:5], 16)]) if self.b.is_byte(i) else pieces(i).replace("▁", " ").encode() for i in ids]
        plain = [i for i in ids if not (self.b.is_byte(i) or self.b.is_control(i) or self.b.is_unknown(i))]
        known = {self.bytes_b[i]: i for i in [*filter(self.b.is_byte, ids), *plain]}
        self.same = np.array([known.get(token, -1) for token in self.bytes_a])
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in table]) for table in (self.bytes_a, self.bytes_b))
        #: Every id of A, then of B, written with each mark that may follow it.
        self.written = [f"{i}{mark}" for table in (self.bytes_a, self.bytes_b) for i in range(len(table)) for mark in MARKS]
        #: No piece may reach over the start of a unit.
        self.cuts = not any(re.search("[^▁]▁|\n", pieces(i)) for i in plain)

    def units(self, text: str) -> tuple[list[str], bool]:
        """Units of the text with a space before it, and whether they hold no white space but a line feed at their start.

        A unit that starts with a single space is written without it.
        """
        if not self.cuts:
            return [" " + text if text[0].isspace() else text], False
        if " ".join(text.split()) == text.replace("\n", " "):
            return text.replace("\n", " \n").split(" "), True
        return [u[1:] if u[0] == " " and not u[1:2].isspace() else u for u in _UNIT_START.split(" " + text)], False

    def aligned(self, units: list[str], plain: bool) -> Iterator[tuple]:
        """(first unit, last group of each unit, ids of A and B, last tokens of the groups in both) for runs of units.

        Units whose tokens don't spell them are left out.
        """
        first = 0
        while first < len(units):
            last = first + (UNITS_AT_ONCE if plain else 1)
            yield from self._aligned(first, units[first:last], plain)
            first = last

    def _aligned(self, first: int, units: list[str], plain: bool) -> Iterator[tuple]:
        # Units may follow any word, so a short one goes first: B then puts its space there.
        text = " a " + " ".join(units)
        text = text.replace(" \n", "\n") if plain else " a" + "".join(u if u[0].isspace() else " " + u for u in units)
        raw, ids_a, ids_b = text.encode(), self.a.encode_ordinary(text), self.b.encode(text[1:])
        if any(b"".join(map(table.__getitem__, ids)) != raw for table, ids in ((self.bytes_a, ids_a), (self.bytes_b, ids_b))):
            if len(units) > 1:
                half = len(units) // 2
                yield from self._aligned(first, units[:half], plain)
                yield from self._aligned(first + half, units[half:], plain)
            return
        ids_a, ids_b = np.array(ids_a), np.array(ids_b)
        ends_a, ends_b = np.cumsum(self.sizes_a[ids_a]), np.cumsum(self.sizes_b[ids_b])
        both = np.zeros(len(raw) + 1, bool)
        both[ends_a] = True
        at_b = np.flatnonzero(both[ends_b])
        at_a = np.searchsorted(ends_a, ends_b[at_b])
        data = np.frombuffer(raw, np.uint8)
        starts = np.flatnonzero((data == 32) | (data == 10))[1:] if plain else [2]
        yield first, np.searchsorted(ends_a[at_a], [*starts, len(raw)]), ids_a, ids_b, at_a, at_b

    def groups_of_units(self, lasts, ids_a, ids_b, at_a, at_b) -> list[str]:
        """The groups of every unit, written as ids."""
        of_a, of_b = np.searchsorted(at_a, np.arange(len(ids_a))), np.searchsorted(at_b, np.arange(len(ids_b)))
        keys = np.zeros(len(ids_a) + len(ids_b), np.int64)
        mark_a, mark_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
        mark_a[at_a], mark_b[at_b] = 1, 2
        mark_b[at_b[lasts]] = 3
        keys[np.arange(len(ids_a)) + np.append(0, at_b + 1)[of_a]] = 4 * ids_a + mark_a
        keys[np.arange(len(ids_b)) + (at_a + 1)[of_b]] = 4 * (len(self.bytes_a) + ids_b) + mark_b
        return "".join(map(self.written.__getitem__, keys.tolist())).split("\0")[1:-1]


class UnitTable:
    """What a task has learned about the units it met, by unit number."""

    def __init__(self, pair: TokenizerPair):
        self.pair = pair
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[str, int] = {}
        self.chars = 0
        self.groups: list[str] = []
        #: Per unit: whether it could be aligned, tokens of A and B, and links.
        self.stats = np.zeros((0, 4), np.int64)
        self.links, self.regular = np.zeros(0, np.int64), np.zeros(0, bool)
        self.times = np.zeros(0, np.int64)

    @property
    def full(self) -> bool:
        return len(self.numbers) > UNITS_HELD or self.chars > CHARS_HELD

    def read(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Unit numbers of the texts, end to end, and where each text's begin."""
        read = [self.pair.units(text) if text else ([], True) for text in texts]
        cut = [units for units, _ in read]
        for kind in (True, False):
            self._learn([*set().union(*(units for units, plain in read if plain == kind)).difference(self.numbers)], kind)
        bounds = np.cumsum([0, *map(len, cut)])
        return np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(cut)), np.int64, bounds[-1]), bounds

    def _learn(self, units: list[str], plain: bool) -> None:
        base = len(self.groups)
        self.numbers.update(zip(units, range(base, base + len(units))))
        self.chars += sum(map(len, units))
        stats, links, regular = np.zeros((len(units), 4), np.int64), [], []
        self.groups += [""] * len(units)
        for first, bounds, ids_a, ids_b, at_a, at_b in self.pair.aligned(units, plain):
            # The first group holds the short word put before the units.
            inside = slice(bounds[0] + 1, bounds[-1] + 1)
            a, b = ids_a[at_a], ids_b[at_b]
            alone = (np.diff(at_a, prepend=-1) == 1) & (np.diff(at_b, prepend=-1) == 1)
            own = stats[first : first + len(bounds) - 1]
            own[:, 0], own[:, 1], own[:, 2], own[:, 3] = 1, np.diff(at_a[bounds]), np.diff(at_b[bounds]), np.diff(bounds)
            links.append((a << 32 | b)[inside])
            regular.append((alone & (self.pair.same[a] == b))[inside])
            self.groups[base + first : base + first + len(own)] = self.pair.groups_of_units(bounds, ids_a, ids_b, at_a, at_b)
        self.stats = np.concatenate([self.stats, stats])
        self.times = np.concatenate([self.times, np.zeros(len(units), np.int64)])
        self.links, self.regular = np.concatenate([self.links, *links]), np.concatenate([self.regular, *regular])

    def counted(self, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Adds links that follow the identity map to ``vector``, by A id; returns the other links and how often they occurred."""
        weights = np.repeat(self.times, self.stats[:, 3])
        vector += np.bincount(self.links[self.regular] >> 32, weights[self.regular], len(vector)).astype(np.int64)
        links, place = np.unique(self.links[~self.regular], return_inverse=True)
        return links, np.bincount(place, weights[~self.regular], len(links)).astype(np.int64)


def _ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices of runs that begin at ``starts``, one run after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _align(spec_a, model_b):
    names = [f.split()[0] for f in _TEXTS.split(", ")]

    def counts(links: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
        none = [pa.nulls(1, kind) for kind in (*[pa.int64()] * 5, pa.string())]
        return pa.RecordBatch.from_arrays([*none, *(pa.array([x], pa.list_(pa.int64())) for x in (links, times))], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenizerPair(spec_a.value, model_b.value)
        table, vector = UnitTable(pair), np.zeros(len(pair.same), np.int64)
        row = TaskContext.get().partitionId() << 36
        for rows in (batch.slice(first, 512) for batch in batches for first in range(0, batch.num_rows, 512)):
            numbers, bounds = table.read(rows.column(1).to_pylist())
            good = np.concatenate([[0], np.cumsum(table.stats[numbers, 0])])[bounds]
            valid = (np.diff(good) == np.diff(bounds)) & (np.diff(bounds) > 0)
            digests = [hashlib.sha256(";".join(map(table.groups.__getitem__, numbers[a:b].tolist())).encode()).hexdigest() if ok else ""
                       for ok, a, b in zip(valid, bounds, bounds[1:])]
            numbers = numbers[np.repeat(valid, np.diff(bounds))]
            bounds = np.concatenate([[0], np.cumsum(np.diff(bounds) * valid)])
            table.times += np.bincount(numbers, minlength=len(table.times))
            sums = np.diff(np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(table.stats[numbers], axis=0)])[bounds], axis=0)
            starts = np.cumsum(table.stats[:, 3]) - table.stats[:, 3]
            links = table.links[_ragged(starts[numbers], table.stats[numbers, 3])]
            yield pa.RecordBatch.from_arrays([
                pa.array(row + np.arange(len(valid))), rows.column(0), *(pa.array(sums[:, i]) for i in (1, 2, 3)), pa.array(digests, pa.string()),
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sums[:, 3])]), pa.int32()), pa.array(links)),
                pa.nulls(len(valid), pa.list_(pa.int64()))], names=names)
            row += len(valid)
            if table.full:
                yield counts(*table.counted(vector))
                table.clear()
        yield counts(*table.counted(vector))
        used = np.flatnonzero(vector)
        yield counts(used << 32 | pair.same[used], vector[used])
        del table, pair
        give_back_memory()

    return run


def _look_up(counts):
    """UDF: links of a text to how many are their B id's most frequent, the sum of their counts, and those whose count isn't known here."""

    def some(links: pa.Array) -> pa.Array:
        known, n, best = counts.value
        asked = links.flatten().to_numpy(zero_copy_only=False)
        at = np.searchsorted(known, asked)
        found = known[at] == asked
        values = np.stack([found & best[at], np.where(found, n[at], 0), ~found], axis=1)
        bounds = np.cumsum([0, *links.value_lengths().to_numpy(zero_copy_only=False)])
        sums = np.diff(np.concatenate([np.zeros((1, 3), np.int64), np.cumsum(values, axis=0)])[bounds], axis=0)
        rare = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sums[:, 2])]), pa.int32()), pa.array(asked[~found]))
        return pa.StructArray.from_arrays([pa.array(sums[:, 0]), pa.array(sums[:, 1]), rare], ["n_best", "count_sum", "rare"])

    @F.arrow_udf("struct<n_best:bigint,count_sum:bigint,rare:array<bigint>>")
    def look_up(links: pa.Array) -> pa.Array:
        # Texts have many links, so a few hundred at a time.
        return pa.concat_arrays([some(links.slice(first, 256)) for first in range(0, max(len(links), 1), 256)])

    return look_up


def align_tokens(docs: DataFrame, spec_file: str, model_file: str, frequent: int = FREQUENT) -> tuple[DataFrame, DataFrame]:
    """Alignment of every text of ``docs`` (doc_id, text), and the counts of all linked pairs of ids.

    Per text: doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links
    that no other link of their B id outnumbers), count_sum (how often the ids
    of each link are linked in all texts), and groups_sha256, a digest of the
    groups' ids. Pairs: link (A id * 2^32 + B id), n, and best.
    """
    context = docs.sparkSession.sparkContext
    with open(spec_file, encoding="utf-8") as a, open(model_file, "rb") as b:
        tokenizers = context.broadcast(a.read()), context.broadcast(b.read())
    with setting(docs.sparkSession, *ROWS_A_BATCH):
        texts = stored(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(_align(*tokenizers), _TEXTS))
    counts = texts.where("row is null").select(F.inline(F.arrays_zip("links", "times"))).groupBy(F.col("links").alias("link")).agg(F.sum("times").alias("n"))
    counts = stored(counts.withColumn("b", F.col("link").bitwiseAND(F.lit((1 << 32) - 1))))
    most = counts.groupBy("b").agg(F.max("n").alias("most"))  # as many rows as B has ids at most
    pairs = stored(counts.join(F.broadcast(most), "b").select("link", "n", (F.col("n") == F.col("most")).alias("best")))
    # At most ``frequent`` rows hold so large a share of the links.
    total = pairs.agg(F.sum("n")).first()[0] or 0
    known = pairs.where(F.col("n") * frequent >= total).toPandas().sort_values("link")
    end = {"link": np.iinfo(np.int64).max, "n": 0, "best": False}
    known = context.broadcast(tuple(np.append(known[c].to_numpy(type(end[c])), end[c]) for c in end))

    with setting(docs.sparkSession, *ROWS_A_BATCH):
        found = stored(texts.where("row is not null").withColumn("found", _look_up(known)("links")).select(
            "row", "doc_id", "n_a", "n_b", "n_links", "groups_sha256", "found.*"))
    rare = found.select("row", F.explode("rare").alias("link")).groupBy("row", "link").agg(F.count("*").alias("times"))
    rare = rare.join(pairs, "link").groupBy("row").agg(
        F.sum(F.col("times") * F.col("n")).alias("rare_sum"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("rare_best"))
    more = lambda part, rest: (F.col(part) + F.coalesce(rest, F.lit(0))).alias(part)
    return found.join(rare, "row", "left").select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", more("n_best", "rare_best"),
        more("count_sum", "rare_sum"), "groups_sha256"), pairs


def aligned_documents(spark, root: str) -> DataFrame:
    """Every document's alignment between the byte-level and the sentencepiece vocabulary."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return align_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))[0]
