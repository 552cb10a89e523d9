"""Find near-duplicate documents with ProbMinHash, banding and verification.

A document is its set of five-word shingles, each with the same share however
often it occurs. ProbMinHash lets every shingle send arrivals at a rate equal to
its share, each to a random register; a register keeps the shingle that came
first, and a shingle stops sending once its next arrival is later than all
registers. Two documents agree on a register with probability equal to their
probability Jaccard similarity, which for equal shares is the share of distinct
shingles that both have: the measure that pairs are verified by.

Documents that agree on a band of registers become candidates. Each bucket of a
band pairs its members with two of them, those with the smallest and the largest
hash, which compares all members of a bucket of three. Pairs are verified on their whole texts: they
are linked when at least 80% of their distinct shingles are common. Linked
documents form classes.

Texts made from one template fill large buckets without being near-duplicates,
and two copies among them may never meet. So the members of larger buckets that
still hold several classes are searched again by every shingle they have. A
shingle's holders are divided by more and more registers until at most three are
left together or all of them are in one class. Pairs stay linear in the texts.

Documents with the same set of shingles, exact copies among them, are one node
from the start. Texts of fewer than five words are one shingle; texts without
a word, null ones too, are all alike and make one class. Rows that repeat a
doc_id are classed by their own texts.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillpoint.llm.text import blocks, free_name, hash_words, mix, shingles, stored

WIDTH = 5
SIMILARITY = 0.8
REGISTERS = 128
ROWS_PER_BAND = 4
#: Pairs whose registers agree less than this are dropped before verification; 0.8 is over five deviations away.
LEAST_ESTIMATE = 0.6
#: Members of a bucket that are all compared when each is paired with two of them.
FEW = 3
#: Registers that divide a shingle's holders, one step after another; the last step takes all.
DIVISIONS = (2, 4, 8, 16, REGISTERS)
LINKS_PER_FILE = 500_000
_SKETCH = T.StructType().add("node", T.LongType()).add("registers", T.BinaryType()).add("bands", T.ArrayType(T.LongType()))


def shingle_sets(texts: pa.Array, width: int = WIDTH) -> list[np.ndarray]:
    """Shingle hashes of every row, in order, repeats included."""
    out = []
    for _, data, rows in blocks(texts):
        words, _, bounds = hash_words(data, rows)
        windows, starts = shingles(words, bounds, width)
        for i, (first, last) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            if 0 < last - first < width:
                out.append(np.array([reduce(lambda h, w: (h * 31 + w) % (1 << 64), words[first:last].tolist(), last - first)], np.uint64))
            else:
                out.append(windows[starts[i] : starts[i + 1]])
    return out


def prob_minhash(elements: np.ndarray, shares: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """The element that arrives first at every register. ``shares`` sum to one."""
    first, owner = np.full(registers, np.inf), np.zeros(registers, np.uint64)
    rates, clock, turn = shares, np.zeros(len(elements)), 0
    while len(elements):
        draws = max(1, 4 * registers // len(elements))
        number = np.arange(turn + 1, turn + draws + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        random = mix(elements[:, None] + number)
        waits = -np.log(((random >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / rates[:, None]
        times = clock[:, None] + np.cumsum(waits, axis=1)
        near = np.nonzero(times < first.max())
        arrived = times[near]
        order = np.argsort(-arrived)  # the earliest is written last and stays
        slot = (random[near] & np.uint64(2047)).astype(np.int64)[order] % registers
        new, sender = np.full(registers, np.inf), np.zeros(registers, np.uint64)
        new[slot], sender[slot] = arrived[order], elements[near[0]][order]
        owner, first = np.where(new < first, sender, owner), np.minimum(new, first)
        going_on = times[:, -1] < first.max()
        elements, rates, clock, turn = elements[going_on], rates[going_on], times[going_on, -1], turn + draws
    return owner


@F.arrow_udf(_SKETCH)
def sketch(texts: pa.Array) -> pa.Array:
    """Node id (hash of the set of shingles), one byte per register, and the hashes of the bands."""
    nodes, registers, bands = [], [], []
    salt = np.arange(REGISTERS // ROWS_PER_BAND, dtype=np.uint64)
    for found in shingle_sets(texts):
        elements = np.unique(found)
        nodes.append(int.from_bytes(hashlib.blake2b(elements.tobytes(), digest_size=8).digest(), "little", signed=True))
        if not len(elements):
            registers.append(b"")
            bands.append([])
            continue
        owner = mix(prob_minhash(elements, np.full(len(elements), 1 / len(elements))))
        band = salt
        for row in owner.reshape(-1, ROWS_PER_BAND).T:
            band = mix(band * np.uint64(0x9E3779B97F4A7C15) + row)
        registers.append((owner & np.uint64(255)).astype(np.uint8).tobytes())
        bands.append(band.view(np.int64))
    return pa.StructArray.from_arrays(
        [pa.array(nodes, pa.int64()), pa.array(registers, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
        ["node", "registers", "bands"])


@F.arrow_udf(T.DoubleType())
def _agreement(left: pa.Array, right: pa.Array) -> pa.Array:
    sides = [np.frombuffer(b"".join(s.to_pylist()), np.uint8).reshape(-1, REGISTERS) for s in (left, right)]
    return pa.array((sides[0] == sides[1]).mean(axis=1))


@F.arrow_udf(T.DoubleType())
def jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
    """Share of the distinct shingles of two texts that both have."""
    out = []
    for a, b in zip(shingle_sets(left), shingle_sets(right)):
        a, b = np.unique(a), np.unique(b)
        common = len(np.intersect1d(a, b, assume_unique=True))
        out.append(common / max(len(a) + len(b) - common, 1))
    return pa.array(out, pa.float64())


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); nodes joined by links share their root.

    Each round moves every node to its smallest neighbour and keeps the links
    between the nodes that are left, so a few rounds do and no component is
    ever gathered in one place. Rounds write as many files as their links need:
    the late ones hold few, and a task for each shuffle partition would cost
    more than its rows.
    """
    roots, left = None, stored(links.where("a <> b").select("a", "b"))
    while n_links := left.count():
        files = -(-n_links // LINKS_PER_FILE)
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = stored(both.groupBy("a").agg(F.min("b").alias("near")).select(F.col("a").alias("from"), F.least("a", "near").alias("to")).coalesce(files))
        if roots is None:
            roots = step.select(F.col("from").alias("node"), F.col("to").alias("root"))
        else:
            roots = roots.join(step, roots["root"] == step["from"], "left").select("node", F.coalesce("to", "root").alias("root"))
        roots = stored(roots)
        moved = left.join(step, left["a"] == step["from"]).select(F.col("to").alias("a"), "b")
        moved = moved.join(step, moved["b"] == step["from"]).select("a", F.col("to").alias("b"))
        # Links never become more, so repeated ones may stay; removing them would cost a shuffle a round.
        left = stored(moved.where("a <> b").coalesce(files))
    return left.select(F.col("a").alias("node"), F.col("b").alias("root")) if roots is None else roots


@F.arrow_udf(T.ArrayType(T.LongType()))
def _distinct_shingles(texts: pa.Array) -> pa.Array:
    return pa.array([np.unique(found).view(np.int64) for found in shingle_sets(texts)], pa.list_(pa.int64()))


def _divided(n_registers: int):
    """UDF: buckets of a node and its registers to smaller buckets, by registers that each bucket picks itself."""

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def divided(buckets: pa.Array, registers: pa.Array) -> pa.Array:
        own = np.frombuffer(b"".join(registers.to_pylist()), np.uint8).reshape(-1, REGISTERS)
        sizes = buckets.value_lengths().to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(len(own)), sizes)
        key = mix(buckets.flatten().to_numpy(zero_copy_only=False).view(np.uint64) + np.uint64(n_registers))
        # An odd stride visits every register once.
        at, stride = key >> np.uint64(32), key | np.uint64(1)
        for _ in range(n_registers):
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + own[row, (at % np.uint64(REGISTERS)).astype(np.int64)])
            at = at + stride
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(key.view(np.int64)))

    return divided


def _shared_buckets(members: DataFrame) -> DataFrame:
    """``members`` (node, root, bucket) of buckets that hold several roots, with the bucket's size and two centres."""
    # Nodes are hashes, so these two are chosen at random, but alike in all buckets that the same members share.
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("size"),
        F.min("root").alias("least"), F.max("root").alias("most")).where("least <> most")
    return stored(members.join(buckets, "bucket").select("node", "root", "bucket", "size", F.array("low", "high").alias("centres")))


def _candidates(shared: DataFrame, nodes: DataFrame) -> DataFrame:
    """Distinct pairs (a, b, estimate) of the members of ``shared`` and their buckets' centres."""
    pairs = shared.select("node", F.explode("centres").alias("centre")).where("node <> centre")
    pairs = pairs.select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct()
    left = nodes.select(F.col("node").alias("a"), F.col("registers").alias("left"))
    right = nodes.select(F.col("node").alias("b"), F.col("registers").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", _agreement("left", "right").alias("estimate")).where(
        F.col("estimate") >= LEAST_ESTIMATE)


def _candidates_by_shingle(texts: DataFrame, classes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Candidates among ``texts`` (node, text) from the holders of each shingle."""
    roots = texts.select("node").join(classes, "node")
    registers = stored(roots.join(nodes, "node").select("node", "root", "registers"))
    shared = _shared_buckets(texts.select("node", F.explode(_distinct_shingles("text")).alias("bucket")).join(registers, "node").select("node", "root", "bucket"))
    small = shared.where(F.col("size") <= FEW)
    for n_registers in DIVISIONS:
        crowded = shared.where(F.col("size") > FEW)
        if crowded.isEmpty():
            break
        buckets = crowded.groupBy("node").agg(F.collect_list("bucket").alias("buckets")).join(registers, "node")
        shared = _shared_buckets(buckets.select("node", "root", F.explode(_divided(n_registers)("buckets", "registers")).alias("bucket")))
        # Members that agree on all registers are so alike that two centres link them, however many they are.
        small = small.unionByName(shared if n_registers == REGISTERS else shared.where(F.col("size") <= FEW))
    return _candidates(small, nodes)


def _rooted(docs: DataFrame, similarity: float) -> DataFrame:
    """(doc_id, text_hash, root) for every row of ``docs`` (doc_id, text); rows of one class share their root."""
    sketched = stored(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), sketch("text").alias("s")).select("doc_id", "text_hash", "s.*"))
    nodes = stored(sketched.groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.min_by("text_hash", F.coalesce("doc_id", F.lit((1 << 63) - 1))).alias("text_hash"),
        F.min("registers").alias("registers"), F.min("bands").alias("bands")))

    def texts_of(some: DataFrame) -> DataFrame:
        """One text for each ``node`` of ``some``."""
        asked = some.distinct().join(nodes, "node").select("node", "first_id", F.col("text_hash").alias("wanted"))
        found = docs.join(asked, docs["doc_id"].eqNullSafe(asked["first_id"]) & (F.xxhash64(docs["text"]) == asked["wanted"]))
        return stored(found.select("node", docs["text"]).dropDuplicates(["node"]))

    def linked(pairs: DataFrame, texts: DataFrame, classes: DataFrame) -> DataFrame:
        """``classes`` (node, root) after joining those that a verified pair connects."""
        root_of = lambda side: classes.select(F.col("node").alias(side), F.col("root").alias(f"{side}_root"))
        text_of = lambda side: texts.select(F.col("node").alias(side), F.col("text").alias(f"{side}_text"))
        apart = pairs.select("a", "b").join(root_of("a"), "a").join(root_of("b"), "b").where("a_root <> b_root")
        alike = apart.join(text_of("a"), "a").join(text_of("b"), "b").where(jaccard("a_text", "b_text") >= similarity)
        # The classes found so far are the nodes of this search, so it sees only the links between them.
        merged = components(alike.select(F.col("a_root").alias("a"), F.col("b_root").alias("b"))).select(
            F.col("node").alias("old"), F.col("root").alias("new"))
        return stored(classes.join(merged, classes["root"] == merged["old"], "left").select("node", F.coalesce("new", "root").alias("root")))

    classes = nodes.select("node", F.col("node").alias("root"))
    shared = _shared_buckets(nodes.select("node", F.col("node").alias("root"), F.explode("bands").alias("bucket")))
    pairs = stored(_candidates(shared, nodes))
    texts = texts_of(pairs.select(F.explode(F.array("a", "b")).alias("node")))
    # First each node's most similar partner, then only pairs that are still apart.
    ends = pairs.select("estimate", F.inline(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
                                                     F.struct(F.col("b").alias("node"), F.col("a").alias("other")))))
    nearest = ends.groupBy("node").agg(F.max_by("other", "estimate").alias("other")).select(
        F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
    classes = linked(pairs, texts, linked(nearest, texts, classes))

    crowded = shared.where(F.col("size") > FEW).select("node", "bucket").join(classes, "node")
    several = crowded.groupBy("bucket").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least <> most")
    unsettled = stored(crowded.join(several, "bucket", "left_semi").select("node").distinct())
    if not unsettled.isEmpty():
        texts = texts_of(unsettled)
        classes = linked(_candidates_by_shingle(texts, classes, nodes), texts, classes)
    return sketched.select("doc_id", "text_hash", "node").join(classes, "node").select("doc_id", "text_hash", "root")


def duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, class_id) for every row of ``docs`` (doc_id, text); class_id is the smallest doc_id of the class."""
    classed = _rooted(docs, similarity)
    return classed.join(classed.groupBy("root").agg(F.min("doc_id").alias("class_id")), "root").select("doc_id", "class_id")


def keep_one_per_class(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row of each class, that with the smallest doc_id, with the columns of ``docs``.

    Rows are told apart by id and text, so one that repeats an id stands or goes
    by its own text. A row without an id stays only if its whole class has none.
    """
    key = free_name(docs, "row_key")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    first = _rooted(docs.select("doc_id", "text"), similarity).groupBy("root").agg(F.min(order).alias("first"))
    kept = first.select(F.xxhash64("first.doc_id", "first.text_hash").alias(key))
    keyed = docs.withColumn(key, F.xxhash64("doc_id", F.xxhash64("text")))
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).drop(key)


def near_duplicates(spark, root: str) -> DataFrame:
    """Every document with the class of near-duplicates it belongs to."""
    return duplicate_classes(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
