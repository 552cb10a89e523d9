"""Exact nearest neighbours of binary codes by multi-index hashing.

Vectors become 64-bit codes, one bit per random hyperplane. The codes are cut
into segments and indexed by each segment's value. If two codes differ in at
most m * (r + 1) - 1 bits, one of their m segments differs in at most r. A
query therefore looks up all segment values within r bits of its own, starting
with r = 0, until its k-th neighbour lies within the distance so covered. No
candidate limit applies, so the result equals a scan of all codes.

Equal codes are indexed and searched once, whatever their number. Vectors that
are null or empty, or hold a null, have no code: they are neither found nor
searched. Neighbours at the same distance are ordered by id.

All joins merge sorted rows. A lookup makes hundreds of rows of each code, which
Spark's size estimates don't know, so it would send far too much to all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillpoint.llm.text import stored

BITS = 64


@F.arrow_udf(T.LongType())
def binary_code(vectors: pa.Array) -> pa.Array:
    """Signs of 64 fixed random projections of each vector."""
    out: list[int | None] = [None] * len(vectors)
    by_size: dict[int, list[int]] = {}
    rows = vectors.to_pylist()
    for i, v in enumerate(rows):
        if v and None not in v:
            by_size.setdefault(len(v), []).append(i)
    for size, at in by_size.items():
        planes = np.random.default_rng(size).standard_normal((size, BITS))
        signs = np.array([rows[i] for i in at], float) @ planes > 0
        for i, code in zip(at, np.packbits(signs, axis=1).view(np.int64)[:, 0].tolist()):
            out[i] = code
    return pa.array(out, pa.int64())


def segment_bounds(n_codes: int) -> list[tuple[int, int]]:
    """(shift, width) of the segments. Buckets hold a few dozen codes at any table size, and at least 8 bits."""
    width = max(8, round(math.log2(max(n_codes, 1))) - 5)
    edges = np.linspace(0, BITS, -(-BITS // width) + 1).round().astype(int).tolist()
    return [(low, high - low) for low, high in zip(edges, edges[1:])]


def _lookups(segments: list[tuple[int, int]], radius: int):
    """Rows (segment, value, code) for all values within ``radius`` bits of each code's own."""
    flips = [np.array([sum(1 << b for b in bits) for n in range(min(radius, width) + 1) for bits in combinations(range(width), n)], np.uint64)
             for _, width in segments]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for number, (shift, width) in enumerate(segments):
                own = (codes.view(np.uint64) >> np.uint64(shift)) & np.uint64((1 << width) - 1)
                for first in range(0, len(codes), step := max(1, 1_000_000 // len(flips[number]))):
                    values = (own[first : first + step, None] ^ flips[number]).ravel().view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(values), number, np.int32)), pa.array(values),
                         pa.array(np.repeat(codes[first : first + step], len(flips[number])))], names=["segment", "value", "code"])

    return run


def nearest_codes(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, neighbour_id, distance): the ``k`` nearest other ids of every query.

    Both inputs have columns id and code; repeated rows count once. A query never finds its own id.
    """
    vectors, queries = (rows.select("id", "code").distinct() for rows in (vectors, queries))
    by_id = Window.partitionBy("code").orderBy("id")
    # A code never needs more than k + 1 of its ids; the limit applies before the shuffle.
    first_ids = vectors.where("code is not null").withColumn("nth", F.row_number().over(by_id)).where(F.col("nth") <= k + 1)
    index = stored(first_ids.groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    size = index.agg(F.count("*").alias("codes"), F.coalesce(F.sum(F.size("ids")), F.lit(0)).alias("ids")).first()
    segments, enough = segment_bounds(size["codes"]), min(k + 1, size["ids"])
    entries = "segment int, value bigint, code bigint"
    table = stored(index.select("code").mapInArrow(_lookups(segments, 0), entries)).withColumnRenamed("code", "found")
    waiting = stored(queries.where("code is not null").select("code").distinct())
    counts = index.select(F.col("code").alias("found"), "ids")
    done, radius = [], 0
    while enough and not waiting.isEmpty():
        covered = len(segments) * (radius + 1) - 1
        distance = F.bit_count(F.col("code").bitwiseXOR(F.col("found")))
        near = (waiting.mapInArrow(_lookups(segments, radius), entries).join(table.hint("merge"), ["segment", "value"])
                .where(distance <= covered).select("code", "found", distance.alias("distance")).distinct())
        best = Window.partitionBy("code").orderBy("distance", "id")
        ranked = stored(near.join(counts.hint("merge"), "found").select("code", "distance", F.explode("ids").alias("id"))
                        .withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= k + 1))
        complete = stored(ranked.groupBy("code").agg(F.count("*").alias("n")).where(F.col("n") >= enough).select("code"))
        done.append(ranked.join(complete.hint("merge"), "code", "left_semi"))
        waiting = stored(waiting.join(complete.hint("merge"), "code", "left_anti"))
        radius += 1
    if not done:
        done = [vectors.select("code", F.lit(0).alias("distance"), "id", F.lit(0).alias("nth")).limit(0)]
    lists = done[0]
    for more in done[1:]:
        lists = lists.unionByName(more)
    others = queries.select(F.col("id").alias("query_id"), "code").join(lists.hint("merge"), "code").where("id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return others.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias("neighbour_id"), "distance")


def vector_neighbours(spark, root: str) -> DataFrame:
    """The ten nearest vectors of every vector whose id is divisible by 20, by distance of their codes."""
    vectors = stored(spark.read.parquet(f"{root}/embeddings.parquet").select(F.col("vec_id").alias("id"), binary_code("embedding").alias("code")))
    return nearest_codes(vectors, vectors.where(F.col("id") % 20 == 0))
