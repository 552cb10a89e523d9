"""Mix sources to target weights by repeating documents.

Each source's words are summed before any shuffle, its repetition rate is its
target over that sum, and every document is then emitted floor(rate) times
plus once more with probability equal to the fraction, drawn from a hash of
the document. The draw needs no neighbour, so one source with a third of all
rows is as parallel as the rest. Everything runs in DataFrame functions.

A null text has no words. Documents without a source form a source of their
own, which comes last. Rows that are equal in id and text share one draw.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.llm.text import WORD_PATTERN, free_name, stored

BROADCAST_SOURCES = 100_000
TRIALS = 16


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint"), F.lit(0).cast("bigint"))


def _draw(trial: Column) -> Column:
    """Uniform number in [0, 1) from the row's ``mix_key`` and the number of the trial."""
    return F.pmod(F.xxhash64(trial, F.col("mix_key")), F.lit(1 << 40)) / float(1 << 40)


def source_targets(sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    Sources in code-point order, null last, take ``weights`` in turn. Together
    the targets make ``share`` of all words; none exceeds ``most`` times its
    source's size, and what a full source can't take goes to the others by
    weight. That is a common level: target = min(most * size, level * weight),
    where the sources that fill up first are those with the least room per
    unit of weight. The windows hold one row per source, not documents.
    """
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    fill = Window.orderBy("room", F.col("source").asc_nulls_last())
    upto = fill.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), F.pmod(F.row_number().over(turn) - 1, len(weights)) + 1)
    ranked = sources.withColumn("weight", weight).withColumn("room", most * F.col("source_size") / F.col("weight"))
    # If this source and all with less room are full, the rest share at this level.
    ranked = (
        ranked.withColumn("wanted", share * F.sum("source_size").over(everything))
        .withColumn("full_before", F.sum(most * F.col("source_size")).over(upto) - most * F.col("source_size"))
        .withColumn("weight_left", F.sum("weight").over(everything) - F.sum("weight").over(upto) + F.col("weight"))
        .withColumn("level", (F.col("wanted") - F.col("full_before")) / F.col("weight_left")))
    # The true level is the first one that its own source has room for.
    level = F.min(F.when(F.col("level") <= F.col("room"), F.struct("room", "level"))).over(everything)["level"]
    return ranked.withColumn("common", level).select(
        "source", "source_size",
        F.least(most * F.col("source_size"), F.coalesce(F.col("common") * F.col("weight"), most * F.col("source_size"))).alias("target"))


def repetition_plan(sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                    most: float = 2.0) -> DataFrame:
    """One row per source: source, source_size, target, rate and the ``trial`` its documents draw with.

    ``sized`` has one row per document: source, size, mix_key. A Bernoulli
    draw of few, long documents can miss its target by a lot, so ``TRIALS``
    seeded draws are summed per source and the closest one is used.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rates = source_targets(totals, weights, share, most).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    rates = stored(rates)
    fraction = F.col("rate") - F.floor("rate")
    drawn = join_sources(sized, rates).groupBy("source").agg(
        *(F.sum(F.when(_draw(F.lit(i)) < fraction, F.col("size")).otherwise(0)).alias(f"t{i}") for i in range(TRIALS)))
    left = F.col("target") - F.floor("rate") * F.col("source_size")
    best = F.array_min(F.array(*(F.struct(F.abs(F.col(f"t{i}") - left).alias("gap"), F.lit(i).alias("trial")) for i in range(TRIALS))))
    right = drawn.withColumnRenamed("source", "drawn_source")
    return stored(rates.join(right, F.col("source").eqNullSafe(F.col("drawn_source"))).select(
        "source", "source_size", "target", "rate", best["trial"].alias("trial")))


def join_sources(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Attach each document's source row. ``rates`` is stored; it is broadcast only while it is small."""
    right = rates.withColumnRenamed("source", "rate_source")
    if rates.count() <= BROADCAST_SOURCES:
        right = F.broadcast(right)
    return docs.join(right, docs["source"].eqNullSafe(right["rate_source"])).drop("rate_source")


def copies() -> Column:
    """How often a document with columns rate, trial and mix_key is emitted."""
    extra = F.when(_draw(F.col("trial")) < F.col("rate") - F.floor("rate"), 1).otherwise(0)
    return (F.floor("rate") + extra).cast("int")


def _sized(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("mix_key"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, each document as many times as the mix takes it."""
    plan = repetition_plan(stored(_sized(docs)), weights, share, most)
    row, source = free_name(docs, "row"), free_name(docs, "source_key")
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias(row), F.col("source"),
                         F.xxhash64("doc_id", "text").alias("mix_key"))
    taken = join_sources(packed, plan).withColumn(source, F.explode(F.array_repeat(F.lit(1), copies())))
    return taken.select(f"{row}.*")


def source_mix(spark, root: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words the mix takes from it."""
    sized = stored(_sized(spark.read.parquet(f"{root}/documents.parquet")))
    return join_sources(sized, repetition_plan(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies()).alias("taken"))
