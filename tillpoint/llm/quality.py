"""Keep documents that read like a trusted collection.

Every text is seen as a bag of hashed 4-byte n-grams. Two multinomials over
the hash buckets are counted: one over the trusted documents, one over the
whole corpus. A document's score is the mean over its n-grams of
log(trusted / corpus); it is kept when the score reaches the threshold that
makes the fewest errors on labelled documents left out of the trusted counts.
A few plain rules reject very short and repetitive texts first.

Trusted and rejected examples are a bounded sample of the labelled rows, at
most ``max_labels``, chosen by a hash of the id; corpus counts and scores
cover every document. Null texts have no words and fail the rules.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.text import blocks, free_name, hash_words, shingles

BUCKET_BITS = 18
MAX_LABELS = 50_000
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: Used where no labelled row can set a threshold.
DEFAULT_THRESHOLD = -0.5
BIN = 0.01
SYMBOLS = b"#*$%&|<>"
_FACTS = "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,score:double>"
_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def _ngrams(data: np.ndarray) -> np.ndarray:
    """Bucket of the 4-byte n-gram that starts at each byte; the last three bytes start none."""
    wide = data.astype(np.uint32)
    grams = wide[:-3] | (wide[1:-2] << np.uint32(8)) | (wide[2:-1] << np.uint32(16)) | (wide[3:] << np.uint32(24))
    return (grams * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)


def _inside_rows(rows: np.ndarray) -> np.ndarray:
    """True for the n-gram starts whose four bytes lie in one row."""
    ok = np.ones(max(int(rows[-1]) - 3, 0), bool)
    for back in (1, 2, 3):
        at = rows[1:-1] - back
        ok[at[(at >= 0) & (at < len(ok))]] = False
    return ok


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum a partition's n-grams into one fixed-size table before anything is shuffled."""
    corpus, trusted = np.zeros(1 << BUCKET_BITS, np.int64), np.zeros(1 << BUCKET_BITS, np.int64)
    for batch in batches:
        good = batch.column(1).fill_null(False).to_numpy(zero_copy_only=False)
        for first, data, rows in blocks(batch.column(0)):
            if len(data) < 4:
                continue
            ok, grams = _inside_rows(rows), _ngrams(data)
            corpus += np.bincount(grams[ok], minlength=len(corpus))
            chosen = np.repeat(good[first : first + len(rows) - 1], np.diff(rows))[: len(grams)]
            if chosen.any():
                trusted += np.bincount(grams[ok & chosen], minlength=len(trusted))
    seen = np.flatnonzero(corpus)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(corpus[seen]), pa.array(trusted[seen])], names=["bucket", "corpus", "trusted"])


def _dup_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\n\x0b\x0c\r")]
    return len(lines) - len(set(lines))


def repeated_words(words: np.ndarray, bounds: np.ndarray, width: int = 5) -> np.ndarray:
    """Per row, the number of words that lie in a window of ``width`` words found twice or more in the row."""
    n_rows = len(bounds) - 1
    windows, starts = shingles(words, bounds, width)
    if not len(windows):
        return np.zeros(n_rows, np.int64)
    row = np.repeat(np.arange(n_rows), np.diff(starts))
    key = windows + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    again = np.zeros(len(key), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    at = np.flatnonzero(again)
    at = at - starts[row[at]] + bounds[row[at]]
    covered = np.zeros(len(words) + width + 1, np.int64)
    np.add.at(covered, at, 1)
    np.add.at(covered, at + width, -1)
    total = np.concatenate([[0], np.cumsum(np.cumsum(covered)[: len(words)] > 0)])
    return total[bounds[1:]] - total[bounds[:-1]]


def text_facts(ratios) -> Column:
    """UDF: text to its rule counts and its mean log ratio. ``ratios`` is a broadcast array, one value a bucket."""

    @F.arrow_udf(_FACTS)
    def facts(texts: pa.Array) -> pa.Array:
        out = []
        for _, data, rows in blocks(texts):
            words, lengths, bounds = hash_words(data, rows)
            sums = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[rows])
            space = np.isin(data, [9, 10, 11, 12, 13, 32])
            chars = sums(((data & 0xC0) != 0x80) & ~space)
            score = np.zeros(len(rows) - 1)
            if len(data) >= 4:
                ok = _inside_rows(rows)
                value = np.where(ok, ratios.value[_ngrams(data)], 0.0)
                ends = np.minimum(rows, len(value))
                total = np.diff(np.concatenate([[0], np.cumsum(value)])[ends])
                score = total / np.maximum(np.diff(np.concatenate([[0], np.cumsum(ok)])[ends]), 1)
            raw = data.tobytes()
            dup = [_dup_lines(raw[a:b]) for a, b in zip(rows[:-1].tolist(), rows[1:].tolist())]
            out.append((np.diff(bounds), chars, sums(_SYMBOL[data]), np.array(dup, np.int64), repeated_words(words, bounds), score))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 5 + [np.zeros(0)]
        kinds = [pa.int64()] * 5 + [pa.float64()]
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score"]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return facts


def base_failed(facts: str) -> Column:
    words, repeated = F.col(f"{facts}.n_words"), F.col(f"{facts}.n_repeat_words")
    return (words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words)


def fit_ratios(docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS):
    """Broadcast log ratios per bucket, and the labelled sample (label_id, good, for_counts) they come from.

    Half the sample feeds the trusted counts, the other half is left for the
    threshold. A document with conflicting labels counts as rejected.
    """
    sample = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
        .groupBy(F.col("doc_id").alias("label_id")).agg(F.min(F.col("quality") == 1).alias("good"))
        .withColumn("dealt", F.xxhash64("label_id")).orderBy("dealt").limit(max_labels)
        .select("label_id", "good", (F.pmod(F.shiftright("dealt", 7), F.lit(2)) == 0).alias("for_counts")))
    # At most max_labels rows, so it may be broadcast.
    marked = docs.join(F.broadcast(sample.where("good and for_counts").select("label_id", "good")), F.col("doc_id") == F.col("label_id"), "left")
    counts = (
        marked.select("text", "good").mapInArrow(_count_ngrams, "bucket bigint, corpus bigint, trusted bigint")
        .groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted")).toPandas())
    size = 1 << BUCKET_BITS
    corpus, trusted = np.zeros(size), np.zeros(size)
    corpus[counts["bucket"]], trusted[counts["bucket"]] = counts["corpus"], counts["trusted"]
    smooth = lambda c: np.log((c + 0.5) / (c.sum() + 0.5 * size))
    ratios = smooth(trusted) - smooth(corpus) if trusted.any() else np.zeros(size)
    return docs.sparkSession.sparkContext.broadcast(ratios), sample


def best_threshold(scores: dict[tuple[int, bool], int]) -> float:
    """Threshold with the fewest errors on counts of (score bin, good); the middle of the widest best gap.

    Without examples of both kinds nothing can be told apart, and the default holds.
    """
    if {good for _, good in scores} != {True, False}:
        return DEFAULT_THRESHOLD
    cuts = sorted({b for b, _ in scores})
    kept_bad = sum(n for (_, good), n in scores.items() if not good)
    lost_good, options = 0, []
    for low, high in zip(cuts, cuts[1:]):
        kept_bad -= scores.get((low, False), 0)
        lost_good += scores.get((low, True), 0)
        options.append((kept_bad + lost_good, low - high, low, high))
    if not options:
        return DEFAULT_THRESHOLD
    _, _, low, high = min(options)
    return (low + 1 + high) / 2 * BIN


def judge_quality(docs: DataFrame, labels: DataFrame, out: str, max_labels: int = MAX_LABELS) -> DataFrame:
    """Add ``out``, a struct of the rule counts, score, base_failed and kept, to every document."""
    ratios, sample = fit_ratios(docs.select("doc_id", "text"), labels, max_labels)
    facts = text_facts(ratios)
    examples = docs.select("doc_id", "text").join(
        F.broadcast(sample.where("not good or not for_counts").select("label_id", "good")), F.col("doc_id") == F.col("label_id"))
    bins = (examples.select("good", facts("text").alias("facts")).where(~base_failed("facts"))
            .groupBy(F.floor(F.col("facts.score") / BIN).alias("bin"), "good").count().collect())
    threshold = best_threshold({(r["bin"], r["good"]): r["count"] for r in bins})
    judged = docs.withColumn(out, facts(F.col("text")))
    judged = judged.withColumn(out, F.col(out).withField("base_failed", base_failed(out)))
    return judged.withColumn(out, F.col(out).withField("kept", ~F.col(f"{out}.base_failed") & (F.col(f"{out}.score") >= threshold)))


def keep_good(docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS) -> DataFrame:
    """The documents that pass, with the columns of ``docs``."""
    out = free_name(docs, "judged")
    return judge_quality(docs, labels, out, max_labels).where(F.col(f"{out}.kept")).drop(out)


def quality_verdicts(spark, root: str) -> DataFrame:
    """Per document: the rule counts and whether it is kept."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return judge_quality(docs, spark.read.parquet(f"{root}/labels.parquet"), "judged").select(
        "doc_id", *(f"judged.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")))
