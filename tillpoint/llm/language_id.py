"""Identify languages by how few pieces of known text a document is made of.

For every language a suffix automaton holds a sample of its labelled text. A
document is cut greedily into the longest phrases that occur in the sample;
each phrase costs the bits of a position in it, and the language with the
cheapest cutting wins. Texts are cut in blocks of ``BLOCK`` characters, which
adds at most one phrase a block, so that all blocks and languages of a batch
step through the automata side by side in NumPy.

The sample is bounded: at most ``sample_docs`` documents and ``sample_chars``
characters per language, chosen by a hash of the row; a long text gives one
piece of it, from a place that the hash chooses. Every character of a sample
counts as itself. Prediction covers whole texts, and repeated rows get equal
answers. A null text or one without a letter is ``und`` with score 0, and so
is every text when nothing was labelled. On a tie, the language first in
alphabetical order wins.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.llm.text import crc32_of_id

SAMPLE_DOCS = 200
SAMPLE_CHARS = 30_000
#: Symbols with a column in the table of steps: 0 for characters that no sample holds, then the most frequent ones.
COMMON = 64
CODE_POINTS = 0x110000
BLOCK = 512
LANES = 1 << 15
_GUESS = "struct<lang:string,score:double>"


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts exactly the substrings of ``symbols``; state 0 is the start."""
    follow: list[dict[int, int]] = [{}]
    shorter, length, last = [-1], [0], 0
    for symbol in symbols:
        new = len(follow)
        follow.append({})
        length.append(length[last] + 1)
        shorter.append(0)
        at = last
        while at >= 0 and symbol not in follow[at]:
            follow[at][symbol] = new
            at = shorter[at]
        if at >= 0:
            target = follow[at][symbol]
            if length[target] != length[at] + 1:
                twin = len(follow)
                follow.append(dict(follow[target]))
                length.append(length[at] + 1)
                shorter.append(shorter[target])
                while at >= 0 and follow[at].get(symbol) == target:
                    follow[at][symbol] = twin
                    at = shorter[at]
                shorter[target] = twin
                target = twin
            shorter[new] = target
        last = new
    return follow


@dataclass
class LanguageModel:
    langs: list[str]
    #: Symbol of every code point.
    symbol: np.ndarray
    #: Next state times two for (state, common symbol), plus one where a new phrase begins; all languages in one table.
    steps: np.ndarray
    #: Transitions by other symbols: sorted keys, state * CODE_POINTS + symbol, and the states they lead to.
    rare_keys: np.ndarray
    rare_states: np.ndarray
    #: First state of each language.
    start: np.ndarray
    #: Bits of one phrase.
    cost: np.ndarray


def train(samples: dict[str, str]) -> LanguageModel:
    """Build the automata of lower-cased sample texts, one per language."""
    langs = sorted(samples)
    points = {lang: _code_points(samples[lang].lower()) for lang in langs}
    seen, times = np.unique(np.concatenate([*points.values(), np.zeros(0, np.uint32)]), return_counts=True)
    symbol = np.zeros(CODE_POINTS, np.int32)
    symbol[seen[np.argsort(-times, kind="stable")]] = np.arange(1, len(seen) + 1)
    tables, rare, start, offset = [], [], [], 0
    for lang in langs:
        follow = suffix_automaton(symbol[points[lang]].tolist())
        table = np.full((len(follow), COMMON), -1, np.int64)
        for state, out in enumerate(follow):
            for by, target in out.items():
                if by < COMMON:
                    table[state, by] = target
                else:
                    rare.append(((state + offset) * CODE_POINTS + by, target + offset))
        # Where a phrase can't go on, the next one begins with the same character.
        fresh = np.where(table[0] < 0, 0, table[0])
        table = np.where(table >= 0, (table + offset) * 2, (fresh + offset) * 2 + 1)
        table[0] |= 1
        tables.append(table.astype(np.int32))
        start.append(offset)
        offset += len(follow)
    cost = np.array([math.log2(len(points[lang]) + 2) for lang in langs])
    steps = np.concatenate(tables).ravel() if tables else np.zeros(0, np.int32)
    rare_keys, rare_states = np.array(sorted(rare), np.int64).reshape(-1, 2).T
    return LanguageModel(langs, symbol, steps, rare_keys, rare_states, np.array(start, np.int64), cost)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)


def _rare_steps(model: LanguageModel, start: int, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Like the table of steps, for symbols that have no column there."""

    def follow(states):
        at = np.minimum(np.searchsorted(model.rare_keys, keys := states * CODE_POINTS + symbols), len(model.rare_keys) - 1)
        return np.where(model.rare_keys[at] == keys, model.rare_states[at], -1)

    on, fresh = follow(states), follow(np.full(len(states), start))
    return np.where((on >= 0) & (states != start), on * 2, np.where(fresh >= 0, fresh, start) * 2 + 1)


def phrase_counts(model: LanguageModel, texts: list[str]) -> np.ndarray:
    """Number of phrases of every text in every language (texts x languages)."""
    points = [_code_points(t) for t in texts]
    lengths = np.array([len(p) for p in points], np.int64)
    blocks = -(-lengths // BLOCK)
    owner = np.repeat(np.arange(len(texts)), blocks)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    begin = np.repeat(np.cumsum(lengths) - lengths, blocks) + nth * BLOCK
    size = np.minimum(BLOCK, np.repeat(lengths, blocks) - nth * BLOCK)
    order = np.argsort(-size, kind="stable")
    owner, begin, size = owner[order], begin[order], size[order]
    symbols = model.symbol[np.concatenate([*points, np.zeros(0, np.uint32)]).astype(np.int64)]
    columns = np.where(symbols < COMMON, symbols, 0)
    any_rare = bool((symbols >= COMMON).any())
    counts = np.zeros((len(texts), len(model.langs)))
    for lo in range(0, len(owner), LANES):
        own, first, left = owner[lo : lo + LANES], begin[lo : lo + LANES], size[lo : lo + LANES]
        # Blocks are sorted by size, so those still running are always the first ones.
        running = np.searchsorted(-left, -np.arange(left[0]), "left")
        for k, start in enumerate(model.start):
            state = np.full(len(own), start * COMMON, np.int64)
            phrases = np.zeros(len(own), np.int64)
            for i, n in enumerate(running):
                step = model.steps[state[:n] + columns[first[:n] + i]]
                if any_rare:
                    now = symbols[first[:n] + i]
                    at = np.flatnonzero(now >= COMMON)
                    step[at] = _rare_steps(model, start, state[at] // COMMON, now[at])
                phrases[:n] += step & 1
                state[:n] = (step >> 1).astype(np.int64) * COMMON
            counts[:, k] += np.bincount(own, phrases, len(texts))
    return counts


def guess_language(model) -> Column:
    """UDF: text to the best language and a score from 0 (a tie) to 1, the saving over the runner-up."""

    @F.arrow_udf(_GUESS)
    def guess(texts: pa.Array) -> pa.Array:
        langs, scores = ["und"] * len(texts), [0.0] * len(texts)
        known = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        rows = np.flatnonzero(known) if model.value.langs else []
        if len(rows):
            bits = phrase_counts(model.value, [t.lower() for t in texts.take(pa.array(rows)).to_pylist()]) * model.value.cost
            order = np.sort(bits, axis=1)
            best = bits.argmin(axis=1)
            margin = 1 - order[:, 0] / order[:, 1] if bits.shape[1] > 1 else np.ones(len(rows))
            for row, lang, score in zip(rows, best, margin):
                langs[row], scores[row] = model.value.langs[lang], float(score)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return guess


def fit_languages(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS, sample_chars: int = SAMPLE_CHARS) -> LanguageModel:
    """Train on a bounded sample of (doc_id, text, lang). Rows without a text or a lang teach nothing.

    The id only decides which rows are sampled.
    """
    turn = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id", "text"), "text")
    share = -(-sample_chars // 10)
    begin = F.pmod(F.xxhash64("text", "doc_id"), F.greatest(F.length("text") - share, F.lit(0)) + 1).cast("int") + 1
    sample = (
        labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .select("lang", "doc_id", F.col("text").substr(begin, F.lit(share)).alias("text")).withColumn("turn", F.row_number().over(turn))
        .where(F.col("turn") <= sample_docs).orderBy("lang", "turn").toPandas())
    texts = {lang: "\n".join(rows.drop_duplicates())[:sample_chars] for lang, rows in sample.groupby("lang")["text"]}
    return train(texts)


def detect_languages(docs: DataFrame, model: LanguageModel, out: str) -> DataFrame:
    """Add ``out``, a struct of lang and score, to every document."""
    return docs.withColumn(out, guess_language(docs.sparkSession.sparkContext.broadcast(model))(F.col("text")))


def language_predictions(spark, root: str) -> DataFrame:
    """Per document the predicted language, learned from three quarters of the ids; the rest is held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.pmod(crc32_of_id("doc_id"), F.lit(4)) == 2
    model = fit_languages(docs.where(~held_out))
    guessed = detect_languages(docs.select("doc_id", "text"), model, "guess")
    return guessed.select("doc_id", held_out.alias("held_out"), F.col("guess.lang").alias("lang_pred"), F.col("guess.score").alias("score"))
