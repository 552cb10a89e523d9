"""Remove byte passages that occurred before, in another document or earlier in the same one.

Every byte covered by a string of ``least`` bytes that also starts earlier is
removed, so the first copy of a passage stays and later ones go. Documents are
ordered by doc_id; a suffix has such an earlier match when its longest previous
factor, the longest prefix that also starts earlier, is ``least`` bytes or more.

A suffix array of the whole corpus isn't needed for that, as most suffixes can't
match any other. So the suffixes are first dealt into cells: runs of suffixes
whose first ``least`` bytes have the same anchor, their smallest-hashed 32-byte
string. Equal strings have equal anchors, wherever they stand.

* A cell equal to an earlier one goes as a whole, and one whose anchor occurs
  nowhere else stays. Each task settles its own copies first, so a passage of
  which a third of the documents hold a copy costs a few rows a task.
* The cells that are left differ from others with their anchor, as at the ends of
  copied passages. Their suffixes are sorted into suffix arrays, anchor by
  anchor. There the previous smaller position of a suffix shows whether it has an
  earlier match. Anchors of very many cells have their suffixes grouped by
  Spark instead of in one task.

Rows that share a doc_id are ordered by the hash of their text; repeated rows
have the same result and remove nothing from each other. Rows without an id come
last. Null and empty texts have nothing to lose.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillpoint.llm.text import blocks, mix, stored

LEAST = 100
ANCHOR = 32
LAST = (1 << 63) - 1
#: Cells that a task settles at once.
CELLS_PER_STEP = 2_000_000
SUFFIXES_PER_STEP = 300_000
#: Cells of one anchor that may share a task.
CROWD = 20_000
OPEN, REMOVED, SEARCHED, REPEATED = 0, 1, 2, 3
_FATES = "part bigint, anchor bigint, cell bigint, doc bigint, tag int, state int"
_FOUND = "doc bigint, tag int, start int, stop int, anchor bigint, piece binary"
_SPANS = "doc bigint, tag int, start int, stop int"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_APPLIED = (T.StructType().add("kept", T.BinaryType()).add("n_bytes", T.LongType())
            .add("n_removed", T.LongType()).add("n_spans", T.LongType()))


def _batch(schema: str, *columns) -> pa.RecordBatch:
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)], names=[n for n, _ in fields])


def cut_cells(data: np.ndarray, rows: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Cells of a block of texts: anchor hash, hash of the cell's bytes, first suffix, number of suffixes, and row.

    ``rows`` are the texts' starts in ``data``, with the end added. Suffixes of
    fewer than ``least`` bytes belong to no cell.
    """
    n = len(data) - least + 1
    none = np.zeros(0, np.int64)
    if n <= 0:
        return none.view(np.uint64), none.view(np.uint64), none, none, none
    grams, size, factor = _BYTE_VALUE[data], 1, int(_BASE)
    while size < ANCHOR:
        grams = grams[:-size] * np.uint64(factor) + grams[size:]
        size, factor = 2 * size, factor * factor % (1 << 64)
    grams = mix(grams)
    # The smallest hash of each suffix's grams with its place, the leftmost of equal ones.
    low, width, step = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64), least - ANCHOR + 1, 1
    while 2 * step <= width:
        low, step = np.minimum(low[:-step], low[step:]), 2 * step
    low = np.minimum(low[:n], low[width - step : width - step + n])
    change = np.bincount(np.maximum(rows[1:] - least + 1, rows[:-1]), minlength=len(data) + 1)
    change -= np.bincount(rows[1:], minlength=len(data) + 1)
    whole = np.cumsum(change[:n]) == 0
    new = np.ones(n + 1, bool)
    new[1:-1] = (low[1:] != low[:-1]) | ~whole[:-1] | ~whole[1:]
    starts = np.flatnonzero(new[:-1] & whole)
    lasts = np.flatnonzero(new[1:] & whole)
    anchors = grams[(low[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)]
    cells = (lasts - starts).astype(np.uint64)
    # A cell spans less than two suffixes' bytes, so the grams of its first and last suffix cover it.
    for ends in (starts, lasts):
        for at in (*range(0, least - ANCHOR, ANCHOR), least - ANCHOR):
            cells = mix(cells * _BASE + grams[ends + at])
    return anchors, cells, starts, lasts - starts + 1, np.searchsorted(rows, starts, "right") - 1


def _compared(anchor, cell, doc, tag) -> tuple[np.ndarray, ...]:
    """For cells sorted by all four: first of its bytes, first of its anchor, later copy, and whether the anchor has several cells."""
    n = len(anchor)
    new_anchor, same_text = np.ones(n, bool), np.zeros(n, bool)
    new_anchor[1:] = anchor[1:] != anchor[:-1]
    first = new_anchor.copy()
    first[1:] |= cell[1:] != cell[:-1]
    begins = np.flatnonzero(first)[np.cumsum(first) - 1] if n else np.zeros(0, np.int64)
    same_text = (doc == doc[begins]) & (tag == tag[begins])
    group = np.cumsum(new_anchor) - 1
    several = np.bincount(group, weights=first)[group] > 1 if n else first
    return first, new_anchor, ~same_text, several


def _settle_in_task(least: int):
    """Documents to the fates of their cells that this task can tell, and one open row for every other anchor."""

    def settled(parts: list[tuple]) -> Iterator[pa.RecordBatch]:
        anchor, cell, doc, tag = (np.concatenate(x) for x in zip(*parts))
        order = np.lexsort((tag, doc, cell, anchor))
        anchor, cell, doc, tag = anchor[order], cell[order], doc[order], tag[order]
        first, new_anchor, later, several = _compared(anchor, cell, doc, tag)
        # Two different cells tell other tasks that their anchor has several.
        final = np.flatnonzero(first)
        final = final[np.append(new_anchor[final[1:]], True)] if len(final) else final
        is_open = new_anchor.copy()
        is_open[final] = True
        states = ((is_open, OPEN), (first & several, SEARCHED), (later, REMOVED), (~first & ~later, REPEATED))
        for chosen, state in states:
            if chosen.any():
                part = anchor[chosen] if state == OPEN else mix(doc[chosen].view(np.uint64) + tag[chosen].astype(np.uint64))
                yield _batch(_FATES, part.view(np.int64), anchor[chosen].view(np.int64), cell[chosen].view(np.int64),
                             doc[chosen], tag[chosen], np.full(chosen.sum(), state, np.int32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            docs, tags = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for at, data, rows in blocks(batch.column(2)):
                anchors, cells, _, _, row = cut_cells(data, rows, least)
                parts.append((anchors, cells, docs[at + row], tags[at + row]))
                held += len(cells)
                if held >= CELLS_PER_STEP:
                    yield from settled(parts)
                    parts, held = [], 0
        if parts:
            yield from settled(parts)

    return run


def _settle_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fates of the open cells, sorted by anchor, cell and document; the other rows pass through."""

    def settled(rows: list[np.ndarray]) -> pa.RecordBatch:
        anchor, cell, doc, tag = rows
        first, _, later, several = _compared(anchor, cell, doc, tag)
        state = np.where(later, REMOVED, np.where(several, SEARCHED, OPEN)).astype(np.int32)
        told = state != OPEN
        return _batch(_FATES, anchor[told], anchor[told], cell[told], doc[told], tag[told], state[told])

    held = None
    for batch in batches:
        known = batch.column(5).to_numpy(zero_copy_only=False) != OPEN
        if known.any():
            yield batch.filter(pa.array(known))
        rows = [batch.column(i).to_numpy(zero_copy_only=False)[~known] for i in range(1, 5)]
        if held is not None:
            rows = [np.concatenate(x) for x in zip(held, rows)]
        # The last anchor may go on in the next batch; each task sent two cells of it at most.
        cut = np.searchsorted(rows[0], rows[0][-1]) if len(rows[0]) else 0
        held = [r[cut:] for r in rows]
        if cut:
            yield settled([r[:cut] for r in rows])
    if held is not None and len(held[0]):
        yield settled(held)


def _runs(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of every run of True."""
    edge = np.diff(np.concatenate([[False], chosen, [False]]).astype(np.int8))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1


def _locate(least: int):
    """Texts with their cells' fates to removed spans and to the pieces whose suffixes are still to be searched."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, tags = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for at, data, rows in blocks(batch.column(2)):
                anchors, cells, starts, sizes, row = cut_cells(data, rows, least)
                bounds = np.searchsorted(row, np.arange(len(rows)))
                out = []
                for i in range(len(rows) - 1):
                    mine = slice(bounds[i], bounds[i + 1])
                    own, begin, size = cells[mine].view(np.int64), starts[mine] - rows[i], sizes[mine]
                    fates = batch.column(3)[at + i].values
                    states = fates.field("state").to_numpy(zero_copy_only=False)
                    told = fates.field("cell").to_numpy(zero_copy_only=False)
                    gone = np.ones(len(own), bool)
                    gone[np.unique(own, return_index=True)[1]] = False
                    gone |= np.isin(own, told[states == REMOVED])
                    for a, b in zip(*_runs(gone)):
                        out.append((docs[at + i], tags[at + i], begin[a], begin[b] + size[b] - 1 + least, None, None))
                    for k in np.flatnonzero(~gone & np.isin(own, told[states == SEARCHED])):
                        first, stop = begin[k], begin[k] + size[k] - 1 + least
                        piece = data[rows[i] + first : rows[i] + stop].tobytes()
                        out.append((docs[at + i], tags[at + i], first, stop, anchors[mine].view(np.int64)[k], piece))
                if out:
                    yield _batch(_FOUND, *zip(*out))

    return run


def has_earlier_match(suffixes: np.ndarray) -> np.ndarray:
    """Whether each suffix, given in text order as rows of equally many bytes, also starts earlier.

    The suffix array keeps equal suffixes in text order. Where the common prefix
    with the neighbour before is whole, that neighbour is the previous smaller
    position, and the longest previous factor reaches the full length.
    """
    order = np.argsort(suffixes.view(f"S{suffixes.shape[1]}").ravel(), kind="stable")
    ordered = suffixes[order]
    found = np.zeros(len(order), bool)
    found[order[1:]] = (ordered[1:] == ordered[:-1]).all(axis=1)
    return found


def _search(least: int):
    """Pieces sorted by anchor and document to the spans of their suffixes that start earlier as well."""

    def searched(pieces: list[tuple]) -> Iterator[pa.RecordBatch]:
        data = np.frombuffer(b"".join(p[5] for p in pieces), np.uint8)
        lengths = np.array([len(p[5]) for p in pieces])
        counts = lengths - least + 1
        piece = np.repeat(np.arange(len(pieces)), counts)
        inside = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
        begins = (np.cumsum(lengths) - lengths)[piece] + inside
        found = has_earlier_match(np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, least)[begins]))
        # A gap after each piece keeps runs apart.
        spaced = np.zeros(len(piece) + len(pieces), bool)
        spaced[np.arange(len(piece)) + piece] = found
        firsts, lasts = _runs(spaced)
        owner = np.searchsorted(np.cumsum(counts + 1), firsts, "right")
        base = (np.cumsum(counts + 1) - counts - 1)[owner]
        rows = [(pieces[o][0], pieces[o][1], pieces[o][2] + a, pieces[o][2] + b + least)
                for o, a, b in zip(owner.tolist(), (firsts - base).tolist(), (lasts - base).tolist())]
        if rows:
            yield _batch(_SPANS, *zip(*rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held and row[:5] == held[-1][:5]:
                    continue  # a repeated row
                if n >= SUFFIXES_PER_STEP and row[4] != held[-1][4]:
                    yield from searched(held)
                    held, n = [], 0
                held.append(row)
                n += row[3] - row[2] - least + 1
        if held:
            yield from searched(held)

    return run


def _spans_of_crowds(pieces: DataFrame, least: int) -> DataFrame:
    """The same spans for anchors of so many pieces that no task should hold them all."""
    suffixes = stored(pieces.select("doc", "tag", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.octet_length("piece") - least + 1), lambda i: F.substring("piece", i, F.lit(least)))).alias("at", "suffix"), "start"
    ).select("suffix", F.struct("doc", "tag", (F.col("start") + F.col("at")).alias("start")).alias("place")))
    firsts = suffixes.groupBy("suffix").agg(F.min("place").alias("first"))
    later = suffixes.join(firsts, "suffix").where("place > first")
    return later.select("place.*", (F.col("place.start") + least).alias("stop"))


def repeated_spans(docs: DataFrame, least: int = LEAST, crowd: int = CROWD) -> DataFrame:
    """Spans of ``docs`` (doc_id, text) to remove: doc, tag (hash of the text), start and stop in UTF-8 bytes.

    ``least`` is 64 or more. Spans of one document may overlap.
    """
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LAST)).alias("doc"), F.hash("text").alias("tag"), "text")
    fates = keyed.mapInArrow(_settle_in_task(least), _FATES).repartition("part").sortWithinPartitions(
        "state", "anchor", "cell", "doc", "tag").mapInArrow(_settle_anchors, _FATES)
    by_text = fates.groupBy("doc", "tag").agg(F.collect_list(F.struct("cell", "state")).alias("fates"))
    found = stored(keyed.join(by_text, ["doc", "tag"]).select("doc", "tag", "text", "fates").mapInArrow(_locate(least), _FOUND))
    pieces = found.where("piece is not null")
    crowds = stored(pieces.groupBy("anchor").count().where(F.col("count") > crowd).select("anchor"))
    order = ["anchor", "doc", "tag", "start"]
    spans = found.where("piece is null").select("doc", "tag", "start", "stop").unionByName(
        pieces.join(crowds, "anchor", "left_anti").select(*found.columns[:4], "anchor", "piece").repartition("anchor").sortWithinPartitions(
            *order).mapInArrow(_search(least), _SPANS))
    if not crowds.isEmpty():
        spans = spans.unionByName(_spans_of_crowds(pieces.join(crowds, "anchor", "left_semi"), least))
    return spans


@F.arrow_udf(_APPLIED)
def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    kept, counts = [], []
    for text, cuts in zip(texts.cast(pa.large_binary()), spans):
        data = text.as_py() or b""
        removed = runs = 0
        if cuts.is_valid:
            gone = np.zeros(len(data) + 1, np.int64)
            np.add.at(gone, cuts.values.field("start").to_numpy(zero_copy_only=False), 1)
            np.add.at(gone, cuts.values.field("stop").to_numpy(zero_copy_only=False), -1)
            gone = np.cumsum(gone[:-1]) > 0
            removed, runs = int(gone.sum()), len(_runs(gone)[0])
            size, data = len(data), np.frombuffer(data, np.uint8)[~gone].tobytes()
            counts.append((size, removed, runs))
        else:
            counts.append((len(data), 0, 0))
        kept.append(data)
    sizes = np.array(counts, np.int64).reshape(-1, 3)
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), *(pa.array(c) for c in sizes.T)], ["kept", "n_bytes", "n_removed", "n_spans"])


def without_repeats(docs: DataFrame, out: str, least: int = LEAST, crowd: int = CROWD) -> DataFrame:
    """``docs`` with column ``out``: kept (bytes that stay), n_bytes before, n_removed, and n_spans, the removed runs.

    ``kept`` is binary, as a span may begin or end inside a character.
    """
    spans = repeated_spans(docs.select("doc_id", "text"), least, crowd).groupBy("doc", "tag").agg(
        F.collect_list(F.struct("start", "stop")).alias("spans"))
    same = (F.coalesce(docs["doc_id"].cast("bigint"), F.lit(LAST)) == spans["doc"]) & (F.hash(docs["text"]) == spans["tag"])
    return docs.join(spans, same, "left").select(*(docs[c] for c in docs.columns), _cut(docs["text"], spans["spans"]).alias(out))


def text_without_repeats(spark, root: str) -> DataFrame:
    """Per document: bytes before, bytes and runs removed, and a digest of the bytes that stay."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs, "cut").select(
        "doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))
