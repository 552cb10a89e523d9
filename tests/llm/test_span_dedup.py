"""Removed passages against a plain search, over made-up texts."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tillpoint.llm import span_dedup

SCHEMA = "doc_id bigint, text string, kept string"


def plain(rows, least):
    """(doc_id, n_bytes, n_removed, n_spans, digest) from a table of every string's first place."""
    first, out = {}, []
    for doc, text in sorted(rows):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - least + 1):
            if first.setdefault(data[i : i + least], (doc, i)) != (doc, i):
                gone[i : i + least] = [True] * least
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out.append((doc, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def made_up_texts():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgé漢", k=rng.randint(1, 7))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passages = [prose(n) for n in (12, 20, 30, 60, 200)]
    texts = [None, "", "short", "=" * 700, "ab" * 400, passages[4], passages[4], "x" + passages[4], prose(4000)]
    for _ in range(150):
        parts = [rng.choice(passages) if rng.random() < 0.5 else prose(rng.randint(1, 40)) for _ in range(rng.randint(1, 6))]
        text = rng.choice(" \n.").join(parts)
        cut = rng.randrange(len(text))
        texts.append(text[:cut] + rng.choice(["", "#", "zz"]) + text[cut + 1 :])
    return list(enumerate(texts))


@pytest.mark.parametrize("crowd, per_step", [(20_000, 2_000_000), (3, 50)])
def test_removed_passages_match_plain_search(spark, monkeypatch, crowd, per_step):
    monkeypatch.setattr(span_dedup, "CELLS_PER_STEP", per_step)
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "other") for i, t in rows], SCHEMA).repartition(7)
    got = span_dedup.without_repeats(docs, "out", crowd=crowd)
    assert got.columns == ["doc_id", "text", "kept", "out"]
    digests = got.select("doc_id", "out.n_bytes", "out.n_removed", "out.n_spans", F.sha2("out.kept", 256)).collect()
    assert sorted(map(tuple, digests)) == plain(rows, 100)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(3, text, ""), (3, text, ""), (None, text, ""), (None, None, ""), (9, "before " + text, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = span_dedup.without_repeats(docs, "out").select("doc_id", "out.n_removed").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(3, 0), (3, 0), (None, len(text)), (None, 0), (9, len(text))], key=str)
    assert span_dedup.without_repeats(docs.limit(0), "out").count() == 0


def test_digests_of_stored_documents(spark, small_root):
    rows = spark.read.parquet(f"{small_root}/documents.parquet").select("doc_id", "text").collect()
    got = span_dedup.text_without_repeats(spark, small_root).collect()
    assert sorted(map(tuple, got)) == plain(rows, 100)
