"""Token alignment against a plain version that encodes whole texts, over made-up texts."""

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import pytest

from tillpoint.llm import token_alignment
from tillpoint.llm.token_alignment import byte_level_alphabet

TEXTS = [None, "", " ", "a", "x y", " leading", "trailing ", "two  spaces", "tab\tand\nline\n\nfeeds \n x", "\n", "\nstart",
         "Straße déjà vu 漢字 🙂 naïve", "a piece mark ▁ inside", "says <|endoftext|> and <s> </s>", "don't we'll 12345 x=1;y", "nul\x00 byte",
         "no-break space", "A" * 5000, "word " * 3000 + "end"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain(texts, files):
    import sentencepiece
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    alphabet = byte_level_alphabet()
    aligned, counts = [], Counter()
    for text in texts:
        ids_a, ids_b = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        bytes_a = [bytes(alphabet[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            aligned.append(None)
            continue
        place_a, place_b = ({e: i + 1 for i, e in enumerate(accumulate(map(len, x)))} for x in (bytes_a, bytes_b))
        common, i, j, groups = sorted(place_a.keys() & place_b.keys()), 0, 0, []
        for e in common:
            groups.append((ids_a[i : place_a[e]], ids_b[j : place_b[e]]))
            i, j = place_a[e], place_b[e]
        links = [(g[0][-1], g[1][-1]) for g in groups]
        counts.update(links)
        aligned.append((len(ids_a), len(ids_b), groups, links))
    best = Counter()
    for (_, id_b), n in counts.items():
        best[id_b] = max(best[id_b], n)
    out = []
    for x in aligned:
        if x is None:
            out.append((0, 0, 0, 0, 0, 0, ""))
            continue
        n_a, n_b, groups, links = x
        written = ";".join(",".join(map(str, p)) + "|" + ",".join(map(str, q)) for p, q in groups)
        out.append((n_a, n_b, len(groups), len(links), sum(counts[k] == best[k[1]] for k in links), sum(counts[k] for k in links),
                    hashlib.sha256(written.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("frequent, held", [(200_000, 400_000), (30, 40)])
def test_alignment_matches_whole_texts(spark, monkeypatch, files, frequent, held):
    monkeypatch.setattr(token_alignment, "UNITS_HELD", held)
    rng = random.Random(2)
    words = ["the", "unbelievable", "thing,", "Größe", "x1", "(ok)", "niño.", "\n\n", "https://a.b/c?d=1"]
    texts = TEXTS + [rng.choice([" ", "\n"]).join(rng.choices(words, k=rng.randint(1, 50))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, row int").repartition(4)
    got, links = token_alignment.align_tokens(docs, *files, frequent=frequent)
    assert [tuple(r)[1:] for r in got.orderBy("doc_id").collect()] == plain(texts, files)
    assert links.where("best").count() >= links.selectExpr("link & 4294967295").distinct().count()


def test_repeated_rows_and_empty_tables(spark, files):
    docs = spark.createDataFrame([(1, "same text"), (1, "same text"), (None, "same text")], "doc_id bigint, text string")
    got = token_alignment.align_tokens(docs, *files)[0].collect()
    assert len(got) == 3 and {r.count_sum for r in got} == {3 * got[0].n_links}
    assert token_alignment.align_tokens(docs.limit(0), *files)[0].count() == 0


def test_alignment_of_stored_documents(spark, small_root, files):
    rows = spark.read.parquet(f"{small_root}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    got = token_alignment.aligned_documents(spark, small_root).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == plain([r.text for r in rows], files)
