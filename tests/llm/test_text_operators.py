"""The text operators against plain versions, over small made-up documents with odd rows."""

import hashlib
import json
import os
import subprocess
import sys
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm import brute
from tillpoint.llm import (chat, hamming_search, language_id, line_dedup, mixing, near_dedup, packing, quality,
                           text, url_rules)

DOCS = brute.make_documents()


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with extra columns whose names the operators use themselves."""
    frame = spark.createDataFrame(DOCS, brute.SCHEMA)
    return frame.select("*", F.lit(1).alias("rate"), F.lit("x").alias("keep"), F.lit(2).alias("judged"), F.lit(3).alias("row")).repartition(5, "doc_id")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_shared_lines_match_plain_version(spark, docs, empty):
    applied = line_dedup.apply_bitmaps(docs, line_dedup.keep_bitmaps(docs), "out")
    got = sorted((r[0], r[1], r[2], r[3]) for r in applied.select(
        "doc_id", "out.n_lines", "out.n_dropped", F.sha2(F.coalesce("out.text", F.lit("")), 256)).collect())
    assert got == brute.kept_lines(DOCS)
    assert line_dedup.drop_shared_lines(docs).columns == docs.columns
    assert line_dedup.drop_shared_lines(empty).count() == 0


def test_a_line_that_fills_many_partitions(spark):
    rows = [(i, "a line that every document holds\nown line number %d of this text" % i) for i in range(500)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    lost = line_dedup.keep_bitmaps(frame).select("doc").collect()
    assert sorted(r[0] for r in lost) == list(range(499))


def test_near_duplicate_classes_match_all_pairs(spark, docs, empty):
    got = sorted((r[0], r[1]) for r in near_dedup.duplicate_classes(docs.select("doc_id", "text")).collect())
    assert got == brute.duplicate_classes(DOCS)
    kept = near_dedup.keep_one_per_class(docs)
    assert kept.columns == docs.columns
    assert {r[0] for r in kept.select("doc_id").collect()} == {c for _, c in got}
    assert near_dedup.duplicate_classes(empty.select("doc_id", "text")).count() == 0


def test_one_row_of_each_class_stays(spark):
    # Made-up rows: an id with two texts, a row that occurs twice, and rows without an id.
    texts = [" ".join(f"{kind}{i}" for i in range(40)) for kind in "abcd"]
    rows = [(1, texts[0]), (2, texts[0]), (2, texts[1]), (3, texts[2]), (3, texts[2]), (None, texts[2]), (None, texts[3])]
    kept = near_dedup.keep_one_per_class(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(kept, key=lambda r: r[1]) == [(1, texts[0]), (2, texts[1]), (3, texts[2]), (None, texts[3])]


def test_copies_inside_a_template_family_are_found(spark):
    # Made-up forms: one template, a part that two forms share, and a part of their own.
    part = lambda name, n: " ".join(f"{name}w{i}" for i in range(n))
    rows = [(i, f"{part('t', 350)} {part(f'pair{i // 2}', 15)} {part(f'own{i}', 35)}") for i in range(1200)]
    assert brute.shingle_jaccard(rows[0][1], rows[1][1]) > 0.8 > 0.78 > brute.shingle_jaccard(rows[0][1], rows[2][1])
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = dict(near_dedup.duplicate_classes(frame).collect())
    assert sum(got[i] != i - i % 2 for i, _ in rows) == 0


def test_copies_that_repeat_a_passage_more_often_are_found(spark):
    # Made-up texts: the second of each two has one word changed and repeats the passage twice instead of 20 times.
    rows = []
    for i in range(20):
        words, passage = ([f"{kind}{i}w{k}" for k in range(n)] for kind, n in (("a", 300), ("p", 20)))
        rows += [(2 * i, " ".join(words + passage * 20)), (2 * i + 1, " ".join(words[:150] + ["other"] + words[151:] + passage * 2))]
    got = dict(near_dedup.duplicate_classes(spark.createDataFrame(rows, "doc_id bigint, text string")).collect())
    assert got == {i: i - i % 2 for i, _ in rows}


def test_prob_minhash_estimates_probability_jaccard():
    rng = np.random.default_rng(1)
    elements = rng.integers(1, 1 << 62, 300).astype(np.uint64)
    x, y = np.zeros(300), np.zeros(300)
    x[:220], y[80:] = rng.random(220) + 0.1, rng.random(220) + 0.1
    x, y = x / x.sum(), y / y.sum()
    exact = sum(1 / np.maximum(x / x[i], y / y[i]).sum() for i in range(300) if x[i] and y[i])
    sketches = [near_dedup.prob_minhash(elements[w > 0], w[w > 0], 2048) for w in (x, y)]
    assert abs((sketches[0] == sketches[1]).mean() - exact) < 0.05


def test_source_mix_reaches_targets(spark, docs, empty):
    sizes = Counter()
    for row in DOCS:
        sizes[row[3]] += len(brute.WORD.findall(row[1] or ""))
    sources = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sources).collect()}
    assert got == pytest.approx(brute.source_targets(sizes))
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    times = Counter(r[0] for r in mixed.select("doc_id").collect())
    assert max(times.values()) <= 4  # two rows repeat an id
    assert times == Counter(r[0] for r in mixing.mix_sources(docs).select("doc_id").collect())
    assert mixing.mix_sources(empty).count() == 0


def test_quality_counts_and_held_out_verdicts(spark, docs, empty, root):
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    judged = quality.judge_quality(docs, none, "out").select("doc_id", "text", "out.*").collect()
    for r in judged:
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) == brute.rule_counts(r["text"])
    assert quality.keep_good(docs, none).columns == docs.columns
    assert quality.keep_good(empty, none).count() == 0
    real, labels = (spark.read.parquet(os.path.join(root, f"{t}.parquet")) for t in ("documents", "labels"))
    verdicts = quality.judge_quality(real, labels.where("doc_id % 2 = 0"), "out")
    unseen = verdicts.join(labels.where("doc_id % 2 = 1"), "doc_id").where("out.n_words >= 10").select("quality", "out.kept").collect()
    assert np.mean([r["kept"] == (r["quality"] == 1) for r in unseen]) > 0.93


def test_chat_round_trip(spark):
    # Made-up turns that look like control strings.
    texts = ["<|end|>", "a\\", "|b|\\|", "", None, "<|start|>assistant<|message|>no", "x<"]
    rows = [(i % 2, i, ["user", "assistant", None][i % 3], t) for i, t in enumerate(texts * 3)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    for r in chat.conversation_digests(turns).collect():
        own = [(role or "", text or "") for conv, _, role, text in rows if conv == r["conv_id"]]
        trained = "".join(text for role, text in own if role == "assistant")
        assert r["n_turns"] == len(own) and r["loss_chars"] == len(trained)
        assert r["turns_sha256"] == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert r["loss_sha256"] == hashlib.sha256(trained.encode()).hexdigest()


def test_chat_attachments_keep_their_place(spark):
    parts = "array<struct<kind:string,text:string,uri:string,units:bigint>>"
    rows = [(1, 0, "user", [("text", "see <", None, None), ("image", None, "s3://a", 2), ("text", "|image|> end", None, None)])]
    turns = spark.createDataFrame(rows, f"conv_id bigint, turn bigint, role string, parts {parts}")
    out = chat.format_conversations(turns).select("*", chat.formatted(F.col("segments")).alias("whole")).first()
    assert out["whole"] == "<|start|>user<|message|>see <<|image|>\\|image\\|> end<|end|>"
    assert [tuple(a) for a in out["attachments"]] == [("image", "s3://a", 512)] and out["attachment_tokens"] == 512
    read = spark.createDataFrame([(out["whole"],)], "t string").select(chat.read_turns(F.col("t"))).first()[0]
    assert [tuple(t) for t in read] == [("user", "see <|image|> end")]


def test_language_of_held_out_documents(spark, root):
    real = spark.read.parquet(os.path.join(root, "documents.parquet"))
    model = language_id.fit_languages(real.where("doc_id % 4 <> 2"))
    got = language_id.detect_languages(real.where("doc_id % 4 = 2 and length(text) > 40"), model, "out").select("lang", "out.lang").collect()
    assert np.mean([r[0] == r[1] for r in got]) > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("12 %",)], "text string")
    assert {tuple(r[0]) for r in language_id.detect_languages(odd, model, "out").select("out").collect()} == {("und", 0.0)}


def test_phrases_are_the_longest_known_ones():
    samples = {"a": "abracadabra abba", "b": "cadillac bard"}
    model = language_id.train(samples)
    for lang, sample in enumerate(samples.values()):
        for text in ("abracadbard", "xxabba", "c", "bar cad zz bra"):
            phrases, at = 0, 0
            while at < len(text):
                size = max([n for n in range(1, len(text) - at + 1) if text[at : at + n] in sample], default=1)
                phrases, at = phrases + 1, at + size
            assert language_id.phrase_counts(model, [text])[0, lang] == phrases


def test_languages_of_many_characters(spark):
    # Made-up languages of 1,500 characters each, half of them shared; words are fixed runs of four characters.
    rng = np.random.default_rng(8)
    langs = {lang: ["".join(chr(0x4E00 + c) for c in rng.integers(first, first + 1500, 4)) for _ in range(600)]
             for lang, first in (("x", 0), ("y", 750), ("z", 0x1B200))}
    write = lambda lang, n: "".join(langs[lang][i] for i in rng.integers(0, 600, n))
    rows = [(i, write(lang, 300), lang) for i, lang in enumerate("xyz" * 20)]
    model = language_id.fit_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    asked = [(lang, write(lang, 10)) for lang in "xyz" * 30]
    assert [model.langs[i] for i in (language_id.phrase_counts(model, [t for _, t in asked]) * model.cost).argmin(axis=1)] == [a for a, _ in asked]
    sample = write("x", 500)
    one = language_id.train({"x": sample})
    for text in (write("x", 30), write("y", 20), sample[3:90] + "a" + sample[7:30]):
        phrases, at = 0, 0
        while at < len(text):
            at += max([n for n in range(1, len(text) - at + 1) if text[at : at + n] in sample], default=1)
            phrases += 1
        assert language_id.phrase_counts(one, [text])[0, 0] == phrases


def test_packed_windows_hold_every_token_once(spark, docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs.dropDuplicates(["doc_id"]), path).collect()
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append((r["start"], bytes(r["ids"])))
        windows[r["sequence_id"]].append((r["offset"], r["length"]))
    texts = {r[0]: r[1] for r in DOCS}
    for doc_id, own in pieces.items():
        ids = tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [0]
        assert b"".join(p for _, p in sorted(own)) == np.array(ids, "<u4").tobytes()
    assert set(pieces) == set(texts)
    for own in windows.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 1024 and at & (at - 1) == 0
    assert packing.pack_documents(empty, path).count() == 0


def test_url_rules(spark):
    trie = url_rules.build_trie(url_rules.RULES)
    cases = {
        "http://a.example.org/es/1": ("example.org/es/", "block"), "https://example.org/en/12?x": ("example.org/en/1", "block"),
        "http://Example.ORG/en/2": ("org/", "allow"), "http://x.com/de": None, "http://x.com/de/#a": ("com/de/", "block"),
        "http://notexample.org/es/": ("org/", "allow"), "http://x.org": None, "no scheme": None, None: None, "": None,
    }
    for url, expected in cases.items():
        assert url_rules.match(trie, *url_rules.split_url(url)) == expected, url
    rows = url_rules.judge_urls(spark.createDataFrame([(u,) for u in cases], "url string")).select("judged.*").collect()
    assert [r["rule"] for r in rows] == [e and e[0] for e in cases.values()]


def test_next_word_probabilities_sum_to_one():
    tree = brute.SuffixTree([r[1] for r in DOCS])
    assert tree.states
    for state in sorted(tree.states)[:40]:
        assert sum(tree.probability(state, w) for w in [*tree.words, "never seen"]) == pytest.approx(1)


def test_vector_lookups_are_not_sent_to_all_tasks(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(hamming_search, "stored", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or text.stored(df))
    frame = spark.createDataFrame([(i, i * 0x9E3779B97F4A7 ^ i << 40) for i in range(100)], "id bigint, code bigint")
    found = hamming_search.nearest_codes(frame, frame.where("id % 20 = 0"), 5)
    plans.append(found._jdf.queryExecution().executedPlan().toString())
    assert any("SortMergeJoin" in p for p in plans) and not any("Broadcast" in p for p in plans)


def test_repeated_vectors_take_one_place(spark):
    frame = spark.createDataFrame([(i, (1 << i) - 1) for i in range(12)], "id bigint, code bigint")
    twice = frame.unionByName(frame)
    got = hamming_search.nearest_codes(twice, twice.where("id = 0"), 5).orderBy("rank").collect()
    assert [(r["rank"], r["neighbour_id"]) for r in got] == [(i, i) for i in range(1, 6)]


def test_nearest_codes_match_a_full_scan(spark):
    rng = np.random.default_rng(3)
    codes = rng.integers(-(1 << 62), 1 << 62, 400).tolist()
    codes = codes + codes[:1] * 50 + [codes[1] ^ 7, None]
    frame = spark.createDataFrame(list(enumerate(codes)), "id bigint, code bigint")
    got = defaultdict(list)
    for r in hamming_search.nearest_codes(frame, frame.where("id % 20 = 0"), 5).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["distance"], r["neighbour_id"]))
    for q in range(0, len(codes), 20):
        exact = sorted(((codes[q] ^ c) % (1 << 64)).bit_count() * 1000 + i for i, c in enumerate(codes) if i != q and c is not None)[:5]
        assert [d * 1000 + i for d, i in got[q]] == exact
    assert hamming_search.nearest_codes(frame.limit(0), frame.limit(0)).count() == 0


def test_special_tokens_in_a_text_get_their_own_id(spark):
    # Made-up text that spells out a special token.
    text = "one <|endoftext|> two<|endoftext|>"
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    from tokenizers import Tokenizer

    pieces = packing.pack_documents(spark.createDataFrame([(1, text)], "doc_id bigint, text string"), file).orderBy("start").collect()
    got = np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist()
    assert got == Tokenizer.from_file(file).encode(text, add_special_tokens=False).ids + [0] and got.count(50256) == 2


def test_packing_finds_ids_from_ranks_only_if_they_tell_all():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        spec = file.read()
    # Made-up texts with odd white space, scripts, signs and a spelled-out special token.
    texts = ["", " a", "a  b \n\n c\t\r\n ", "I'll we've IT'S 'tis x'", "naïve 日本語 русский١٢٣ 🙂🙂‍ 12345abc", "<|endoftext|> a<|endoftext|>",
             "x" * 3000, " " * 200_000 + "y", "\n" * 5000, "\x00\x1f   z", "a,b;c--d __e__ (f) é"]
    other = json.loads(spec)
    other["model"]["merges"] = other["model"]["merges"][::-1]
    for file, from_ranks in ((spec, True), (json.dumps(other), False)):
        ranks, tokenizer = packing.merge_ranks(file), Tokenizer.from_str(file)
        assert (ranks is not None) == from_ranks
        encoder = packing.TextEncoder(file, ranks)
        for text in texts:
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text[:40]


def test_reading_a_tokenizer_leaves_little_in_memory():
    # Peak of a process of its own, in KB; the encodings of a whole vocabulary at once took over 100 MB.
    code = """if True:
        import os, resource, tokenizers
        from tillpoint.llm import packing
        peak = lambda: resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
        with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
            spec = file.read()
        before = peak()
        assert packing.merge_ranks(spec)
        print(peak() - before)"""
    run = subprocess.run([sys.executable, "-c", code], env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)}, capture_output=True, text=True, check=True)
    assert int(run.stdout) < 90_000
