"""The manifest against a plain tree in memory, over made-up rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tillpoint.llm import merkle

SCHEMA = "doc_id bigint, source string, lang string, n_chars int, text string, leaf string, place int"


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    values = [None if v is None else str(v) for v in row[:5]]
    return digest("-" if v is None else f"{len(v.encode())}:{v}" for v in values)


def plain_tree(leaves):
    """The last digest, and each leaf's siblings and sides."""
    paths, owners, level = [[] for _ in leaves], [[i] for i in range(len(leaves))], list(leaves)
    while len(level) > 1:
        for i, members in enumerate(owners):
            sibling = level[i ^ 1] if i ^ 1 < len(level) else None
            for m in members:
                paths[m].append((sibling, i % 2))
        level = [digest(level[i : i + 2]) for i in range(0, len(level), 2)]
        owners = [sum(owners[i : i + 2], []) for i in range(0, len(owners), 2)]
    return level[0], paths


def plain_audit(rows, received):
    by_lang = {}
    for i, row in sorted(enumerate(rows), key=lambda x: (x[1][0] is not None, x[1][0] or 0, leaf_of(x[1]))):
        by_lang.setdefault(row[2], []).append(i)
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    trees = [plain_tree([leaf_of(rows[i]) for i in by_lang[lang]]) for lang in langs]
    root, upper = plain_tree([subroot for subroot, _ in trees])
    out = []
    for lang, (subroot, paths), top in zip(langs, trees, upper):
        for i, path in zip(by_lang[lang], paths):
            folded = leaf_of(received[i])
            for sibling, side in path + top:
                folded = digest([sibling, folded] if side else [folded, sibling or ""])
            proof = digest(s or "" for s, _ in path + top)
            out.append((rows[i][0], leaf_of(rows[i]), subroot, root, proof, folded, folded == root))
    return out


@pytest.mark.parametrize("n", [1, 5, 700])
def test_audit_matches_plain_tree(spark, n):
    rows = [(i, "web", ["en", "de", None, "éo"][min(i % 7, 3)], i if i % 5 else None, "text %d ü" % i) for i in range(n)]
    rows += [(None, None, "fr", None, ""), (3, "web", "en", 1, "another text"), (3, "web", "en", 1, "another text")] if n > 1 else []
    received = [r[:3] + (None if r[3] is None else r[3] + (r[3] % 3 == 0),) + r[4:] for r in rows]
    docs = spark.createDataFrame([r + ("x", 1) for r in rows], SCHEMA).withColumn("now", F.expr("n_chars + int(n_chars % 3 = 0)")).repartition(5)
    got = merkle.audit(docs, {"n_chars": "now"})
    assert sorted(map(tuple, got.collect()), key=str) == sorted(plain_audit(rows, received), key=str)


def test_empty_table(spark):
    assert merkle.audit(spark.createDataFrame([], SCHEMA)).count() == 0
