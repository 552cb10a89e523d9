"""Plain single-process versions of the text operators, and small documents with odd rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPACE = " \t\n\x0b\x0c\r"
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def make_documents(n: int = 120, seed: int = 5) -> list[tuple]:
    """Made-up documents: shared lines, copies, near copies, nulls, empty and very long texts, repeated rows."""
    rnd = random.Random(seed)
    words = ["".join(rnd.choice("abcdefgéßñ") for _ in range(rnd.randint(2, 9))) for _ in range(400)]
    shared = [" ".join(rnd.choices(words, k=8)) for _ in range(6)]
    docs = []
    for i in range(n):
        lines = [" ".join(rnd.choices(words, k=rnd.randint(1, 30))) for _ in range(rnd.randint(1, 6))]
        for line in rnd.sample(shared, rnd.randint(0, 3)):
            lines.insert(rnd.randint(0, len(lines)), rnd.choice([line, f"  {line.title()}\t", line.upper()]))
        docs.append((i, "\n".join(lines), rnd.choice(["en", "fr", None]), f"s{i % 5}", 0))
    base = " ".join(rnd.choices(words, k=300))
    docs += [(n + i, base.replace(" ", f" x{i} ", 1), "en", "hot", 0) for i in range(30)]
    docs += [(n + 40 + i, docs[3][1], "en", "hot", 0) for i in range(8)]
    docs += [(900, None, None, None, None), (901, "", "en", "", 0), (902, "\n\n", "en", None, 0), (903, " \t ", "fr", "s1", 0),
             (904, " ".join(rnd.choices(words, k=20_000)), "en", "s2", 0), (905, "one", "en", "s3", 0),
             (906, "word " * 50, "en", "s3", 0), docs[7], docs[7]]
    return docs


def kept_lines(docs, min_chars=20, min_docs=3):
    """doc_id and text to (lines, dropped, digest of what stays)."""
    holders = defaultdict(set)
    key = lambda line: line.strip(SPACE).translate(FOLD)
    for row in docs:
        for line in (row[1] or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders[key(line)].add(row[0])
    out = []
    for row in docs:
        lines = (row[1] or "").split("\n")
        stay = [x for x in lines if len(holders[key(x)]) < min_docs or row[0] == max(holders[key(x)])]
        out.append((row[0], len(lines), len(lines) - len(stay), hashlib.sha256("\n".join(stay).encode()).hexdigest()))
    return sorted(out)


def rule_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)


def source_targets(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    """Share by weight, cap, and share the excess again until no source is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, free = dict.fromkeys(order, 0.0), share * sum(sizes.values()), set(order)
    while left > 1e-9 and free:
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += left * weight[s] / total
        left = sum(max(0.0, target[s] - most * sizes[s]) for s in order)
        for s in order:
            if target[s] >= most * sizes[s]:
                target[s] = most * sizes[s]
                free.discard(s)
    return target


def base_scores(docs, held_out=lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1):
    tokens = lambda text: WORD.findall((text or "").translate(FOLD)) + [None]
    counts = Counter(t for row in docs if not held_out(row[0]) for t in tokens(row[1]))
    total, distinct = sum(counts.values()), len(counts)
    out = []
    for row in docs:
        own = tokens(row[1])
        score = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in own)
        out.append((row[0], held_out(row[0]), len(own), sum(counts[t] > 0 for t in own), total, score))
    return out


def shingle_jaccard(a, b):
    def cut(text):
        words = WORD.findall(text or "")
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}

    a, b = cut(a), cut(b)
    return len(a & b) / max(len(a | b), 1) if a or b else 1.0


def duplicate_classes(docs, similarity=0.8):
    """Classes by comparing every pair of texts."""
    root = list(range(len(docs)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(docs)):
        for j in range(i):
            if find(i) != find(j) and shingle_jaccard(docs[i][1], docs[j][1]) >= similarity:
                root[find(i)] = find(j)
    first = defaultdict(list)
    for i, row in enumerate(docs):
        first[find(i)].append(row[0])
    return sorted((row[0], min(first[find(i)])) for i, row in enumerate(docs))


class SuffixTree:
    """Next-word model over runs of up to three words that occur twice or more, as plain dictionaries."""

    def __init__(self, texts, depth=3, min_gain=1.0):
        rows = [self.symbols(t) for t in texts]
        self.words = Counter(w for r in rows for w in r[1:])
        self.total, self.states, self.depth = sum(self.words.values()), {}, depth
        for n in range(1, depth + 1):
            totals = Counter(tuple(r[i : i + n]) for r in rows for i in range(len(r) - n))
            followers = defaultdict(dict)
            for run, times in Counter(tuple(r[i : i + n + 1]) for r in rows for i in range(len(r) - n)).items():
                if times >= 2:
                    followers[run[:-1]][run[-1]] = times
            found = {}
            for run, after in followers.items():
                rest = 1 - sum(t - 0.5 for t in after.values()) / totals[run]
                gain = (totals[run] - sum(after.values())) * math.log(rest)
                for word, times in after.items():
                    shorter = self.probability(run[1:], word)
                    gain += times * math.log(((times - 0.5) / totals[run] + rest * shorter) / shorter)
                if gain >= min_gain:
                    found[run] = (rest, {w: (t - 0.5) / totals[run] for w, t in after.items()})
            self.states.update(found)

    @staticmethod
    def symbols(text):
        return ["", *WORD.findall((text or "").translate(FOLD)), ""]

    def probability(self, before, word):
        if not before:
            return (self.words[word] + 0.5) / (self.total + 0.5 * (len(self.words) + 1))
        shorter = self.probability(before[1:], word)
        if before not in self.states:
            return shorter
        rest, share = self.states[before]
        return share.get(word, 0) + rest * shorter

    def score(self, text):
        row = self.symbols(text)
        return sum(math.log10(self.probability(tuple(row[max(0, i - self.depth) : i]), row[i])) for i in range(1, len(row)))
