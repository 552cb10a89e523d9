"""Judge URLs by allow and block rules kept in one trie.

The trie's edges are host labels from the last to the first, then path
segments. Walking a URL down the trie costs its own length, whatever the
number of rules, and the deepest rule met is the longest match. The trie is
broadcast, so its number of rules is checked.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_RULES = 1_000_000
_VERDICT = "struct<host:string,path:string,rule:string,verdict:string>"
_URL = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
_FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

#: Host, path and verdict of the default rules.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


@dataclass
class Node:
    below: dict[str, Node] = field(default_factory=dict)
    #: Root of the path segments under this host.
    paths: Node | None = None
    #: Rules that end within the next segment, by the part of it they name.
    ends: dict[str, tuple[str, str]] = field(default_factory=dict)
    #: Rule for the host alone.
    whole: tuple[str, str] | None = None


def build_trie(rules: list[tuple[str, str, str]], max_rules: int = MAX_RULES) -> Node:
    """Trie of (host, path, verdict) rules. Of two rules for the same host and path, block wins."""
    if len(rules) > max_rules:
        raise ValueError(f"{len(rules)} rules exceed the limit of {max_rules} that may be broadcast")
    root = Node()
    for host, path, verdict in sorted(rules, key=lambda r: r[2]):
        node = root
        for label in reversed(host.translate(_FOLD).split(".")):
            node = node.below.setdefault(label, Node())
        found = (host + path, verdict)
        if not path:
            node.whole = found
            continue
        node.paths = node = node.paths or Node()
        *segments, last = path.removeprefix("/").split("/")
        for segment in segments:
            node = node.below.setdefault(segment, Node())
        node.ends[last] = found
    return root


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty for a null or a text without ``://``."""
    found = _URL.search(url or "")
    return (found[1].translate(_FOLD), found[2]) if found else ("", "")


def match(root: Node, host: str, path: str) -> tuple[str, str] | None:
    """Rule and verdict of the longest match: most host labels first, then the longest path."""
    best, node = None, root
    segments = path[1:].split("/") if path else []
    for label in reversed(host.split(".")):
        node = node.below.get(label)
        if node is None:
            break
        found, at = node.whole, node.paths
        for segment in segments:
            if at is None:
                break
            if at.ends:
                found = next((at.ends[segment[:n]] for n in range(len(segment), -1, -1) if segment[:n] in at.ends), found)
            at = at.below.get(segment)
        best = found or best
    return best


def judge_urls(urls: DataFrame, url: str = "url", out: str = "judged", rules: list[tuple[str, str, str]] | None = None,
               otherwise: str = "allow") -> DataFrame:
    """Add ``out``, a struct of host, path, rule and verdict, to every row.

    A rule fits its host and all subdomains when the URL's path starts with
    the rule's path. URLs that no rule fits, null ones too, get ``otherwise``.
    """
    trie = urls.sparkSession.sparkContext.broadcast(build_trie(RULES if rules is None else rules))

    @F.arrow_udf(_VERDICT)
    def judged(values: pa.Array) -> pa.Array:
        rows = []
        for value in values.to_pylist():
            host, path = split_url(value)
            rule, verdict = match(trie.value, host, path) or (None, otherwise)
            rows.append((host, path, rule, verdict))
        columns = zip(*rows) if rows else [[]] * 4
        return pa.StructArray.from_arrays([pa.array(list(c), pa.string()) for c in columns], ["host", "path", "rule", "verdict"])

    return urls.withColumn(out, judged(F.col(url)))


def url_verdicts(spark, root: str) -> DataFrame:
    """Every page's host, path, the longest rule that fits it, and whether the page may be crawled."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "judged.*")
