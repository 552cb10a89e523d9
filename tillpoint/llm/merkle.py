"""Merkle manifest of a dataset: one root digest that every row can be checked against.

A row's leaf is a digest of its fields. The leaves of a language, in order of
doc_id, are joined in twos level by level until one digest is left, its subroot;
the subroots, in order of language, are joined alike to the root. A last node
without a partner is digested alone.

The tree is built eight levels at a time and stored as rows of nodes, each linked
to the parent that ends its eight levels and holding the siblings on the way. To
check rows, a recursive query climbs from all of them at once: each step appends
the siblings it meets to a row's proof and folds the row's digest with them, until
the root is reached. A row that was changed ends at another digest.

Rows that share a doc_id are ordered by their leaf. A null field counts as such,
unlike an empty one; rows without an id or language come first. Extra columns are
no part of a leaf.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.llm.text import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Levels that are built at once, from blocks of 2 ** STEP nodes.
STEP = 8
#: Tree number of the subroots' own tree.
TOP = -1
#: A digest joined with its siblings, one after another.
_FOLDED = """aggregate({siblings}, {digest}, (folded, s) ->
    unhex(sha2(lower(hex(if(s.is_left, concat(s.digest, folded), concat(folded, coalesce(s.digest, X''))))), 256)))"""
#: The only leaf of a language has no row in ``bottom`` and starts among the subroots.
_CLIMB = f"""
WITH RECURSIVE climb (leaf, node, step, siblings, folded) AS (
    SELECT l.leaf, coalesce(b.parent, l.node), 0, b.siblings,
           {_FOLDED.format(siblings="coalesce(b.siblings, array())", digest="unhex(l.received)")}
    FROM {{leaves}} l LEFT JOIN {{bottom}} b ON b.node = l.node
    UNION ALL
    SELECT c.leaf, n.parent, c.step + 1, n.siblings, {_FOLDED.format(siblings="n.siblings", digest="c.folded")}
    FROM climb c JOIN {{upper}} n ON n.node = c.node
)
SELECT leaf, step, coalesce(siblings.digest, array()) AS siblings, folded FROM climb
"""


def leaf_digest(values: dict[str, str | Column]) -> Column:
    """Digest of a row's fields: ``-`` for a null, else the length in UTF-8 bytes, a colon and the value."""
    def written(value: str | Column) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*(written(values[field]) for field in FIELDS)), 256)


def _node(tree: Column | int, level: Column | int, place: Column) -> Column:
    tree, level = (c if isinstance(c, Column) else F.lit(c) for c in (tree, level))
    return F.struct(tree.cast("int").alias("tree"), level.cast("int").alias("level"), place.cast("bigint").alias("place"))


def _parents(nodes: str) -> Column:
    """Digests of each two neighbours of an array."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / 2).cast("int")),
                       lambda i: F.sha2(F.concat(F.get(nodes, 2 * i), F.coalesce(F.get(nodes, 2 * i + 1), F.lit(""))), 256))


def _linked(level: int) -> Column:
    """Rows of a block's lowest nodes: node, parent above the block, and the siblings from one to the other."""
    tree = F.col("tree")
    # The last digest of a tree is a node of the subroots' tree.
    parent = F.when(F.col("size") <= 1 << STEP, _node(TOP, 0, tree)).otherwise(_node(tree, level + STEP, F.col("block")))

    def row(_: Column, i: Column) -> Column:
        siblings = [F.when(F.col("height") > k, F.struct(
            F.unhex(F.get(f"level{k}", F.shiftright(i, k).bitwiseXOR(F.lit(1)))).alias("digest"),
            (F.shiftright(i, k) % 2 == 1).alias("is_left"))) for k in range(STEP)]
        return F.struct(_node(tree, level, F.shiftleft("block", STEP) + i).alias("node"), parent.alias("parent"),
                        F.array_compact(F.array(*siblings)).alias("siblings"))

    return F.transform("level0", row)


def build_levels(leaves: DataFrame) -> tuple[DataFrame | None, DataFrame]:
    """Node rows (node, parent, siblings) over ``leaves`` (tree, place, digest, size), and the digest that each tree ends in.

    ``size`` is the number of the tree's leaves. The last digest of a tree has
    the parent link (TOP, 0, tree) and no row of its own.
    """
    nodes, tops, base = None, None, leaves
    for level in range(0, 64, STEP):
        blocks = base.groupBy("tree", "size", F.shiftright("place", STEP).alias("block")).agg(
            F.array_sort(F.collect_list(F.struct("place", "digest"))).alias("items"))
        blocks = blocks.select("tree", "size", "block", F.col("items.digest").alias("level0"),
                               F.least(F.lit(STEP), F.ceil(F.log2("size"))).cast("int").alias("height"))
        for k in range(STEP):
            blocks = blocks.withColumn(f"level{k + 1}", F.when(F.col("height") > k, _parents(f"level{k}")))
        blocks = stored(blocks)
        found = blocks.where("height > 0").select(F.inline(_linked(level)))
        top = F.get(F.coalesce(*(F.col(f"level{k}") for k in range(STEP, -1, -1))), F.lit(0))
        ended = blocks.where(F.col("size") <= 1 << STEP).select("tree", top.alias("digest"))
        nodes, tops = (found, ended) if nodes is None else (nodes.unionByName(found), tops.unionByName(ended))
        base = blocks.where(F.col("size") > 1 << STEP).select(
            "tree", F.col("block").alias("place"), top.alias("digest"), F.ceil(F.col("size") / (1 << STEP)).alias("size"))
        if base.isEmpty():
            break
    return nodes, tops


def _placed(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``leaves`` with their tree, place and the tree's size, numbered across range partitions, and (lang, tree, size)."""
    order = ["lang", "doc_id", "leaf"]
    parts = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(leaves.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()))
    # A row for each partition and language that meet.
    counts = stored(ranged.groupBy("lang", "part").agg(F.count("*").alias("n")))
    before = Window.partitionBy("lang").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.select("lang", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin"))
    trees = stored(counts.groupBy("lang").agg(F.sum("n").alias("size")).withColumn("tree", F.row_number().over(Window.orderBy("lang")) - 1))
    inside = F.row_number().over(Window.partitionBy("part", "lang").orderBy("doc_id", "leaf")) - 1
    numbered = ranged.withColumn("inside", inside)
    numbered = numbered.join(begins, (numbered["part"] == begins["part"]) & numbered["lang"].eqNullSafe(begins["lang"])).select(
        *(numbered[c] for c in leaves.columns), (F.col("begin") + F.col("inside")).alias("place"))
    placed = numbered.join(trees, numbered["lang"].eqNullSafe(trees["lang"])).select(*(numbered[c] for c in numbered.columns), "tree", "size")
    return stored(placed), trees


def audit(docs: DataFrame, received: dict[str, str] | None = None) -> DataFrame:
    """Check received rows of ``docs`` against the manifest of its rows.

    ``received`` names, for fields of ``FIELDS``, the columns that hold their
    values as received; other fields are as they were. Per row: doc_id, leaf,
    subroot, root, proof_sha256 (digest of the siblings from leaf to root),
    folded_root (reached from the received row) and verified.
    """
    spark = docs.sparkSession
    kept = {field: field for field in FIELDS}
    leaves, trees = _placed(stored(docs.select("doc_id", "lang", leaf_digest(kept).alias("leaf"), leaf_digest(kept | (received or {})).alias("received"))))
    nodes, subroots = build_levels(leaves.select("tree", "place", F.col("leaf").alias("digest"), "size"))
    subroots = stored(subroots)
    top, root = build_levels(subroots.select(F.lit(TOP).alias("tree"), F.col("tree").cast("bigint").alias("place"), "digest", F.lit(trees.count()).alias("size")))
    start = F.when(F.col("size") == 1, _node(TOP, 0, F.col("tree"))).otherwise(_node(F.col("tree"), 0, F.col("place")))
    leaf = F.struct("tree", "place").alias("leaf")
    # Every row climbs the whole tree, so no fixed number of rows may end the query.
    setting, limit = "spark.sql.cteRecursionRowLimit", spark.conf.get("spark.sql.cteRecursionRowLimit")
    spark.conf.set(setting, "-1")
    try:
        # Every row meets its leaf's node once; the levels above have a 256th of the nodes.
        climbed = stored(spark.sql(_CLIMB, leaves=leaves.select(leaf, start.alias("node"), "received"), bottom=nodes.where("node.level = 0"),
                                   upper=stored(nodes.where("node.level > 0").unionByName(top))))
    finally:
        spark.conf.set(setting, limit)
    proofs = climbed.groupBy("leaf").agg(
        F.array_sort(F.collect_list(F.struct("step", "siblings"))).alias("path"), F.lower(F.hex(F.max_by("folded", "step"))).alias("folded_root"))
    proofs = proofs.select("leaf.*", "folded_root", F.sha2(F.array_join(F.transform(F.flatten("path.siblings"), lambda s: F.lower(F.hex(s))), ""), 256).alias("proof_sha256"))
    return leaves.join(proofs, ["tree", "place"]).join(subroots.withColumnRenamed("digest", "subroot"), "tree").crossJoin(
        root.select(F.col("digest").alias("root"))).select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
