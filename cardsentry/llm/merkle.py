"""A Merkle manifest of a table: one digest for the whole table, and for every row a proof against it.

Rows are the leaves of one tree for each value of a column, in the order of a key; the trees' tops are the
leaves of a last tree, whose top is the root. Going up, every eight neighbours become one node: conditional
aggregates spread a node's children into eight columns. All columns joined give the node's digest; all but a
child's own column are that child's siblings, which its proof lists. Going down again, each node hands its
own proof on to its children, so only every eighth row's proof is moved and none is computed twice.

Null values have a digest of their own. Rows with equal keys follow one another by digest; repeated rows are
leaves of their own. A tree with one leaf has that leaf as its top. An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.llm.common import documents, saved

FANOUT = 8
#: Up to so many trees, their proofs (about two kilobytes each) are sent to all tasks instead of moving the rows.
FEW_TREES = 10_000
#: What a proof says of one level: the digests of the siblings before and after the node, joined.
STEP = "array<struct<before: string, after: string>>"
_CHILDREN = [f"_child{slot}" for slot in range(FANOUT)]


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the parts joined; null parts are left out."""
    return F.sha2(F.concat_ws("", *parts), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value with its length in bytes before it, or a dash for null."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` (tree, key, item) with ``at``, the place from 0 in its tree, and ``n``, the tree's rows."""
    # equal rows are told apart by a number, so that very many of them need not go to one task
    order = ["tree", "key", "item.digest", "_copy"]
    rows = saved(rows.withColumn("_copy", F.monotonically_increasing_id()))
    rows = saved(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("_copy", "key")
        .withColumn("_id", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_id", 33))
    )
    # a tree's rows lie behind one another, in one partition or in several
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("_n").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = rows.groupBy("tree", "_part").agg(F.count("*").alias("_n"), F.min("_id").alias("_first"))
    runs = runs.select("tree", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(tree).alias("n"))
    return rows.join(runs, ["tree", "_part"]).select("tree", (F.col("_id") + F.col("_shift")).alias("at"), "n", "item")


def merkle_proofs(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """From rows (tree, key, item), where ``item`` is a struct with a ``digest``: (tree, item, steps), where
    ``steps`` is the row's proof from the leaf up, and (tree, top), the digest of each whole tree."""
    nodes = saved(_numbered(rows))
    most = nodes.agg(F.max("n")).first()[0] or 0
    levels, level, tops = [], nodes, nodes.where("n = 1").select("tree", F.col("item.digest").alias("top"))
    while most > 1:
        slot = F.pmod("at", F.lit(FANOUT))
        children = [F.max(F.when(slot == i, F.col("item"))).alias(c) for i, c in enumerate(_CHILDREN)]
        up = level.where("n > 1").groupBy("tree", F.expr(f"at div {FANOUT}").alias("at"), F.ceil(F.col("n") / FANOUT).alias("n"))
        up = saved(up.agg(*children).withColumn("digest", digest(*[F.col(c)["digest"] for c in _CHILDREN])))
        levels.append(up)
        tops = tops.union(up.where("n = 1").select("tree", F.col("digest").alias("top")))
        level, most = up.select("tree", "at", "n", F.struct("digest").alias("item")), -(-most // FANOUT)
    none = F.array().cast(STEP)
    below = None
    for up in reversed(levels):
        if below is not None:
            up = up.join(below.select("tree", "at", "steps"), ["tree", "at"], "left")
        else:
            up = up.withColumn("steps", none)
        each = [
            F.struct(
                F.lit(i).alias("slot"), F.col(c).alias("item"),
                F.concat_ws("", *[F.col(x)["digest"] for x in _CHILDREN[:i]]).alias("before"),
                F.concat_ws("", *[F.col(x)["digest"] for x in _CHILDREN[i + 1 :]]).alias("after"),
            )
            for i, c in enumerate(_CHILDREN)
        ]
        below = up.select("tree", "at", "steps", F.explode(F.array(*each)).alias("_c")).where("_c.item is not null")
        below = below.select(
            "tree", (F.col("at") * FANOUT + F.col("_c.slot")).alias("at"), F.col("_c.item").alias("item"),
            F.concat(F.array(F.struct("_c.before", "_c.after")), F.coalesce("steps", none)).alias("steps"),
        )
    leaves = nodes.where("n = 1").select("tree", "item", none.alias("steps"))
    if below is not None:
        leaves = leaves.union(below.select("tree", "item", "steps"))
    return leaves, tops


def manifest(rows: DataFrame) -> DataFrame:
    """From rows (tree, key, item), where ``item`` is a struct with a ``digest``: (item, subroot, root, steps).

    There is one tree for each value of ``tree``, null being one; their tops, in the order of these values, have
    a tree whose top is ``root``. ``steps`` leads from the row's digest to the root."""
    # null comes first and needs a name to be joined by
    named = F.coalesce(F.concat(F.lit("="), F.col("tree").cast("string")), F.lit(""))
    leaves, tops = merkle_proofs(rows.select(named.alias("tree"), "key", "item"))
    tops = saved(tops)
    last, top = merkle_proofs(tops.select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.struct(F.col("top").alias("digest"), "tree").alias("item")))
    root = top.first()
    above = last.select(
        F.col("item.tree").alias("tree"), F.col("item.digest").alias("subroot"),
        F.lit(root.top if root else None).cast("string").alias("root"), F.col("steps").alias("_more"),
    )
    if tops.count() <= FEW_TREES:
        above = F.broadcast(above)
    return leaves.join(above, "tree").select("item", "subroot", "root", F.concat("steps", "_more").alias("steps"))


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf digest and a proof lead to."""
    return F.aggregate(steps, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def proof_digest(steps: Column) -> Column:
    """One digest of all siblings that a proof lists."""
    return digest(F.transform(steps, lambda step: F.concat(step["before"], step["after"])))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The proof of every document, and whether it detects a change of case in every third text.

    Whether a text is changed depends on a checksum of its id. One without capital letters stays as it is."""
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, row_digest(*columns, lower))
    item = F.struct(row_digest(*columns, F.col("text")).alias("digest"), "doc_id", changed.alias("changed"))
    rows = manifest(documents(spark, root).select(F.col("lang").alias("tree"), F.col("doc_id").alias("key"), item.alias("item")))
    out = rows.select(
        "item.doc_id", F.col("item.digest").alias("leaf"), "subroot", "root", proof_digest(F.col("steps")).alias("proof_sha256"),
        folded(F.coalesce("item.changed", "item.digest"), F.col("steps")).alias("folded_root"),
    )
    return out.withColumn("verified", F.col("folded_root") == F.col("root"))
