"""A Merkle tree over the records of a dataset, to prove and check single records.

Records are grouped, sorted and cut into aligned blocks of 256.  Each block keeps a
level of its tree as one string of hex digests: the next level hashes fixed-width
substrings of it, and the siblings of a node are the substrings to its left and
right.  The blocks' top digests are the nodes of the next tree, and so on until
one root is left, so no task ever holds more than a block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.partitioning import number_in_order
from quarry.session import fresh_dir
from quarry.sources.files import write_table

DIGEST, FANOUT = 64, 16           # hex characters of a digest, nodes hashed together
BLOCK = FANOUT * FANOUT           # nodes of a block, which holds two levels below its top


def record_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of a record: each column's UTF-8 byte count, a colon and its text, or ``-`` if it is null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _parents(level: Column) -> Column:
    """The level above: one digest for every 16 nodes, the last ones possibly fewer."""
    width = DIGEST * FANOUT
    runs = F.sequence(F.lit(1), F.length(level), F.lit(width))
    return F.array_join(F.transform(runs, lambda at: F.sha2(F.substring(level, at, width), 256)), "")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Stored blocks of nodes (tree, at, size, digest, ...), ``size`` being the nodes of the whole tree.

    Returns (tree, at, size, nodes, level0, level1, top); a level is null if the tree ends below it.
    """
    grouped = nodes.groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block"), "size").agg(
        F.array_sort(F.collect_list(F.struct("at", *[c for c in nodes.columns if c not in ("tree", "at", "size")]))).alias("nodes"))
    built = grouped.withColumn("level0", F.array_join("nodes.digest", ""))
    built = built.withColumn("level1", F.when(F.col("size") > 1, _parents(F.col("level0"))))
    built = built.withColumn("level2", F.when(F.col("size") > FANOUT, _parents(F.col("level1"))))
    return write_table(built.select("tree", F.col("block").alias("at"), "size", "nodes", "level0", "level1",
                                    F.coalesce("level2", "level1", "level0").alias("top")),
                       fresh_dir(nodes.sparkSession, "tree"))


def _path(at: Column) -> Column:
    """The siblings to the left and right of node ``at`` of a block and of its ancestors, up to the block's top."""
    steps = []
    for k, level in enumerate(("level0", "level1")):
        node = F.floor(at / FANOUT ** k)
        place = node % FANOUT
        steps.append(F.struct(F.substring(level, (node - place) * DIGEST + 1, place * DIGEST).alias("left"),
                              F.substring(level, (node + 1) * DIGEST + 1, (FANOUT - 1 - place) * DIGEST).alias("right")))
    height = F.when(F.col("size") == 1, 0).when(F.col("size") <= FANOUT, 1).otherwise(2)
    return F.slice(F.array(*steps), 1, height)


def _above(blocks: DataFrame) -> DataFrame:
    """(tree, at, above, root): what lies above each block's top, up to the root of its tree."""
    if (blocks.agg(F.max("size")).first()[0] or 0) <= BLOCK:
        none = F.array().cast("array<struct<left:string,right:string>>")
        return blocks.select("tree", "at", none.alias("above"), F.col("top").alias("root"))
    return _paths(blocks.select("tree", "at", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("digest")))


def _paths(nodes: DataFrame) -> DataFrame:
    """(tree, at, above, root) of every node of (tree, at, size, digest)."""
    blocks = _blocks(nodes)
    found = F.transform("nodes", lambda node, i: F.struct(node["at"].alias("at"), F.concat(_path(i), "above").alias("above")))
    return blocks.join(_above(blocks), ["tree", "at"]).select("tree", "root", F.inline(found)).select("tree", "at", "above", "root")


def merkle_proofs(records: DataFrame, group: str, key: str, digest: str, carry: Sequence[str] = ()) -> DataFrame:
    """Every record's way to the root: (group, key, digest, carried columns, subroot, root, path).

    Within a group, records ascend by key, then by digest; 16 consecutive nodes at a
    time become one, until one is left, the subroot.  The groups' subroots, in the
    groups' order, become the root likewise.  Nulls come first in both orders.
    ``path`` lists, from the record up to the root, the siblings to the ``left`` and
    ``right`` of each node as joined digests.  Repeated records are leaves of their
    own; an empty table gives no rows.

    Only ids and digests are sorted and grouped, in blocks of 256, so a group may
    hold any share of the records.  Columns to ``carry`` should be small.
    """
    spark = records.sparkSession
    leaves = records.select(F.col(group).alias("grp"), F.struct(
        F.col(key).alias("key"), F.col(digest).alias("digest"), *[F.col(c) for c in carry]).alias("leaf"))
    numbered = number_in_order(leaves, ["grp", "leaf.key", "leaf.digest"], "no")
    groups = numbered.groupBy(F.col("grp").alias("of")).agg(F.min("no").alias("tree"), F.count("*").alias("size"))
    groups = write_table(groups, fresh_dir(spark, "groups"))
    placed = numbered.join(groups, F.col("grp").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("no") - F.col("tree")).alias("at"), "size", F.col("leaf.digest").alias("digest"), "leaf")
    blocks = _blocks(placed)
    upper = write_table(_above(blocks), fresh_dir(spark, "above"))

    subroots = number_in_order(upper.where("at = 0").select("tree", "root"), ["tree"], "no")
    top = _paths(subroots.select(F.lit(0).alias("tree"), (F.col("no") - 1).alias("at"), F.lit(groups.count()).alias("size"),
                                 F.col("root").alias("digest")))
    top = top.select("at", F.col("above").alias("beyond"), F.col("root").alias("whole")).join(
        subroots.select("tree", (F.col("no") - 1).alias("at")), "at").drop("at")
    names = groups.select("tree", F.col("of").alias(group))

    entries = F.transform("nodes", lambda node, i: F.struct(node["leaf"].alias("leaf"),
                                                            F.concat(_path(i), "above", "beyond").alias("path")))
    found = blocks.join(upper, ["tree", "at"]).join(top.join(names, "tree"), "tree").select(
        group, F.col("root").alias("subroot"), F.col("whole").alias("root"), F.inline(entries))
    return found.select(group, F.col("leaf.key").alias(key), F.col("leaf.digest").alias(digest),
                        *[F.col("leaf")[c].alias(c) for c in carry], "subroot", "root", "path")


def siblings(path: Column) -> Column:
    """All digests of a path, level by level, from left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")


def folded(digest: Column, path: Column) -> Column:
    """The root that a record's digest leads to; a changed record leads elsewhere."""
    return F.aggregate(path, digest, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def verify_documents(docs: DataFrame, received_text: str) -> DataFrame:
    """Proof of every document, and whether its text as received still leads to the root."""
    fields = ["doc_id", "source", "lang", "n_chars"]
    digests = docs.select("doc_id", "source", record_digest([*fields, "text"]).alias("leaf"),
                          record_digest([*fields, received_text]).alias("received"))
    proofs = merkle_proofs(digests, "source", "doc_id", "leaf", carry=["received"])
    return proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings(F.col("path")), 256).alias("proof_sha256"),
                         folded(F.col("received"), F.col("path")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
