"""Merkle proofs against a plain tree of lists."""

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from quarry.llm.manifest import folded, merkle_proofs, record_digest, verify_documents

DOCS = "doc_id bigint, source string, lang string, n_chars bigint, text string, root string, path string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """(root, siblings of each node) of a list of digests."""
    siblings, where = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(where):
            run = nodes[at // 16 * 16:at // 16 * 16 + 16]
            siblings[i] += "".join(run[:at % 16] + run[at % 16 + 1:])
            where[i] = at // 16
        nodes = [digest("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], siblings


def plain_proofs(rows):
    first = lambda v: (v is not None, v if v is not None else 0)
    ordered = sorted(((r[1], r[0], leaf(r[:5])) for r in rows), key=lambda r: (r[0] is not None, (r[0] or "").encode(), first(r[1]), r[2]))
    groups = [list(g) for _, g in groupby(ordered, key=lambda r: r[0])]
    trees = [climb([r[2] for r in g]) for g in groups]
    root, beyond = climb([t[0] for t in trees])
    return [(key, own, subroot, root, digest(low + high)) for g, (subroot, lows), high in zip(groups, trees, beyond)
            for (_, key, own), low in zip(g, lows)]


def documents(sizes, seed=1):
    """Made-up documents, with nulls, equal rows and columns named like results."""
    rng = random.Random(seed)
    rows = [(i, source, rng.choice(["en", None]), rng.choice([i, None]), rng.choice(["Some Text", "naïve", "", None, "x" * 999]), "r", "p")
            for source, size in sizes for i in rng.sample(range(10 ** 6), size)]
    return [(i, s, "en" if lang else None, n, t, r, p) for i, s, lang, n, t, r, p in rows]


@pytest.mark.parametrize("sizes", [
    [("one", 1)], [("a", 16), ("b", 17)], [(None, 3), ("é", 256), ("z", 257), ("", 1)], [("big", 4500), ("tiny", 2)],
    [(f"s{i}", 1 + i % 3) for i in range(300)]])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = documents(sizes)
    got = verify_documents(spark.createDataFrame(rows, DOCS).withColumn("seen", F.col("text")).repartition(3), "seen").collect()
    key = lambda r: tuple(map(str, r))
    assert sorted([(r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in got], key=key) == sorted(plain_proofs(rows), key=key)
    assert all(r.verified and r.folded_root == r.root for r in got)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = documents([("a", 20)]) * 2 + [(None, None, None, None, None, None, None)] * 2
    frame = spark.createDataFrame(rows, DOCS).withColumn("seen", F.lit("changed"))
    got = verify_documents(frame, "seen").collect()
    key = lambda r: tuple(map(str, r))
    assert sorted([(r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in got], key=key) == sorted(plain_proofs(rows), key=key)
    assert not any(r.verified for r in got)
    assert verify_documents(frame.limit(0), "seen").count() == 0


def test_a_change_shows_only_in_the_changed_record(spark):
    frame = spark.createDataFrame(documents([("a", 40), ("b", 5)]), DOCS)
    own = record_digest(["doc_id", "source", "text"])
    proofs = merkle_proofs(frame.select("doc_id", "source", own.alias("leaf"), F.when(F.col("doc_id") % 2 == 0, F.sha2("source", 256)).otherwise(
        own).alias("seen")), "source", "doc_id", "leaf", carry=["seen"])
    for r in proofs.select("doc_id", (folded(F.col("seen"), F.col("path")) == F.col("root")).alias("right")).collect():
        assert r.right == (r.doc_id % 2 == 1)
