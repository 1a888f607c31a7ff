"""Each stage of the corpus pipeline on small tables with nulls, repeated ids and extra columns.

All texts and credentials here are made up for the tests.
"""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm.near_duplicates import near_duplicate_groups

DOCS = "doc_id bigint, text string, n_chars bigint, kept string, record string"
WORDS = "river stone garden window letter morning travel winter paper market silver forest kitchen teacher bridge".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "er", ",", "."]) for _ in range(n))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, len(t or ""), "own", None) for i, t in rows], DOCS)


def test_quality_judges_every_row_by_its_own_text(spark):
    rng = random.Random(1)
    good, bad = [prose(rng, 80) for _ in range(30)], "buy now " * 40
    docs = frame(spark, [(i, t) for i, t in enumerate(good)] + [(None, good[0]), (None, bad), (3, bad), (90, None), (91, "")])
    kept = corpus_pipeline.keep_good_quality(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.collect())) == sorted(map(str, docs.where(F.col("text").isin(good)).collect()))


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(2)
    a, b, c = (prose(rng, 120) for _ in range(3))
    docs = frame(spark, [(5, a), (2, a + " end"), (9, b), (9, b), (9, "zz " + b), (None, c), (None, c), (7, None)])
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(2, a + " end"), (9, b), (None, c), (None, c), (7, None)], key=str)


def test_a_leaked_item_goes_however_many_documents_there_are(spark, tmp_path):
    rng = random.Random(3)
    spark.createDataFrame([(1, "what is the capital of mars")], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    leaked = [(i, f"{prose(rng, 9)} What is the capital of Mars? {prose(rng, 9)}") for i in range(20)]
    for others in (0, 300):
        docs = frame(spark, leaked + [(100 + i, prose(rng, 20)) for i in range(others)] + [(None, None)])
        assert corpus_pipeline.drop_benchmark_text(spark, docs, str(tmp_path)).count() == others + 1


def test_redaction_corrects_the_stored_length(spark):
    docs = frame(spark, [(1, 'password = "hunter2hunter2" stays'), (2, None), (3, "plain")])
    got = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.redact_secrets(spark, docs, "").collect()}
    assert got[1][0] == '[SECRET]" stays' and got[1][1] == len(got[1][0]) and got[2] == (None, None) and got[3] == ("plain", 5)


def test_copies_in_scripts_without_spaces_share_a_group(spark):
    rng = random.Random(4)
    texts = ["".join(chr(rng.randrange(0x4E00, 0x9FA0)) for _ in range(1000)) for _ in range(2)]
    changed = texts[0][:500] + "一" + texts[0][501:]
    groups = {r.doc_id: r.group_id for r in near_duplicate_groups(frame(spark, [(1, texts[0]), (2, changed), (3, texts[1])])).collect()}
    assert groups == {1: 1, 2: 1, 3: 3}
