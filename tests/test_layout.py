"""Splits by exact quotas, dense codes and files sorted by key."""

from __future__ import annotations

import glob
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quarry.operators.features import stratified_split
from quarry.operators.partitioning import dense_codes, running_starts, write_in_order
from quarry.plans import bank
from quarry.streaming import tweets


def test_every_stratum_has_its_share_on_every_side(spark):
    rows = [(i, None if i % 10 == 0 else i % 3) for i in range(777)] + [(5000, 9)]
    frame = spark.createDataFrame(rows * 2, "k bigint, s int")
    weights = {"a": 0.7, "b": 0.15, "c": 0.15}
    first = sorted(map(tuple, stratified_split(frame, "k", "s", weights, 1).collect()), key=str)
    again = sorted(map(tuple, stratified_split(frame.distinct().repartition(7), "k", "s", weights, 1).collect()), key=str)
    other = sorted(map(tuple, stratified_split(frame, "k", "s", weights, 2).collect()), key=str)
    assert first == again != other and len(first) == 778
    n, sides = Counter(s for _, s, _ in first), Counter((s, side) for _, s, side in first)
    assert all(abs(sides[s, side] - w * n[s]) < 1 for s in n for side, w in weights.items())
    low = Counter(side for k, _, side in first if k < 388)
    assert 0.6 < low["a"] / 388 < 0.8    # sides don't follow the keys' order


@pytest.mark.parametrize("n", [1, 2, 10, 20, 30, 50, 90])
def test_quotas_hold_where_shares_end_in_halves(spark, n):
    rows = spark.range(n).select("id", F.lit(1).alias("s"))
    sides = Counter(r.side for r in stratified_split(rows, "id", "s", {"a": 0.7, "b": 0.15, "c": 0.15}, 3).collect())
    assert all(abs(sides[side] - w * n) < 1 for side, w in {"a": 0.7, "b": 0.15, "c": 0.15}.items())
    with pytest.raises(ValueError):
        stratified_split(rows, "id", "s", {"a": 0.0}, 3)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_campaign_sides_have_the_same_share_of_responses(spark, sf_dir, odd_dir, which):
    data = sf_dir if which == "sf" else odd_dir
    rows = bank.bank_stratified_split(spark, data).collect()
    ids = spark.read.parquet(f"{data}/bank_campaign.parquet").select("record_id").distinct().count()
    assert len(rows) == len({r.record_id for r in rows}) == ids
    n, sides = Counter(r.outcome for r in rows), Counter((r.outcome, r.side) for r in rows)
    assert all(abs(sides[o, side] - w * n[o]) < 1 for o in n for side, w in bank.SIDES.items())


def test_codes_are_dense_and_ordered(spark):
    values = [3_000_000_000, -5, 7, 7, None, 2 ** 60]
    codes = dense_codes(spark.createDataFrame([(v,) for v in values], "v bigint").repartition(3), "v", "code")
    assert sorted(map(tuple, codes.collect())) == [(-5, 0), (7, 1), (3_000_000_000, 2), (2 ** 60, 3)]
    assert codes.schema["code"].dataType.simpleString() == "int"


def test_running_starts_sum_all_lower_keys(spark):
    rows = [(f"k{i:03d}", i % 7) for i in range(300)] + [(None, 4)]
    got = {r.k: r.start for r in running_starts(spark.createDataFrame(rows, "k string, n bigint").repartition(9), "k", "n").collect()}
    total = 0
    for key, n in sorted(rows, key=lambda r: (r[0] is not None, r[0] or "")):
        assert got[key] == total
        total += n


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_author_files_are_sorted_even_and_complete(spark, sf_dir, odd_dir, which, tmp_path):
    data, out = (sf_dir if which == "sf" else odd_dir), str(tmp_path / "files")
    report = tweets.tweet_author_files(spark, data, target=out).orderBy("file_no").collect()
    posts, stored = spark.read.parquet(f"{data}/tweet_stream.parquet"), spark.read.parquet(out).drop("file_no")
    assert sum(r.n_rows for r in report) == posts.count() == stored.count()
    assert posts.exceptAll(stored).isEmpty() and stored.columns == posts.columns
    assert [r.file_no for r in report] == list(range(1, len(report) + 1)) and len(report) <= 20
    assert max(r.n_rows for r in report) <= -(-1.5 * posts.count() // 20)
    assert all(a.last_author <= b.first_author for a, b in zip(report, report[1:]))

    # A search opens the files whose stored range holds the author: few, but several for the busiest one.
    files = glob.glob(f"{out}/file_no=*/*.parquet")
    assert len(files) == len(report)
    spans = [pq.ParquetFile(f).metadata.row_group(0).column(posts.columns.index("author")).statistics for f in files]
    authors = Counter(r.author for r in posts.select("author").collect())
    opened = {a: sum(s.min <= a <= s.max for s in spans) for a in authors}
    assert opened[authors.most_common(1)[0][0]] >= 2
    assert sum(opened.values()) / len(opened) < 1.5


def test_every_file_is_written_by_a_task_of_its_own(spark, tmp_path):
    spark.range(4000).write.parquet(str(tmp_path / "rows"))
    write_in_order(spark.read.parquet(str(tmp_path / "rows")), "id", 20, str(tmp_path / "files"))
    tasks = [os.path.basename(f).split("-")[1] for f in glob.glob(f"{tmp_path}/files/file_no=*/*.parquet")]
    assert len(tasks) == len(set(tasks)) == 20


def test_few_rows_and_null_keys_are_stored(spark, tmp_path):
    for n in (0, 3):
        frame = spark.createDataFrame([(None, 1), ("b", 2), ("b", 3)][:n], "k string, v int").coalesce(1)
        report = write_in_order(frame, "k", 4, str(tmp_path / f"n{n}")).collect()
        assert sum(r.n_rows for r in report) == n
