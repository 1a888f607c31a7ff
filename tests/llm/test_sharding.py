"""Shards against the records they were made from."""

from collections import Counter

import pytest

from quarry.llm.sharding import document_shards, shuffled_shards

SCHEMA = "doc_id bigint, text string, shard string, `a-b` int"


@pytest.mark.parametrize("n", [0, 1, 5, 16, 333])
def test_every_record_has_one_slot_in_shards_of_equal_length(spark, n):
    rows = [(i % 40 or None, None if i % 7 == 0 else "word " * (i % 50), "own", i) for i in range(n)]
    got = shuffled_shards(spark.createDataFrame(rows, SCHEMA), 16, bucket_bytes=4096).collect()
    assert Counter(tuple(r.record) for r in got) == Counter(rows)
    sizes = Counter(r.shard for r in got)
    assert set(sizes) <= set(range(16)) and max(sizes.values(), default=0) - min(sizes.get(s, 0) for s in range(16)) <= 1
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(size)) for s, size in sizes.items())


def test_equal_rows_spread_over_the_buckets_and_the_order_is_random_but_fixed(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.createDataFrame([(1, "copy " * 20, "own", 0)] * 500 + [(i, "text " * 20, "own", i) for i in range(1000)],
                          SCHEMA).write.parquet(path)
    runs = [[(r.shard, r.slot, tuple(r.record)) for r in shuffled_shards(spark.read.parquet(path), 10, seed, 16384).orderBy(
        "shard", "slot").collect()] for seed in (1, 1, 2)]
    assert runs[0] == runs[1] != runs[2]
    copies = Counter(shard for shard, _, record in runs[0] if record[3] == 0)
    assert len(copies) == 10 and max(copies.values()) < 90    # 50 are expected, give or take 6
    places = [record[3] for _, _, record in runs[0] if record[3]]
    rising = sum(a < b for a, b in zip(places, places[1:]))
    assert 430 < rising < 570


def test_documents_report_size_and_checksum(spark, odd_dir):
    assert document_shards(spark, odd_dir).where("size < 1 or text_crc32 is null or law != 'rows'").count() == 0
