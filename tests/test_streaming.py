"""Post-stream jobs: replayed stream results against SQL, and restarts."""

from __future__ import annotations

import glob
import os
import shutil
import time

import pyarrow.parquet as pq
import pytest

from quarry.plans import sms
from quarry.streaming import tweets
from quarry.streaming.sinks import read_latest, update_versions
from quarry.streaming.source import stream_table
from tests.conftest import assert_same_bag, duck

BAG_CHECKED = [
    (tweets.tweet_stream_ingest, tweets.TWEET_STREAM_INGEST_SQL),
    (tweets.tweet_stream_tokens, tweets.TWEET_STREAM_TOKENS_SQL),
    (tweets.tweet_batch_word_counts, tweets.TWEET_BATCH_WORD_COUNTS_SQL),
    (tweets.tweet_sliding_word_counts, tweets.TWEET_SLIDING_WORD_COUNTS_SQL),
    (tweets.tweet_top_words_per_hour, tweets.TWEET_TOP_WORDS_PER_HOUR_SQL),
    (tweets.tweet_author_minute_counts, tweets.TWEET_AUTHOR_MINUTE_COUNTS_SQL),
    (tweets.tweet_word_totals, tweets.TWEET_WORD_TOTALS_SQL),
]


@pytest.mark.parametrize("job,sql", BAG_CHECKED, ids=lambda x: getattr(x, "__name__", ""))
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_stream_matches_sql(spark, sf_dir, odd_dir, job, sql, which):
    data = sf_dir if which == "sf" else odd_dir
    assert_same_bag(job(spark, data), sql, data)


def test_distinct_words_within_five_percent(spark, sf_dir):
    est = {r.window_start: r.distinct_words
           for r in tweets.tweet_distinct_words_approx(spark, sf_dir).collect()}
    exact = duck(tweets.TWEET_DISTINCT_WORDS_EXACT_SQL, sf_dir)
    assert len(est) == len(exact)
    for row in exact.itertuples():
        got = est[row.window_start.to_pydatetime()]
        assert abs(got - row.distinct_words) <= 0.05 * row.distinct_words


def _land(table_path: str, landing: str, parts: range, n_parts: int) -> None:
    """Stage slices of a table as separate files, oldest first, like arriving data."""
    table = pq.read_table(table_path)
    size = -(-table.num_rows // n_parts)
    for i in parts:
        path = os.path.join(landing, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))


@pytest.mark.parametrize("job,sql", [
    (tweets.tweet_stream_ingest, tweets.TWEET_STREAM_INGEST_SQL),
    (tweets.tweet_word_totals, tweets.TWEET_WORD_TOTALS_SQL),
    (tweets.tweet_batch_word_counts, tweets.TWEET_BATCH_WORD_COUNTS_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_restart_neither_loses_nor_duplicates(spark, sf_dir, tmp_path, job, sql):
    source = os.path.join(sf_dir, "tweet_stream.parquet")
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    run = dict(source=landing, target=str(tmp_path / "out"), checkpoint=str(tmp_path / "ck"),
               max_files_per_trigger=1)
    _land(source, landing, range(0, 2), 4)
    job(spark, None, **run)
    job(spark, None, **run)                 # a rerun with nothing new changes nothing
    _land(source, landing, range(2, 4), 4)
    result = job(spark, None, **run)
    batches = glob.glob(run["target"] + "/epoch=0/batch_id=*")
    if batches:
        assert len(batches) == 4
    assert_same_bag(result, sql, sf_dir)


def test_aggregate_uses_rocksdb_and_restores_session_setting(spark, sf_dir, tmp_path):
    key = tweets.STATE_PROVIDER_KEY
    before = spark.conf.get(key)
    tweets.tweet_author_minute_counts(spark, sf_dir, target=str(tmp_path / "o"),
                                      checkpoint=str(tmp_path / "c"))
    assert spark.conf.get(key) == before
    metadata = open(os.path.join(str(tmp_path / "c"), "offsets", "0")).read()
    assert "RocksDBStateStoreProvider" in metadata


def test_text_line_stream_reads_each_file_once(spark, tmp_path):
    from quarry.streaming.source import stream_text_lines
    landing = tmp_path / "lines"
    landing.mkdir()
    (landing / "a.txt").write_text("one two\nthree\n")
    (landing / "b.txt").write_text("four\n")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    from quarry.streaming.sinks import append_files, read_appended
    stream = stream_text_lines(spark, str(landing), max_files_per_trigger=1)
    append_files(stream, out, ck).awaitTermination()
    (landing / "c.txt").write_text("five\n")
    append_files(stream_text_lines(spark, str(landing), 1), out, ck).awaitTermination()
    got = sorted(r.value for r in read_appended(spark, out, stream.schema).collect())
    assert got == ["five", "four", "one two", "three"]


def test_empty_stream_gives_empty_results(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    # An empty file with the post schema: the stream has nothing to process.
    spark.createDataFrame([], "tweet_id bigint, ts timestamp, author string, value string").write.parquet(
        str(landing / "empty"))
    run = dict(source=str(landing / "empty"), target=str(tmp_path / "o"), checkpoint=str(tmp_path / "c"))
    assert tweets.tweet_word_totals(spark, None, **run).count() == 0
    run2 = dict(source=str(landing / "empty"), target=str(tmp_path / "o2"), checkpoint=str(tmp_path / "c2"))
    assert tweets.tweet_stream_ingest(spark, None, **run2).count() == 0


def test_new_epochs_carry_all_values_and_replace_older_ones(spark, tmp_path):
    landing, out, ck = (str(tmp_path / n) for n in ("landing", "out", "ck"))
    want: dict = {}
    for part in range(5):
        rows = [(k, part) for k in ("always", f"only{part}", *(["null"] if part == 1 else []))]
        for key, _ in rows:
            want[None if key == "null" else key] = want.get(None if key == "null" else key, 0) + 1
        (spark.createDataFrame(rows, "k string, v int").selectExpr("nullif(k, 'null') as k", "v").coalesce(1)
         .write.mode("append").parquet(landing))
        counts = stream_table(spark, landing, 1).groupBy("k").count()
        update_versions(counts, out, ck, keys=["k"], epoch_batches=2).awaitTermination()  # a restart for every batch
        assert {r.k: r["count"] for r in read_latest(spark, out, ["k"], counts.schema).collect()} == want
    assert glob.glob(out + "/epoch=2/batch_id=4")
    shutil.move(out + "/epoch=0", str(tmp_path / "set_aside"))  # the read no longer needs it
    assert {r.k: r["count"] for r in read_latest(spark, out, ["k"], counts.schema).collect()} == want


def test_posts_are_flagged_by_a_stored_filter(spark, odd_dir, tmp_path):
    # Made-up messages and posts for the test.
    data = tmp_path / "data"
    words = [(i, "spam" if i % 3 == 0 else "ham", "win cash now" if i % 3 == 0 else "see you at lunch") for i in range(30)]
    spark.createDataFrame([*words, words[1], (99, "ham", ""), (98, None, "win")], "msg_id bigint, label string, message string"
                          ).write.parquet(str(data / "sms_messages.parquet"))
    posts = [(1, "WIN cash"), (1, "WIN cash"), (2, "lunch at noon"), (3, ""), (4, "  "), (5, None)]
    landing = str(tmp_path / "landing")
    rows = spark.createDataFrame(posts, "tweet_id bigint, value string").selectExpr(
        "tweet_id", "timestamp'2024-01-01' as ts", "'a' as author", "value")
    path = sms.store_spam_filter(sms.load_messages(spark, str(data)), str(tmp_path / "filter"))
    run = dict(source=landing, target=str(tmp_path / "out"), checkpoint=str(tmp_path / "ck"), filter_path=path)
    for half in ("tweet_id < 2", "tweet_id >= 2"):
        rows.where(half).write.mode("append").parquet(landing)
        got = tweets.tweet_stream_spam_flags(spark, None, **run).collect()
    assert sorted((r.tweet_id, r.prediction) for r in got) == [(1, 1.0), (1, 1.0), (2, 0.0), (3, 0.0), (4, 0.0)]
    score = {r.tweet_id: r.spam_probability for r in got}
    assert score[3] == score[4] == pytest.approx((10 + 1) / (31 + 2), abs=0.01)
    flagged = tweets.tweet_stream_spam_flags(spark, odd_dir)
    assert flagged.columns == ["tweet_id", "spam_probability", "prediction"]
    assert flagged.count() == spark.read.parquet(f"{odd_dir}/tweet_stream.parquet").where("value is not null").count()
    assert flagged.where("spam_probability is null or (spam_probability > 0.5) != (prediction = 1)").count() == 0


def test_state_rows_are_not_counted_while_a_job_runs(spark, tmp_path):
    before = spark.conf.get(tweets.ROW_TOTALS_KEY, None)
    run = tweets.StreamRun(spark, None, "counts", source="unused", target=str(tmp_path), checkpoint=str(tmp_path))
    assert run._start(lambda *_: spark.conf.get(tweets.ROW_TOTALS_KEY, None), None) == "false"
    assert spark.conf.get(tweets.ROW_TOTALS_KEY, None) == before


def test_panes_are_shuffled_before_they_are_repeated(spark):
    panes = spark.range(100).selectExpr("timestamp_seconds(id * 3) AS window_start", "string(id % 7) AS word", "1L AS n")
    plan = tweets.sliding_from_panes(panes, 3, 5)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.index("Generate") < plan.index("Exchange")
