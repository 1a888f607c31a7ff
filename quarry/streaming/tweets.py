"""Jobs over the post stream: ingest, tokens and event-time word counts.

Every job reads the post table as a stream, runs until the data available
now is processed, and returns the stored result.  Passing the same
``target`` and ``checkpoint`` again resumes where the previous run stopped,
so stops and restarts neither lose nor duplicate rows.  A micro-batch takes
at most ``max_files_per_trigger`` new files, so a large backlog is worked off
in bounded batches.  Aggregates keep no
watermark by default: every row counts however late it arrives, and the
window state lives in the checkpoint.  ``allowed_lateness`` (for example
``"10 minutes"``) bounds that state on endless streams, at the price of
dropping rows later than that.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.text import space_words
from quarry.operators.partitioning import write_in_order
from quarry.operators.relational import top_k_per_group
from quarry.plans.sms import load_messages, spam_scores, store_spam_filter
from quarry.session import fresh_dir
from quarry.sources.tables import read_table, table_path
from quarry.streaming.sinks import append_files, read_appended, read_latest, update_versions
from quarry.streaming.source import stream_table

TABLE = "tweet_stream"
STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
CHANGELOG_KEY = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
ROW_TOTALS_KEY = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
# Keeps streaming state in RocksDB on local disk rather than in the JVM heap;
# each batch then checkpoints only its changes instead of a full snapshot.
# State rows are not counted, because that costs a lookup for every row written.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class StreamRun:
    """Where one streaming job reads, writes and keeps its progress."""

    def __init__(self, spark: SparkSession, data_dir: str | None, name: str,
                 source: str | None = None, target: str | None = None,
                 checkpoint: str | None = None, max_files_per_trigger: int | None = 1000,
                 allowed_lateness: str | None = None, state_provider: str | None = ROCKSDB_PROVIDER,
                 table: str = TABLE):
        base = None if target and checkpoint else fresh_dir(spark, name)
        self.spark = spark
        self.source = source or table_path(data_dir, table)
        self.target = target or f"{base}/table"
        self.checkpoint = checkpoint or f"{base}/checkpoint"
        self.max_files_per_trigger = max_files_per_trigger
        self.allowed_lateness = allowed_lateness
        self.state_provider = state_provider

    def posts(self) -> DataFrame:
        stream = stream_table(self.spark, self.source, self.max_files_per_trigger)
        if self.allowed_lateness:
            stream = stream.withWatermark("ts", self.allowed_lateness)
        return stream

    def append(self, stream: DataFrame) -> DataFrame:
        self._start(append_files, stream).awaitTermination()
        return read_appended(self.spark, self.target, stream.schema)

    def aggregate(self, stream: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Run a stateful aggregate and read the current value of every key."""
        self._start(partial(update_versions, keys=keys), stream).awaitTermination()
        return read_latest(self.spark, self.target, keys, stream.schema)

    def _start(self, sink: Callable[[DataFrame, str, str], StreamingQuery], stream: DataFrame) -> StreamingQuery:
        """Start a query with the run's state store.

        A query captures the state store settings when it starts (and a
        restarted query keeps the ones recorded in its checkpoint), so the
        session's own settings are put back right after the start.
        """
        previous = {key: self.spark.conf.get(key, None) for key in (STATE_PROVIDER_KEY, CHANGELOG_KEY, ROW_TOTALS_KEY)}
        if self.state_provider:
            self.spark.conf.set(STATE_PROVIDER_KEY, self.state_provider)
            self.spark.conf.set(CHANGELOG_KEY, "true")
            self.spark.conf.set(ROW_TOTALS_KEY, "false")
        try:
            return sink(stream, self.target, self.checkpoint)
        finally:
            for key, value in previous.items():
                if value is None:
                    self.spark.conf.unset(key)
                else:
                    self.spark.conf.set(key, value)


def post_words(posts: DataFrame, keep_empty: bool = True) -> DataFrame:
    """(tweet_id, ts, author, pos, word) for every word of every post."""
    words = posts.select("tweet_id", "ts", "author",
                         F.posexplode(space_words("value")).alias("pos", "word"))
    return words if keep_empty else words.where(F.col("word") != "")


def windowed_counts(words: DataFrame, length: str, slide: str | None = None,
                    by: Sequence[str] = ("word",)) -> DataFrame:
    """Occurrences per event-time window and key columns."""
    window: Column = F.window("ts", length, slide) if slide else F.window("ts", length)
    counted = words.groupBy(window.alias("w"), *by).agg(F.count(F.lit(1)).alias("n"))
    return counted.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          *by, "n")


# ---------------------------------------------------------------- jobs

def tweet_stream_ingest(spark: SparkSession, data_dir: str | None, **run) -> DataFrame:
    """Copy the post stream into a table, exactly once across restarts."""
    job = StreamRun(spark, data_dir, "tweet_ingest", **run)
    return job.append(job.posts().select("tweet_id", "ts", "author", "value"))


def tweet_author_files(spark: SparkSession, data_dir: str, n_files: int = 20, target: str | None = None) -> DataFrame:
    """Store the posts in files sorted by author, and report the rows and authors of each file."""
    written = write_in_order(read_table(spark, data_dir, TABLE), "author", n_files, target or fresh_dir(spark, "author_files"))
    return written.select("file_no", "n_rows", F.col("first_key").alias("first_author"), F.col("last_key").alias("last_author"))


def tweet_stream_tokens(spark: SparkSession, data_dir: str | None, **run) -> DataFrame:
    """One row per word of every post: (tweet_id, ts, pos, word)."""
    job = StreamRun(spark, data_dir, "tweet_tokens", **run)
    return job.append(post_words(job.posts()).select("tweet_id", "ts", "pos", "word"))


def tweet_batch_word_counts(spark: SparkSession, data_dir: str | None, **run) -> DataFrame:
    """Word counts per tumbling three-second window of event time."""
    job = StreamRun(spark, data_dir, "tweet_batch_counts", **run)
    counts = windowed_counts(post_words(job.posts()), "3 seconds")
    return job.aggregate(counts, ["window_start", "window_end", "word"])


def sliding_from_panes(panes: DataFrame, pane_seconds: int, panes_per_window: int,
                       by: Sequence[str] = ("word",)) -> DataFrame:
    """Sliding-window counts as sums of aligned tumbling panes.

    A window of ``panes_per_window * pane_seconds`` starting every
    ``pane_seconds`` is the union of that many consecutive panes, so each
    pane count is added to the windows that start at it and at the panes
    before it.  The stream then keeps one count per pane instead of one per
    window, and each word occurrence is counted once rather than once per
    overlapping window.  Panes are shuffled by key before they are repeated for
    their windows, so the repeated rows stay where they are.
    """
    step = F.explode(F.sequence(F.lit(0), F.lit(panes_per_window - 1))).alias("_k")
    shifted = panes.repartition(*by).select(*by, "n", "window_start", step).select(
        *by, "n", F.timestamp_micros(F.unix_micros("window_start")
                                     - F.col("_k") * F.lit(pane_seconds * 1_000_000)).alias("window_start"))
    length = pane_seconds * panes_per_window * 1_000_000
    summed = shifted.groupBy("window_start", *by).agg(F.sum("n").alias("n"))
    return summed.select("window_start",
                         F.timestamp_micros(F.unix_micros("window_start") + F.lit(length)).alias("window_end"),
                         *by, "n")


def tweet_sliding_word_counts(spark: SparkSession, data_dir: str | None, **run) -> DataFrame:
    """Word counts over fifteen-second windows starting every three seconds.

    The stream keeps three-second pane counts in its checkpointed state; the
    fifteen-second windows are summed from five panes when the result is read.
    """
    job = StreamRun(spark, data_dir, "tweet_sliding_counts", **run)
    panes = job.aggregate(windowed_counts(post_words(job.posts()), "3 seconds"),
                          ["window_start", "window_end", "word"])
    return sliding_from_panes(panes, pane_seconds=3, panes_per_window=5)


def tweet_top_words_per_hour(spark: SparkSession, data_dir: str | None, k: int = 10, **run
                             ) -> DataFrame:
    """The ``k`` most frequent non-empty words of every hour, ties by word."""
    job = StreamRun(spark, data_dir, "tweet_hourly_words", **run)
    counts = windowed_counts(post_words(job.posts(), keep_empty=False), "1 hour")
    hourly = job.aggregate(counts, ["window_start", "window_end", "word"])
    best = top_k_per_group(hourly, ["window_start"], [F.col("n").desc(), F.col("word").asc()], k)
    return best.select("window_start", F.col("rank").cast("int"), "word", "n")


def tweet_distinct_words_approx(spark: SparkSession, data_dir: str | None,
                                relative_error: float = 0.01, **run) -> DataFrame:
    """Estimated distinct non-empty words per hour, from a fixed-size sketch.

    The HyperLogLog++ state of an hour has a fixed number of registers set by
    ``relative_error``, however many distinct words the hour holds.
    """
    job = StreamRun(spark, data_dir, "tweet_hourly_distinct", **run)
    words = post_words(job.posts(), keep_empty=False)
    est = words.groupBy(F.window("ts", "1 hour").alias("w")).agg(
        F.approx_count_distinct("word", rsd=relative_error).alias("distinct_words"))
    est = est.select(F.col("w.start").alias("window_start"), "distinct_words")
    return job.aggregate(est, ["window_start"])


def tweet_author_minute_counts(spark: SparkSession, data_dir: str | None, **run) -> DataFrame:
    """Posts per author per one-minute window of event time."""
    job = StreamRun(spark, data_dir, "tweet_author_minutes", **run)
    counts = job.posts().groupBy(F.window("ts", "1 minute").alias("w"), "author").agg(
        F.count(F.lit(1)).alias("n"))
    counts = counts.select("author", F.col("w.start").alias("window_start"), "n")
    return job.aggregate(counts, ["author", "window_start"])


def tweet_word_totals(spark: SparkSession, data_dir: str | None, **run) -> DataFrame:
    """Running occurrences of every word over the whole stream."""
    job = StreamRun(spark, data_dir, "tweet_word_totals", **run)
    totals = post_words(job.posts()).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return job.aggregate(totals, ["word"])


def tweet_distinct_posts(spark: SparkSession, data_dir: str | None, **run) -> DataFrame:
    """Every post once, however often and late it was delivered.

    The ids seen so far are state in the checkpoint, kept without a limit of
    time, so a copy is recognised hours later and after a restart.
    """
    job = StreamRun(spark, data_dir, "tweet_distinct", **run)
    return job.append(job.posts().select("tweet_id", "ts", "author", "value").dropDuplicates(["tweet_id"]))


def tweet_stream_late_rows(spark: SparkSession, data_dir: str | None, lateness_seconds: float = 15, **run
                           ) -> DataFrame:
    """Deliveries per hour of event time, and those that came in later than the given lateness.

    Shows how many rows a watermark of that length would risk.
    """
    job = StreamRun(spark, data_dir, "tweet_late", table="tweet_arrivals", **run)
    delay = F.unix_micros("arrived_at") - F.unix_micros("ts")
    hours = job.posts().groupBy(F.window("ts", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(delay > F.lit(int(lateness_seconds * 1_000_000))).alias("n_late"))
    return job.aggregate(hours.select(F.col("w.start").alias("window_start"), "n", "n_late"), ["window_start"])


def tweet_stream_spam_flags(spark: SparkSession, data_dir: str | None, filter_path: str | None = None, **run
                            ) -> DataFrame:
    """Spam probability of every post, by a stored spam filter.

    ``filter_path`` names a filter stored earlier; a job that resumes should name the
    one it began with.  Without it, a filter is fitted on the labelled text messages
    in ``data_dir`` and stored first.
    """
    if not filter_path:
        filter_path = store_spam_filter(load_messages(spark, data_dir), fresh_dir(spark, "spam_filter"))
    job = StreamRun(spark, data_dir, "tweet_spam", **run)
    texts = job.posts().where("value is not null").select("tweet_id", F.col("value").alias("message"))
    return job.append(spam_scores(filter_path, texts).drop("message"))


# ---------------------------------------------------------------- reference SQL

_WORDS = """
WITH s AS (SELECT tweet_id, ts, rtrim(value, ' ') AS v FROM tweet_stream),
w AS (SELECT tweet_id, ts, CASE WHEN v IS NULL OR v = '' THEN []::VARCHAR[] ELSE string_split(v, ' ') END AS ws
      FROM s),
words AS (SELECT tweet_id, ts, unnest(range(len(ws)))::INTEGER AS pos, unnest(ws) AS word FROM w)"""

_EPOCH = "epoch_us(ts)"


def _window_start(seconds: int, offset: str = "0") -> str:
    us = seconds * 1_000_000
    return f"make_timestamp(({_EPOCH} - (({_EPOCH} % {us}) + {us}) % {us}) - {offset})"


TWEET_STREAM_TOKENS_SQL = _WORDS + "\nSELECT tweet_id, ts, pos, word FROM words"

TWEET_BATCH_WORD_COUNTS_SQL = _WORDS + f"""
SELECT {_window_start(3)} AS window_start, {_window_start(3)} + INTERVAL 3 SECOND AS window_end,
       word, count(*)::BIGINT AS n
FROM words GROUP BY ALL"""

TWEET_SLIDING_WORD_COUNTS_SQL = _WORDS + f"""
, shifted AS (SELECT word, {_window_start(3)} - to_microseconds(k * 3000000) AS window_start
              FROM words, range(5) AS r(k))
SELECT window_start, window_start + INTERVAL 15 SECOND AS window_end, word, count(*)::BIGINT AS n
FROM shifted GROUP BY ALL"""

TWEET_TOP_WORDS_PER_HOUR_SQL = _WORDS + f"""
, c AS (SELECT {_window_start(3600)} AS window_start, word, count(*)::BIGINT AS n
        FROM words WHERE word <> '' GROUP BY ALL),
r AS (SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start ORDER BY n DESC, word)
                                AS INTEGER) AS rank, word, n FROM c)
SELECT * FROM r WHERE rank <= 10"""

TWEET_AUTHOR_MINUTE_COUNTS_SQL = f"""
SELECT author, {_window_start(60)} AS window_start, count(*)::BIGINT AS n
FROM tweet_stream GROUP BY ALL"""

TWEET_WORD_TOTALS_SQL = _WORDS + "\nSELECT word, count(*)::BIGINT AS n FROM words GROUP BY word"

TWEET_STREAM_INGEST_SQL = "SELECT tweet_id, ts, author, value FROM tweet_stream"

# Exact distinct words per hour; the job's estimates must lie within 5% of it.
TWEET_DISTINCT_WORDS_EXACT_SQL = _WORDS + f"""
SELECT {_window_start(3600)} AS window_start, count(DISTINCT word)::BIGINT AS distinct_words
FROM words WHERE word <> '' GROUP BY ALL"""

TWEET_DISTINCT_POSTS_SQL = """
SELECT tweet_id, any_value(ts) AS ts, max(author) AS author, max(value) AS value
FROM tweet_stream GROUP BY tweet_id"""

TWEET_STREAM_LATE_ROWS_SQL = """
SELECT date_trunc('hour', ts) AS window_start, count(*)::BIGINT AS n,
       count(*) FILTER (arrived_at - ts > INTERVAL 15 SECOND)::BIGINT AS n_late
FROM tweet_arrivals WHERE ts IS NOT NULL GROUP BY 1"""
