"""Jobs over free text: corpus annotation and the shared tweet/message vocabulary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import lower_words, sentence_tokens, space_words
from quarry.operators.relational import intersect_distinct, union_all
from quarry.sources.tables import read_table


def annotate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, sentence_no, token_no, token) for every token of every document.

    Sentences and tokens are cut with regular expressions inside each row, so
    the work is a narrow map with no shuffle; empty sentences are dropped
    before numbering, which keeps sentence numbers consecutive.
    """
    sentences = docs.where(F.col(text_col).isNotNull()).select(
        F.col(id_col), F.posexplode(sentence_tokens(text_col)).alias("sentence_no", "_toks"))
    return sentences.select(id_col, "sentence_no", F.posexplode("_toks").alias("token_no", "token"))


def corpus_annotate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered sentences and tokens of every document."""
    return annotate(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def vocabulary(df: DataFrame, text_col: str) -> DataFrame:
    """Distinct lower-cased whitespace-separated words of a text column."""
    return df.select(F.explode(lower_words(text_col)).alias("word")).distinct()


def tweet_sms_shared_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that occur in at least one post and at least one message.

    Each side is reduced to its distinct words first (map-side partial
    aggregation absorbs very frequent words), then intersected.
    """
    tweets = read_table(spark, data_dir, "tweet_stream").select("value")
    sms = read_table(spark, data_dir, "sms_messages").select("message")
    return intersect_distinct(vocabulary(tweets, "value"), vocabulary(sms, "message"))


def hashtags(c) -> Column:
    """Lower-cased hashtags of a post: space-separated words starting with '#',
    with trailing punctuation removed, at least one character after the '#'."""
    words = F.transform(space_words(c), lambda w: F.regexp_replace(F.lower(w), r"[.,!?;:]+\z", ""))
    return F.filter(words, lambda w: w.rlike(r"^#.+"))


def tweet_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hashtag: occurrences over all posts and distinct authors using it.

    Redelivered posts count again, as every stored row does.  The heavy
    author's canned lines make a few hashtags very hot; both aggregates are
    combined map-side before the shuffle.
    """
    posts = read_table(spark, data_dir, "tweet_stream").select("author", "value")
    tags = posts.select("author", F.explode(hashtags("value")).alias("hashtag"))
    return tags.groupBy("hashtag").agg(F.count(F.lit(1)).alias("n"),
                                       F.count_distinct("author").alias("n_authors"))


def tweet_sms_union_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag union of post texts and message texts, tagged by source."""
    tweets = read_table(spark, data_dir, "tweet_stream").select(
        F.lit("tweet").alias("source"), F.col("tweet_id").alias("id"), F.col("value").alias("text"))
    sms = read_table(spark, data_dir, "sms_messages").select(
        F.lit("sms").alias("source"), F.col("msg_id").alias("id"), F.col("message").alias("text"))
    return union_all(tweets, sms)


_WS_CLASS = r"\t\n\x0B\f\r\x85\p{Z}"
_TOKEN = r"[\p{L}\p{Nd}_]+|[^\p{L}\p{Nd}_" + _WS_CLASS + "]"

CORPUS_ANNOTATE_SQL = f"""
WITH d AS (SELECT doc_id, regexp_replace(text, '([.!?])[{_WS_CLASS}]', '\\1' || chr(57344), 'g') AS t
           FROM documents WHERE text IS NOT NULL),
s AS (SELECT doc_id, list_filter(list_transform(string_split(t, chr(57344)),
                                                lambda x: regexp_extract_all(x, '{_TOKEN}')),
                                 lambda x: len(x) > 0) AS sents FROM d),
e AS (SELECT doc_id, unnest(range(len(sents)))::INTEGER AS sentence_no, unnest(sents) AS toks FROM s)
SELECT doc_id, sentence_no, unnest(range(len(toks)))::INTEGER AS token_no, unnest(toks) AS token FROM e"""

_WORDS = r"list_filter(regexp_split_to_array(lower({col}), '[\t\n\x0B\f\r ]+'), lambda w: w <> '')"

TWEET_SMS_SHARED_VOCABULARY_SQL = f"""
SELECT DISTINCT unnest({_WORDS.format(col='value')}) AS word FROM tweet_stream WHERE value IS NOT NULL
INTERSECT
SELECT DISTINCT unnest({_WORDS.format(col='message')}) AS word FROM sms_messages WHERE message IS NOT NULL"""

TWEET_SMS_UNION_LINES_SQL = """
SELECT 'tweet' AS source, tweet_id AS id, value AS text FROM tweet_stream
UNION ALL
SELECT 'sms' AS source, msg_id AS id, message AS text FROM sms_messages"""

TWEET_HASHTAG_COUNTS_SQL = """
WITH s AS (SELECT author, rtrim(value, ' ') AS v FROM tweet_stream),
w AS (SELECT author, unnest(CASE WHEN v IS NULL OR v = '' THEN []::VARCHAR[] ELSE string_split(v, ' ') END) AS word
      FROM s),
h AS (SELECT author, regexp_replace(lower(word), '[.,!?;:]+$', '') AS hashtag FROM w)
SELECT hashtag, count(*)::BIGINT AS n, count(DISTINCT author)::BIGINT AS n_authors
FROM h WHERE regexp_matches(hashtag, '^#.+') GROUP BY hashtag"""
