"""Ham/spam text messages: labels, tokens, hashed term frequencies, TF-IDF and
a naive Bayes spam filter fitted as one pipeline."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import lower_whitespace_tokens
from quarry.operators.features import keyed_split, keyed_split_flag
from quarry.operators.metrics import confusion_matrix
from quarry.operators.relational import top_k
from quarry.operators.skew import salted_join
from quarry.sources.records import load_delimited
from quarry.sources.tables import read_table

NUM_BUCKETS = 262_144
POSITIVE_LABEL = "spam"


def load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sms_messages").select("msg_id", "label", "message")


def load_messages_csv(spark: SparkSession, path: str, target: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Messages from comma-separated files without a header: (messages, quarantined records)."""
    return load_delimited(spark, path, {"msg_id": "bigint", "label": "string", "message": "string"},
                          header=False, required=["msg_id"], target=target)


def labeled_messages(raw: DataFrame) -> DataFrame:
    """(msg_id, label, message): label 1.0 for spam (trimmed, any case), else 0.0."""
    return raw.where(F.col("label").isNotNull() & F.col("message").isNotNull()).select(
        "msg_id", (F.lower(F.trim("label")) == POSITIVE_LABEL).cast("double").alias("label"),
        "message")


def documents(raw: DataFrame) -> DataFrame:
    """One row per distinct message id with a message; copies are identical,
    so whole rows are de-duplicated with a map-side hash aggregate."""
    return raw.where(F.col("message").isNotNull()).select("msg_id", "message").distinct()


def term_counts(docs: DataFrame) -> DataFrame:
    """(msg_id, term, tf): non-empty tokens counted per message."""
    tokens = docs.select("msg_id", F.explode(lower_whitespace_tokens("message")).alias("term"))
    return tokens.where(F.col("term") != "").groupBy("msg_id", "term").agg(
        F.count(F.lit(1)).alias("tf"))


def tf_idf(docs: DataFrame, salt_buckets: int | None = None) -> DataFrame:
    """(msg_id, term, tf, df, weight) with weight = tf * ln((N + 1) / (df + 1)).

    Document frequencies are one aggregate row per term, joined back on the
    term.  Very common terms make that join skewed: adaptive execution splits
    their partitions, and ``salt_buckets`` spreads each term over that many
    tasks explicitly.  N is a scalar subquery in the same plan.
    """
    tf = term_counts(docs)
    dfreq = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    n_docs = docs.select(F.count(F.lit(1))).scalar()
    joined = (salted_join(tf, dfreq, ["term"], salt_buckets) if salt_buckets
              else tf.join(dfreq, "term"))
    return joined.select(
        "msg_id", "term", "tf", "df",
        (F.col("tf") * F.log((n_docs + F.lit(1)) / (F.col("df") + F.lit(1)))).alias("weight"))


def tokenizable(messages: DataFrame) -> DataFrame:
    """Messages with a space for an empty one: the tokenizer would make an empty text one empty token."""
    return messages.withColumn("message", F.when(F.col("message") == "", " ").otherwise(F.col("message")))


def spam_pipeline() -> Pipeline:
    """Tokenizer, hashed term frequencies, IDF and multinomial naive Bayes, for ``tokenizable`` messages."""
    return Pipeline(stages=[
        Tokenizer(inputCol="message", outputCol="words"),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=NUM_BUCKETS),
        IDF(inputCol="tf", outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=1.0, modelType="multinomial"),
    ])


# ---------------------------------------------------------------- jobs

def sms_labeled_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric label and whole message text for every labelled message row."""
    return labeled_messages(load_messages(spark, data_dir))


def sms_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """(msg_id, pos, token): lower-cased tokens split at single whitespace."""
    docs = documents(load_messages(spark, data_dir))
    return docs.select("msg_id", F.posexplode(lower_whitespace_tokens("message")).alias("pos", "token"))


def sms_hashed_term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """(msg_id, n_tokens, tf): token counts in 262,144 hashed buckets, sparse."""
    docs = documents(load_messages(spark, data_dir))
    words = Tokenizer(inputCol="message", outputCol="words").transform(tokenizable(docs))
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=NUM_BUCKETS).transform(words)
    return tf.select("msg_id", F.size("words").alias("n_tokens"), "tf")


def sms_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weight of every term of every message."""
    return tf_idf(documents(load_messages(spark, data_dir)))


def sms_train_test_split(spark: SparkSession, data_dir: str, seed: int = 42,
                         train_fraction: float = 0.7) -> DataFrame:
    """(msg_id, is_train) decided by a seeded hash of the id alone."""
    ids = load_messages(spark, data_dir).select("msg_id").distinct()
    return ids.select("msg_id", keyed_split_flag(["msg_id"], seed, train_fraction).alias("is_train"))


def sms_spam_classifier(spark: SparkSession, data_dir: str, seed: int = 42,
                        train_fraction: float = 0.7, model_path: str | None = None) -> DataFrame:
    """Fit the spam pipeline on training messages; held-out confusion matrix.

    The de-duplicated messages are persisted for the IDF and naive Bayes
    passes and the scoring, then released.  With ``model_path`` the fitted
    pipeline is saved there, to be loaded with ``PipelineModel.load`` and
    applied to new messages.
    """
    labeled = tokenizable(labeled_messages(load_messages(spark, data_dir)).distinct()).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        train, test = keyed_split(labeled, ["msg_id"], seed, train_fraction)
        model = spam_pipeline().fit(train)
        if model_path:
            model.write().save(model_path)
        cells = confusion_matrix(model.transform(test), "label", "prediction").collect()
    finally:
        labeled.unpersist()
    return spark.createDataFrame([tuple(r) for r in cells], "label double, prediction double, n bigint")


def store_spam_filter(raw: DataFrame, path: str) -> str:
    """Fit the spam pipeline on all labelled messages, one per id, and store it at ``path``."""
    labeled = tokenizable(labeled_messages(raw).distinct()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        spam_pipeline().fit(labeled).write().save(path)
    finally:
        labeled.unpersist()
    return path


def spam_scores(filter_path: str, texts: DataFrame) -> DataFrame:
    """Add ``spam_probability`` and ``prediction`` (1.0 above one half) to texts in a column ``message``.

    ``texts`` may be a stream.  A text without tokens is scored by the class shares alone.
    """
    scored = PipelineModel.load(filter_path).transform(tokenizable(texts).drop("prediction"))
    spam = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))  # absent if no message was spam
    return scored.select(*texts.columns, spam.alias("spam_probability"), (spam > 0.5).cast("double").alias("prediction"))


def sms_spam_terms(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` terms most indicative of spam, by smoothed log odds.

    Over labelled messages (one per id): for every term, the spam and ham
    messages containing it; log_odds = ln((spam_docs + 1) / (n_spam + 2)) -
    ln((ham_docs + 1) / (n_ham + 2)).  Ties go to the term in
    code-point order.
    """
    labeled = labeled_messages(load_messages(spark, data_dir)).distinct()
    presence = term_counts(labeled.select("msg_id", "message")).select("msg_id", "term").join(
        labeled.select("msg_id", "label"), "msg_id")
    per_term = presence.groupBy("term").agg(
        F.count_if(F.col("label") == 1.0).alias("spam_docs"),
        F.count_if(F.col("label") == 0.0).alias("ham_docs"))
    n_spam = labeled.select(F.count_if(F.col("label") == 1.0)).scalar()
    n_ham = labeled.select(F.count_if(F.col("label") == 0.0)).scalar()
    scored = per_term.withColumn(
        "log_odds", F.log((F.col("spam_docs") + 1) / (n_spam + 2)) - F.log((F.col("ham_docs") + 1) / (n_ham + 2)))
    best = top_k(scored, [F.col("log_odds").desc(), F.col("term").asc()], k)
    return best.select(F.col("rank").cast("int"), "term", "spam_docs", "ham_docs", "log_odds")


# ---------------------------------------------------------------- reference SQL

_WS = r"[\t\n\x0B\f\r ]"

SMS_LABELED_MESSAGES_SQL = """
SELECT msg_id, CASE WHEN lower(trim(label)) = 'spam' THEN 1.0 ELSE 0.0 END AS label, message
FROM sms_messages WHERE label IS NOT NULL AND message IS NOT NULL"""

_DOCS = "SELECT DISTINCT msg_id, message FROM sms_messages WHERE message IS NOT NULL"
_TOKENS = f"""
WITH d AS ({_DOCS}),
s AS (SELECT msg_id, regexp_replace(lower(message), '{_WS}+$', '') AS m FROM d),
t AS (SELECT msg_id, CASE WHEN m = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(m, '{_WS}') END AS toks
      FROM s)
SELECT msg_id, unnest(range(len(toks)))::INTEGER AS pos, unnest(toks) AS token FROM t"""

SMS_TOKENS_SQL = _TOKENS

SMS_TFIDF_SQL = f"""
WITH toks AS ({_TOKENS}),
tf AS (SELECT msg_id, token AS term, count(*)::BIGINT AS tf FROM toks WHERE token <> '' GROUP BY ALL),
df AS (SELECT term, count(*)::BIGINT AS df FROM tf GROUP BY term),
n AS (SELECT count(*) AS n FROM ({_DOCS}))
SELECT msg_id, term, tf, df, tf * ln((n.n + 1.0) / (df + 1.0)) AS weight
FROM tf JOIN df USING (term), n"""

SMS_SPAM_TERMS_SQL = f"""
WITH lab AS (SELECT DISTINCT msg_id, CASE WHEN lower(trim(label)) = 'spam' THEN 1.0 ELSE 0.0 END AS label,
                    message FROM sms_messages WHERE label IS NOT NULL AND message IS NOT NULL),
s AS (SELECT msg_id, label, regexp_replace(lower(message), '{_WS}+$', '') AS m FROM lab),
t AS (SELECT DISTINCT msg_id, label, unnest(CASE WHEN m = '' THEN []::VARCHAR[]
                                                ELSE regexp_split_to_array(m, '{_WS}') END) AS term FROM s),
p AS (SELECT term, count(*) FILTER (WHERE label = 1.0) AS spam_docs,
             count(*) FILTER (WHERE label = 0.0) AS ham_docs FROM t WHERE term <> '' GROUP BY term),
n AS (SELECT count(*) FILTER (WHERE label = 1.0) AS n_spam, count(*) FILTER (WHERE label = 0.0) AS n_ham FROM lab),
sc AS (SELECT term, spam_docs::BIGINT AS spam_docs, ham_docs::BIGINT AS ham_docs,
              ln((spam_docs + 1.0) / (n_spam + 2.0)) - ln((ham_docs + 1.0) / (n_ham + 2.0)) AS log_odds
       FROM p, n)
SELECT CAST(row_number() OVER (ORDER BY log_odds DESC, term) AS INTEGER) AS rank, term, spam_docs, ham_docs,
       log_odds
FROM sc ORDER BY rank LIMIT 20"""
