"""Text jobs: SMS tokens and TF-IDF, corpus annotation, shared vocabulary."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators.features import keyed_split
from quarry.plans import sms, texts
from tests.conftest import assert_matches_sql, assert_same_bag, duck


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_labeled_messages(spark, sf_dir, odd_dir, which):
    data = sf_dir if which == "sf" else odd_dir
    assert_matches_sql(sms.sms_labeled_messages(spark, data), sms.SMS_LABELED_MESSAGES_SQL, data)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_tokens(spark, sf_dir, odd_dir, which):
    data = sf_dir if which == "sf" else odd_dir
    assert_same_bag(sms.sms_tokens(spark, data), sms.SMS_TOKENS_SQL, data)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_tfidf(spark, sf_dir, odd_dir, which):
    data = sf_dir if which == "sf" else odd_dir
    assert_same_bag(sms.sms_tfidf(spark, data), sms.SMS_TFIDF_SQL, data, round_cols=("weight",))


def test_tokenizer_rules(spark):
    # Made-up messages for the test.
    df = spark.createDataFrame([(1, " Hi\tthere  you "), (2, ""), (3, "   "), (4, "A,b.")],
                               "msg_id bigint, message string")
    got = {r.msg_id: r.t for r in df.select("msg_id", sms.lower_whitespace_tokens("message").alias("t")).collect()}
    assert got == {1: ["", "hi", "there", "", "you"], 2: [], 3: [], 4: ["a,b."]}


def test_hashed_term_frequency_counts_tokens(spark, sf_dir):
    tf = sms.sms_hashed_term_frequency(spark, sf_dir)
    from pyspark.ml.functions import vector_to_array
    sums = tf.select("n_tokens", vector_to_array("tf").alias("a")).select(
        "n_tokens", F.aggregate("a", F.lit(0.0), lambda acc, x: acc + x).alias("s"))
    assert sums.where(F.col("n_tokens").cast("double") != F.col("s")).count() == 0
    n = duck("SELECT count(DISTINCT msg_id) AS n FROM sms_messages WHERE message IS NOT NULL", sf_dir)["n"][0]
    assert tf.count() == n


def test_spam_classifier_laws(spark, sf_dir):
    cm = sms.sms_spam_classifier(spark, sf_dir).toPandas()
    total = cm["n"].sum()
    acc = cm[cm.label == cm.prediction]["n"].sum() / total
    majority = cm.groupby("label")["n"].sum().max() / total
    assert acc >= 0.93 and acc >= majority + 0.03, (acc, majority)
    again = sms.sms_spam_classifier(spark, sf_dir).toPandas()
    key = ["label", "prediction"]
    assert again.sort_values(key).reset_index(drop=True).equals(cm.sort_values(key).reset_index(drop=True))


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_corpus_annotate(spark, sf_dir, odd_dir, which):
    data = sf_dir if which == "sf" else odd_dir
    assert_same_bag(texts.corpus_annotate(spark, data), texts.CORPUS_ANNOTATE_SQL, data)


def test_annotate_small_text(spark):
    # Made-up documents for the test.
    docs = spark.createDataFrame([(1, "Hi there. Bye!  ... ok?"), (2, None), (3, "  ")],
                                 "doc_id bigint, text string")
    got = [(r.doc_id, r.sentence_no, r.token_no, r.token)
           for r in texts.annotate(docs).orderBy("doc_id", "sentence_no", "token_no").collect()]
    assert got == [(1, 0, 0, "Hi"), (1, 0, 1, "there"), (1, 0, 2, "."), (1, 1, 0, "Bye"), (1, 1, 1, "!"),
                   (1, 2, 0, "."), (1, 2, 1, "."), (1, 2, 2, "."), (1, 3, 0, "ok"), (1, 3, 1, "?")]


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_shared_vocabulary(spark, sf_dir, odd_dir, which):
    data = sf_dir if which == "sf" else odd_dir
    assert_same_bag(texts.tweet_sms_shared_vocabulary(spark, data),
                    texts.TWEET_SMS_SHARED_VOCABULARY_SQL, data)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_union_lines(spark, sf_dir, odd_dir, which):
    data = sf_dir if which == "sf" else odd_dir
    assert_same_bag(texts.tweet_sms_union_lines(spark, data), texts.TWEET_SMS_UNION_LINES_SQL, data)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_spam_terms(spark, sf_dir, odd_dir, which):
    data = sf_dir if which == "sf" else odd_dir
    assert_matches_sql(sms.sms_spam_terms(spark, data), sms.SMS_SPAM_TERMS_SQL, data, ordered=True, rel=1e-9)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_hashtag_counts(spark, sf_dir, odd_dir, which):
    data = sf_dir if which == "sf" else odd_dir
    assert_same_bag(texts.tweet_hashtag_counts(spark, data), texts.TWEET_HASHTAG_COUNTS_SQL, data)


def test_annotate_treats_unicode_spaces_as_boundaries(spark):
    # Made-up document for the test, with a no-break space and a next-line character.
    docs = spark.createDataFrame([(1, "a b.\u0085c")], "doc_id bigint, text string")
    got = [(r.sentence_no, r.token_no, r.token) for r in texts.annotate(docs).orderBy("sentence_no", "token_no").collect()]
    assert got == [(0, 0, "a"), (0, 1, "b"), (0, 2, "."), (1, 0, "c")]


def test_saved_spam_model_reloads_with_identical_predictions(spark, sf_dir, tmp_path):
    from pyspark.ml import PipelineModel
    path = str(tmp_path / "spam_model")
    cm = sms.sms_spam_classifier(spark, sf_dir, model_path=path)
    model = PipelineModel.load(path)
    labeled = sms.labeled_messages(sms.load_messages(spark, sf_dir)).distinct()
    _, test = keyed_split(labeled, ["msg_id"], 42, 0.7)
    again = {(r.label, r.prediction): r.n for r in
             model.transform(test).groupBy("label", "prediction").count().withColumnRenamed("count", "n").collect()}
    assert again == {(r.label, r.prediction): r.n for r in cm.collect()}
