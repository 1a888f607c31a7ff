"""Credit-card default analysis: profile cleansing, reports, models, segments.

Raw account rows arrive as 25 text fields.  ``credit_profile`` turns them into
one numeric profile row per account, decoding the sex, education and marriage
codes; rows with unparseable numbers are quarantined and rows with unlisted
codes are dropped by the decoding join.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.classification import (DecisionTreeClassifier, NaiveBayes,
                                       RandomForestClassifier)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numeric import bucket_nearest, parse_integer, parse_number, round_half_up
from quarry.operators import stats
from quarry.operators.features import assemble, keyed_split
from quarry.operators.models import kmeans_segments
from quarry.operators.partitioning import number_in_order
from quarry.operators.relational import attach_labels, filter_not_prefix, keep_valid, rate_by_group
from quarry.session import fresh_dir
from quarry.sources.files import write_table, write_with_quarantine
from quarry.sources.tables import read_table

PAY = [f"pay_{i}" for i in range(1, 7)]
BILL = [f"bill_amt{i}" for i in range(1, 7)]
PAID = [f"pay_amt{i}" for i in range(1, 7)]
NUMERIC_FIELDS = ["custid", "limit_bal", "education", "marriage", "age", *PAY, *BILL, *PAID,
                  "defaulted"]

# Code-to-name lookups for sex, education and marriage.
SEX_NAMES = [(1, "Male"), (2, "Female")]
EDUCATION_NAMES = [(1, "Graduate"), (2, "University"), (3, "High School"), (4, "Others")]
MARRIAGE_NAMES = [(1, "Single"), (2, "Married"), (3, "Others")]

PROFILE_COLUMNS = ["cust_id", "limit_bal", "sex", "education", "marriage", "age", "avg_pay_dur",
                   "avg_bill_amt", "avg_pay_amt", "per_paid", "defaulted", "sex_name", "edu_name",
                   "marriage_name"]
NUMERIC_PROFILE = PROFILE_COLUMNS[:11]
MODEL_FEATURES = ["sex", "education", "marriage", "age", "avg_pay_dur", "avg_bill_amt",
                  "avg_pay_amt", "per_paid"]
SCALED = ["sex", "education", "marriage", "age"]
JUNK_ID_PREFIX = "aaaaa"


def _mean(cols, wrap=lambda c: c):
    total = None
    for c in cols:
        term = wrap(F.col(c))
        total = term if total is None else total + term
    return total / F.lit(float(len(cols)))


# Fields stored as 32-bit integers; a row with a larger value is quarantined.
CODE_FIELDS, MAX_CODE = ("sex", "education", "marriage", "age", "defaulted"), 2_000_000_000


def parse_accounts(raw: DataFrame) -> DataFrame:
    """Typed account rows with derived averages; ``ok`` marks fully parsed rows.

    Junk export rows (ids starting ``aaaaa``) and null ids are skipped.
    """
    return _typed(filter_not_prefix(raw, "custid", JUNK_ID_PREFIX))


def _typed(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    sex_text = F.trim(F.col("sex"))
    typed = rows.select(
        *keep, F.struct(*[c for c in rows.columns if c not in keep]).alias("raw_row"),
        parse_integer(F.trim("custid"), "bigint").alias("custid"),
        *[parse_number(c).alias(c) for c in NUMERIC_FIELDS if c != "custid"],
        F.when(sex_text == "M", 1.0).when(sex_text == "F", 2.0)
        .otherwise(parse_number("sex")).alias("sex"))
    ok = F.lit(True)
    for c in NUMERIC_FIELDS + ["sex"]:
        ok = ok & F.col(c).isNotNull()
    for c in CODE_FIELDS:
        ok = ok & (F.abs(c) <= MAX_CODE)
    avg_bill = F.abs(_mean(BILL))
    avg_paid = F.abs(_mean(PAID))
    return typed.select(
        *keep, ok.alias("ok"), F.when(~F.coalesce(ok, F.lit(False)), F.to_json("raw_row")).alias("raw_record"),
        F.col("custid").alias("cust_id"), "limit_bal", "sex", "education",
        "marriage", bucket_nearest("age", 10).alias("age"),
        round_half_up(_mean(PAY, F.abs)).cast("double").alias("avg_pay_dur"),
        avg_bill.alias("avg_bill_amt"), avg_paid.alias("avg_pay_amt"),
        (round_half_up(avg_paid / (avg_bill + F.lit(1.0)) * F.lit(100.0) / F.lit(25.0)) * F.lit(25.0))
        .cast("double").alias("per_paid"),
        "defaulted")


def lookup_tables(spark: SparkSession) -> list[tuple[str, DataFrame, str]]:
    """The three code lookups as small literal tables: (code column, table, name)."""
    def table(code: str, name: str, pairs):
        return spark.createDataFrame([(float(k), v) for k, v in pairs], f"{code} double, {name} string")
    return [("sex", table("sex", "sex_name", SEX_NAMES), "sex_name"),
            ("education", table("education", "edu_name", EDUCATION_NAMES), "edu_name"),
            ("marriage", table("marriage", "marriage_name", MARRIAGE_NAMES), "marriage_name")]


def decode_lookups(df: DataFrame, lookups, how: str = "inner") -> DataFrame:
    """Join each code column to its name table.

    The lookups are literal tables of a handful of rows, so they are
    broadcast; an inner join drops rows whose code is not listed.
    """
    for code, table, _ in lookups:
        df = df.join(F.broadcast(table), on=code, how=how)
    return df


def _finish(decoded: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    ints = {"sex", "education", "marriage", "age", "defaulted"}
    return decoded.select(*[F.col(c).try_cast("int").alias(c) if c in ints else F.col(c)
                            for c in PROFILE_COLUMNS], *extra)


def credit_profile(raw: DataFrame) -> DataFrame:
    """Numeric profile rows of well-formed accounts with listed codes."""
    parsed = parse_accounts(raw)
    numeric = [c for c in parsed.columns if c not in ("ok", "raw_record")]
    valid = keep_valid(parsed, F.col("ok"), [F.col(c) for c in numeric])
    return _finish(decode_lookups(valid, lookup_tables(raw.sparkSession)))


# What becomes of a raw account row.
JUNK_ID, UNPARSEABLE, UNLISTED_CODE, STORED = ACCOUNT_FATES = ("junk id", "unparseable", "unlisted code", "stored")


def account_fates(raw: DataFrame) -> DataFrame:
    """Every raw row with its ``fate``, the first that applies: profile columns, raw_record (if unparseable), fate."""
    junk = F.coalesce(F.col("custid").startswith(JUNK_ID_PREFIX), F.lit(True))
    decoded = decode_lookups(_typed(raw.withColumn("junk", junk), keep=("junk",)), lookup_tables(raw.sparkSession), how="left")
    listed = F.col("sex_name").isNotNull() & F.col("edu_name").isNotNull() & F.col("marriage_name").isNotNull()
    fate = (F.when(F.col("junk"), JUNK_ID).when(~F.coalesce("ok", F.lit(False)), UNPARSEABLE)
            .when(~listed, UNLISTED_CODE).otherwise(STORED))
    return _finish(decoded.withColumn("fate", fate), extra=("raw_record", "fate"))


def load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return credit_profile(read_table(spark, data_dir, "card_accounts"))


# ---------------------------------------------------------------- jobs

def credit_profile_build(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Cleanse raw accounts into the profile and store it with its quarantine.

    One pass: codes are decoded with broadcast left joins, rows with unlisted
    codes are dropped, and the profile and the quarantined rows are written
    together, split by a partition flag.  Returns the stored profile.
    """
    parsed = parse_accounts(read_table(spark, data_dir, "card_accounts"))
    decoded = decode_lookups(parsed, lookup_tables(spark), how="left")
    listed = F.col("sex_name").isNotNull() & F.col("edu_name").isNotNull() & \
        F.col("marriage_name").isNotNull()
    flagged = _finish(decoded.where(~F.col("ok") | listed), extra=("ok", "raw_record"))
    good, _ = write_with_quarantine(flagged, "ok", PROFILE_COLUMNS,
                                    target or fresh_dir(spark, "credit_profile"))
    return good


def _report(spark: SparkSession, data_dir: str, keys: list[str], ordered: bool) -> DataFrame:
    out = rate_by_group(load_profile(spark, data_dir), keys, "defaulted", total="total",
                        positives="defaults", pct="pct_default")
    return out.orderBy(*keys) if ordered else out


def credit_default_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts, defaults and rounded default percentage per sex."""
    return _report(spark, data_dir, ["sex_name"], ordered=False)


def credit_default_by_marriage_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts, defaults and rounded default percentage per marriage and education."""
    return _report(spark, data_dir, ["marriage_name", "edu_name"], ordered=True)


def credit_default_by_pay_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts, defaults and rounded default percentage per average payment delay."""
    return _report(spark, data_dir, ["avg_pay_dur"], ordered=True)


def credit_default_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts, defaults and rounded default percentage per ten-year age band."""
    return _report(spark, data_dir, ["age"], ordered=True)


def credit_default_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of the default flag with every numeric profile column."""
    return stats.target_correlations(load_profile(spark, data_dir), "defaulted", NUMERIC_PROFILE)


def credit_feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample standard deviation of the four scaled features."""
    return stats.mean_stddev(load_profile(spark, data_dir), SCALED)


def credit_limit_by_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per default flag: accounts, mean and sample deviation of the credit limit."""
    return load_profile(spark, data_dir).groupBy("defaulted").agg(
        F.count(F.lit(1)).alias("n"), F.avg("limit_bal").alias("mean_limit"),
        F.stddev_samp("limit_bal").alias("stddev_limit"))


def credit_classifier_comparison(spark: SparkSession, data_dir: str, seed: int = 42,
                                 train_fraction: float = 0.7) -> DataFrame:
    """Held-out accuracy of a decision tree, a random forest and naive Bayes.

    The split hashes the customer id, so every row of an id falls on one
    side.  The training rows are persisted once for the three fits and
    released afterwards.
    """
    profile = load_profile(spark, data_dir).select(
        "cust_id", F.col("defaulted").cast("double").alias("label"), *MODEL_FEATURES)
    data = assemble(profile, MODEL_FEATURES)
    train, test = keyed_split(data, ["cust_id"], seed, train_fraction)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    test = test.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        models = {
            "decision_tree": DecisionTreeClassifier(maxDepth=5, seed=seed).fit(train),
            "random_forest": RandomForestClassifier(numTrees=20, maxDepth=5, seed=seed).fit(train),
            "naive_bayes": NaiveBayes(smoothing=1.0, modelType="multinomial").fit(train),
        }
        scored = None
        for name, model in models.items():
            part = model.transform(test).select(F.lit(name).alias("model"), "label", "prediction")
            scored = part if scored is None else scored.unionByName(part)
        result = (scored.groupBy("model")
                  .agg(F.count(F.lit(1)).alias("n_test"),
                       F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"))
                  .collect())
    finally:
        train.unpersist()
        test.unpersist()
    return spark.createDataFrame([(r.model, r.n_test, r.accuracy) for r in result],
                                 "model string, n_test bigint, accuracy double")


def credit_risk_deciles(spark: SparkSession, data_dir: str, seed: int = 42, train_fraction: float = 0.7,
                        groups: int = 10) -> DataFrame:
    """Actual default rates of held-out accounts in ten groups of falling predicted risk.

    A customer id with several differing rows is left out.  Rows are dealt out
    by customer id and sorted before the fit, so reruns draw the same samples.
    """
    single = (load_profile(spark, data_dir).distinct()
              .groupBy("cust_id").agg(F.count(F.lit(1)).alias("_rows"), *[
                  F.first(c).alias(c) for c in ["defaulted", *MODEL_FEATURES]]).where("_rows = 1").drop("_rows"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    accounts = write_table(single, fresh_dir(spark, "single_accounts"))
    train, test = keyed_split(assemble(accounts, MODEL_FEATURES), ["cust_id"], seed, train_fraction)
    train = train.withColumn("label", F.col("defaulted").cast("double")).repartition(parts, "cust_id")
    model = RandomForestClassifier(numTrees=20, maxDepth=5, seed=seed).fit(train.sortWithinPartitions("cust_id"))
    scores = model.transform(test).select("cust_id", vector_to_array("probability")[1].alias("score"))
    ranked = number_in_order(scores, [F.col("score").desc(), F.col("cust_id").asc()], "place")
    size, larger = divmod(ranked.count(), groups)    # the first groups hold one account more
    place, edge = F.col("place") - 1, larger * (size + 1)
    decile = F.when(place < edge, F.floor(place / (size + 1))).otherwise(
        larger + F.floor((place - edge) / max(size, 1)))
    return attach_labels(ranked, accounts, "cust_id", "defaulted").groupBy(
        (decile + 1).cast("int").alias("decile")).agg(
        F.count(F.lit(1)).alias("n"), F.min("score").alias("min_score"), F.max("score").alias("max_score"),
        F.count_if(F.col("defaulted") == 1).alias("n_defaults"),
        F.avg((F.col("defaulted") == 1).cast("double")).alias("default_rate"))


def credit_customer_segments(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 1
                             ) -> DataFrame:
    """Four k-means clusters on standardised sex, education, marriage and age."""
    profile = load_profile(spark, data_dir).select(*SCALED)
    z = stats.standardize(profile, SCALED, suffix="_z")
    return kmeans_segments(z, [c + "_z" for c in SCALED], k=k, seed=seed, max_iter=20)


# ---------------------------------------------------------------- reference SQL

def _num(c: str) -> str:
    return f"TRY_CAST(trim({c}) AS DOUBLE)"


def _sum(cols, wrap="{}") -> str:
    return "(" + " + ".join(wrap.format(c) for c in cols) + ")"


CREDIT_PROFILE_SQL = f"""
WITH raw AS (SELECT * FROM card_accounts
             WHERE custid IS NOT NULL AND NOT starts_with(custid, '{JUNK_ID_PREFIX}')),
p AS (SELECT {', '.join(f"{_num(c)} AS {c}" for c in NUMERIC_FIELDS)},
             CASE WHEN trim(sex) = 'M' THEN 1.0 WHEN trim(sex) = 'F' THEN 2.0
                  ELSE {_num('sex')} END AS sex
      FROM raw),
ok AS (SELECT * FROM p WHERE {' AND '.join(f"{c} IS NOT NULL" for c in NUMERIC_FIELDS + ['sex'])}),
d AS (SELECT custid, limit_bal, sex, education, marriage, floor(age / 10 + 0.5) * 10 AS age,
             floor({_sum(PAY, 'abs({})')} / 6.0 + 0.5) AS avg_pay_dur,
             abs({_sum(BILL)} / 6.0) AS avg_bill_amt, abs({_sum(PAID)} / 6.0) AS avg_pay_amt,
             defaulted
      FROM ok)
SELECT CAST(custid AS BIGINT) AS cust_id, limit_bal, CAST(sex AS INTEGER) AS sex,
       CAST(education AS INTEGER) AS education, CAST(marriage AS INTEGER) AS marriage,
       CAST(age AS INTEGER) AS age, avg_pay_dur::DOUBLE AS avg_pay_dur, avg_bill_amt, avg_pay_amt,
       (floor(avg_pay_amt / (avg_bill_amt + 1.0) * 100.0 / 25.0 + 0.5) * 25.0)::DOUBLE AS per_paid,
       CAST(defaulted AS INTEGER) AS defaulted,
       CASE sex WHEN 1 THEN 'Male' WHEN 2 THEN 'Female' END AS sex_name,
       CASE education WHEN 1 THEN 'Graduate' WHEN 2 THEN 'University' WHEN 3 THEN 'High School'
                      WHEN 4 THEN 'Others' END AS edu_name,
       CASE marriage WHEN 1 THEN 'Single' WHEN 2 THEN 'Married' WHEN 3 THEN 'Others' END
           AS marriage_name
FROM d WHERE sex IN (1, 2) AND education IN (1, 2, 3, 4) AND marriage IN (1, 2, 3)"""


def _report_sql(keys: str, ordered: bool) -> str:
    order = f" ORDER BY {keys}" if ordered else ""
    return f"""
WITH profile AS ({CREDIT_PROFILE_SQL})
SELECT {keys}, count(*)::BIGINT AS total, sum(defaulted)::BIGINT AS defaults,
       CAST(round(sum(defaulted) * 100.0 / count(*)) AS BIGINT) AS pct_default
FROM profile GROUP BY {keys}{order}"""


CREDIT_DEFAULT_BY_SEX_SQL = _report_sql("sex_name", False)
CREDIT_DEFAULT_BY_MARRIAGE_EDUCATION_SQL = _report_sql("marriage_name, edu_name", True)
CREDIT_DEFAULT_BY_PAY_DELAY_SQL = _report_sql("avg_pay_dur", True)
CREDIT_DEFAULT_BY_AGE_BAND_SQL = _report_sql("age", True)

CREDIT_DEFAULT_CORRELATIONS_SQL = f"""
WITH profile AS ({CREDIT_PROFILE_SQL})
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, CASE WHEN var_samp({c}) = 0 OR var_samp(defaulted) = 0 THEN NULL "
    f"ELSE corr(defaulted, {c}) END AS corr FROM profile" for c in NUMERIC_PROFILE)

CREDIT_FEATURE_STATS_SQL = f"""
WITH profile AS ({CREDIT_PROFILE_SQL})
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, avg({c}) AS mean, stddev_samp({c}) AS stddev FROM profile"
    for c in SCALED)

CREDIT_LIMIT_BY_DEFAULT_SQL = f"""
WITH profile AS ({CREDIT_PROFILE_SQL})
SELECT defaulted, count(*)::BIGINT AS n, avg(limit_bal) AS mean_limit, stddev_samp(limit_bal) AS stddev_limit
FROM profile GROUP BY defaulted"""

CREDIT_LOAD_AUDIT_SQL = f"""
WITH p AS (SELECT custid IS NULL OR starts_with(custid, '{JUNK_ID_PREFIX}') AS junk,
                  {', '.join(f"{_num(c)} AS {c}" for c in NUMERIC_FIELDS)},
                  CASE WHEN trim(sex) = 'M' THEN 1.0 WHEN trim(sex) = 'F' THEN 2.0 ELSE {_num('sex')} END AS sex
           FROM card_accounts),
f AS (SELECT CASE WHEN junk THEN 'junk id'
                  WHEN NOT ({' AND '.join(f"{c} IS NOT NULL" for c in NUMERIC_FIELDS + ['sex'])}) THEN 'unparseable'
                  WHEN sex IN (1, 2) AND education IN (1, 2, 3, 4) AND marriage IN (1, 2, 3) THEN 'stored'
                  ELSE 'unlisted code' END AS fate FROM p)
SELECT fate, count(f.fate)::BIGINT AS n
FROM (VALUES ('junk id'), ('unparseable'), ('unlisted code'), ('stored')) AS every(fate) LEFT JOIN f USING (fate)
GROUP BY fate"""
