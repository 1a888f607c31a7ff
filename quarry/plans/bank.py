"""Marketing-campaign response: features, correlations, PCA and a forest."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numeric import parse_number
from quarry.functions.recode import indicator
from quarry.operators import stats
from quarry.operators.features import assemble, keyed_split, stratified_split
from quarry.operators.metrics import confusion_matrix
from quarry.operators.relational import keep_valid
from quarry.session import fresh_dir
from quarry.sources.files import write_with_quarantine
from quarry.sources.records import load_delimited
from quarry.sources.tables import read_table

FEATURES = ["age", "balance", "single", "married", "divorced", "primary", "secondary", "tertiary",
            "credit_default", "loan"]
COLUMNS = ["record_id", "outcome", "age", "single", "married", "divorced", "primary", "secondary",
           "tertiary", "credit_default", "balance", "loan"]
RAW = ["record_id", "age", "marital", "education", "credit_default", "balance", "loan", "y"]
SIDES = {"train": 0.7, "validation": 0.15, "test": 0.15}
# Fields of a campaign export, in file order.
CAMPAIGN_FIELDS = {
    "record_id": "bigint", "age": "bigint", "job": "string", "marital": "string", "education": "string",
    "credit_default": "string", "balance": "bigint", "housing": "string", "loan": "string", "contact": "string",
    "day": "bigint", "month": "string", "duration": "bigint", "campaign": "bigint", "pdays": "bigint",
    "previous": "bigint", "poutcome": "string", "y": "string"}


def load_campaign_csv(spark: SparkSession, path: str, target: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Campaign records from ``;``-separated files with a header: (typed records, quarantined ones)."""
    return load_delimited(spark, path, CAMPAIGN_FIELDS, header=True, sep=";", target=target)


def parse_campaign(raw: DataFrame) -> DataFrame:
    """One parsed row per record id; ``ok`` is false when age or balance is unparseable.

    Copies of a record are identical, so only the columns in use are kept and
    whole rows are de-duplicated: a hash aggregate that drops copies map-side
    before the shuffle, however many copies one record has.
    """
    rows = raw.select(*RAW).distinct()
    age, balance = parse_number("age"), parse_number("balance")
    return rows.select(
        (age.isNotNull() & balance.isNotNull()).alias("ok"),
        "record_id", indicator("y", "yes").alias("outcome"), age.alias("age"),
        indicator("marital", "single").alias("single"),
        indicator("marital", "married").alias("married"),
        indicator("marital", "divorced").alias("divorced"),
        indicator("education", "primary").alias("primary"),
        indicator("education", "secondary").alias("secondary"),
        indicator("education", "tertiary").alias("tertiary"),
        indicator("credit_default", "yes").alias("credit_default"),
        balance.alias("balance"), indicator("loan", "yes").alias("loan"),
        F.to_json(F.struct(*[F.col(c) for c in RAW])).alias("raw_record"))


def campaign_features(raw: DataFrame) -> DataFrame:
    return keep_valid(parse_campaign(raw), F.col("ok"), [F.col(c) for c in COLUMNS])


def load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign_features(read_table(spark, data_dir, "bank_campaign"))


def bank_campaign_features(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Numeric outcome, age, balance and indicators; bad records quarantined."""
    parsed = parse_campaign(read_table(spark, data_dir, "bank_campaign"))
    good, _ = write_with_quarantine(parsed, "ok", COLUMNS, target or fresh_dir(spark, "bank_features"))
    return good


def bank_outcome_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of the outcome with each feature, in one pass."""
    return stats.target_correlations(load_features(spark, data_dir), "outcome", FEATURES)


def bank_stratified_split(spark: SparkSession, data_dir: str, weights: Mapping[str, float] = SIDES, seed: int = 42) -> DataFrame:
    """Training, validation and test records with the same share of positive responses on each side."""
    records = read_table(spark, data_dir, "bank_campaign").select("record_id", indicator("y", "yes").alias("outcome"))
    return stratified_split(records, "record_id", "outcome", weights, seed)


def components_frame(spark: SparkSession, comps, features=FEATURES) -> DataFrame:
    rows = [(i, f, float(vec[j]), value)
            for i, (value, vec) in enumerate(comps, start=1) for j, f in enumerate(features)]
    return spark.createDataFrame(rows, "component int, feature string, loading double, variance double")


def bank_pca_components(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Loadings and eigenvalues of the top principal components (unscaled)."""
    comps = stats.principal_components(load_features(spark, data_dir), FEATURES, k)
    return components_frame(spark, comps)


def bank_pca_forest(spark: SparkSession, data_dir: str, seed: int = 42,
                    train_fraction: float = 0.7) -> DataFrame:
    """Random forest on three principal components; held-out confusion matrix.

    The components come from training rows only and are applied to both
    sides as plain column arithmetic.  The de-duplicated features are
    persisted for the covariance pass, the fit and the scoring, then released.
    """
    features = load_features(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, test = keyed_split(features, ["record_id"], seed, train_fraction)
        comps = stats.principal_components(train, FEATURES, 3)
        pcs = ["pc1", "pc2", "pc3"]
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        ordered = train.repartition(parts, "record_id").sortWithinPartitions("record_id")    # reruns draw the same samples
        train_x = assemble(stats.project(ordered, FEATURES, comps), pcs)
        test_x = assemble(stats.project(test, FEATURES, comps), pcs)
        model = RandomForestClassifier(numTrees=20, maxDepth=5, seed=seed,
                                       labelCol="outcome").fit(train_x)
        cells = confusion_matrix(model.transform(test_x), "outcome", "prediction").collect()
    finally:
        features.unpersist()
    return spark.createDataFrame([tuple(r) for r in cells], "outcome double, prediction double, n bigint")


# ---------------------------------------------------------------- reference SQL

def _ind(col: str, word: str) -> str:
    return f"CASE WHEN lower(trim({col})) = '{word}' THEN 1.0 ELSE 0.0 END"


BANK_CAMPAIGN_FEATURES_SQL = f"""
WITH d AS (SELECT DISTINCT {', '.join(RAW)} FROM bank_campaign),
p AS (SELECT record_id, {_ind('y', 'yes')} AS outcome, TRY_CAST(trim(age) AS DOUBLE) AS age,
             {_ind('marital', 'single')} AS single, {_ind('marital', 'married')} AS married,
             {_ind('marital', 'divorced')} AS divorced, {_ind('education', 'primary')} AS "primary",
             {_ind('education', 'secondary')} AS secondary, {_ind('education', 'tertiary')} AS tertiary,
             {_ind('credit_default', 'yes')} AS credit_default,
             TRY_CAST(trim(balance) AS DOUBLE) AS balance, {_ind('loan', 'yes')} AS loan
      FROM d)
SELECT * FROM p WHERE age IS NOT NULL AND balance IS NOT NULL"""

BANK_OUTCOME_CORRELATIONS_SQL = f"WITH f AS ({BANK_CAMPAIGN_FEATURES_SQL})\n" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, CASE WHEN var_samp(\"{c}\") = 0 OR var_samp(outcome) = 0 THEN NULL "
    f"ELSE corr(outcome, \"{c}\") END AS corr FROM f" for c in FEATURES)
