"""Loads of arriving files: several deliveries, stops and replays give the rows of one load.

The car lines and credit accounts that the tests build are made up.
"""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from quarry.operators.features import assemble
from quarry.plans import cars, credit
from quarry.sources.records import inferred_types, load_inferred
from quarry.streaming.loads import audit_credit_load, load_arriving_cars
from quarry.streaming.sinks import load_batches, read_counts, read_loaded

CAR = "acme,gas,std,two,sedan,fwd,four,{hp},5000,20,30,9000"


def bag(df):
    return Counter(map(tuple, df.collect()))


def test_deliveries_of_car_lines_add_up_to_one_load(spark, sf_dir, tmp_path):
    lines = cars.load_lines(spark, sf_dir)
    place = dict(landing=str(tmp_path / "in"), target=str(tmp_path / "out"), checkpoint=str(tmp_path / "check"))
    for lot in range(3):
        lines.where(F.col("line_no") % 3 == lot).select("value").repartition(2).write.mode("append").text(place["landing"])
        got = load_arriving_cars(spark, **place, max_files_per_trigger=1)
    assert bag(load_arriving_cars(spark, **place)) == bag(got)    # nothing new has arrived
    typed = cars.TEXT_FIELDS + cars.INT_FIELDS
    parsed = cars.parse_lines(lines)
    assert bag(got.where("not quarantined").select(typed)) == bag(parsed.where("ok").select(typed))
    assert bag(got.where("quarantined").select("line")) == bag(parsed.where("not ok").select("value"))
    assert read_counts(spark, place["target"]).select("batch_id").distinct().count() == 6


def test_a_batch_that_fails_half_way_is_neither_lost_nor_repeated(spark, tmp_path):
    landing, out, check = (str(tmp_path / n) for n in ("in", "out", "check"))
    os.mkdir(landing)
    for i in range(3):
        with open(f"{landing}/{i}.txt", "w") as f:
            f.write("\n".join([cars.HEADER, CAR.format(hp=100 + i), CAR.format(hp="?"), "broken", "", CAR.format(hp=1)]))
    stream = lambda: spark.readStream.option("maxFilesPerTrigger", 1).text(landing)
    failures = [2]

    def sort_out(batch):
        rows = batch.select("value", F.when(F.col("value") == "broken", "bad").otherwise("good").alias("fate"))
        if failures[0] and batch.where("value like '%,101,%'").count():
            failures[0] -= 1
            wrong = F.when(F.col("value") == "broken", F.raise_error(F.lit("stopped for the test")).cast("string")).otherwise(F.col("value"))
            return rows.withColumn("value", wrong)
        return rows

    for _ in range(2):
        with pytest.raises(Exception, match="stopped for the test"):
            load_batches(stream(), out, check, sort_out=sort_out, fates=["good", "bad"], stored=["good", "bad"]).awaitTermination()
    load_batches(stream(), out, check, sort_out=sort_out, fates=["good", "bad"], stored=["good", "bad"]).awaitTermination()
    rows = read_loaded(spark, out, spark.createDataFrame([], "value string, fate string").schema)
    assert bag(rows.select("value")) == bag(spark.read.text(landing))
    assert {r.fate: r.n for r in read_counts(spark, out).groupBy("fate").agg(F.sum("n").alias("n")).collect()} == {"good": 15, "bad": 3}


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_counts_of_the_credit_load_equal_its_tables(spark, sf_dir, odd_dir, which, tmp_path):
    data = sf_dir if which == "sf" else odd_dir
    raw = spark.read.parquet(f"{data}/card_accounts.parquet")
    raw.repartition(4).write.parquet(str(tmp_path / "in"))
    out = str(tmp_path / "out")
    counts = {r.fate: r.n for r in audit_credit_load(spark, str(tmp_path / "in"), out, str(tmp_path / "check"), 1).collect()}
    assert list(sorted(counts)) == sorted(credit.ACCOUNT_FATES) and sum(counts.values()) == raw.count()
    rows = read_loaded(spark, out, credit.account_fates(raw).schema)
    stored = rows.where("fate = 'stored'").select(credit.PROFILE_COLUMNS)
    assert bag(stored) == bag(credit.credit_profile(raw)) and counts["stored"] == stored.count()
    assert counts["unparseable"] == rows.where("fate = 'unparseable' and raw_record is not null").count() > 0
    assert counts["junk id"] == raw.where("custid is null or custid like 'aaaaa%'").count() > 0
    per_batch = read_counts(spark, out).groupBy("batch_id").agg(F.sum("n").alias("n")).collect()
    assert len(per_batch) == 4 and all(r.n > 0 for r in per_batch)


def test_models_can_be_fitted_after_a_counted_load(spark, sf_dir, tmp_path):
    raw = spark.read.parquet(f"{sf_dir}/card_accounts.parquet")
    raw.write.parquet(str(tmp_path / "in"))
    audit_credit_load(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "check"))
    data = assemble(credit.credit_profile(raw).withColumn("label", F.col("defaulted").cast("double")), ["age", "sex"])
    model = RandomForestClassifier(numTrees=3, seed=1).fit(data)
    assert model.transform(data).where("prediction is null").count() == 0


def test_types_follow_from_all_values(spark, tmp_path):
    rows = [("1", "1", "007", "1.5", "", "1e3", "9223372036854775808", "x,\"y\"\nz", "-0", "0"),
            ("-20", "2.0", "12", "2", "", "-.5E-2", "1", "", "3", "0.5"), (None, None, None, None, None, None, None, None, None, None)]
    names = ["whole", "decimal", "code", "mixed", "nothing", "power", "huge", "text", "minus", "zero.5"]
    kinds = ["bigint", "double", "string", "double", "bigint", "double", "double", "string", "bigint", "double"]
    frame = spark.createDataFrame(rows, ", ".join(f"`{n}` string" for n in names))
    assert inferred_types(frame) == dict(zip(names, kinds))
    path = str(tmp_path / "csv")
    frame.repartition(3).write.option("header", True).option("escape", '"').csv(path)
    loaded = load_inferred(spark, path)
    assert [f.dataType.simpleString() for f in loaded.schema] == kinds and loaded.columns == names
    typed = frame.select(*[F.expr(f"cast(nullif(`{n}`, '') as {k})").alias(n) for n, k in zip(names, kinds)])
    assert sorted(map(str, loaded.collect())) == sorted(map(str, typed.collect()))
    frame.limit(0).coalesce(1).write.option("header", True).csv(str(tmp_path / "empty"))
    assert load_inferred(spark, str(tmp_path / "empty")).count() == 0
