"""Car-file jobs against their reference SQL, on generated and odd data."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarry.plans import cars
from tests.conftest import assert_matches_sql, duck

SQL_CHECKED = [
    (cars.car_line_count, cars.CAR_LINE_COUNT_SQL, False),
    (cars.car_distinct_lines, cars.CAR_DISTINCT_LINES_SQL, False),
    (cars.car_lines_containing, cars.CAR_LINES_CONTAINING_SQL, False),
    (cars.car_line_tokens, cars.CAR_LINE_TOKENS_SQL, False),
    (cars.car_line_cleanse, cars.CAR_LINE_CLEANSE_SQL, False),
    (cars.car_shortest_line, cars.CAR_SHORTEST_LINE_SQL, False),
    (cars.car_city_mpg_mean_truncated, cars.CAR_CITY_MPG_MEAN_TRUNCATED_SQL, False),
    (cars.car_hp_by_make, cars.CAR_HP_BY_MAKE_SQL, False),
    (cars.car_keyword_counts, cars.CAR_KEYWORD_COUNTS_SQL, False),
    (cars.car_lines_load, cars.CAR_LINES_LOAD_SQL, False),
    (cars.car_high_hp, cars.CAR_HIGH_HP_SQL, False),
    (cars.car_make_sql_summary, cars.CAR_MAKE_SQL_SUMMARY_SQL, True),
    (cars.car_standardized_features, cars.CAR_STANDARDIZED_FEATURES_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", SQL_CHECKED, ids=lambda x: getattr(x, "__name__", ""))
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, sf_dir, odd_dir, job, sql, ordered, which):
    data = sf_dir if which == "sf" else odd_dir
    assert_matches_sql(job(spark, data), sql, data, ordered=ordered)


def _lines(spark, rows):
    return spark.createDataFrame(rows, "line_no bigint, value string")


def test_header_copies_and_malformed_lines(spark):
    # Made-up car lines for the test, including malformed ones.
    rows = [(1, cars.HEADER), (2, "zorvo-x,diesel,turbo,four,wagon,rwd,six,94,4350,33,38,20190"),
            (3, cars.HEADER), (4, ""), (5, "quill,gas,std,two,Sedan,4wd,four,?,6100,17,25,8725,,"),
            (6, "short,line"), (7, "x,gas,std,two,sedan,fwd,four,1.5,5000,21,27,1")]
    typed = cars.typed_cars(_lines(spark, rows)).orderBy("line_no").collect()
    assert [r.line_no for r in typed] == [2, 5]
    assert typed[1].hp is None and typed[1].body == "Sedan"


def test_tokens_keep_inner_empty_fields(spark, tmp_path):
    data = tmp_path / "d"
    data.mkdir()
    _lines(spark, [(1, "a,,sedan,,,"), (2, ",,,"), (3, "x sedan")]).write.parquet(
        str(data / "car_lines.parquet"))
    got = cars.car_line_tokens(spark, str(data)).orderBy("line_no", "pos").collect()
    assert [(r.line_no, r.pos, r.token) for r in got] == [(1, 0, "a"), (1, 1, ""), (1, 2, "sedan"),
                                                          (3, 0, "x sedan")]


def test_shortest_line_ties_go_to_smallest_value(spark, tmp_path):
    data = tmp_path / "d"
    data.mkdir()
    _lines(spark, [(1, "bb"), (2, "ab"), (3, ""), (4, "abc")]).write.parquet(
        str(data / "car_lines.parquet"))
    row = cars.car_shortest_line(spark, str(data)).first()
    assert (row.value, row.length) == ("ab", 2)


def test_tsv_sink_refuses_existing_folder(spark, sf_dir, tmp_path):
    target = str(tmp_path / "tsv")
    out = cars.car_lines_to_tsv(spark, sf_dir, target=target)
    written = spark.read.text(target)
    assert written.count() == out.count() == spark.read.parquet(
        os.path.join(sf_dir, "car_lines.parquet")).count()
    assert written.where(F.col("value").contains(",")).count() == 0
    with pytest.raises(Exception):
        cars.car_lines_to_tsv(spark, sf_dir, target=target)
    cars.car_lines_to_tsv(spark, sf_dir, target=target, overwrite=True)


def test_segments_laws(spark, sf_dir):
    seg = cars.car_segments(spark, sf_dir).toPandas()
    n = duck(f"WITH c AS ({cars.CAR_LINES_LOAD_SQL}) SELECT count(*) AS n FROM c WHERE hp IS NOT NULL",
             sf_dir)["n"][0]
    assert seg["size"].sum() == n
    assert len(seg) <= 4 and set(seg["cluster"]) <= {0, 1, 2, 3}


def test_load_quarantines_malformed_lines_with_their_text(spark, sf_dir, tmp_path):
    target = str(tmp_path / "cars")
    good = cars.car_lines_load(spark, sf_dir, target=target)
    bad = spark.read.parquet(target).where("row_status = 'quarantined'")
    n_rows = duck(f"SELECT count(*) AS n FROM car_lines WHERE {cars._DATA} AND value <> ''", sf_dir)["n"][0]
    assert good.count() + bad.count() == n_rows
    assert bad.where(F.col("value").isNull()).count() == 0
    assert spark.read.parquet(target).where("row_status = 'good' AND value IS NOT NULL").count() == 0
