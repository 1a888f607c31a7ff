"""The job catalog behind the command line."""

from __future__ import annotations

from quarry.jobs import catalog, run


def test_catalog_lists_jobs_from_every_domain():
    jobs = catalog()
    for name in ("car_line_count", "credit_profile_build", "sms_tfidf", "corpus_annotate",
                 "tweet_word_totals", "user_function_transform", "bank_pca_forest"):
        assert name in jobs
    assert "load_lines" not in jobs and "parse_lines" not in jobs


def test_run_by_name(spark, sf_dir):
    assert run(spark, "flower_species_counts", sf_dir).count() == 3


def test_command_line_lists_and_runs(spark, sf_dir, tmp_path, capsys):
    from quarry.__main__ import main
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out
    assert "car_hp_by_make" in listed and "tweet_word_totals" in listed
    out = str(tmp_path / "result")
    assert main(["flower_species_counts", sf_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 3
