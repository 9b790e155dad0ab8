import inspect
from datetime import date

import pytest

from cartwright.__main__ import OPTIONS, parse_arguments, run
from cartwright.jobs import JOBS
from tests.comparing import assert_matches_sql
from tests.tables import data_files


def test_load_job_writes_table_and_result_to_output_dir(spark, messy_shop, output_dir):
    job_name = "load_orders_incrementally"
    path_args = ["--input", messy_shop, "--output", output_dir]
    run(spark, parse_arguments([job_name, *path_args, "--batches", "1"]))
    assert_matches_sql(spark.read.parquet(f"{output_dir}/result"), job_name, messy_shop)
    assert len(data_files(f"{output_dir}/orders")) == 1


def test_report_job_accepts_job_specific_options(spark, messy_shop, output_dir):
    path_args = ["--input", messy_shop, "--output", output_dir]
    run(spark, parse_arguments(["profile_columns", *path_args, "--table", "app_log"]))
    assert spark.read.parquet(f"{output_dir}/result").count() == 12


def test_jobs_accept_only_supported_options():
    args = ["--input", "in", "--output", "out", "--cutoff", "2024-05-01"]
    assert parse_arguments(["predict_churn", *args]).cutoff == date(2024, 5, 1)
    with pytest.raises(SystemExit):
        parse_arguments(["sessionize", *args])


def test_cli_exposes_every_job_parameter():
    parameters = {
        name for job in JOBS.values() for name in inspect.signature(job).parameters
    }
    assert parameters == {"spark", "data_dir", "output_dir", *OPTIONS}


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        parse_arguments(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
