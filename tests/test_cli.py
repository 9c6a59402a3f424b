import pytest

from dishlane import cli
from dishlane.plans import expected_sql, load
from dishlane.profiling.expected_sql import TOP_VENDORS
from dishlane.sources.csv_files import read_table_csv
from dishlane.streaming.expected_sql import STREAM_CUSTOMER_CLEANING
from tests.support import (
    assert_matches_sql,
    sql_to_pandas,
    read_submission_lines,
    write_csv_inputs,
    write_delivery,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Run a CLI command with its own output directory and return the path that it prints."""

    def run_command(name, *args):
        cli.main([name, *map(str, args), "--output", str(tmp_path / name)], spark)
        return capsys.readouterr().out.splitlines()[-1]

    return run_command


def test_generates_submissions_from_csv_inputs(run, tiny_dir, tmp_path):
    paths = write_csv_inputs(tiny_dir, tmp_path / "in")
    expected = sql_to_pandas(tiny_dir, expected_sql.POPULARITY_SUBMISSION_JOB)["line"]
    popular_dir = run(
        "popular",
        "--orders",
        paths["train_orders"],
        "--requests",
        paths["test_locations"],
        "--single-file",
    )
    assert read_submission_lines(popular_dir)[1:] == sorted(expected)

    run(
        "preprocess",
        "--data-dir",
        tmp_path / "in",
        "--train-orders",
        f"{tiny_dir}/train_orders.parquet",
    )
    recommend_dir = run(
        "recommend",
        "--features",
        tmp_path / "preprocess",
        "--requests",
        paths["test_locations"],
    )
    assert len(read_submission_lines(recommend_dir)) == 1 + len(expected)


def test_explore_computes_ages_as_of_given_year(spark, run, tiny_dir):
    output_dir = run(
        "explore", "--data-dir", tiny_dir, "--format", "parquet", "--year", 2030
    )
    sql = "SELECT 2030 - max(dob) AS min_age FROM train_customers WHERE NOT isnan(dob)"
    assert_matches_sql(
        read_table_csv(spark, f"{output_dir}/customer_age_stats").select("min_age"),
        tiny_dir,
        sql,
    )


def test_load(spark, run, tiny_dir, tmp_path):
    output_dir = run(
        "load", "--delivery", write_delivery(tiny_dir, tmp_path / "delivery")
    )
    assert_matches_sql(
        load.read_loaded(spark, output_dir, load.FILE_REPORT),
        tiny_dir,
        expected_sql.RAW_FILES_LOAD,
    )


def test_correct(spark, run, tiny_dir):
    orders_path = f"{tiny_dir}/train_orders.parquet"
    updates_path = f"{tiny_dir}/order_updates.parquet"
    output_dir = run(
        "correct", "--orders", orders_path, "--updates", updates_path, "--batches", 2
    )
    matrix_df = read_table_csv(spark, f"{output_dir}/interaction_matrix")
    assert_matches_sql(matrix_df, tiny_dir, expected_sql.INTERACTION_MATRIX_REFRESH)


def test_stream(spark, run, tiny_dir):
    train_path = f"{tiny_dir}/train_customers.parquet"
    source_path = f"{tiny_dir}/test_customers.parquet"
    output_dir = run(
        "stream", "customer-cleaning", "--train", train_path, "--source", source_path
    )
    assert_matches_sql(
        spark.read.parquet(f"{output_dir}/customers"),
        tiny_dir,
        STREAM_CUSTOMER_CLEANING,
    )


def test_query(spark, run, tiny_dir):
    assert_matches_sql(
        spark.read.parquet(run("query", "top_vendors", "--data-dir", tiny_dir)),
        tiny_dir,
        TOP_VENDORS,
    )


def test_missing_input_exits_with_error_message(run, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run("personalize", "--data-dir", tmp_path)
    assert exc_info.value.code == 1 and "error: Cannot read" in capsys.readouterr().err
