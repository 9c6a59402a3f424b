import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from dishlane.features import queries as feature_queries
from dishlane.features.assembly import FEATURES
from dishlane.features.cohorts import filter_cohort
from dishlane.plans import load, new_customers, queries
from dishlane.plans.expected_sql import RAW_FILES_LOAD, REJECTED_DELIVERY_LINES
from dishlane.sources import feature_store, versions
from dishlane.sources.csv_files import read_table_csv
from dishlane.sources.delivery import LINEAGE_COLUMNS
from dishlane.sources.errors import InputError
from dishlane.sources.inputs import input_paths, read_table
from tests.support import assert_matches_sql, assert_rows


@pytest.fixture(scope="module")
def state(spark, awkward_dir, tmp_path_factory):
    return new_customers.run_fit(
        spark, input_paths(awkward_dir), str(tmp_path_factory.mktemp("state"))
    )


@pytest.fixture(scope="module")
def lines(spark, awkward_dir):
    """Return the dataset's tables as CSV lines, with one extra incomplete record per table."""
    return read_table(spark, awkward_dir, "export_lines")


def read_json_files(folder):
    return {
        str(path.relative_to(folder)): path.read_text()
        for path in Path(folder).rglob("*.json")
    }


def test_apply_reproduces_features_from_fitted_state(
    spark, awkward_dir, state, lines, tmp_path
):
    state_before = read_json_files(state)
    result = new_customers.run_apply(state, lines, str(tmp_path))
    saved_features = read_table_csv(
        spark, f"{result.folder}/{feature_store.TEST_CUSTOMERS}"
    )
    assert saved_features.columns == ["customer_id", *FEATURES]
    assert_rows(saved_features, result.rows.drop(*LINEAGE_COLUMNS))
    expected = filter_cohort(
        feature_queries.customer_features_scaled(spark, awkward_dir), "test"
    )
    assert_rows(saved_features.filter("customer_id IS DISTINCT FROM '7.0'"), expected)
    rejected_sql = f"SELECT * FROM ({REJECTED_DELIVERY_LINES}) WHERE starts_with(file_name, 'test_')"
    assert_matches_sql(
        load.read_loaded(spark, result.folder, load.QUARANTINE),
        awkward_dir,
        rejected_sql,
    )

    subset_filter = "file_name <> 'test_customers/a.csv'"
    subset_result = new_customers.run_apply(
        state, lines.filter(subset_filter), str(tmp_path)
    )
    assert_rows(subset_result.rows, result.rows.filter(subset_filter))
    assert (
        versions.current_path(spark, str(tmp_path)) == subset_result.folder
        and read_json_files(state) == state_before
    )


@pytest.mark.parametrize(
    ("spoil", "error"),
    [
        (lambda artifacts: artifacts.pop(feature_store.CUSTOMER_SCALER), InputError),
        (
            lambda artifacts: artifacts[feature_store.CUSTOMER_MODEL]["locations"].pop(
                "clusters"
            ),
            InputError,
        ),
        (
            lambda artifacts: artifacts[feature_store.CUSTOMER_SCALER]["means"].pop(
                "pct_home"
            ),
            InputError,
        ),
        (
            lambda artifacts: artifacts[feature_store.CUSTOMER_MODEL]["codes"][
                "labels"
            ]["gender_clean"].pop(),
            PySparkException,
        ),
    ],
    ids=["no scaler", "no clusters", "no mean", "no code"],
)
def test_apply_fails_on_incomplete_fitted_state(state, lines, tmp_path, spoil, error):
    artifacts = {
        name: json.loads(text) for name, text in read_json_files(state).items()
    }
    spoil(artifacts)
    (tmp_path / "fitted").mkdir()
    for name, content in artifacts.items():
        (tmp_path / name).write_text(json.dumps(content))
    with pytest.raises(error):
        new_customers.run_apply(str(tmp_path), lines, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_query_returns_one_row_per_loaded_customer_line(spark, tiny_dir):
    counts_by_file = (
        queries.apply_saved_preprocessing_job(spark, tiny_dir)
        .groupBy("file_name")
        .count()
    )
    loaded_sql = f"SELECT file_name, n_loaded AS count FROM ({RAW_FILES_LOAD}) WHERE target_table = 'test_customers'"
    assert_matches_sql(counts_by_file, tiny_dir, f"{loaded_sql} AND n_loaded > 0")
