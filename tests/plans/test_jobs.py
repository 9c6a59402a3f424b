from pathlib import Path

import pandas as pd
import pytest

from dishlane.features import expected_sql
from dishlane.features import queries as feature_queries
from dishlane.features.assembly import FEATURES, CustomerModel
from dishlane.features.cohorts import read_cohorts, union_cohorts
from dishlane.operators.scaling import Standardizer
from dishlane.plans import end_to_end, explore, load, preprocess, queries, recommend
from dishlane.plans.expected_sql import EXPLORE_JOB, PREPROCESS_JOB
from dishlane.profiling import expected_sql as report_sql
from dishlane.recommend.expected_sql import REQUEST_GRID
from dishlane.sources import feature_store, schemas, storage, versions
from dishlane.sources.errors import InputError
from dishlane.sources.inputs import input_paths, read_table
from dishlane.sources.submission import HEADER
from tests.awkward_market import HOT_VENDOR
from tests.support import (
    assert_matches_sql,
    assert_rows,
    sql_to_pandas,
    read_submission_lines,
    write_csv_inputs,
    write_delivery,
)

REQUESTS = "SELECT customer_id, location_number FROM test_locations"


def subfolders(folder):
    return {path.name for path in Path(folder).iterdir() if path.is_dir()}


def assert_submission_matches_rows(submission):
    header, *lines = read_submission_lines(submission.folder)
    assert header == HEADER and sorted(lines) == sorted(
        row.line for row in submission.rows.collect()
    )


@pytest.fixture(scope="module")
def csv_inputs(tiny_dir, tmp_path_factory):
    return write_csv_inputs(tiny_dir, tmp_path_factory.mktemp("csv") / "inputs")


@pytest.fixture(scope="module")
def features(spark, csv_inputs, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("features"))
    preprocess.run_preprocess(spark, csv_inputs, output_dir)
    return output_dir


def test_explore_writes_every_report_and_chart(spark, awkward_dir, tmp_path):
    folder = explore.run_explore(spark, input_paths(awkward_dir), str(tmp_path))
    report_names = subfolders(folder) - {"charts", explore.KEY_INSIGHTS}
    assert len(report_names) == 19 and len(subfolders(f"{folder}/charts")) == 6
    for name in report_names:
        assert_matches_sql(
            explore.read_report(spark, folder, name),
            awkward_dir,
            getattr(report_sql, name.upper()),
        )
    assert explore.read_report(spark, folder, "charts/top_tag_strings").count() == 10


def test_explore_reads_csv_and_skips_reports_for_missing_columns(
    spark, tiny_dir, tmp_path
):
    missing_columns = [
        "gender",
        "dob",
        "status",
        "grand_total",
        "is_favorite",
        "is_rated",
        "vendor_tag_name",
        "latitude",
    ]
    folder = explore.run_explore(
        spark,
        write_csv_inputs(tiny_dir, tmp_path / "in", missing_columns),
        str(tmp_path / "out"),
    )
    skipped_reports = {
        "gender_distribution",
        "customer_age_stats",
        "order_value_histogram",
        "order_flag_shares",
    }
    assert len(subfolders(folder)) == 16 and not skipped_reports & subfolders(folder)
    assert subfolders(f"{folder}/charts") == {
        "location_type_counts",
        "orders_per_customer_histogram",
        "top_vendors",
    }
    assert_matches_sql(
        explore.read_report(spark, folder, explore.KEY_INSIGHTS), tiny_dir, EXPLORE_JOB
    )


@pytest.mark.parametrize("job", [explore.run_explore, preprocess.run_preprocess])
def test_jobs_write_no_output_if_any_input_fails_to_load(
    spark, job, csv_inputs, tiny_dir, tmp_path
):
    missing_file_inputs = {**csv_inputs, "vendor_catalog": str(tmp_path / "absent.csv")}
    missing_column_inputs = write_csv_inputs(tiny_dir, tmp_path / "in", ["vendor_id"])
    # These malformed files are synthetic test data.
    vendors_csv = Path(csv_inputs["vendor_catalog"]).read_text()
    contents = {
        "no_key": "hello\nworld\n",
        "surplus": vendors_csv + "," * 20 + "\n",
        "unclosed": vendors_csv + '1,"2\n',
    }
    for name, text in contents.items():
        (tmp_path / name).write_text(text)
    malformed_inputs = [
        {**csv_inputs, "vendor_catalog": str(tmp_path / name)} for name in contents
    ]
    for paths in (missing_file_inputs, missing_column_inputs, {}, *malformed_inputs):
        with pytest.raises(InputError):
            job(spark, paths, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_preprocess_writes_all_feature_tables_from_csv(spark, features, tiny_dir):
    tables = feature_store.read_feature_tables(spark, features)
    assert tables[feature_store.TEST_CUSTOMERS].columns == ["customer_id", *FEATURES]
    customers = union_cohorts(
        tables[feature_store.TRAIN_CUSTOMERS], tables[feature_store.TEST_CUSTOMERS]
    )
    assert_rows(customers, feature_queries.customer_features_scaled(spark, tiny_dir))
    assert_matches_sql(
        tables[feature_store.INTERACTIONS], tiny_dir, expected_sql.INTERACTION_MATRIX
    )
    assert_matches_sql(
        preprocess.read_summary(spark, versions.current_path(spark, features)),
        tiny_dir,
        PREPROCESS_JOB,
    )

    scaled = sql_to_pandas(tiny_dir, expected_sql.VENDOR_FEATURES_SCALED).set_index(
        ["id", "feature"]
    )["scaled_value"]
    text_values = sql_to_pandas(
        tiny_dir, "SELECT id, vendor_category_en, vendor_tag_name FROM vendor_catalog"
    ).set_index("id")
    vendors = tables[feature_store.VENDORS].toPandas().set_index("id")
    pd.testing.assert_frame_equal(
        vendors, text_values.join(scaled.unstack()), check_like=True
    )


def test_saved_state_reproduces_features_without_refitting(spark, features, tiny_dir):
    folder = versions.current_path(spark, features)
    model = storage.load_fitted_state(
        spark, f"{folder}/{feature_store.CUSTOMER_MODEL}", CustomerModel
    )
    scaler = storage.load_fitted_state(
        spark, f"{folder}/{feature_store.CUSTOMER_SCALER}", Standardizer
    )
    test_inputs = [
        read_cohorts(spark, tiny_dir, name).where("dataset = 'test'")
        for name in ("customers", "locations")
    ]
    saved_features = feature_store.read_feature_tables(spark, features)[
        feature_store.TEST_CUSTOMERS
    ]
    assert_rows(
        scaler.transform(model.transform(*test_inputs)).drop("dataset"), saved_features
    )


@pytest.fixture(scope="module")
def trained(spark, features, tmp_path_factory):
    return recommend.run_forest_submission(
        spark, features, str(tmp_path_factory.mktemp("trained"))
    )


def test_forest_job_falls_back_to_request_grid(trained, tiny_dir):
    assert_submission_matches_rows(trained)
    assert_matches_sql(trained.rows.select(schemas.ADDRESS), tiny_dir, REQUEST_GRID)


def test_latest_submission_becomes_current_version(
    spark, tiny_dir, awkward_dir, tmp_path
):
    for paths in (input_paths(tiny_dir), input_paths(awkward_dir)):
        orders_path = paths["train_orders"]
        requests_path = paths["test_locations"]
        submission = recommend.run_popularity_submission(
            spark, orders_path, requests_path, str(tmp_path)
        )
        assert versions.current_path(spark, str(tmp_path)) == submission.folder
        assert_submission_matches_rows(submission)


def personalized_vendors(spark, data_dir, output_dir, paths=None):
    submission = recommend.run_personalized_submission(
        spark, paths or input_paths(data_dir), str(output_dir)
    )
    assert_submission_matches_rows(submission)
    assert_matches_sql(submission.rows.select(schemas.ADDRESS), data_dir, REQUESTS)
    vendor_ids = {row.vendor_id for row in submission.rows.collect()}
    assert vendor_ids <= set(
        sql_to_pandas(data_dir, "SELECT id FROM vendor_catalog WHERE is_open = 1")["id"]
    )
    return vendor_ids


def test_personalized_job_recommends_different_vendors_across_requests(
    spark, small_dir, tmp_path
):
    assert len(personalized_vendors(spark, small_dir, tmp_path)) > 20


def test_personalized_job_accepts_undated_orders_and_recommends_dominant_vendor(
    spark, awkward_dir, tmp_path
):
    csv_paths = write_csv_inputs(awkward_dir, tmp_path / "in")
    assert personalized_vendors(spark, awkward_dir, tmp_path / "out", csv_paths) == {
        HOT_VENDOR
    }


def test_load_restores_tables_and_is_idempotent(spark, awkward_dir, tmp_path):
    lines = read_table(spark, awkward_dir, "export_lines")
    folder = load.run_load(lines, str(tmp_path))
    assert load.run_load(lines.repartition(5), str(tmp_path)) == folder
    for name, schema in schemas.INPUT_FILES.items():
        source_rows = (
            read_table(spark, awkward_dir, name)
            .select(schema.names)
            .replace("", None)
            .collect()
        )
        padded_row = (
            7 if name in ("train_orders", "vendor_catalog") else "7.0",
            *[None] * (len(schema) - 1),
        )
        assert_rows(load.read_loaded(spark, folder, name), [*source_rows, padded_row])
    assert load.run_load(lines.where("line_number <> 2"), str(tmp_path)) != folder


def test_end_to_end_resumes_after_failure(spark, tiny_dir, tmp_path, monkeypatch):
    delivery_dir = write_delivery(tiny_dir, tmp_path / "delivery")
    output_dir = tmp_path / "run"

    def simulate_failure(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(recommend, "write_submission", simulate_failure)
        end_to_end.run_end_to_end(spark, delivery_dir, str(output_dir))
    assert (
        versions.get_current_version(spark, str(output_dir / "recommendations")) is None
    )

    submission = end_to_end.run_end_to_end(spark, delivery_dir, str(output_dir))
    assert (
        end_to_end.run_end_to_end(spark, delivery_dir, str(output_dir)).folder
        == submission.folder
    )
    attempts_by_stage = {
        stage: len(subfolders(output_dir / stage)) for stage in subfolders(output_dir)
    }
    assert attempts_by_stage == {
        "inputs": 1,
        "reports": 1,
        "features": 1,
        "recommendations": 2,
    }
    assert_submission_matches_rows(submission)
    requests = load.read_loaded(
        spark,
        versions.current_path(spark, str(output_dir / "inputs")),
        "test_locations",
    )
    assert_rows(
        submission.rows.select(schemas.ADDRESS), requests.select(schemas.ADDRESS)
    )
    assert_rows(
        queries.raw_files_to_submission_job(spark, tiny_dir),
        submission.rows.drop("score"),
    )


def test_end_to_end_fails_if_input_has_no_accepted_file(spark, tmp_path):
    (tmp_path / "delivery/train_orders").mkdir(parents=True)
    (tmp_path / "delivery/train_orders/a.csv").write_text("order_id\n1\n")
    with pytest.raises(InputError, match="no accepted file for .*train_orders"):
        end_to_end.run_end_to_end(
            spark, str(tmp_path / "delivery"), str(tmp_path / "run")
        )
    assert subfolders(tmp_path / "run") == {"inputs"}
