"""Final streaming results must match batch results regardless of arrival order, micro-batching and restarts."""

import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from dishlane.features.locations import COORDINATES, NO_CLUSTER, LocationModel
from dishlane.sources import schemas, storage, versions
from dishlane.sources.expected_sql import TEST_LOCATIONS, TRAIN_LOCATIONS
from dishlane.sources.inputs import read_table
from dishlane.sources.upserts import UpsertTable
from dishlane.streaming import expected_sql, orders, queries, scoring
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_rows,
    query_name,
    sql_to_pandas,
    read_table_rows,
    write_parquet,
)

UPSERTING_JOBS = [
    (orders.InteractionMatrixStream, expected_sql.STREAM_INTERACTION_MATRIX),
    (orders.VendorPopularityStream, expected_sql.STREAM_VENDOR_POPULARITY),
    (orders.CustomerOrderStatsStream, expected_sql.STREAM_CUSTOMER_ORDER_STATS),
    (orders.DailyVendorOrders, expected_sql.STREAM_DAILY_VENDOR_ORDERS),
]


class ShuffledFileSource:
    """Simulate a streaming source by writing a table's rows to three Parquet files in random order."""

    def __init__(self, data_dir, table_name, folder):
        rows = read_table_rows(data_dir, table_name)
        random.Random(9).shuffle(rows)
        self.files = [rows[file_index::3] for file_index in range(3)]
        self.folder = folder / "arrivals"
        self.schema = schemas.TABLES[table_name]

    def deliver(self, n_files):
        for _ in range(n_files):
            write_parquet(
                self.folder / f"{len(self.files)}.parquet",
                self.files.pop(),
                self.schema,
            )
        return str(self.folder)


@pytest.mark.parametrize(("job", "sql"), UPSERTING_JOBS, ids=query_name)
def test_batch_replay_after_failure_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch, job, sql
):
    source = ShuffledFileSource(awkward_dir, "train_orders", tmp_path)
    output_dir = str(tmp_path / "out")
    original_upsert = UpsertTable.upsert

    def upsert_then_fail(table, changes):
        original_upsert(table, changes)
        raise RuntimeError("stopped")

    job(spark, output_dir).follow(source.deliver(1))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(UpsertTable, "upsert", upsert_then_fail)
        job(spark, output_dir).follow(source.deliver(1))
    assert_matches_sql(
        job(spark, output_dir).follow(source.deliver(1)).result(), awkward_dir, sql
    )


def test_batch_writes_only_changed_rows(spark, tmp_path):
    def make_order(customer_id, vendor_id):
        return {"order_id": 1, "customer_id": customer_id, "vendor_id": vendor_id}

    job = orders.CustomerOrderStatsStream(spark, str(tmp_path / "out"))
    for file_index, rows in enumerate(
        [
            [make_order("A", 5), make_order("A", 5), make_order("B", 1)],
            [make_order("A", 2)],
        ]
    ):
        write_parquet(tmp_path / f"in/{file_index}.parquet", rows, schemas.ORDERS)
        job.follow(str(tmp_path / "in"))
    assert_rows(
        job.result().select("customer_id", "unique_vendors", "favorite_vendor"),
        [("A", 2, 5), ("B", 1, 1)],
    )
    latest_changes = spark.read.parquet(
        versions.current_path(spark, f"{job.folder}/customers")
    )
    assert_rows(latest_changes.where("NOT is_pair").select("customer_id"), [("A",)])
    assert_rows(
        latest_changes.where("is_pair").select("customer_id", "vendor_id"), [("A", 2)]
    )


def test_intake_deduplicates_across_restarts_and_quarantines_null_keys(
    spark, awkward_dir, tmp_path
):
    source = ShuffledFileSource(awkward_dir, "train_orders", tmp_path)
    output_dir = str(tmp_path / "out")
    orders.OrderIntake(spark, output_dir).follow(source.deliver(1))
    job = orders.OrderIntake(spark, output_dir).follow(
        source.deliver(2), files_per_batch=1
    )
    assert_matches_sql(job.result(), awkward_dir, expected_sql.STREAM_ORDER_INTAKE)
    expected_reasons = [
        ", ".join(f"missing {key}" for key in orders.ORDER_KEYS if row[key] is None)
        for row in read_table_rows(awkward_dir, "train_orders")
    ]
    assert_rows(
        job.quarantine().select("reason"),
        [(reason,) for reason in expected_reasons if reason],
    )


def score_with_a_restart(spark, data_dir, folder, job_class, train, source_table):
    """Run a scoring stream, then restart it with different training data, which must not affect the result."""
    source = ShuffledFileSource(data_dir, source_table, folder)
    train = read_table(spark, data_dir, train)
    job_class(spark, str(folder / "out"), train).follow(source.deliver(1))
    return (
        job_class(spark, str(folder / "out"), train.limit(1))
        .follow(source.deliver(2), files_per_batch=1)
        .result()
    )


@pytest.mark.parametrize(
    ("job", "train", "arriving", "sql"),
    [
        (
            scoring.CustomerCleaningStream,
            "train_customers",
            "test_customers",
            expected_sql.STREAM_CUSTOMER_CLEANING,
        ),
        (
            scoring.RequestStream,
            "train_orders",
            "test_locations",
            expected_sql.STREAM_REQUEST_RECOMMENDATIONS,
        ),
    ],
    ids=query_name,
)
def test_scoring_reuses_fitted_state_after_restart(
    spark, awkward_dir, tmp_path, job, train, arriving, sql
):
    assert_matches_sql(
        score_with_a_restart(spark, awkward_dir, tmp_path, job, train, arriving),
        awkward_dir,
        sql,
    )


def test_locations_are_assigned_to_nearest_fitted_cluster(spark, data_dir, tmp_path):
    job_class = scoring.LocationClusterStream
    result = score_with_a_restart(
        spark, data_dir, tmp_path, job_class, "train_locations", "test_locations"
    )
    assert_rows(result, queries.stream_location_clusters(spark, data_dir))
    source_sql = f"SELECT * EXCLUDE (location_type) FROM {TEST_LOCATIONS}"
    assert_matches_sql(
        result.select(*schemas.ADDRESS, *COORDINATES), data_dir, source_sql
    )

    train = sql_to_pandas(
        data_dir, f"SELECT latitude, longitude FROM {TRAIN_LOCATIONS}"
    )
    rows = result.toPandas()

    def in_bounds(points):
        return (
            (points >= train.quantile(0.01)) & (points <= train.quantile(0.99))
        ).all(axis=1)

    centers = storage.load_fitted_state(
        spark, f"{tmp_path}/out/fitted.json", LocationModel
    ).clusters.centers
    brute_force.assert_good_clustering(train[in_bounds(train)].to_numpy(), centers)
    nearest = brute_force.squared_distances(rows[COORDINATES], centers).argmin(axis=1)
    assert (rows["in_bounds"] == in_bounds(rows[COORDINATES])).all()
    assert rows["location_cluster"].tolist() == [
        cluster if is_inlier else NO_CLUSTER
        for cluster, is_inlier in zip(nearest, rows["in_bounds"])
    ]
    assert (rows["center_latitude"].notna() == rows["in_bounds"]).all()


def test_running_stream_processes_new_files_and_preserves_session_config(
    spark, awkward_dir, tmp_path
):
    source = ShuffledFileSource(awkward_dir, "train_orders", tmp_path)
    original_conf = spark.conf.getAll
    job = orders.DailyVendorOrders(spark, str(tmp_path / "out"))
    (query,) = job.start(source.deliver(1), every="100 milliseconds")
    try:
        source.deliver(2)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        job.result(), awkward_dir, expected_sql.STREAM_DAILY_VENDOR_ORDERS
    )
    assert spark.conf.getAll == original_conf
    assert "rocksdb" in query.recentProgress[0].json


def test_stream_processes_file_with_old_modification_time(spark, tmp_path):
    job = orders.InteractionMatrixStream(spark, str(tmp_path / "out"))
    for file_index, mtime in enumerate([1_700_000_000, 1_600_000_000]):
        path = tmp_path / f"in/{file_index}.parquet"
        write_parquet(
            path,
            [{"order_id": file_index, "customer_id": "A", "vendor_id": 1}],
            schemas.ORDERS,
        )
        os.utime(path, (mtime, mtime))
        job.follow(str(path.parent))
    assert_rows(job.result().select("order_count"), [(2,)])
