"""Complete jobs exposed as queries over a data folder. Each publishes to a new path under the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishlane.plans import (
    corrections,
    end_to_end,
    explore,
    load,
    new_customers,
    preprocess,
    recommend,
    score,
)
from dishlane.plans.training_table import read_training_table, run_training_table
from dishlane.recommend import nearby
from dishlane.runtime import run_concurrently, new_output_path
from dishlane.sources.delivery import Delivery
from dishlane.sources.inputs import input_paths, read_inputs, read_table, table_path
from dishlane.sources.submission import with_submission_line, write_submission

FEED_BATCHES = 3


def explore_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all profiling reports for the six inputs and return the key insights."""
    folder = explore.run_explore(
        spark, input_paths(data_dir), new_output_path(spark, "reports")
    )
    return explore.read_report(spark, folder, explore.KEY_INSIGHTS)


def preprocess_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four feature tables and return a single-row summary of their shapes."""
    folder = preprocess.run_preprocess(
        spark, input_paths(data_dir), new_output_path(spark, "features")
    )
    return preprocess.read_summary(spark, folder)


def recommend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature tables, train the random forest, and submit its top vendor for every test location."""
    paths = input_paths(data_dir)
    output = new_output_path(spark, "forest-submission")
    features_path = preprocess.run_preprocess(spark, paths, f"{output}/features")
    return recommend.run_forest_submission(
        spark, features_path, f"{output}/recommendations", paths["test_locations"]
    ).rows


def popularity_submission_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submit the most ordered vendor for every test location."""
    paths = input_paths(data_dir)
    output = new_output_path(spark, "popularity-submission")
    return recommend.run_popularity_submission(
        spark, paths["train_orders"], paths["test_locations"], output
    ).rows


def personalized_ranking_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on customer, vendor and distance features, and submit the top-ranked vendor per test location."""
    output = new_output_path(spark, "personalized-submission")
    return recommend.run_personalized_submission(
        spark, input_paths(data_dir), output
    ).rows


def submission_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write global popularity, local popularity and nearest-vendor submissions, and score them on holdout orders."""
    paths = input_paths(data_dir)
    inputs = read_inputs(spark, data_dir)
    output = new_output_path(spark, "scoring")
    requests_path = paths["test_locations"]
    orders_path = paths["train_orders"]
    geo_inputs = inputs.test_locations, inputs.vendor_catalog
    names = [
        "popularity_submission_job",
        "local_popularity_recommendations",
        "nearest_vendors",
    ]
    popularity_path, local_popularity_path, nearest_path = folders = [
        f"{output}/{name}" for name in names
    ]

    def submit(recommendations: DataFrame, folder: str) -> None:
        write_submission(with_submission_line(recommendations), folder)

    run_concurrently(
        spark,
        lambda: recommend.run_popularity_submission(
            spark, orders_path, requests_path, popularity_path
        ),
        lambda: submit(
            nearby.recommend_by_local_popularity(*geo_inputs, inputs.train_orders),
            local_popularity_path,
        ),
        lambda: submit(nearby.nearest_open_vendors(*geo_inputs), nearest_path),
    )
    holdout_path = table_path(data_dir, "test_orders")
    folder = score.run_scoring(
        spark,
        dict(zip(names, folders)),
        requests_path,
        orders_path,
        holdout_path,
        f"{output}/scores",
    )
    return score.read_scores(spark, folder)


def apply_saved_preprocessing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the customer preprocessing, then build features for new customers using only the saved state."""
    output = new_output_path(spark, "new-customers")
    state_path = new_customers.run_fit(spark, input_paths(data_dir), f"{output}/state")
    return new_customers.run_apply(
        state_path, read_table(spark, data_dir, "export_lines"), f"{output}/features"
    ).rows


def point_in_time_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every order with its customer, vendor and pair features as of the order time."""
    folder = run_training_table(
        spark,
        table_path(data_dir, "train_orders"),
        new_output_path(spark, "training-table"),
    )
    return read_training_table(spark, folder)


def strict_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each delivered file in full or reject it at its first malformed record, and return per-file statuses."""
    folder = load.run_strict_load(
        read_table(spark, data_dir, "export_lines"),
        new_output_path(spark, "strict-delivery"),
    )
    return load.read_loaded(spark, folder, load.FILE_REPORT)


def raw_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered files into six typed tables and a quarantine table, and return per-file line counts."""
    folder = load.run_load(
        read_table(spark, data_dir, "export_lines"), new_output_path(spark, "delivery")
    )
    return load.read_loaded(spark, folder, load.FILE_REPORT)


def order_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered order files and return the typed rows with their source file and line number."""
    lines = read_table(spark, data_dir, "export_lines").filter(
        F.col("file_name").startswith("train_orders/")
    )
    folder = load.run_load(
        lines,
        new_output_path(spark, "order-delivery"),
        ["train_orders"],
        keep_origin=True,
    )
    return load.read_loaded(spark, folder, "train_orders")


def rejected_delivery_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines a load would reject, with rejection reasons, for reporting to the data supplier."""
    return Delivery.parse(read_table(spark, data_dir, "export_lines")).quarantine()


def raw_files_to_submission_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion, profiling, feature engineering and the random forest end to end, and return the submission."""
    submission = end_to_end.run_end_to_end(
        spark, table_path(data_dir, "export_lines"), new_output_path(spark, "run")
    )
    return submission.rows.drop("score")


def order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the order store, upsert the update feed in batches, and return the merged table."""
    store = corrections.OrderStore(spark, new_output_path(spark, "order-store"))
    store.start(read_table(spark, data_dir, "train_orders"))
    for batch in corrections.split_feed_into_batches(
        read_table(spark, data_dir, "order_updates"), FEED_BATCHES
    ):
        store.apply(batch)
    return store.orders()


def interaction_matrix_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the interaction matrix, recompute only the pairs affected by the update feed, and return the result."""
    store = corrections.OrderStore(spark, new_output_path(spark, "order-store"))
    store.start(read_table(spark, data_dir, "train_orders"), with_matrix=True)
    store.apply(read_table(spark, data_dir, "order_updates"))
    return store.interactions()
