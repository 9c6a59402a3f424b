"""Jobs that recommend a vendor for every request and publish the submission text."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishlane.features.cohorts import TEST
from dishlane.plans.preprocess import REQUIRED_COLUMNS
from dishlane.recommend import forest, popularity
from dishlane.recommend.personalized import Market, Profiles, Ranker, answer_each_row
from dishlane.runtime import run_concurrently, materialize
from dishlane.sources import feature_store, schemas, storage, versions
from dishlane.sources.csv_files import write_table_csv
from dishlane.sources.errors import InputError
from dishlane.sources.inputs import load_input, load_inputs
from dishlane.sources.submission import with_submission_line, write_submission

FOREST_MODEL = "model"
FOREST_CHOICE = "choice.json"
FOREST_REPORT = "fit.json"
VENDOR_SCORES = "vendor_scores"
RANKER_WEIGHTS = "ranker.json"


@dataclass(frozen=True)
class Submission:
    """The published ``folder`` and its recommendations, each with a formatted submission ``line``."""

    folder: str
    rows: DataFrame


def run_forest_submission(
    spark: SparkSession,
    features: str,
    output: str,
    requests: str | None = None,
    single_file: bool = False,
    reuse: bool = False,
    settings: forest.ForestSettings = forest.ForestSettings(),
    trained: str | None = None,
) -> Submission:
    """Train a random forest on the saved feature tables and recommend its top-scoring vendor for every request.

    The submission is published with the model, a fit report and all vendor scores. If ``trained`` points to
    the output of an earlier run, training is skipped and that run's model scores the current vendors.

    Without a ``requests`` file, requests are generated for every test customer at each of the first seven locations.
    Nothing is written if a feature table is missing or there are no training pairs.
    """
    features = versions.current_path(spark, features)
    tables = feature_store.read_feature_tables(spark, features)
    model_path = trained and f"{versions.current_path(spark, trained)}/{FOREST_MODEL}"
    if model_path and not storage.exists(spark, model_path):
        raise InputError(f"There is no trained forest in {trained}")
    if requests is None:
        requests_df = popularity.request_grid(tables[feature_store.TEST_CUSTOMERS])
    else:
        requests_df = _load_requests(spark, requests)

    def build_submission_rows(choice: forest.Choice) -> DataFrame:
        recommendations = popularity.recommend_to_all(requests_df, choice.vendor_id)
        return with_submission_line(
            recommendations.withColumn("score", F.lit(choice.score))
        )

    def write_outputs(folder: str) -> None:
        interactions = materialize(
            tables[feature_store.INTERACTIONS].drop("favorite_count", "avg_rating")
        )
        ranks = forest.popularity_ranks(interactions)
        pairs = forest.training_set(interactions, ranks)
        model = (
            PipelineModel.load(model_path)
            if model_path
            else forest.fit_forest(pairs, settings)
        )

        def score_and_submit() -> None:
            scores = materialize(forest.score_vendors(model, ranks))
            choice = forest.best_vendor(scores)
            storage.save_fitted_state(spark, f"{folder}/{FOREST_CHOICE}", choice)
            write_table_csv(scores, f"{folder}/{VENDOR_SCORES}")
            write_submission(build_submission_rows(choice), folder, single_file)

        run_concurrently(
            spark,
            score_and_submit,
            lambda: model.save(f"{folder}/{FOREST_MODEL}"),
            lambda: storage.save_fitted_state(
                spark, f"{folder}/{FOREST_REPORT}", forest.report_fit(model, pairs)
            ),
        )

    source = {"features": features, "requests": requests, "single_file": single_file}
    source["forest"] = model_path or asdict(settings)
    folder = versions.publish_version(spark, output, write_outputs, source, reuse)
    return Submission(
        folder,
        build_submission_rows(
            storage.load_fitted_state(spark, f"{folder}/{FOREST_CHOICE}", forest.Choice)
        ),
    )


def run_popularity_submission(
    spark: SparkSession,
    orders: str,
    requests: str,
    output: str,
    single_file: bool = False,
) -> Submission:
    """Recommend the most ordered vendor for every request, without using a model."""
    orders_df = load_input(
        spark, orders, schemas.ORDERS, ["order_id", "customer_id", "vendor_id"]
    )
    recommendations = popularity.recommend_to_all(
        _load_requests(spark, requests), popularity.most_ordered_vendor(orders_df)
    )
    submission_rows = with_submission_line(recommendations)
    with versions.publish(
        spark, output, source={"orders": orders, "requests": requests}
    ) as folder:
        write_submission(submission_rows, folder, single_file)
    return Submission(folder, submission_rows)


def run_personalized_submission(
    spark: SparkSession,
    paths: Mapping[str, str],
    output: str,
    single_file: bool = False,
) -> Submission:
    """Train the ranking model on the six inputs and recommend the top-ranked vendor per test location."""
    required_columns = REQUIRED_COLUMNS | {
        "train_orders": ["order_id", *schemas.ADDRESS, "vendor_id"],
        "vendor_catalog": [*REQUIRED_COLUMNS["vendor_catalog"], "serving_distance"],
    }
    inputs = load_inputs(spark, paths, required_columns)
    profiles = Profiles.build(inputs)
    ranker, market, requests = run_concurrently(
        spark,
        lambda: Ranker.fit(profiles, inputs.train_orders, inputs.train_locations),
        lambda: Market.describe(profiles, inputs.train_orders),
        lambda: profiles.requests(inputs.test_locations, TEST),
    )
    recommendations = ranker.recommend(market, market.place(requests))
    submission_rows = with_submission_line(
        answer_each_row(inputs.test_locations, recommendations)
    )
    with versions.publish(spark, output, source={"inputs": dict(paths)}) as folder:
        storage.save_fitted_state(spark, f"{folder}/{RANKER_WEIGHTS}", ranker)
        write_submission(submission_rows, folder, single_file)
    return Submission(folder, submission_rows)


def _load_requests(spark: SparkSession, path: str) -> DataFrame:
    return load_input(spark, path, schemas.LOCATIONS, schemas.ADDRESS)
