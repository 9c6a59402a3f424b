"""Model monitoring job: evaluate a trained forest on newer features and publish reports and retraining advice."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from dishlane.operators.frames import filter_not_null
from dishlane.plans.recommend import FOREST_MODEL
from dishlane.recommend import forest
from dishlane.recommend.checkup import Tolerances, errors_by_status, feature_drift
from dishlane.runtime import run_concurrently, materialize
from dishlane.sources import feature_store, storage, versions
from dishlane.sources.csv_files import write_table_csv
from dishlane.sources.errors import InputError

DRIFT = "feature_drift"
ERRORS = "errors"
ADVICE = "advice.json"


@dataclass(frozen=True)
class RetrainingAdvice:
    """Whether the model should be retrained, and why."""

    fit_again: bool
    reasons: list[str]


def run_model_monitoring(
    spark: SparkSession,
    submission_dir: str,
    features: str,
    output_dir: str,
    tolerances: Tolerances = Tolerances(),
) -> str:
    """Evaluate the model in ``submission_dir`` on newer ``features`` and return the published directory.

    The feature tables used to train the model must still exist. Nothing is published if they or the model are
    missing, or if the newer tables have no scored pairs to evaluate.
    """
    run_dir = versions.current_path(spark, submission_dir)
    feature_dirs = [
        _find_training_features(spark, run_dir),
        versions.current_path(spark, features),
    ]
    baseline, current = run_concurrently(
        spark, *[partial(_pairs, spark, path) for path in feature_dirs]
    )
    if filter_not_null(current, "label").isEmpty():
        raise InputError(f"There are no scored customer-vendor pairs in {features}")
    drift, errors = run_concurrently(
        spark,
        lambda: materialize(feature_drift(baseline, current)),
        lambda: materialize(
            errors_by_status(
                PipelineModel.load(f"{run_dir}/{FOREST_MODEL}"), baseline, current
            )
        ),
    )
    reasons = tolerances.exceeded(drift, errors)
    lineage = {
        "trained": run_dir,
        "features": feature_dirs,
        "tolerances": asdict(tolerances),
    }
    with versions.publish(spark, output_dir, source=lineage) as version_dir:
        write_table_csv(drift, f"{version_dir}/{DRIFT}")
        write_table_csv(errors, f"{version_dir}/{ERRORS}")
        storage.save_fitted_state(
            spark, f"{version_dir}/{ADVICE}", RetrainingAdvice(bool(reasons), reasons)
        )
    return version_dir


def _find_training_features(spark: SparkSession, run_dir: str) -> str:
    """Return the feature directory a run's model was trained on, tracing a reused model to its original run."""
    if not all(
        storage.exists(spark, f"{run_dir}/{name}")
        for name in (versions.PUBLISH_MARKER_FILE, FOREST_MODEL)
    ):
        raise InputError(f"There is no trained forest in {run_dir}")
    lineage = storage.read_json(spark, f"{run_dir}/{versions.PUBLISH_MARKER_FILE}")[
        "source"
    ]
    is_reused = isinstance(lineage["forest"], str)
    return (
        _find_training_features(
            spark, lineage["forest"].removesuffix(f"/{FOREST_MODEL}")
        )
        if is_reused
        else lineage["features"]
    )


def _pairs(spark: SparkSession, features: str) -> DataFrame:
    stored_interactions = feature_store.read_feature_tables(spark, features)[
        feature_store.INTERACTIONS
    ]
    interactions = materialize(stored_interactions.drop("favorite_count", "avg_rating"))
    return materialize(
        forest.training_set(interactions, forest.popularity_ranks(interactions))
    )
