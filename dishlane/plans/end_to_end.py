"""Resumable end-to-end pipeline, from a delivery of raw files to the submission."""

from __future__ import annotations

from pyspark.sql import SparkSession

from dishlane.features.customers import CleaningRules
from dishlane.plans.explore import run_explore
from dishlane.plans.load import FILE_REPORT, read_loaded, run_load
from dishlane.plans.preprocess import run_preprocess
from dishlane.plans.recommend import Submission, run_forest_submission
from dishlane.runtime import run_concurrently
from dishlane.sources import schemas
from dishlane.sources.delivery import read_delivery_lines
from dishlane.sources.errors import InputError
from dishlane.sources.inputs import input_paths


def run_end_to_end(
    spark: SparkSession,
    delivery_dir: str,
    output_dir: str,
    rules: CleaningRules = CleaningRules(),
    single_file: bool = False,
) -> Submission:
    """Load, profile, build features, train and submit, writing each stage to its own subdirectory of ``output_dir``.

    Each stage records which published version it read. A rerun therefore skips completed stages whose
    input is unchanged, and recomputes those that were interrupted or have new input.
    """
    loaded_dir = run_load(
        read_delivery_lines(spark, delivery_dir), f"{output_dir}/inputs"
    )
    _require_every_input(spark, loaded_dir)
    paths = input_paths(loaded_dir)

    def build_submission() -> Submission:
        features_dir = run_preprocess(
            spark, paths, f"{output_dir}/features", rules, reuse=True
        )
        requests_path = paths["test_locations"]
        return run_forest_submission(
            spark,
            features_dir,
            f"{output_dir}/recommendations",
            requests_path,
            single_file,
            reuse=True,
        )

    def profile_inputs() -> None:
        run_explore(spark, paths, f"{output_dir}/reports", rules, reuse=True)

    submission, _ = run_concurrently(spark, build_submission, profile_inputs)
    return submission


def _require_every_input(spark: SparkSession, loaded_dir: str) -> None:
    accepted = (
        read_loaded(spark, loaded_dir, FILE_REPORT)
        .filter("accepted")
        .select("target_table")
        .distinct()
    )
    if missing := sorted(
        set(schemas.INPUT_FILES) - {row.target_table for row in accepted.collect()}
    ):
        raise InputError(
            f"The delivery has no accepted file for {', '.join(missing)}; see {loaded_dir}"
        )
