"""Scoring job that evaluates submissions against a holdout set of later orders."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishlane.functions.numeric import sum_or_zero
from dishlane.operators.frames import filter_not_null, create_literal_table, union_all
from dishlane.operators.joins import broadcast_if_small, lookup
from dishlane.plans.load import QUARANTINE
from dishlane.runtime import run_concurrently, materialize
from dishlane.sources import schemas, versions
from dishlane.sources.csv_files import read_table_csv, write_table_csv
from dishlane.sources.inputs import load_input, table_path
from dishlane.sources.schemas import ADDRESS
from dishlane.sources.submission import read_submission

SCORES = "scores"
UNANSWERED = "unanswered"

NEW = "new"
RETURNING = "returning"
EVERYONE = "all"

_RECOMMENDATION_KEY = [*ADDRESS, "vendor_id"]


def run_scoring(
    spark: SparkSession,
    submissions: Mapping[str, str],
    requests_path: str,
    history_path: str,
    holdout_path: str,
    output: str,
) -> str:
    """Publish the ``SCORES`` of the named submissions, their ``UNANSWERED`` requests and a quarantine table.

    A request is in the returning segment if its customer has historical orders, and counts as an evaluation
    case if the request has holdout orders. Lines that are malformed or match no request are quarantined.
    Nothing is written if a submission is missing its header.
    """
    lines = union_all(
        read_submission(spark, path).withColumn("submission", F.lit(name))
        for name, path in submissions.items()
    )
    returning_customers = (
        load_input(spark, history_path, schemas.ORDERS, ["customer_id"])
        .select("customer_id")
        .distinct()
    )
    addresses = (
        filter_not_null(
            load_input(spark, requests_path, schemas.LOCATIONS, ADDRESS), *ADDRESS
        )
        .select(ADDRESS)
        .distinct()
    )
    requests = materialize(
        lookup(
            addresses,
            returning_customers.withColumn("segment", F.lit(RETURNING)),
            "customer_id",
        ).fillna(NEW)
    )
    holdout_orders = filter_not_null(
        load_input(spark, holdout_path, schemas.ORDERS, _RECOMMENDATION_KEY),
        *_RECOMMENDATION_KEY,
    ).select(_RECOMMENDATION_KEY)

    rejection_reason = F.when(F.col("is_malformed"), "malformed").when(
        F.isnull("segment"), "no_such_request"
    )
    lines = materialize(
        lines.join(broadcast_if_small(requests), ADDRESS, "left").withColumn(
            "reason", rejection_reason
        )
    )
    quarantine = filter_not_null(lines, "reason").select(
        "submission", "file_name", "line_number", "reason", "line_text"
    )
    outcomes = materialize(
        _compute_outcomes(
            list(submissions),
            requests,
            lines.filter(F.isnull("reason")),
            holdout_orders,
        )
    )
    unanswered = outcomes.filter("n_recommended = 0").select(
        "submission", *ADDRESS, "segment"
    )

    with versions.publish(
        spark, output, source={"submissions": dict(submissions), "orders": holdout_path}
    ) as folder:
        run_concurrently(
            spark,
            lambda: write_table_csv(
                _aggregate_scores(list(submissions), outcomes), f"{folder}/{SCORES}"
            ),
            lambda: quarantine.write.parquet(table_path(folder, QUARANTINE)),
            lambda: unanswered.write.parquet(table_path(folder, UNANSWERED)),
        )
    return folder


def read_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Read the scores, one row per submission and segment, from a folder returned by :func:`run_scoring`."""
    return read_table_csv(spark, f"{folder}/{SCORES}")


def _compute_outcomes(
    submission_names: list[str],
    requests: DataFrame,
    recommendations: DataFrame,
    holdout_orders: DataFrame,
) -> DataFrame:
    """Count the distinct vendors recommended, ordered from, and both, per submission and request."""
    submission_col = F.explode(F.lit(submission_names)).alias("submission")
    tagged_dfs = [
        filter_not_null(recommendations, "vendor_id").select(
            "submission", *_RECOMMENDATION_KEY, F.lit(True).alias("is_answer")
        ),
        holdout_orders.select(
            submission_col, *_RECOMMENDATION_KEY, F.lit(False).alias("is_answer")
        ),
    ]
    counts = (
        union_all(tagged_dfs)
        .groupBy("submission", *_RECOMMENDATION_KEY)
        .agg(
            F.bool_or("is_answer").alias("recommended"),
            F.bool_or(~F.col("is_answer")).alias("ordered"),
        )
        .groupBy("submission", *ADDRESS)
        .agg(
            F.count_if("recommended").alias("n_recommended"),
            F.count_if("ordered").alias("n_ordered"),
            F.count_if(F.col("recommended") & F.col("ordered")).alias("n_correct"),
        )
    )
    return (
        requests.select(submission_col, *ADDRESS, "segment")
        .join(counts, ["submission", *ADDRESS], "left")
        .fillna(0)
    )


def _aggregate_scores(submission_names: list[str], outcomes: DataFrame) -> DataFrame:
    has_orders = F.col("n_ordered") > 0
    sum_columns = ("n_recommended", "n_ordered", "n_correct")
    group_keys = product(submission_names, (NEW, RETURNING, EVERYONE))
    all_groups = create_literal_table(
        outcomes.sparkSession, group_keys, "submission string, segment string"
    )
    return (
        union_all(
            [
                outcomes.withColumn(
                    "segment", F.explode(F.array("segment", F.lit(EVERYONE)))
                ),
                all_groups,
            ]
        )
        .groupBy("submission", "segment")
        .agg(
            F.count("customer_id").alias("n_requests"),
            F.count_if(F.col("n_recommended") > 0).alias("n_answered"),
            F.count_if(has_orders).alias("n_cases"),
            *[
                sum_or_zero(F.when(has_orders, F.col(name))).alias(name)
                for name in sum_columns
            ],
            F.try_divide(
                F.count_if(F.col("n_correct") > 0), F.count_if(has_orders)
            ).alias("hit_rate"),
        )
        .withColumns(
            {
                "precision": F.try_divide("n_correct", "n_recommended"),
                "recall": F.try_divide("n_correct", "n_ordered"),
                "f1": F.try_divide(
                    2 * F.col("n_correct"), F.col("n_recommended") + F.col("n_ordered")
                ),
            }
        )
    )
