"""Data quality checks for records that the feature jobs would silently drop, double count or scale incorrectly."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishlane.features.cohorts import COHORTS
from dishlane.functions.columns import named
from dishlane.functions.numeric import sum_or_zero
from dishlane.operators.frames import melt, combine_single_rows, union_all, value_counts
from dishlane.runtime import materialize
from dishlane.sources.inputs import Inputs
from dishlane.sources.schemas import ADDRESS

_CUSTOMER_KEY = ["customer_id"]

PRIMARY_KEYS = {
    "train_customers": _CUSTOMER_KEY,
    "test_customers": _CUSTOMER_KEY,
    "train_locations": ADDRESS,
    "test_locations": ADDRESS,
    "train_orders": ["order_id"],
}

# Table name -> check name -> (foreign key columns, parent table, parent key columns).
FOREIGN_KEYS = {
    "train_locations": {
        "unknown_customer": (_CUSTOMER_KEY, "train_customers", _CUSTOMER_KEY)
    },
    "test_locations": {
        "unknown_customer": (_CUSTOMER_KEY, "test_customers", _CUSTOMER_KEY)
    },
    "train_orders": {
        "unknown_customer": (_CUSTOMER_KEY, "train_customers", _CUSTOMER_KEY),
        "unknown_vendor": (["vendor_id"], "vendor_catalog", ["id"]),
        "unknown_location": (ADDRESS, "train_locations", ADDRESS),
    },
}

CUSTOMER_CATEGORIES = ("gender", "status", "verified", "language")
LOCATION_CATEGORIES = ("location_type",)
MISSING_LABEL = "(missing)"


def audit_keys(inputs: Inputs) -> DataFrame:
    """Count null keys, duplicate keys, duplicate rows and foreign key violations for each table."""
    tables = inputs.by_name()

    def audit_table(name: str) -> DataFrame:
        unmatched_counts = [
            _count_unmatched(
                tables[name], columns, tables[parent].select(parent_key), check
            )
            for check, (columns, parent, parent_key) in FOREIGN_KEYS.get(
                name, {}
            ).items()
        ]
        counts = combine_single_rows(
            _count_key_violations(tables[name], PRIMARY_KEYS[name]), *unmatched_counts
        )
        checks = {check: F.col(check) for check in counts.columns if check != "n_rows"}
        return melt(counts, checks, "check_name", "n_failed", ["n_rows"]).withColumn(
            "table_name", F.lit(name)
        )

    return union_all(map(audit_table, PRIMARY_KEYS)).select(
        "table_name", "check_name", "n_rows", "n_failed"
    )


def _count_key_violations(df: DataFrame, key_columns: list[str]) -> DataFrame:
    key_counts = (
        df.groupBy(*map(named, df.columns))
        .agg(F.count("*").alias("_copies"))
        .groupBy(key_columns)
        .agg(F.sum("_copies").alias("rows"), F.count("*").alias("variants"))
    )
    row_count = F.col("rows")
    has_null_key = reduce(or_, (F.col(name).isNull() for name in key_columns))
    return key_counts.agg(
        sum_or_zero(row_count).alias("n_rows"),
        sum_or_zero(F.when(has_null_key, row_count)).alias("null_key"),
        sum_or_zero(F.when(~has_null_key, row_count - 1)).alias("repeated_key"),
        sum_or_zero(row_count - F.col("variants")).alias("repeated_row"),
    )


def _count_unmatched(
    df: DataFrame, join_keys: list[str], parent_keys: DataFrame, check: str
) -> DataFrame:
    """Count rows with no matching parent key.

    Both sides are pre-aggregated to one row per key, so hot keys do not skew the join. An outer join is
    used because Spark may push an anti join below the aggregation, where it would run on the raw rows.
    """
    parents = value_counts(parent_keys.toDF(*join_keys), *join_keys, count="matches")
    n_unmatched = F.when(F.col("matches").isNull(), F.col("n"))
    return (
        value_counts(df, *join_keys)
        .join(parents, join_keys, "left")
        .agg(sum_or_zero(n_unmatched).alias(check))
    )


def category_drift(customers: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute each raw category's train and test shares, and the total variation distance per feature.

    Both inputs must contain the union of the two cohorts.
    """

    def unpivot(df: DataFrame, features: tuple[str, ...]) -> DataFrame:
        labels = {
            name: F.coalesce(F.col(name).cast("string"), F.lit(MISSING_LABEL))
            for name in features
        }
        return melt(df, labels, "feature", "feature_value", ["dataset"])

    counts = materialize(
        union_all(
            [
                unpivot(customers, CUSTOMER_CATEGORIES),
                unpivot(locations, LOCATION_CATEGORIES),
            ]
        )
        .groupBy("feature", "feature_value")
        .agg(
            *[
                F.count_if(F.col("dataset") == cohort).alias(f"n_{cohort}")
                for cohort in COHORTS
            ]
        )
    )
    # Free text has unbounded cardinality, so join the per-feature totals back instead of using a window.
    totals = counts.groupBy("feature").agg(
        *[F.sum(f"n_{cohort}").alias(cohort) for cohort in COHORTS]
    )
    shares = (
        counts.join(F.broadcast(totals), "feature")
        .withColumns(
            {
                f"{cohort}_share": F.try_divide(f"n_{cohort}", cohort)
                for cohort in COHORTS
            }
        )
        .drop(*COHORTS)
    )
    share_diff = F.abs(F.col("train_share") - F.col("test_share"))
    return shares.join(
        F.broadcast(
            shares.groupBy("feature").agg((F.sum(share_diff) / 2).alias("drift"))
        ),
        "feature",
    )
