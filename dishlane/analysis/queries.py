"""Analysis queries over a data directory. Artifacts are written to ``output``, by default a new scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dishlane.analysis import reach, segments, tags
from dishlane.features.cohorts import TRAIN, filter_cohort, read_cohorts
from dishlane.features.customers import clean_customers
from dishlane.features.orders import compute_order_statistics
from dishlane.operators.components import PrincipalComponents
from dishlane.runtime import materialize, new_output_path
from dishlane.sources import storage
from dishlane.sources.inputs import read_table


def customer_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the train customers' orders and spend by cleaned gender and age group."""
    cleaned_df = clean_customers(read_cohorts(spark, data_dir, "customers"))
    return segments.summarize_demographics(
        filter_cohort(cleaned_df, TRAIN), _orders(spark, data_dir)
    )


def customer_behavior_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster customers with orders into five k-means segments, and save the fitted scaler and centroids."""
    features_df = segments.build_behavior_features(_orders(spark, data_dir))
    model = segments.BehaviorSegments.fit(features_df)
    storage.save_fitted_state(
        spark,
        f"{output or new_output_path(spark, 'behavior-segments')}/model.json",
        model,
    )
    return model.assign(features_df)


def customer_principal_components(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the top five principal components of customer order statistics, and write each customer's scores."""
    # Exclude the two id columns, which are not numeric measures.
    stats_df = materialize(
        compute_order_statistics(_orders(spark, data_dir)).drop(
            "favorite_vendor", "primary_location"
        )
    )
    pca = PrincipalComponents.fit(stats_df, stats_df.drop("customer_id").columns, k=5)
    pca.scores(stats_df, "customer_id").write.parquet(
        output or new_output_path(spark, "component-scores")
    )
    return pca.describe(spark)


def tag_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vendor, order and customer counts, revenue and mean rating for each vendor tag."""
    return tags.compute_tag_performance(
        read_table(spark, data_dir, "vendor_catalog"), _orders(spark, data_dir)
    )


def customer_tag_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's affinity for the 20 most frequent tags."""
    return tags.compute_tag_affinity(
        read_table(spark, data_dir, "vendor_catalog"), _orders(spark, data_dir)
    )


def approx_vendor_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write monthly HLL sketches and use them to estimate each vendor's distinct customers per month and overall."""
    sketches_df = reach.build_monthly_sketches(_orders(spark, data_dir))
    path = output or new_output_path(spark, "monthly-reach")
    sketches_df.write.parquet(path)
    return reach.estimate_reach_by_month(
        spark.read.schema(sketches_df.schema).parquet(path)
    )


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_orders")
