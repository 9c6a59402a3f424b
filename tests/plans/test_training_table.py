from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from dishlane import cli
from dishlane.features.point_in_time import build_point_in_time_features
from dishlane.plans.expected_sql import POINT_IN_TIME_FEATURES
from dishlane.plans.training_table import read_training_table, run_training_table
from dishlane.sources import schemas
from dishlane.sources.errors import InputError
from dishlane.sources.inputs import read_table
from tests.support import assert_matches_sql, assert_rows, make_df


def day(day_of_month):
    return day_of_month and datetime(2024, 3, day_of_month, tzinfo=timezone.utc)


def test_features_include_only_orders_already_placed_and_received(spark):
    def make_order(order_id, ordered_day, received_day, customer_id="007"):
        timestamps = dict(ordered_at=day(ordered_day), received_at=day(received_day))
        return dict(
            order_id=order_id,
            customer_id=customer_id,
            vendor_id=5,
            grand_total=10.0**order_id,
            **timestamps,
        )

    late = make_order(0, 1, 6)
    undated = make_order(1, None, 2)
    early = make_order(2, 6, 1)
    anonymous = make_order(3, 3, 3, None)
    orders = make_df(
        spark,
        [late, undated, early, anonymous, make_order(4, 3, 3), make_order(5, 7, 7)],
        schemas.ORDERS,
    )
    features = build_point_in_time_features(orders).select(
        "order_id", "pair_spent", "vendor_spent", "vendor_customers"
    )
    assert_rows(
        features,
        [
            (0, 0.0, 0.0, 0),
            (4, 10.0, 10.0, 1),
            (2, 10010.0, 11010.0, 1),
            (5, 10111.0, 11111.0, 1),
        ],
    )


def test_future_records_do_not_leak_into_features(spark, tiny_dir):
    orders = read_table(spark, tiny_dir, "train_orders")
    is_future = F.col("received_at") >= day(15)
    overrides = {"grand_total": 999.0, "vendor_rating": 1.0, "is_favorite": "Yes"}
    modified = orders.withColumns(
        {
            name: F.when(is_future, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )
    before, after = (
        build_point_in_time_features(df).filter(F.col("ordered_at") <= day(15))
        for df in (orders, modified)
    )
    assert_rows(after, before)


def test_job_replaces_existing_training_table(spark, tiny_dir, empty_dir, tmp_path):
    run_training_table(spark, f"{empty_dir}/train_orders.parquet", str(tmp_path))
    cli.main(
        [
            "history",
            "--orders",
            f"{tiny_dir}/train_orders.parquet",
            "--output",
            str(tmp_path),
        ],
        spark,
    )
    assert_matches_sql(
        read_training_table(spark, str(tmp_path)), tiny_dir, POINT_IN_TIME_FEATURES
    )


def test_job_rejects_orders_without_received_at_column(spark, tiny_dir, tmp_path):
    with pytest.raises(InputError, match="received_at"):
        run_training_table(spark, f"{tiny_dir}/test_orders.parquet", str(tmp_path))
