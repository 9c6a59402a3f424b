"""Feature tests on small inputs with hand-computed expected values."""

import pytest
from pyspark.errors import PySparkException

from dishlane.features import customers, interactions, locations, orders
from dishlane.features.assembly import CustomerModel
from dishlane.features.cohorts import tag_cohort
from dishlane.operators.kmeans import Centers
from dishlane.sources import schemas
from tests.support import assert_rows, make_df

ORDER_FIELDS = (
    "order_id",
    "customer_id",
    "vendor_id",
    "grand_total",
    "vendor_rating",
    "is_favorite",
    "is_rated",
)


def make_orders_df(spark, *rows):
    return make_df(
        spark, [dict(zip(ORDER_FIELDS, row)) for row in rows], schemas.ORDERS
    )


@pytest.fixture(scope="module")
def five_orders(spark):
    return make_orders_df(
        spark,
        (1, "A", 10, 10.0, 5.0, "Yes", "Yes"),
        (2, "A", 10, 30.0, None, None, "No"),
        (3, "A", 20, 20.0, 3.0, "No", "Yes"),
        (4, "B", 20, 8.0, None, "No", "No"),
        (5, "B", 30, None, None, None, "No"),
    )


def clean_customer_values(
    spark, input_col, values, output_col, rules=customers.CleaningRules()
):
    customers_df = make_df(
        spark, [{input_col: value} for value in values], schemas.CUSTOMERS
    )
    return [
        row[output_col]
        for row in customers.clean_customers(customers_df, rules).collect()
    ]


def test_gender_mapping_matches_exactly_and_is_configurable(spark):
    values = ["male", "Female", "female", "?????", None]
    assert clean_customer_values(spark, "gender", values, "gender_clean") == [
        "Male",
        "Female",
        "Unknown",
        "Unknown",
        "Unknown",
    ]
    rules = customers.CleaningRules(genders={"female": "Female"})
    assert clean_customer_values(
        spark, "gender", values[2:4], "gender_clean", rules
    ) == ["Female", "Unknown"]


def test_ages_are_clamped_before_median_imputation(spark):
    assert clean_customer_values(
        spark, "dob", [2020.0, 2000.0, 1990.0, 1.0, None], "age_clean"
    ) == [13, 25, 35, 100, 30]
    assert clean_customer_values(spark, "dob", [None], "age_group") == [None]


def test_account_ages_are_clamped_after_median_imputation(spark):
    timestamps = [
        "2024-10-13 10:00:00",
        "2024-10-15 10:00:00",
        "2000-01-01 00:00:00",
        "junk",
    ]
    assert clean_customer_values(
        spark, "created_at", timestamps, "account_age_days"
    ) == [1, 0, 3650, 1]
    assert clean_customer_values(
        spark, "created_at", timestamps[1:], "account_age_days"
    ) == [0, 3650, 3650]


def test_label_unseen_in_training_raises(spark):
    train, test = customers.clean_cohorts(
        *[
            make_df(spark, [{"gender": gender, "dob": 1990.0}], schemas.CUSTOMERS)
            for gender in ("Male", "Female")
        ]
    )
    assert "dataset" not in train.columns
    with pytest.raises(PySparkException, match="Unseen label in gender_clean: Female"):
        customers.with_category_codes(
            test, customers.fit_category_codes(train)
        ).collect()


def test_trimming_includes_both_bounds(spark):
    rows = [{"latitude": float(n), "longitude": float(n)} for n in range(101)] + [{}]
    locations_df = make_df(spark, rows, schemas.LOCATIONS)
    trimmed_df = locations.trim_locations(
        locations_df, locations.CoordinateBounds.fit(locations_df)
    )
    assert_rows(
        trimmed_df.select("latitude", "location_type_clean"),
        [(float(n), "Unknown") for n in range(1, 100)],
    )


def test_cluster_count():
    assert [locations.choose_cluster_count(n) for n in (900, 7_500, 40_000)] == [
        5,
        7,
        15,
    ]


def test_location_features(spark):
    bounds = locations.CoordinateBounds([0.0, 10.0], [0.0, 10.0])
    model = locations.LocationModel(
        bounds, Centers(locations.COORDINATES, [[0.0, 0.0], [4.0, 4.0], [8.0, 8.0]]), 3
    )
    rows = [
        ("A", 0, "Home", 8.0, 8.0),
        ("A", 5, "Home", 8.0, 8.0),
        ("A", None, "Work", 4.0, 4.0),
    ]
    rows += [
        ("A", 1, None, 4.0, 4.0),
        ("A", 9, "Other", 50.0, 4.0),
        (None, 0, "Home", 1.0, 1.0),
    ]
    features = locations.build_location_features(
        tag_cohort(make_df(spark, rows, schemas.LOCATIONS), "train"), model
    )
    assert_rows(features, [("train", "A", 3, 5, 1, 6.0, 6.0, 0.5, 0.25, 0.0, 0.25)])


def test_order_history(five_orders):
    history = orders.compute_order_history(five_orders)
    statistics = history.select(
        "customer_id",
        "total_orders",
        "total_spent",
        "std_order_value",
        "favorite_vendor",
    )
    assert_rows(statistics, [("A", 3, 60.0, 10.0, 10), ("B", 2, 8.0, 0.0, 20)])
    expected_habits = [
        ("A", 1.0, 10 / 7, 1, 1.0, 1, 1 / 3, 2 / 3),
        ("B", 2 / 3, 4 / 7, 0, 2 / 3, 0, 0.0, 0.0),
    ]
    assert_rows(history.select("customer_id", *orders.HABITS), expected_habits)


def test_interaction_scores(five_orders):
    scores = interactions.build_interactions(five_orders).select(
        *interactions.PAIR_KEYS, "interaction_score"
    )
    assert_rows(
        scores, [("A", 10, 1.4), ("A", 20, 0.61), ("B", 20, 0.46), ("B", 30, 0.4)]
    )


def test_division_by_zero_returns_null(spark):
    zero_value_orders = make_orders_df(
        spark, (None, "A", 10, 0.0), (None, "B", 20, None)
    )
    ranks = interactions.rank_vendors(
        interactions.build_interactions(zero_value_orders)
    )
    assert_rows(
        ranks.select("interaction_score", "popularity_rank", "quality_score"),
        [(None, 0.75, None)] * 2,
    )
    assert_rows(
        orders.compute_order_habits(zero_value_orders).select(
            "order_frequency", "avg_order_value_normalized"
        ),
        [(None, None)] * 2,
    )


def test_encoded_age_group_is_null_when_all_birth_years_are_missing(spark):
    customers_df = tag_cohort(
        make_df(spark, [{"customer_id": "A"}], schemas.CUSTOMERS), "train"
    )
    locations_df = tag_cohort(make_df(spark, [], schemas.LOCATIONS), "train")
    features = CustomerModel.fit(customers_df, locations_df).transform(
        customers_df, locations_df
    )
    assert_rows(
        features.select("age_group_encoded", "gender_encoded", "num_locations"),
        [(None, 0, 0)],
    )
