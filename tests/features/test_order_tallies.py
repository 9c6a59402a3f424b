from dishlane.features.interactions import (
    PAIR_KEYS,
    aggregate_pair_totals,
    pair_totals_from_aggregates,
)
from dishlane.features.orders import preaggregate_orders
from dishlane.runtime import materialize
from dishlane.sources.inputs import read_table
from tests.support import assert_rows
from tests.test_plans import get_query_plan


def test_preaggregates_are_unique_per_pair_and_yield_totals_without_shuffle(
    spark, awkward_dir
):
    orders = read_table(spark, awkward_dir, "train_orders")
    aggregates = materialize(preaggregate_orders(orders))
    assert "Exchange" not in get_query_plan(pair_totals_from_aggregates(aggregates))
    assert_rows(aggregates.select(PAIR_KEYS), orders.select(PAIR_KEYS).distinct())
    assert_rows(pair_totals_from_aggregates(aggregates), aggregate_pair_totals(orders))
    assert (
        pair_totals_from_aggregates(aggregates).dtypes
        == aggregate_pair_totals(orders).dtypes
    )
