from dishlane.features import expected_sql, orders, queries
from dishlane.sources import schemas
from tests.support import assert_matches_sql, assert_rows, make_df
from tests.test_plans import get_query_plan

ORDERS = schemas.TABLES["train_orders"]


def test_large_order_table_is_aggregated_in_one_shuffle(spark, data_dir, monkeypatch):
    monkeypatch.setattr(
        orders,
        "ORDERS_PER_TASK",
        queries.read_table(spark, data_dir, "train_orders").count() // 2,
    )
    statistics = queries.customer_order_stats(spark, data_dir)
    assert get_query_plan(statistics).count("- Exchange") == 1
    assert_matches_sql(statistics, data_dir, expected_sql.CUSTOMER_ORDER_STATS)
    assert_matches_sql(
        queries.customer_order_habits(spark, data_dir),
        data_dir,
        expected_sql.CUSTOMER_ORDER_HABITS,
    )


def test_hot_customer_orders_are_not_shuffled_to_one_task(spark, monkeypatch):
    rows = [
        {"customer_id": "busy", "order_id": n, "vendor_id": n % 7, "grand_total": n / 4}
        for n in range(90)
    ]
    rows += [
        {"customer_id": "steady", "vendor_id": 2**62 - n, "grand_total": 0.1}
        for n in range(3)
    ]
    orders_df = make_df(
        spark, [*rows, {"customer_id": "blank"}, *[{"order_id": 1}] * 50], ORDERS
    )
    expected = orders.compute_order_statistics(orders_df)
    original_gathered = orders._gathered
    input_row_counts = []
    monkeypatch.setattr(orders, "ORDERS_PER_TASK", 80)
    monkeypatch.setattr(orders, "MAX_GATHERED_PER_CUSTOMER", 40)
    monkeypatch.setattr(
        orders,
        "_gathered",
        lambda df, n_tasks: input_row_counts.append(df.count())
        or original_gathered(df, n_tasks),
    )
    statistics = orders.compute_order_statistics(orders_df)
    assert input_row_counts == [4] and statistics.dtypes == expected.dtypes
    assert_rows(statistics, expected)
    assert statistics.filter("customer_id = 'steady'").first().std_order_value == 0
