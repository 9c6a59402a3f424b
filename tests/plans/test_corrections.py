from datetime import datetime, timezone

import pytest

from dishlane.plans.corrections import OrderStore, split_feed_into_batches
from dishlane.plans.expected_sql import INTERACTION_MATRIX_REFRESH, ORDER_UPSERT
from dishlane.sources import schemas, versions
from dishlane.sources.inputs import read_table
from dishlane.sources.upserts import UpsertTable
from tests.support import assert_matches_sql, assert_rows, make_df


def open_store(spark, data_dir, store_dir):
    store = OrderStore(spark, str(store_dir))
    store.start(read_table(spark, data_dir, "train_orders"), with_matrix=True)
    return store


def assert_up_to_date(store, data_dir):
    assert_matches_sql(store.orders(), data_dir, ORDER_UPSERT)
    assert_matches_sql(store.interactions(), data_dir, INTERACTION_MATRIX_REFRESH)


def test_apply_handles_out_of_order_and_replayed_batches(spark, awkward_dir, tmp_path):
    store = open_store(spark, awkward_dir, tmp_path)
    feed = read_table(spark, awkward_dir, "order_updates")
    batches = list(split_feed_into_batches(feed, 3))
    assert sum(batch.count() for batch in batches) == feed.count()
    for batch in [*reversed(batches), batches[1]]:
        store.apply(batch)
    assert_up_to_date(store, awkward_dir)


def test_rerun_recovers_from_failure_between_table_upserts(
    spark, awkward_dir, tmp_path, monkeypatch
):
    store = open_store(spark, awkward_dir, tmp_path)
    feed = read_table(spark, awkward_dir, "order_updates")
    initial_orders = store.orders()
    original_upsert = UpsertTable.upsert

    def fail_on_orders_upsert(table, changes):
        if table.folder.endswith("orders"):
            raise RuntimeError("stopped")
        original_upsert(table, changes)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(UpsertTable, "upsert", fail_on_orders_upsert)
        store.apply(feed)
    assert_rows(store.orders(), initial_orders)

    store = open_store(spark, awkward_dir, tmp_path)
    store.apply(feed)
    assert_up_to_date(store, awkward_dir)


def test_apply_writes_only_affected_pairs_and_refreshes_all_scores(spark, tmp_path):
    def make_order(order_id, customer_id, vendor_id, grand_total):
        return dict(
            order_id=order_id,
            customer_id=customer_id,
            vendor_id=vendor_id,
            grand_total=grand_total,
        )

    store = OrderStore(spark, str(tmp_path))
    store.start(
        make_df(
            spark,
            [make_order(1, "A", 10, 10.0), make_order(2, "B", 10, 10.0)],
            schemas.ORDERS,
        ),
        with_matrix=True,
    )
    order_update = make_order(1, "A", 20, 30.0) | {
        "update_id": 1,
        "updated_at": datetime(2024, 10, 16, tzinfo=timezone.utc),
    }
    store.apply(make_df(spark, [order_update], schemas.ORDER_UPDATES))

    scores = store.interactions().select(
        "customer_id", "vendor_id", "interaction_score"
    )
    assert_rows(scores, [("A", 20, 0.7), ("B", 10, 0.5)])
    written_pairs = spark.read.parquet(
        versions.current_path(spark, f"{tmp_path}/pairs")
    )
    assert_rows(
        written_pairs.select("customer_id", "vendor_id", "order_count"),
        [("A", 10, None), ("A", 20, 1)],
    )


def test_apply_does_not_read_stored_orders_when_matrix_is_disabled(
    spark, awkward_dir, tmp_path, monkeypatch
):
    store = OrderStore(spark, str(tmp_path))
    store.start(read_table(spark, awkward_dir, "train_orders"))
    batches = list(
        split_feed_into_batches(read_table(spark, awkward_dir, "order_updates"), 3)
    )
    with monkeypatch.context() as patch:
        patch.delattr(UpsertTable, "_rows")
        for batch in [*reversed(batches), batches[1]]:
            store.apply(batch)
    assert_matches_sql(store.orders(), awkward_dir, ORDER_UPSERT)
