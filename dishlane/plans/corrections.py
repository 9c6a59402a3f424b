"""Upsert a change feed of corrected and late-arriving orders into the stored orders and interaction matrix."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishlane.features.interactions import (
    PAIR_KEYS,
    aggregate_pair_totals,
    with_interaction_score,
)
from dishlane.operators.frames import filter_not_null, union_all
from dishlane.operators.ranking import first_per_group
from dishlane.runtime import run_concurrently, materialize
from dishlane.sources import schemas
from dishlane.sources.upserts import ROWS_PER_FILE, UpsertTable

_VERSION_COLUMNS = ["updated_at", "update_id"]
_ENTRY_KEY = [*PAIR_KEYS, "order_id"]


def get_latest_versions(df: DataFrame) -> DataFrame:
    """Return each order's latest version, regardless of arrival order. Unversioned original rows rank last."""
    return first_per_group(
        df, ["order_id"], [F.desc_nulls_last(name) for name in _VERSION_COLUMNS]
    )


def split_feed_into_batches(feed: DataFrame, n_batches: int) -> Iterator[DataFrame]:
    """Split the feed into consecutive ranges of ``update_id``, which reflects arrival order."""
    min_id, max_id = feed.agg(F.min("update_id"), F.max("update_id")).first()
    if min_id is not None:
        step = (max_id - min_id) // n_batches + 1
        for start in range(min_id, max_id + 1, step):
            yield feed.filter(
                F.col("update_id").between(start, min(start + step - 1, max_id))
            )


class OrderStore:
    """The order table in ``base_dir``, optionally initialized with an incrementally maintained interaction matrix.

    Order versions are append-only and deduplicated on read, so appending a batch does not read the stored
    orders. Updating the matrix reads only the files, and writes only the pairs, affected by a batch. To support
    this, a ledger duplicates the few columns the matrix needs, sorted by pair. Updates are idempotent and may
    arrive out of order, so replaying the feed is enough to recover from an interruption.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, rows_per_file: int = ROWS_PER_FILE
    ):
        make_table = partial(
            UpsertTable, spark, indexed=True, rows_per_file=rows_per_file
        )
        self._orders = make_table(
            f"{base_dir}/orders", ["order_id"], newest_by=_VERSION_COLUMNS
        )
        self._ledger = make_table(
            f"{base_dir}/ledger", _ENTRY_KEY, deleted_if_null="is_current"
        )
        self._pairs = make_table(
            f"{base_dir}/pairs", PAIR_KEYS, deleted_if_null="order_count", indexed=False
        )

    def start(self, orders: DataFrame, with_matrix: bool = False) -> None:
        """Write the original orders and, optionally, their matrix. Existing tables are left unchanged."""
        if self._orders.exists():
            orders = self._orders.read()
        null_version = [
            F.lit(None).cast(schemas.ORDER_UPDATES[name].dataType).alias(name)
            for name in _VERSION_COLUMNS
        ]
        # Only matrix updates look up orders by key, so without the matrix the orders need no sorting.
        loads = [
            (
                replace(self._orders, indexed=with_matrix),
                orders.select(*schemas.ORDER_COLUMNS, *null_version),
            )
        ]
        if with_matrix:
            loads += [
                (self._ledger, _build_ledger_entries(orders)),
                (self._pairs, aggregate_pair_totals(orders)),
            ]
        writes = [
            partial(table.replace, df) for table, df in loads if not table.exists()
        ]
        run_concurrently(orders.sparkSession, *writes)

    def apply(self, updates: DataFrame) -> None:
        """Upsert a batch of new order versions, each a complete row."""
        versions = filter_not_null(updates, "order_id").select(
            *schemas.ORDER_COLUMNS, *_VERSION_COLUMNS
        )
        if self._pairs.exists():
            versions = materialize(get_latest_versions(versions))
            # Update the matrix before the orders, so that a retry can still find each order's previous pair.
            self._recount(
                materialize(
                    union_all(
                        [self._orders.lookup(versions.select("order_id")), versions]
                    )
                )
            )
        self._orders.upsert(versions)

    def orders(self) -> DataFrame:
        """Return the current orders, with ``update_id`` set for those that were updated."""
        return self._orders.read().drop("updated_at")

    def interactions(self) -> DataFrame:
        """Return the current matrix. Scores are computed on read because a new maximum spend changes them all."""
        return with_interaction_score(materialize(self._pairs.read()))

    def _recount(self, versions: DataFrame) -> None:
        """Update the ledger and re-aggregate the orders' old and new pairs. Pairs with no orders are deleted."""
        entry_keys = filter_not_null(versions, *PAIR_KEYS).select(_ENTRY_KEY).distinct()
        self._ledger.upsert(
            entry_keys.join(
                _build_ledger_entries(get_latest_versions(versions)), _ENTRY_KEY, "left"
            )
        )
        affected = materialize(entry_keys.select(PAIR_KEYS).distinct())
        self._pairs.upsert(
            affected.join(
                aggregate_pair_totals(self._ledger.lookup(affected)), PAIR_KEYS, "left"
            )
        )


def _build_ledger_entries(orders: DataFrame) -> DataFrame:
    measures = ["grand_total", "is_favorite", "vendor_rating"]
    return filter_not_null(orders, *PAIR_KEYS).select(
        *_ENTRY_KEY, *measures, F.lit(True).alias("is_current")
    )
