"""Streaming jobs for orders. Each micro-batch writes only changed rows, which are compacted periodically.

No watermark is set: late orders update past aggregates, and duplicates are detected however late they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DoubleType

from dishlane.features.interactions import (
    PAIR_KEYS,
    aggregate_pair_totals,
    with_interaction_score,
)
from dishlane.features.orders import NO_VENDOR, is_flag_set
from dishlane.features.vendors import popularity_score
from dishlane.functions.columns import get_columns_of_type
from dishlane.functions.numeric import stddev_or_zero, mean_or_zero, sum_or_zero
from dishlane.functions.times import MICROS_PER_HOUR, utc_date
from dishlane.operators.frames import filter_not_null, union_all
from dishlane.operators.ranking import with_percentile_ranks
from dishlane.runtime import materialize
from dishlane.sources import schemas
from dishlane.sources.upserts import UpsertTable
from dishlane.streaming.base import StreamJob, deduplicate_stream

ORDER_KEYS = ("order_id", "customer_id", "vendor_id")
LATE_AFTER_HOURS = 24


class OrderIntake(StreamJob):
    """Quarantines orders with a missing key, then deduplicates and appends the valid orders."""

    schema = schemas.ORDERS

    def sinks(self, df: DataFrame) -> dict[str, DataStreamWriter]:
        reason = F.concat_ws(
            ", ", *[F.when(F.col(key).isNull(), f"missing {key}") for key in ORDER_KEYS]
        )
        rejected = df.withColumn("reason", reason).filter(F.col("reason") != "")
        # State store keys are compared as bytes, so add 0.0 to normalize -0.0 to 0.0.
        normalized = {
            name: F.col(name) + 0.0 for name in get_columns_of_type(df, DoubleType)
        }
        accepted = deduplicate_stream(
            filter_not_null(df, *ORDER_KEYS)
            .withColumns(normalized)
            .select(schemas.ORDER_COLUMNS)
        )
        return {
            "orders": self._append(accepted, "orders"),
            "quarantine": self._append(rejected, "quarantine"),
        }

    def result(self) -> DataFrame:
        return self._appended("orders")

    def quarantine(self) -> DataFrame:
        return self._appended("quarantine")


class InteractionMatrixStream(StreamJob):
    """Maintains the customer-vendor matrix. Scores are computed on read because they all depend on the max spend."""

    schema = schemas.ORDERS

    @property
    def _table(self) -> UpsertTable:
        return UpsertTable(self.spark, f"{self.folder}/pairs", PAIR_KEYS)

    def sinks(self, df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"pairs": self._upsert(aggregate_pair_totals(df), self._table)}

    def result(self) -> DataFrame:
        return with_interaction_score(materialize(self._table.read()))


class DailyVendorOrders(StreamJob):
    """Maintains the order count, revenue and late-arrival count per vendor and UTC order date."""

    schema = schemas.ORDERS

    @property
    def _table(self) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.folder}/days", ["order_date", "vendor_id"]
        )

    def sinks(self, df: DataFrame) -> dict[str, DataStreamWriter]:
        delay_micros = F.unix_micros("received_at") - F.unix_micros("ordered_at")
        daily_totals = (
            filter_not_null(df, "vendor_id", "ordered_at")
            .groupBy(utc_date(F.col("ordered_at")).alias("order_date"), "vendor_id")
            .agg(
                F.count("order_id").alias("total_orders"),
                sum_or_zero("grand_total").alias("total_revenue"),
                F.count_if(delay_micros > LATE_AFTER_HOURS * MICROS_PER_HOUR).alias(
                    "n_late"
                ),
            )
        )
        return {"days": self._upsert(daily_totals, self._table)}

    def result(self) -> DataFrame:
        return self._table.read()


class VendorPopularityStream(StreamJob):
    """Maintains vendor popularity scores. Ranks are computed on read because any order can change all of them."""

    schema = schemas.ORDERS

    @property
    def _table(self) -> UpsertTable:
        return UpsertTable(self.spark, f"{self.folder}/vendors", ["vendor_id"])

    def sinks(self, df: DataFrame) -> dict[str, DataStreamWriter]:
        vendor_totals = (
            union_all(
                [
                    filter_not_null(df, "vendor_id"),
                    _deduplicate_customer_vendor_pairs(df),
                ]
            )
            .groupBy("vendor_id")
            .agg(
                F.count("order_id").alias("total_orders"),
                F.count("first_meeting").alias("unique_customers"),
                F.count_if(is_flag_set("is_favorite")).alias("total_favorites"),
                sum_or_zero("grand_total").alias("total_revenue"),
            )
            .withColumn("popularity_score", popularity_score())
        )
        return {"vendors": self._upsert(vendor_totals, self._table)}

    def result(self) -> DataFrame:
        return with_percentile_ranks(
            materialize(self._table.read()), {"order_rank": F.col("total_orders")}
        )


class CustomerOrderStatsStream(StreamJob):
    """Maintains the main order features for each customer.

    A single aggregation runs at two grains, customer and customer-vendor pair, so no state entry grows
    with a customer's vendor count. The favorite vendor is derived from the stored pairs on read.
    """

    schema = schemas.ORDERS

    @property
    def _table(self) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.folder}/customers", [*PAIR_KEYS, "is_pair"]
        )

    def sinks(self, df: DataFrame) -> dict[str, DataStreamWriter]:
        customer_rows = union_all(
            [filter_not_null(df, "customer_id"), _deduplicate_customer_vendor_pairs(df)]
        ).drop("vendor_id")
        n_order_rows = F.count_if(F.col("first_meeting").isNull())
        features = F.struct(
            F.count("order_id").alias("total_orders"),
            sum_or_zero("grand_total").alias("total_spent"),
            mean_or_zero("grand_total").alias("avg_order_value"),
            stddev_or_zero("grand_total").alias("std_order_value"),
            F.count("first_meeting").alias("unique_vendors"),
            F.try_divide(F.count_if(is_flag_set("is_favorite")), n_order_rows).alias(
                "favorite_rate"
            ),
        )
        totals = (
            union_all(
                [customer_rows, filter_not_null(df, *PAIR_KEYS).select(PAIR_KEYS)]
            )
            .groupBy(PAIR_KEYS)
            .agg(F.count("*").alias("n_rows"), features.alias("features"))
            .withColumn("is_pair", F.col("vendor_id").isNotNull())
            .fillna({"vendor_id": NO_VENDOR})
        )
        return {"customers": self._upsert(totals, self._table)}

    def result(self) -> DataFrame:
        is_pair = F.col("is_pair")
        top_pair = F.min(F.when(is_pair, F.struct(-F.col("n_rows"), "vendor_id")))
        customers = (
            self._table.read()
            .groupBy("customer_id")
            .agg(
                F.max(F.when(~is_pair, F.col("features"))).alias("features"),
                F.coalesce(top_pair["vendor_id"], F.lit(NO_VENDOR)).alias(
                    "favorite_vendor"
                ),
            )
            .select("customer_id", "features.*", "favorite_vendor")
        )
        return customers.select(
            *customers.drop("favorite_rate").columns, "favorite_rate"
        )


def _deduplicate_customer_vendor_pairs(orders: DataFrame) -> DataFrame:
    """Emit each customer-vendor pair on its first occurrence. Counting these rows gives exact distinct counts."""
    return deduplicate_stream(
        filter_not_null(orders, *PAIR_KEYS).select(PAIR_KEYS)
    ).withColumn("first_meeting", F.lit(True))
