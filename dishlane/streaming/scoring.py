"""Streaming jobs that score each row independently, using state fitted once on the training set."""

from __future__ import annotations

from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from dishlane.features.customers import CLEAN_COLUMNS, CustomerCleaner
from dishlane.features.locations import COORDINATES, LocationModel
from dishlane.recommend.popularity import customer_favorites, most_ordered_vendor
from dishlane.sources import schemas, versions
from dishlane.streaming.base import StreamJob


class ScoringJob(StreamJob):
    """Base class for jobs that fit on ``train`` during the first run and reuse the saved state on restart."""

    train_schema: ClassVar[StructType]

    def __init__(self, spark: SparkSession, folder: str, train: DataFrame):
        super().__init__(spark, folder)
        self.train = train


class CustomerCleaningStream(ScoringJob):
    """Cleans incoming customers using medians from the training set."""

    schema = train_schema = schemas.CUSTOMERS

    def sinks(self, df: DataFrame) -> dict[str, DataStreamWriter]:
        cleaner = self._fitted_once(
            CustomerCleaner, lambda: CustomerCleaner.fit(self.train)
        )
        cleaned_df = (
            cleaner.transform(df).select("customer_id", *CLEAN_COLUMNS).drop("age")
        )
        return {"customers": self._append(cleaned_df, "customers")}

    def result(self) -> DataFrame:
        return self._appended("customers")


class LocationClusterStream(ScoringJob):
    """Assigns incoming locations to the clusters fitted on the training set."""

    schema = train_schema = schemas.LOCATIONS

    def sinks(self, df: DataFrame) -> dict[str, DataStreamWriter]:
        model = self._fitted_once(LocationModel, lambda: LocationModel.fit(self.train))
        return {
            "locations": self._append(
                model.assign(df.select(*schemas.ADDRESS, *COORDINATES)), "locations"
            )
        }

    def result(self) -> DataFrame:
        return self._appended("locations")


class RequestStream(ScoringJob):
    """Recommends the customer's favorite vendor from the training orders, falling back to the most ordered vendor."""

    schema = schemas.LOCATIONS
    train_schema = schemas.ORDERS

    def sinks(self, df: DataFrame) -> dict[str, DataStreamWriter]:
        folder = f"{self.folder}/favorites"
        if versions.get_current_version(self.spark, folder) is None:
            with versions.publish(
                self.spark, folder, most_ordered=most_ordered_vendor(self.train)
            ) as path:
                customer_favorites(self.train).write.parquet(path)
        version = versions.get_current_version(self.spark, folder)
        recommendations = df.join(
            self.spark.read.parquet(version.path), "customer_id", "left"
        ).select(
            *schemas.ADDRESS,
            F.coalesce("vendor_id", F.lit(version.facts["most_ordered"])).alias(
                "vendor_id"
            ),
            F.col("vendor_id").isNull().alias("is_cold_start"),
        )
        return {"answers": self._append(recommendations, "answers")}

    def result(self) -> DataFrame:
        return self._appended("answers")
