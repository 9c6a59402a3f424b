"""Customer feature tables: 40 numeric features built from accounts, locations and orders."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishlane.features import orders as order_features
from dishlane.features.cohorts import TEST, TRAIN, filter_cohort
from dishlane.features.customers import (
    CleaningRules,
    CustomerCleaner,
    fit_category_codes,
    with_category_codes,
)
from dishlane.features.locations import LocationModel, build_location_features
from dishlane.operators.encoding import LabelEncoder
from dishlane.operators.frames import estimate_hot_keys
from dishlane.operators.joins import lookup
from dishlane.operators.scaling import Standardizer
from dishlane.runtime import run_concurrently, materialize
from dishlane.sources import feature_store, storage
from dishlane.sources.csv_files import write_table_csv

ORDER_FEATURES = {**order_features.STATISTICS, **order_features.HABITS}

FEATURES = {
    "age_clean": "double",
    "is_verified": "int",
    "is_active": "int",
    "account_age_days": "double",
    "num_locations": "bigint",
    "max_location_num": "int",
    "primary_cluster": "int",
    "avg_latitude": "double",
    "avg_longitude": "double",
    "pct_home": "double",
    "pct_work": "double",
    "pct_other": "double",
    "pct_unknown": "double",
    **ORDER_FEATURES,
    "gender_encoded": "int",
    "age_group_encoded": "int",
}

# These stay null because 0 would be read as a real age, age group or coordinate.
_NEVER_FILLED = (
    "age_clean",
    "age_group_encoded",
    "account_age_days",
    "avg_latitude",
    "avg_longitude",
)

_KEY = ["dataset", "customer_id"]

# Approximate account row count at which an id becomes a hot key, too large for a single task.
MAX_ACCOUNTS_PER_ID = 250_000


@dataclass(frozen=True)
class CustomerModel:
    """Fitted preprocessing state that transforms accounts and locations into features."""

    cleaner: CustomerCleaner
    codes: LabelEncoder
    locations: LocationModel

    @classmethod
    def fit(
        cls,
        customers: DataFrame,
        locations: DataFrame,
        rules: CleaningRules = CleaningRules(),
        clustered: bool = True,
    ) -> CustomerModel:
        """Fit medians, bounds and clusters on the union of both cohorts, and the label encoder on train only."""

        def fit_accounts() -> tuple[CustomerCleaner, LabelEncoder]:
            cleaner = CustomerCleaner.fit(customers, rules)
            return cleaner, fit_category_codes(
                cleaner.transform(filter_cohort(customers, TRAIN))
            )

        account_models, location_model = run_concurrently(
            customers.sparkSession,
            fit_accounts,
            partial(LocationModel.fit, locations, clustered),
        )
        return cls(*account_models, location_model)

    def transform(
        self,
        customers: DataFrame,
        locations: DataFrame,
        history: DataFrame | None = None,
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Return the ``keep`` columns, ``dataset``, ``customer_id`` and unscaled ``FEATURES`` for every customer row.

        Order ``history`` is joined to train rows only. Test rows are cold-start, with all order features set to 0.
        """
        accounts = with_category_codes(self.cleaner.transform(customers), self.codes)
        accounts = accounts.select(
            *keep, *_KEY, *[name for name in FEATURES if name in accounts.columns]
        )
        location_features_df = build_location_features(locations, self.locations)
        if history is None:
            joined_df = lookup(accounts, location_features_df, _KEY).withColumns(
                dict.fromkeys(ORDER_FEATURES, F.lit(0))
            )
        else:
            joined_df = _join_locations_and_history(
                accounts, location_features_df, history
            )
        typed_df = joined_df.select(
            *keep, *_KEY, *[F.col(name).cast(dtype) for name, dtype in FEATURES.items()]
        )
        return typed_df.fillna(
            0, [name for name in FEATURES if name not in _NEVER_FILLED]
        )


def _join_locations_and_history(
    accounts: DataFrame, places: DataFrame, history: DataFrame
) -> DataFrame:
    """Join the three tables with one shuffle each, unless a hot key has to be split across tasks."""
    # A literal cohort would be optimized out of the join key, reshuffling the other side by id alone.
    history = history.withColumn(
        "dataset", F.when(F.col("customer_id").isNotNull(), TRAIN)
    )
    if estimate_hot_keys(accounts, "customer_id", MAX_ACCOUNTS_PER_ID):
        # Join the two tables with unique keys first, leaving a single skewed join in which a hot key can be split.
        return accounts.join(places.join(history, _KEY, "full"), _KEY, "left")
    return accounts.join(places, _KEY, "left").join(history, _KEY, "left")


def build_customer_features(
    customers: DataFrame,
    locations: DataFrame,
    orders: DataFrame,
    rules: CleaningRules = CleaningRules(),
) -> tuple[DataFrame, CustomerModel]:
    """Return the unscaled features for the union of both cohorts, and the fitted model."""
    model, history = run_concurrently(
        customers.sparkSession,
        lambda: CustomerModel.fit(customers, locations, rules),
        lambda: order_features.compute_order_history(orders),
    )
    return model.transform(customers, locations, history), model


@dataclass(frozen=True)
class CustomerFeatures:
    """Unscaled features for both cohorts, with a scaler fitted on the train cohort."""

    unscaled: DataFrame
    model: CustomerModel
    scaler: Standardizer

    @classmethod
    def build(
        cls,
        customers: DataFrame,
        locations: DataFrame,
        orders: DataFrame,
        rules: CleaningRules = CleaningRules(),
    ) -> CustomerFeatures:
        """Build the features and fit the scaler. ``customers`` and ``locations`` are each a union of both cohorts."""
        features_df, model = build_customer_features(
            customers, locations, orders, rules
        )
        features_df = materialize(features_df)
        return cls(
            features_df,
            model,
            Standardizer.fit(filter_cohort(features_df, TRAIN), list(FEATURES)),
        )

    @property
    def scaled(self) -> DataFrame:
        return self.scaler.transform(self.unscaled)

    def write(self, output_dir: str) -> None:
        """Write each cohort's scaled table as CSV, and save the fitted state for reuse."""
        spark = self.unscaled.sparkSession
        scaled_df = self.scaled
        run_concurrently(
            spark,
            partial(
                write_table_csv,
                filter_cohort(scaled_df, TRAIN),
                f"{output_dir}/{feature_store.TRAIN_CUSTOMERS}",
            ),
            partial(
                write_table_csv,
                filter_cohort(scaled_df, TEST),
                f"{output_dir}/{feature_store.TEST_CUSTOMERS}",
            ),
            partial(self.write_fitted, output_dir),
        )

    def write_fitted(self, output_dir: str) -> None:
        """Save the fitted model and scaler needed to compute the same features for new customers."""
        storage.save_fitted_state(
            self.unscaled.sparkSession,
            f"{output_dir}/{feature_store.CUSTOMER_MODEL}",
            self.model,
        )
        storage.save_fitted_state(
            self.unscaled.sparkSession,
            f"{output_dir}/{feature_store.CUSTOMER_SCALER}",
            self.scaler,
        )
