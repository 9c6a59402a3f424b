"""Jobs that fit the customer preprocessing once and apply it to later deliveries without refitting."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishlane.features.assembly import FEATURES, CustomerFeatures, CustomerModel
from dishlane.features.cohorts import COHORTS, TEST, union_cohorts, tag_cohort
from dishlane.features.customers import CleaningRules
from dishlane.operators.scaling import Standardizer
from dishlane.plans.load import QUARANTINE
from dishlane.plans.preprocess import REQUIRED_COLUMNS
from dishlane.runtime import run_concurrently, materialize
from dishlane.sources import feature_store, schemas, storage, versions
from dishlane.sources.csv_files import write_table_csv
from dishlane.sources.delivery import LINEAGE_COLUMNS, Delivery
from dishlane.sources.errors import InputError
from dishlane.sources.inputs import load_input, table_path

NEW_TABLES = ("test_customers", "test_locations")


@dataclass(frozen=True)
class NewCustomerFeatures:
    """The published ``folder`` and its feature rows, with the lineage columns (source file and line) first."""

    folder: str
    rows: DataFrame


def run_fit(
    spark: SparkSession,
    paths: Mapping[str, str],
    output: str,
    rules: CleaningRules = CleaningRules(),
) -> str:
    """Publish the fitted customer state (medians, bounds, clusters, encodings, scaler) and return its folder."""

    def load_table(name: str) -> DataFrame:
        if name not in paths:
            raise InputError(f"No path was given for {name}")
        columns = REQUIRED_COLUMNS[name]
        return load_input(spark, paths[name], schemas.TABLES[name], columns).select(
            columns
        )

    unioned_dfs = [
        union_cohorts(*[load_table(f"{cohort}_{entity}") for cohort in COHORTS])
        for entity in ("customers", "locations")
    ]
    features = CustomerFeatures.build(*unioned_dfs, load_table("train_orders"), rules)
    return versions.publish_version(
        spark,
        output,
        features.write_fitted,
        {"inputs": dict(paths), "rules": asdict(rules)},
    )


def run_apply(state_path: str, lines: DataFrame, output: str) -> NewCustomerFeatures:
    """Publish scaled features for a delivery's new customers, and quarantine invalid customer and location lines.

    ``state_path`` is the output of :func:`run_fit` or the preprocessing job, and is never modified. Nothing is
    written if the fitted state is incomplete or a customer has a categorical label not seen during fitting.
    """
    spark = lines.sparkSession
    state_path = versions.current_path(spark, state_path)
    model, scaler = _load_state(spark, state_path)
    delivery = Delivery.parse(
        lines.filter(F.substring_index("file_name", "/", 1).isin(*NEW_TABLES))
    )
    unscaled = model.transform(
        *[tag_cohort(delivery.table(name), TEST) for name in NEW_TABLES],
        keep=LINEAGE_COLUMNS,
    )
    scaled = materialize(scaler.transform(unscaled).drop("dataset"))
    with versions.publish(spark, output, source={"state": state_path}) as folder:
        run_concurrently(
            spark,
            lambda: write_table_csv(
                scaled.drop(*LINEAGE_COLUMNS),
                f"{folder}/{feature_store.TEST_CUSTOMERS}",
            ),
            lambda: delivery.quarantine().write.parquet(table_path(folder, QUARANTINE)),
        )
    return NewCustomerFeatures(folder, scaled)


def _load_state(spark: SparkSession, folder: str) -> tuple[CustomerModel, Standardizer]:
    def load_artifact(name: str, artifact_cls: type):
        if not storage.exists(spark, f"{folder}/{name}"):
            raise InputError(f"The saved state in {folder} lacks {name}")
        try:
            return storage.load_fitted_state(spark, f"{folder}/{name}", artifact_cls)
        except (KeyError, TypeError, ValueError) as error:
            raise InputError(f"{folder}/{name} is incomplete: {error}") from error

    model = load_artifact(feature_store.CUSTOMER_MODEL, CustomerModel)
    scaler = load_artifact(feature_store.CUSTOMER_SCALER, Standardizer)
    if missing := [
        name
        for name in FEATURES
        if name not in scaler.means or name not in scaler.deviations
    ]:
        raise InputError(
            f"The saved state in {folder} lacks the scaling of {', '.join(missing)}"
        )
    return model, scaler
