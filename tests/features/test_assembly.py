import pytest

from dishlane.features import assembly
from dishlane.features.cohorts import read_cohorts
from dishlane.features.orders import compute_order_history
from dishlane.sources.inputs import read_table
from tests.support import assert_rows
from tests.test_plans import get_query_plan


def test_accounts_locations_and_history_are_each_shuffled_once(
    spark, awkward_dir, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    tables = [
        read_cohorts(spark, awkward_dir, entity)
        for entity in ("customers", "locations")
    ]
    model = assembly.CustomerModel.fit(*tables, clustered=False)
    history = compute_order_history(read_table(spark, awkward_dir, "train_orders"))
    features = model.transform(*tables, history)
    assert get_query_plan(features).count("- Exchange") == 3
    monkeypatch.setattr(assembly, "MAX_ACCOUNTS_PER_ID", 1)
    assert_rows(features, model.transform(*tables, history))


@pytest.mark.parametrize("hot_id", ["'7'", "NULL"])
def test_hot_customer_id_triggers_skew_join(spark, configure, monkeypatch, hot_id):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        }
    )
    monkeypatch.setattr(assembly, "MAX_ACCOUNTS_PER_ID", 5000)
    join_key_exprs = [
        "'train' AS dataset",
        f"if(id < 1000, string(id), {hot_id}) AS customer_id",
    ]
    accounts = spark.range(20_000, numPartitions=8).selectExpr(
        *join_key_exprs, "sha1(string(id)) AS account"
    )
    locations, history = (
        spark.range(1000).selectExpr(*join_key_exprs, f"id AS {name}")
        for name in ("place", "spend")
    )
    joined = assembly._join_locations_and_history(
        accounts, locations, history.drop("dataset")
    )
    assert (
        joined.toArrow().num_rows == 20_000
        and "SortMergeJoin(skew=true)" in get_query_plan(joined)
    )
