"""Test the physical plan properties that jobs need in order to scale to large or skewed data."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from dishlane import cli
from dishlane.operators.frames import value_counts
from dishlane.operators.joins import lookup, sieved_lookup
from dishlane.plans.corrections import OrderStore
from dishlane.sources.inputs import read_table
from dishlane.sources.upserts import UpsertTable
from dishlane.streaming.base import deduplicate_stream

# Together, these queries cover every operator.
CHECKED_QUERIES = [
    "approx_lookalike_customers",
    "cohort_drift",
    "key_integrity_audit",
    "local_popularity_recommendations",
    "nearest_vendors",
    "order_value_histogram",
    "point_in_time_features_job",
    "rejected_delivery_lines",
    "tag_performance",
    "top_vendors",
    "train_customer_features",
    "vendor_model_ranks",
]

UNSCALABLE_PLAN_PATTERNS = {
    "a cross join": r"CartesianProduct|BroadcastNestedLoopJoin",
    "a row-at-a-time Python function": r"BatchEvalPython",
    "a window over a whole table": r"windowspecdefinition\((?:[^,]* (?:ASC|DESC) NULLS|specifiedwindowframe)",
    "an aggregate that keeps all values": r"partial_(?:percentile|median|mode|collect_set)\(",
}


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("name", CHECKED_QUERIES)
def test_query_plans_avoid_unscalable_operators(spark, tiny_dir, monkeypatch, name):
    df_class, plans = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df, eager):
        plans.append(get_query_plan(df))
        return original_checkpoint(df, eager)

    monkeypatch.setattr("dishlane.runtime.MAX_CONCURRENT_STEPS", 1)
    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    plans.append(get_query_plan(cli.QUERIES[name](spark, tiny_dir)))
    assert not [
        problem
        for problem, pattern in UNSCALABLE_PLAN_PATTERNS.items()
        if re.search(pattern, "".join(plans))
    ]


def test_scans_use_column_pruning_and_predicate_pushdown(spark, tiny_dir):
    plan = get_query_plan(cli.QUERIES["top_vendors"](spark, tiny_dir))
    assert (
        "ReadSchema: struct<vendor_id:bigint>" in plan
        and "PushedFilters: [IsNotNull(vendor_id)]" in plan
    )


def get_skewed_lookup_plan(spark):
    join_key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 20_000)
    df = spark.range(200_000, numPartitions=16).select(
        join_key.alias("key"), F.sha1(F.col("id").cast("string"))
    )
    joined_df = lookup(df, value_counts(df, "key"), "key")
    assert joined_df.toArrow().num_rows == 200_000
    return get_query_plan(joined_df)


def test_small_lookup_table_uses_broadcast_join_without_shuffle(spark):
    plan = get_skewed_lookup_plan(spark)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_large_lookup_table_uses_skew_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    assert "SortMergeJoin(skew=true)" in get_skewed_lookup_plan(spark)


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_prefiltered_lookup_matches_plain_join(spark, configure, monkeypatch, how):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    monkeypatch.setattr("dishlane.operators.joins._SIEVE_WORDS", 8)
    df = spark.range(3000).selectExpr("nullif(id % 2000, 5) AS id", "id AS `a.b`")
    lookup_df = spark.range(0, 2500, 9)
    actual = sieved_lookup(df, lookup_df, "id", how)
    expected = df.join(lookup_df, "id", how)
    assert actual.columns == expected.columns and sorted(
        actual.collect(), key=str
    ) == sorted(expected.collect(), key=str)


def test_deduplicates_before_shuffle(spark, tiny_dir):
    plan = get_query_plan(
        deduplicate_stream(read_table(spark, tiny_dir, "train_orders"))
    )
    assert (
        plan.index("Exchange") < plan.index("MapInArrow") < plan.index("Scan parquet")
    )


def test_upsert_table_read_scans_snapshot_once(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["id"])
    table.replace(spark.range(100))
    table.upsert(spark.range(95, 105))
    assert get_query_plan(table.read()).count("v000001") == 1


def test_refresh_pushes_key_range_filters_to_snapshot_scans(
    spark, tiny_dir, tmp_path, monkeypatch
):
    store = OrderStore(spark, str(tmp_path))
    original_lookup = UpsertTable.lookup
    plans = []
    store.start(read_table(spark, tiny_dir, "train_orders"), with_matrix=True)

    def lookup_spy(table, keys_df):
        plans.append(get_query_plan(matched_df := original_lookup(table, keys_df)))
        return matched_df

    monkeypatch.setattr(UpsertTable, "lookup", lookup_spy)
    store.apply(read_table(spark, tiny_dir, "order_updates"))
    order_filters, pair_filters = re.findall(
        r"v000001\]\nPushedFilters: (.*)", "".join(plans)
    )
    assert (
        "LessThanOrEqual(order_id" in order_filters
        and "LessThanOrEqual(customer_id" in pair_filters
    )
