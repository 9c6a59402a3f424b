import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from dishlane.operators.as_of import Timelines
from dishlane.operators.frames import create_literal_table
from tests.support import assert_rows

# In the year 9000, a double lacks the precision to distinguish consecutive microseconds.
STARTS = [datetime(year, 1, 1, tzinfo=timezone.utc) for year in (1960, 2024, 9000)]


@pytest.mark.parametrize("cut", [True, False], ids=["planned", "uncut"])
def test_as_of_totals_sum_all_strictly_earlier_events(spark, many_partitions, cut):
    rng = random.Random(1)

    def generate_key_and_time():
        timestamp = rng.choice(STARTS) + timedelta(
            microseconds=rng.choice([7, rng.randrange(60)])
        )
        return rng.choice(["hot", "hot", None, str(rng.randrange(40))]), rng.choice(
            [timestamp] * 9 + [None]
        )

    query_rows = [generate_key_and_time() for _ in range(600)]
    event_rows = [
        (*generate_key_and_time(), rng.choice([None, 1, -3, 10])) for _ in range(900)
    ]
    queries_df = create_literal_table(
        spark, query_rows, "key string, at timestamp"
    ).repartition(3)
    events_df = create_literal_table(
        spark, event_rows, "key string, at timestamp, amount int"
    )
    (timelines,) = (
        Timelines.plan(events_df, "at", ["key"])
        if cut
        else [Timelines(["key"], "at", [], [])]
    )

    def sum_earlier_amounts(key, as_of):
        return sum(
            amount or 0
            for event_key, event_time, amount in event_rows
            if key and as_of and event_time and event_key == key and event_time < as_of
        )

    assert bool(timelines.crowded) == cut
    assert_rows(
        timelines.with_earlier_totals(queries_df, events_df),
        [(*row, sum_earlier_amounts(*row)) for row in query_rows],
    )


@pytest.mark.parametrize("seconds", ["id", "0"], ids=["over time", "at one instant"])
def test_skewed_key_is_spread_across_partitions(spark, many_partitions, seconds):
    df = spark.range(40_000, numPartitions=32).selectExpr(
        "if(id % 10 = 0, id, -1) AS key", f"{seconds} AS at"
    )
    df = df.withColumn("at", F.timestamp_seconds("at"))
    (timelines,) = Timelines.plan(df, "at", ["key"])
    totals = timelines.with_earlier_totals(df, df.withColumn("n", F.lit(1)))
    partition_counts = (
        totals.groupBy(F.spark_partition_id())
        .agg(F.count_if(F.col("n") >= 0).alias("n_rows"))
        .collect()
    )
    assert (
        sum(row.n_rows for row in partition_counts) == 40_000
        and max(row.n_rows for row in partition_counts) < 14_000
    )
