from types import SimpleNamespace

import pytest

from dishlane import runtime


def session_without_a_shared_folder(master):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=context, conf={})


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(session_without_a_shared_folder(master))


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert runtime.new_output_path(spark, "any").startswith(checkpoint_dir)
    assert (
        "ReliableCheckpointRDD"
        in runtime.materialize(spark.range(3)).rdd.toDebugString().decode()
    )
    assert all(
        checkpoint_dir in path
        for path in runtime.materialize_as_parquet(spark.range(3)).inputFiles()
    )


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert runtime.run_concurrently(spark, spark.range(5).count, lambda: "second") == [
        5,
        "second",
    ]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_materialize_packed_coalesces_small_partitions(spark):
    n_cores = spark.sparkContext.defaultParallelism
    packed_df = runtime.materialize_packed(spark.range(1000, numPartitions=3 * n_cores))
    assert (
        packed_df.count() == 1000
        and packed_df.selectExpr("spark_partition_id()").distinct().count() == n_cores
    )


@pytest.mark.parametrize("n_rows", [0, 100])
def test_materialize_with_size_estimates_bytes(spark, n_rows):
    df = (
        spark.range(n_rows)
        .groupBy("id")
        .count()
        .selectExpr("repeat('x', 1000) AS text", "array(id, id) AS ids")
    )
    materialized_df, size_bytes = runtime.materialize_with_size(df)
    assert (
        materialized_df.count() == n_rows
        and 1016 * n_rows <= size_bytes <= 1100 * n_rows
    )
