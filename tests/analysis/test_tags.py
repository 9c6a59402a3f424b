from pyspark.sql import functions as F

from dishlane.analysis import tags
from dishlane.operators.frames import create_literal_table
from tests.support import assert_rows


def test_skewed_vendor_with_many_tags_is_split_across_partitions(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    tag_names = [f"tag {n}" for n in range(40)]
    vendor_rows = [(1, ",".join(tag_names)), (2, "tag 0,own"), (3, "idle")]
    vendors = create_literal_table(spark, vendor_rows, "id int, vendor_tag_name string")
    orders = spark.range(2100).selectExpr(
        "id AS order_id",
        "string(nullif(id % 2050, 7)) AS customer_id",
        "if(id < 2000, 1, 2) AS vendor_id",
        "2D AS grand_total",
        "4D AS vendor_rating",
    )
    original_join = type(orders).join
    join_results = []
    monkeypatch.setattr(tags, "TAGGED_ORDERS_PER_TASK", 4000, raising=False)
    monkeypatch.setattr(
        type(orders),
        "join",
        lambda *args: join_results.append(df := original_join(*args)) or df,
    )

    expected = [
        ("tag 0", 2, 2100, 2049, 4200.0, 4.0),
        ("own", 1, 100, 99, 200.0, 4.0),
        ("idle", 1, 0, 0, 0.0, 0.0),
    ]
    expected += [(name, 1, 2000, 1999, 4000.0, 4.0) for name in tag_names[1:]]
    assert_rows(tags.compute_tag_performance(vendors, orders), expected)
    (tagged_orders,) = [
        df for df in join_results if {"tag", "customer_id"} <= set(df.columns)
    ]
    partition_sizes = [
        n_rows
        for _, n_rows in tagged_orders.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3
