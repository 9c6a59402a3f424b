import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from dishlane.operators.components import PrincipalComponents
from dishlane.operators.encoding import LabelEncoder
from dishlane.operators.frames import create_literal_table
from dishlane.operators.histogram import histogram
from dishlane.operators.quantiles import exact_quantiles, exact_quantiles_by_table
from dishlane.operators.ranking import (
    top_values,
    with_percentile_ranks,
    with_row_number,
)
from dishlane.operators.scaling import Standardizer
from tests.support import assert_rows

PROBABILITIES = [0.0, 0.01, 0.25, 0.5, 0.8, 0.99, 1.0]


def numbers(spark, values):
    return create_literal_table(
        spark, list(enumerate(values)), "id int, v double"
    ).repartition(5)


def test_quantiles_interpolate_and_skip_missing_values(spark):
    df = numbers(spark, [1.0, 2.0, None, math.nan, 3.0, 10.0]).withColumn(
        "none", F.lit(None).cast("int")
    )
    assert exact_quantiles(df, {"v": [0.8], "none": [0.5]}) == {
        "v": [pytest.approx(5.8)],
        "none": [None],
    }


def test_quantile_at_integer_rank_returns_exact_value(spark):
    # In floating-point arithmetic, 0.01 * 700 is slightly greater than 7.
    assert exact_quantiles(numbers(spark, np.arange(701.0)), {"v": [0.01]}) == {
        "v": [7.0]
    }


@pytest.mark.parametrize("bins_per_split", [4, 8_192])
def test_quantiles_are_exact_regardless_of_bins_per_split(spark, bins_per_split):
    rng = np.random.default_rng(1)
    datasets = [
        rng.standard_cauchy(150_000),
        np.where(rng.random(90_000) < 1 / 3, 0.25, rng.random(90_000)),
        np.repeat([1.0, 2.0], 30_000),
        np.array([4.0]),
        5e9 + rng.permutation(40_000),
        np.array([-1e308, -5e-324, -0.0, 0.0, 5e-324, 1e308]),
    ]
    dfs = [numbers(spark, values) for values in datasets]
    quantile_specs = [{"v": PROBABILITIES}] * len(datasets)
    actual = [
        quantiles["v"]
        for quantiles in exact_quantiles_by_table(dfs, quantile_specs, bins_per_split)
    ]
    np.testing.assert_allclose(
        actual, [np.quantile(values, PROBABILITIES) for values in datasets], rtol=1e-12
    )


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.sampled_from([-0.0, 0.0, 1.0]) | st.floats(-1e6, 1e6),
        max_size=200,
    )
)
def test_ranks_and_quantiles_match_pandas(spark, values):
    df = numbers(spark, values)
    series = pd.Series(values, dtype=float)
    expected = [
        (index, None if math.isnan(rank) else rank)
        for index, rank in series.rank(pct=True).items()
    ]
    assert_rows(
        with_percentile_ranks(df, {"rank": F.col("v")}).select("id", "rank"), expected
    )
    actual = np.array(exact_quantiles(df, {"v": PROBABILITIES})["v"], dtype=float)
    np.testing.assert_allclose(actual, series.quantile(PROBABILITIES), atol=1e-6)


def test_percentile_ranks_match_pandas_on_skewed_data(spark):
    rng = np.random.default_rng(2)
    values = np.where(rng.random(30_000) < 1 / 3, 5.0, rng.integers(0, 2_000, 30_000))
    ranked = with_percentile_ranks(numbers(spark, values), {"rank": F.col("v")})
    assert_rows(
        ranked.select("id", "rank"), list(pd.Series(values).rank(pct=True).items())
    )


def test_row_numbers_are_consecutive_across_partitions(spark, many_partitions):
    numbered = with_row_number(
        spark.range(5_000).repartition(6), [F.desc("id")], "position"
    )
    assert_rows(numbered, [(row_id, 5_000 - row_id) for row_id in range(5_000)])


def test_top_values_break_ties_by_value(spark):
    df = numbers(spark, [3.0, 3.0, 2.0, 2.0, 1.0, None, None, None])
    assert_rows(top_values(df, "v", 2, "rank"), [(1, 2.0, 2), (2, 3.0, 2)])


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([1.0, 1.0, 4.0, None], [(0, 1.0, 2.0, 2), (1, 2.0, 3.0, 0), (2, 3.0, 4.0, 1)]),
        ([0.1, 0.3, 0.7], [(0, 0.1, 0.3, 1), (1, 0.3, 0.5, 1), (2, 0.5, 0.7, 1)]),
        (
            [2.0, 2.0],
            [(0, 1.5, 11 / 6, 0), (1, 11 / 6, 13 / 6, 2), (2, 13 / 6, 2.5, 0)],
        ),
        ([None], []),
    ],
)
def test_histogram(spark, values, expected):
    assert_rows(histogram(numbers(spark, values), "v", 3, "n"), expected)


def test_scaling_uses_train_statistics_and_keeps_nulls(spark):
    schema = "`a.b` double, constant double, empty double"
    train = create_literal_table(
        spark, [(1.0, 0.1, None), (3.0, 0.1, None), (None, 0.1, None)], schema
    )
    scaler = Standardizer.fit(train, train.columns)
    assert scaler.transform(train).collect() == [
        (-1.0, 0.0, None),
        (1.0, 0.0, None),
        (None, 0.0, None),
    ]
    assert_rows(
        scaler.transform(create_literal_table(spark, [(0.0, 2.1, 1.0)], schema)),
        [(-2.0, 2.0, None)],
    )


def test_label_encoder_uses_alphabetical_order_and_rejects_unseen_labels(spark):
    def make_labels_df(*values):
        return create_literal_table(
            spark, [(value,) for value in values], "label string"
        )

    encoder = LabelEncoder.fit(
        make_labels_df("Young", "Adult", None, "Young"), ["label"]
    )
    assert make_labels_df("Young", None, "Adult").select(
        encoder.code("label")
    ).collect() == [(1,), (None,), (0,)]
    with pytest.raises(PySparkException, match="Unseen label in label: Elder"):
        make_labels_df("Elder").select(encoder.code("label")).collect()


def test_label_encoder_rejects_high_cardinality_column(spark):
    with pytest.raises(ValueError, match="more than"):
        LabelEncoder.fit(spark.range(2_000).select(F.col("id").cast("string")), ["id"])


def test_pca_scores_are_uncorrelated_and_match_explained_variances(spark):
    factors = np.random.default_rng(3).normal(size=(400, 2))
    rows = [(n, a, 3 * a + b, b, 7.0) for n, (a, b) in enumerate(factors)]
    df = create_literal_table(
        spark, rows, "id int, a double, b double, c double, constant double"
    )
    pca = PrincipalComponents.fit(df, ["a", "b", "c", "constant"], k=3)
    scores = pca.scores(df, "id").drop("id").toPandas().to_numpy()
    np.testing.assert_allclose(
        np.cov(scores.T, bias=True), np.diag(pca.variances), atol=1e-9
    )
    assert pca.total_variance == pytest.approx(3) == sum(pca.variances[:2])
