import math

import numpy as np
import pytest

from dishlane.operators.frames import create_literal_table
from dishlane.operators.stability import population_stability
from tests.support import assert_rows


def compute_stability(spark, before, after):
    """Compute the population stability index (PSI) with column names that collide with the operator's internal ones."""
    dfs = [
        create_literal_table(
            spark, [(x, "own") for x in values], "value double, side string"
        )
        for values in (before, after)
    ]
    return population_stability(*dfs, ["value"])


def index_by_brute_force(before, after):
    bin_edges = np.quantile(before, np.arange(1, 10) / 10)
    counts = np.array(
        [
            np.bincount(np.searchsorted(bin_edges, values), minlength=10)
            for values in (before, after)
        ]
    )
    p, q = (
        smoothed / smoothed.sum() for smoothed in counts[:, counts.any(axis=0)] + 0.5
    )
    return float(((q - p) * np.log(q / p)).sum())


@pytest.mark.parametrize(
    ("shift", "n_tied", "is_major"), [(0, 0, False), (1, 0, True), (2, 1500, True)]
)
def test_psi_matches_brute_force_and_distinguishes_drift_from_noise(
    spark, shift, n_tied, is_major
):
    rng = np.random.default_rng(7)
    before, after = (
        [0.25] * n_tied + rng.normal(mean, 1, n).tolist()
        for mean, n in ((0, 2000), (shift, 3000))
    )
    psi = index_by_brute_force(before, after)
    expected = [
        (
            "value",
            len(before),
            len(after),
            float(np.mean(before)),
            float(np.mean(after)),
            psi,
        )
    ]
    assert_rows(compute_stability(spark, before, after), expected)
    assert (psi > 0.25) == is_major


def test_floating_point_error_does_not_count_as_drift(spark):
    assert (
        compute_stability(spark, [0.3] * 50, [0.1 + 0.2] * 50).first().stability_index
        == 0
    )


def test_newly_missing_values_count_as_drift(spark):
    assert_rows(
        compute_stability(spark, [1.0] * 4, [None, math.nan] * 2),
        [("value", 4, 4, 1.0, None, 1.6 * math.log(9))],
    )


def test_psi_is_undefined_for_empty_input(spark):
    assert_rows(compute_stability(spark, [], [2.0]), [("value", 0, 1, None, 2.0, None)])
    assert_rows(compute_stability(spark, [2.0], []), [("value", 1, 0, 2.0, None, None)])
    assert_rows(compute_stability(spark, [], []), [])
