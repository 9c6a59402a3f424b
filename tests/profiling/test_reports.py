import pytest

from dishlane.operators.frames import create_literal_table
from dishlane.profiling import queries, reports, structure
from dishlane.sources import schemas
from dishlane.sources.expected_sql import INPUTS
from tests import brute_force
from tests.support import assert_rows, make_df, sql_to_pandas


def get_non_null_values(data_dir, row):
    return (
        sql_to_pandas(
            data_dir, f"SELECT {row.column_name} FROM {INPUTS[row.table_name]}"
        )
        .iloc[:, 0]
        .dropna()
    )


def test_approx_quartiles_are_within_tolerance(spark, any_dir):
    report = queries.approx_numeric_quartiles(spark, any_dir).collect()
    assert len(report) == 29
    for row in report:
        values = get_non_null_values(any_dir, row)
        if values.empty:
            assert row[2:] == (0, None, None, None, None, None)
            continue
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for name, probability in structure.QUARTILES.items():
            brute_force.assert_near_quantile(row[name], values, probability)


def test_approx_distinct_counts_are_within_tolerance(spark, any_dir):
    report = queries.approx_distinct_counts(spark, any_dir).collect()
    assert len(report) == 29
    for row in report:
        values = get_non_null_values(any_dir, row)
        assert row.n_values == len(values)
        assert row.distinct_estimate == pytest.approx(values.nunique(), rel=0.03)


def test_percentages_round_half_to_even(spark):
    rows = [{"is_favorite": "Yes"}] + [{"is_favorite": "No"}] * 799 + [{}]
    shares = reports.order_flag_shares(
        reports.OrderCounts.of(
            make_df(spark, rows, schemas.ORDERS), *reports.ORDER_FLAGS
        )
    )
    assert_rows(
        shares, [("is_favorite", "Yes", 1, 0.12), ("is_favorite", "No", 799, 99.88)]
    )


def test_profiling_supports_arbitrary_schemas(spark):
    tables = {
        "odd": create_literal_table(
            spark, [(True, "x"), (None, "")], "`is.set` boolean, value string"
        )
    }
    expected_structure = [
        ("odd", "is.set", 1, "boolean", 2, 2),
        ("odd", "value", 2, "text", 2, 2),
    ]
    assert_rows(structure.table_structure(tables), expected_structure)
    assert_rows(
        structure.missing_values(structure.profile_tables(tables)),
        [("odd", "is.set", 1, 50.0, 1)],
    )
    assert_rows(structure.text_summary(tables), [("odd", "value", 2, 2, "", 1)])
    assert_rows(structure.numeric_summary(structure.profile_tables(tables)), [])
