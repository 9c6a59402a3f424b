"""Helpers for building small tables and comparing results."""

import csv
import math
from datetime import datetime, timezone
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from dishlane.runtime import run_concurrently
from dishlane.sources import schemas
from dishlane.sources.inputs import input_paths


def arrow_table(rows, schema):
    """Build an Arrow table from tuples in schema order, or from dicts where missing keys become nulls."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, rows, schema):
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def write_parquet(path, rows, schema):
    """Write a Parquet file atomically, as required by streaming file sources."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f"_{path.name}")
    pq.write_table(arrow_table(rows, schema), temp_path)
    temp_path.rename(path)


def read_table_rows(data_dir, name):
    """Read a Parquet table from ``data_dir`` as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write_csv_inputs(data_dir, output_dir, exclude_columns=()):
    """Export the six input tables to CSV, omitting ``exclude_columns``, and return the file paths."""
    output_dir.mkdir(parents=True)
    for name, schema in schemas.INPUT_FILES.items():
        with open(
            output_dir / f"{name}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.DictWriter(
                file,
                [c for c in schema.names if c not in exclude_columns],
                extrasaction="ignore",
            )
            writer.writeheader()
            writer.writerows(read_table_rows(data_dir, name))
    return input_paths(str(output_dir), "csv")


def write_delivery(data_dir, output_dir):
    """Rebuild the raw delivery files from the ``export_lines`` table and return the output directory."""
    for line in sorted(
        read_table_rows(data_dir, "export_lines"), key=lambda row: row["line_number"]
    ):
        (output_dir / line["file_name"]).parent.mkdir(parents=True, exist_ok=True)
        with open(output_dir / line["file_name"], "ab") as file:
            file.write(line["line_text"].encode() + b"\n")
    return str(output_dir)


def read_submission_lines(output_dir):
    """Concatenate the submission's part files in filename order and return the lines."""
    text = b"".join(
        part.read_bytes()
        for part in sorted(Path(output_dir, "submission").glob("part-*"))
    ).decode()
    assert text.endswith("\n")
    return text[:-1].split("\n")


def run_sql(data_dir, sql):
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        return pa.table(connection.sql(sql))


def sql_to_pandas(data_dir, sql):
    return run_sql(data_dir, sql).to_pandas()


def sql_rows(data_dir, sql):
    return collect_sorted_rows(run_sql(data_dir, sql))


def collect_sorted_rows(result):
    """Collect a DataFrame or Arrow table into a sorted list of tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return _sort_rows(
        zip(*[map(_normalize_timezone, column.to_pylist()) for column in table.columns])
    )


def assert_rows(result, expected):
    """Assert that the rows match in any order, with a tolerance for floating-point summation error."""
    actual = collect_sorted_rows(result)
    expected = (
        _sort_rows(expected)
        if isinstance(expected, list)
        else collect_sorted_rows(expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_close, row, expected_row)
        ), f"{row} != {expected_row}"


def assert_matches_sql(result_df, data_dir, sql):
    """Assert that a DataFrame has the same column names, types and rows as the SQL result."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert _schema_signature(actual) == _schema_signature(
        expected
    ), f"{_schema_signature(actual)} != {_schema_signature(expected)}"
    assert_rows(actual, expected)


def assert_query_matches_sql(spark, query, sql, data_dirs):
    """Assert that a query matches the SQL on each data directory, running concurrently to save time."""

    def check(data_dir):
        try:
            assert_matches_sql(query(spark, data_dir), data_dir, sql)
        except AssertionError as error:
            raise AssertionError(f"On {data_dir}: {error}") from error

    run_concurrently(spark, *[partial(check, data_dir) for data_dir in data_dirs])


def query_name(parameter):
    return getattr(parameter, "__name__", "")


def _schema_signature(table):
    return [
        (f.name, "timestamp" if pa.types.is_timestamp(f.type) else str(f.type))
        for f in table.schema
    ]


def _normalize_timezone(value):
    return value.astimezone(timezone.utc) if isinstance(value, datetime) else value


def _sort_rows(rows):
    """Sort by non-float values first, so that floating-point error does not affect the order."""

    def sort_key(row):
        exact_values = [
            repr(value) if not isinstance(value, float) else "" for value in row
        ]
        return exact_values, [
            float(f"{value + 1.234567e-4:.7e}")
            for value in row
            if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _close(found, wanted):
    if isinstance(found, float) and isinstance(wanted, (int, float)):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-8)
    return found == wanted
