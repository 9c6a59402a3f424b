import csv
from collections import defaultdict

from dishlane.plans import load, queries
from dishlane.plans.expected_sql import RAW_FILES_LOAD
from dishlane.sources import schemas
from tests.support import assert_rows, make_df, sql_rows, read_table_rows

HEADER = "customer_id,location_number,location_type,latitude,longitude"


def expected_load_result(header, body):
    """Parse one file sequentially, appending a sentinel line to detect an unclosed quote."""
    n_columns = len(next(csv.reader([header.lstrip("﻿")])))
    reader = csv.reader([*body, "end"])
    n_lines_read = n_records = 0
    for fields in reader:
        if n_lines_read == len(body):
            return "loaded", None, n_records
        if reader.line_num > len(body) or len(fields) > n_columns:
            return (
                "unclosed_quote" if reader.line_num > len(body) else "surplus_fields",
                n_lines_read + 2,
                n_records,
            )
        n_lines_read = reader.line_num
        n_records = n_records + bool(fields)


def test_strict_load_results_match_sequential_csv_reader(spark, any_dir):
    files = defaultdict(list)
    for line in sorted(
        read_table_rows(any_dir, "export_lines"), key=lambda row: row["line_number"]
    ):
        files[line["file_name"]].append(line["line_text"])
    expected = [
        (
            name,
            table,
            *(
                expected_load_result(files[name][0], files[name][1:])
                if accepted
                else ("bad_header", 1, 0)
            ),
        )
        for name, table, accepted, *_ in sql_rows(any_dir, RAW_FILES_LOAD)
    ]
    assert_rows(queries.strict_csv_load(spark, any_dir), expected)


def test_strict_load_accepts_or_rejects_entire_files(spark, tmp_path):
    # These malformed files are synthetic test data.
    files = {
        "sound": [HEADER, 'A,1,"Ho', "", 'me,,,,,",2.5,NA', "", "B"],
        "surplus": [HEADER, "C,1", 'D,"', '",,,,', '"'],
        "unclosed": [HEADER, "E,1", 'F,,,,,,"', "G,1"],
        "narrow": ["customer_id", "H"],
    }
    rows = [
        (f"test_locations/{name}", *line)
        for name, lines in files.items()
        for line in enumerate(lines, 1)
    ]
    folder = load.run_strict_load(
        make_df(spark, rows, schemas.DELIVERY_LINES), str(tmp_path)
    )
    expected_rows = [
        ("A", 1, "Ho\n\nme,,,,,", 2.5, None),
        ("B", None, None, None, None),
    ]
    assert_rows(load.read_loaded(spark, folder, "test_locations"), expected_rows)
    expected_report = [
        ("loaded", None, 2),
        ("surplus_fields", 3, 1),
        ("unclosed_quote", 3, 1),
        ("bad_header", 1, 0),
    ]
    assert_rows(
        load.read_loaded(spark, folder, load.FILE_REPORT).drop(
            "file_name", "target_table"
        ),
        expected_report,
    )
