import csv
import random

import pytest
from pyspark.sql import functions as F

from dishlane.operators.frames import create_literal_table
from dishlane.sources import schemas, submission
from dishlane.sources.csv_files import read_table_csv, write_table_csv
from dishlane.sources.delivery import Delivery, read_delivery_lines
from dishlane.sources.errors import InputError
from dishlane.sources.inputs import load_input, read_table
from dishlane.sources.lines import join_quoted_lines
from tests.support import assert_rows, make_df, read_submission_lines, write_delivery

LOCATION_HEADER = "customer_id,location_number,location_type,latitude,longitude"


def test_load_input_maps_columns_by_header_and_keeps_ids_as_strings(spark, tmp_path):
    path = tmp_path / "locations.csv"
    header = "\ufeffLOCATION_NUMBER,customer_id,latitude,floor,fee,note\r\n"
    path.write_text(
        header + '7.0,0119E80,NA,2,1.5,"a,""b"""\r\nx,0004061,1e1,,2,3\r\n',
        encoding="utf-8",
    )
    df = load_input(spark, str(path), schemas.LOCATIONS, schemas.ADDRESS)
    assert [dtype for _, dtype in df.dtypes] == [
        "int",
        "string",
        "double",
        "bigint",
        "double",
        "string",
    ]
    assert_rows(
        df,
        [
            (7, "0119E80", None, 2, 1.5, 'a,"b"'),
            (None, "0004061", 10.0, None, 2.0, "3"),
        ],
    )


def test_load_input_parses_multiline_fields_and_pads_short_records(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(
        b'customer_id,gender\r\nA,"two\r\n\nlines, ""quoted"""\r\n\r\nB\r\n'
    )
    expected = [("A", 'two\r\n\nlines, "quoted"'), ("B", None)]
    assert_rows(
        load_input(spark, str(tmp_path / "in.csv"), schemas.CUSTOMERS), expected
    )


# These malformed lines are synthetic test data.
@pytest.mark.parametrize(
    ("line", "fault"), [("B,0,Ho,me,3,4", "more fields"), ('C,0,"Home,5,6', "a quote")]
)
def test_load_input_reports_line_number_of_malformed_record(
    spark, tmp_path, line, fault
):
    (tmp_path / "in.csv").write_text(
        f'{LOCATION_HEADER}\nA,0,"Ho\nme",1,2\n{line}\nD,0,Work,7,8\n'
    )
    with pytest.raises(InputError, match=f"line 4 of in.csv has {fault}"):
        load_input(spark, str(tmp_path), schemas.LOCATIONS)


def test_load_input_rejects_invalid_inputs(spark, tmp_path):
    (tmp_path / "a.csv").write_text("customer_id,gender\nA,Male\n")
    with pytest.raises(InputError, match="lacks the columns dob"):
        load_input(spark, str(tmp_path), schemas.CUSTOMERS, ["customer_id", "dob"])
    with pytest.raises(InputError, match="Cannot read"):
        load_input(spark, str(tmp_path / "absent.csv"), schemas.CUSTOMERS)
    (tmp_path / "b.csv").write_text("gender,customer_id\nMale,B\n")
    with pytest.raises(InputError, match=r"line 1 of [ab]\.csv has another header"):
        load_input(spark, str(tmp_path), schemas.CUSTOMERS)


def test_csv_round_trip_preserves_schema_and_values(spark, tmp_path):
    texts = [
        "0004061",
        "NA",
        "",
        None,
        " padded\t",
        'a,"b"',
        "back\\slash\\",
        "two\nlines",
        "#note",
        "麺類",
    ]
    rows = [(text, 2**62 + n, n / 3) for n, text in enumerate(texts)]
    df = create_literal_table(spark, rows, "t string, i bigint, d double")
    df = df.withColumn('tag_14"_pizza.', F.lit(None).cast("double")).repartition(3)
    write_table_csv(df, str(tmp_path / "table"))
    reloaded = read_table_csv(spark, str(tmp_path / "table"))
    assert reloaded.dtypes == df.dtypes
    assert_rows(reloaded, df)


def test_csv_without_multiline_fields_is_splittable(spark, tmp_path, configure):
    write_table_csv(
        spark.range(20_000, numPartitions=1).selectExpr("string(id)"),
        str(tmp_path / "table"),
    )
    configure({"spark.sql.files.maxPartitionBytes": "20000"})
    reloaded = read_table_csv(spark, str(tmp_path / "table"))
    assert (
        reloaded.count() == 20_000
        and reloaded.select(F.spark_partition_id()).distinct().count() > 3
    )


@pytest.mark.parametrize("lines_per_block", [1_000, 3])
def test_join_quoted_lines_matches_sequential_csv_reader(spark, lines_per_block):
    rng = random.Random(3)
    files = {
        str(n): ["".join(rng.choices('a,""', k=rng.randrange(6))) for _ in range(40)]
        for n in range(30)
    }
    files["plain"] = ["a", '"b"']
    expected = []
    for name, (header, *body) in files.items():
        expected.append((name, 1, header))
        reader = csv.reader([*body, "end"])
        n_lines_read = 0
        for _ in reader:
            if n_lines_read < len(body):
                record_end = (
                    reader.line_num
                    if reader.line_num <= len(body)
                    else n_lines_read + 1
                )
                expected.append(
                    (name, n_lines_read + 2, "\n".join(body[n_lines_read:record_end]))
                )
            n_lines_read = reader.line_num
    rows = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    assert_rows(
        join_quoted_lines(
            make_df(spark, rows, schemas.DELIVERY_LINES), lines_per_block
        ),
        expected,
    )


def test_line_numbers_are_preserved_across_file_splits(
    spark, awkward_dir, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "5000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = read_delivery_lines(
        spark, write_delivery(awkward_dir, tmp_path / "a delivery")
    )
    # Spark's line reader strips the byte order mark (BOM).
    text_without_bom = F.replace("line_text", F.lit("\ufeff"))
    assert_rows(
        lines,
        read_table(spark, awkward_dir, "export_lines").withColumn(
            "line_text", text_without_bom
        ),
    )


def test_delivery_report_reconciles_loaded_and_quarantined_lines(spark):
    # These malformed files are synthetic test data.
    files = {
        "test_locations/good": {
            1: LOCATION_HEADER + ",x",
            2: "A,1",
            3: "\r",
            4: 'B,"',
            5: "C,,,,,,",
            7: "D,,,,,y\r",
        },
        "test_locations/header only": {1: LOCATION_HEADER},
        "test_locations/no header": {2: "E,1"},
        "test_locations/blank header": {1: "", 2: LOCATION_HEADER},
        "test_locations/cut header": {1: LOCATION_HEADER + ',"', 2: "F,1"},
        "test_locations/narrow": {1: "customer_id", 2: "G"},
        "test_locations_old/a": {1: LOCATION_HEADER, 2: "H,1"},
    }
    rows = [(name, *line) for name, lines in files.items() for line in lines.items()]
    delivery = Delivery.parse(make_df(spark, rows, schemas.DELIVERY_LINES))
    assert_rows(
        delivery.table("test_locations").select("line_number", *schemas.ADDRESS),
        [(2, "A", 1), (7, "D", None)],
    )
    expected_reasons = [
        "unclosed_quote",
        "too_many_fields",
        *["unreadable_header"] * 3,
        "missing_column",
        "unknown_table",
    ]
    assert_rows(
        delivery.quarantine().select("reason"),
        [(reason,) for reason in expected_reasons],
    )
    expected_counts = [(True, 4, 2, 2), (True, 0, 0, 0), *[(False, 1, 1, 0)] * 5]
    assert_rows(
        delivery.report().drop("target_table"),
        [(name, *row) for name, row in zip(files, expected_counts)],
    )


@pytest.mark.parametrize("single_file", [False, True])
def test_submission_has_single_header_followed_by_data_lines(
    spark, tmp_path, single_file
):
    rows = [("0004061", 0, 10), (None, None, 10), ("Z", 2, 10)]
    df = create_literal_table(
        spark, rows, "customer_id string, location_number int, vendor_id bigint"
    ).repartition(3)
    submission.write_submission(
        submission.with_submission_line(df), str(tmp_path), single_file
    )
    header, *lines = read_submission_lines(tmp_path)
    assert header == "CID X LOC_NUM X VENDOR target"
    assert sorted(lines) == ["0004061 X 0 X 10 0", "Z X 2 X 10 0", "nan X nan X 10 0"]
    assert (len(list(tmp_path.glob("submission/part-*"))) == 1) == single_file


def test_single_file_write_rejects_oversized_submission(spark, tmp_path):
    lines = spark.range(submission.MAX_SINGLE_FILE_LINES + 1).select(
        F.lit("").alias("line")
    )
    with pytest.raises(ValueError, match="in parts"):
        submission.write_submission(lines, str(tmp_path), single_file=True)
