"""Ingest a delivery: a folder of CSV files, laid out as ``<input table>/<any name>``, whose headers may differ.

Spark's CSV reader assumes one schema for all files and does not report the line numbers of rejected records.
A delivery is therefore read as numbered lines, and each line is parsed against the header of its own file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dishlane.functions.text import (
    csv_fields,
    parse_value,
    strip_trailing_carriage_return,
)
from dishlane.operators.joins import lookup
from dishlane.sources import schemas
from dishlane.sources.inputs import is_parquet
from dishlane.sources.lines import read_lines

LINEAGE_COLUMNS = ["file_name", "line_number"]
LOADED = "loaded"


def read_delivery_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_name``, ``line_number`` and ``line_text`` from a folder of files or a Parquet table of lines."""
    return (
        spark.read.schema(schemas.DELIVERY_LINES).parquet(path)
        if is_parquet(path)
        else read_lines(spark, path)
    )


@dataclass(frozen=True)
class Delivery:
    """The parsed lines of a delivery, each with its fields and rejection ``reason``, if any."""

    lines: DataFrame

    @classmethod
    def parse(cls, lines: DataFrame) -> Delivery:
        """Validate each file's header against its table's schema, and each line against its header."""
        lines = lines.withColumns(
            {
                "target_table": F.substring_index("file_name", "/", 1),
                "line_text": strip_trailing_carriage_return(F.col("line_text")),
            }
        )
        file_error = (
            F.when(~F.col("target_table").isin(*schemas.INPUT_FILES), "unknown_table")
            .when(F.col("header_width").isNull(), "unreadable_header")
            .when(F.array_contains("positions", 0), "missing_column")
        )
        line_error = F.when(F.col("fields").isNull(), "unclosed_quote").when(
            F.array_size("fields") > F.col("header_width"), "too_many_fields"
        )
        return cls(
            lookup(lines, _parse_headers(lines), "file_name")
            # Use a generator so that the fields are parsed once, not re-evaluated in every downstream filter.
            .withColumn(
                "fields", F.explode_outer(F.array(csv_fields(F.col("line_text"))))
            ).withColumns(
                {
                    "is_record": (F.col("line_number") != 1)
                    & (F.col("line_text") != ""),
                    "accepted": file_error.isNull(),
                    "reason": F.coalesce(file_error, line_error),
                }
            )
        )

    def table(self, name: str) -> DataFrame:
        """Return the valid, typed rows of one input table, lineage columns first. Short lines are padded with nulls."""
        valid_df = self.lines.filter(
            F.col("file_name").startswith(name)
            & (F.col("target_table") == name)
            & F.col("is_record")
            & F.col("reason").isNull()
        )
        schema = schemas.INPUT_FILES[name]
        raw_cols = [
            F.get("fields", F.col("positions")[i] - 1).alias(column)
            for i, column in enumerate(schema.names)
        ]
        typed_cols = {
            field.name: parse_value(F.col(field.name), field.dataType)
            for field in schema
        }
        return valid_df.select(*LINEAGE_COLUMNS, *raw_cols).withColumns(typed_cols)

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their rejection reasons."""
        rejected_df = self.lines.filter(
            F.col("is_record") & F.col("reason").isNotNull()
        )
        return rejected_df.select(*LINEAGE_COLUMNS, "reason", "line_text")

    def report(self) -> DataFrame:
        """Return the total, rejected and loaded record counts for each file."""
        return (
            self.lines.groupBy("file_name", "target_table", "accepted")
            .agg(
                F.count_if("is_record").alias("n_records"),
                F.count_if(F.col("is_record") & F.col("reason").isNotNull()).alias(
                    "n_rejected"
                ),
            )
            .withColumn("n_loaded", F.col("n_records") - F.col("n_rejected"))
        )

    def verdicts(self) -> DataFrame:
        """Return each file's ``status``, its first ``error_line`` and the number of records before that line."""
        is_rejected = F.col("is_record") & F.col("reason").isNotNull()
        first_error = F.min(F.struct("line_number", "reason")).alias("fault")
        errors_df = self.lines.filter(is_rejected).groupBy("file_name").agg(first_error)
        status = (
            F.when(~F.col("accepted"), "bad_header")
            .when(F.col("fault").isNull(), LOADED)
            .when(F.col("fault.reason") == "too_many_fields", "surplus_fields")
            .otherwise(F.col("fault.reason"))
        )
        error_line = F.when(F.col("accepted"), F.col("fault.line_number")).otherwise(1)
        is_before_error = F.col("is_record") & F.coalesce(
            F.col("line_number") < F.col("error_line"), F.lit(True)
        )
        return (
            lookup(self.lines, errors_df, "file_name")
            .withColumns({"status": status, "error_line": error_line})
            .groupBy("file_name", "target_table", "status", "error_line")
            .agg(F.count_if(is_before_error).alias("n_records"))
        )


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header width and the 1-based position of each declared column (0 if missing)."""

    def get_column_positions(table: str) -> Column:
        positions = [
            F.array_position("names", name).cast("int")
            for name in schemas.INPUT_FILES[table].names
        ]
        return F.when(F.col("target_table") == table, F.array(*positions))

    header = F.lower(F.regexp_replace("line_text", r"\A\ufeff", ""))
    return (
        lines.filter((F.col("line_number") == 1) & (F.col("line_text") != ""))
        .withColumn("names", csv_fields(header))
        .select(
            "file_name",
            F.array_size("names").alias("header_width"),
            F.coalesce(*map(get_column_positions, schemas.INPUT_FILES)).alias(
                "positions"
            ),
        )
    )
