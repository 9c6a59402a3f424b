"""Ingestion jobs that load a delivery of raw CSV files into typed tables, with line- or file-level rejection."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishlane.operators.joins import lookup
from dishlane.runtime import run_concurrently, materialize_as_parquet
from dishlane.sources import schemas, versions
from dishlane.sources.delivery import LOADED, LINEAGE_COLUMNS, Delivery
from dishlane.sources.inputs import table_path
from dishlane.sources.lines import join_quoted_lines

QUARANTINE = "quarantine"
FILE_REPORT = "file_report"


def run_load(
    lines: DataFrame,
    output: str,
    tables: Sequence[str] = tuple(schemas.INPUT_FILES),
    keep_origin: bool = False,
) -> str:
    """Publish the typed ``tables``, the quarantine table and a per-file report, and return the data folder.

    The load is idempotent: deliveries are identified by a content fingerprint, so reloading the same one writes
    nothing, while a different one replaces it. ``keep_origin`` retains the lineage columns (source file and line).
    """
    spark = lines.sparkSession

    def write_outputs(folder: str) -> None:
        delivery = Delivery.parse(lines)

        def build_typed_table(name: str) -> DataFrame:
            return (
                delivery.table(name)
                if keep_origin
                else delivery.table(name).drop(*LINEAGE_COLUMNS)
            )

        builders = {QUARANTINE: delivery.quarantine, FILE_REPORT: delivery.report}
        builders.update({name: partial(build_typed_table, name) for name in tables})

        def write_table(name: str) -> None:
            builders[name]().write.parquet(table_path(folder, name))

        run_concurrently(spark, *[partial(write_table, name) for name in builders])

    source = {
        "delivery": _fingerprint(lines),
        "tables": list(tables),
        "keep_origin": keep_origin,
    }
    return versions.publish_version(spark, output, write_outputs, source, reuse=True)


def run_strict_load(lines: DataFrame, output: str) -> str:
    """Publish the six typed tables from fully valid files only, along with a per-file report.

    Quoted values may span multiple lines. A file with an invalid header, extra fields or an unterminated quote
    is rejected entirely, and the report records its first error. Returns the published folder.
    """
    spark = lines.sparkSession

    def write_outputs(folder: str) -> None:
        delivery = Delivery(
            materialize_as_parquet(
                Delivery.parse(join_quoted_lines(lines)).lines.drop("line_text")
            )
        )
        delivery.verdicts().write.parquet(table_path(folder, FILE_REPORT))
        valid_files = (
            read_loaded(spark, folder, FILE_REPORT)
            .filter(F.col("status") == LOADED)
            .select("file_name")
        )
        valid_delivery = Delivery(
            lookup(delivery.lines, valid_files, "file_name", "left_semi")
        )

        def write_table(name: str) -> None:
            valid_delivery.table(name).drop(*LINEAGE_COLUMNS).write.parquet(
                table_path(folder, name)
            )

        run_concurrently(
            spark, *[partial(write_table, name) for name in schemas.INPUT_FILES]
        )

    return versions.publish_version(
        spark,
        output,
        write_outputs,
        {"delivery": _fingerprint(lines), "strict": True},
        reuse=True,
    )


def read_loaded(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a typed table, ``QUARANTINE`` or ``FILE_REPORT`` from a folder returned by a load job."""
    return spark.read.parquet(table_path(folder, table_name))


def _fingerprint(lines: DataFrame) -> str:
    """Compute an order-independent digest of all lines, including their file names and line numbers."""
    n_lines, digest = lines.agg(
        F.count("*"), F.bit_xor(F.xxhash64(*schemas.DELIVERY_LINES.names))
    ).first()
    return f"{n_lines} lines, digest {digest}"
