"""Read and write the submission file: a header followed by one recommended vendor per request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishlane.functions.text import strip_trailing_carriage_return
from dishlane.sources import storage, versions
from dishlane.sources.errors import InputError
from dishlane.sources.lines import read_lines

# Submission format: header, separator between the three keys, null key placeholder and constant target.
HEADER = "CID X LOC_NUM X VENDOR target"
KEY_SEPARATOR = " X "
MISSING_KEY = "nan"
TARGET = "0"

SUBMISSION = "submission"
MAX_SINGLE_FILE_LINES = 50_000_000

_KEY_TYPES = {"customer_id": "string", "location_number": "int", "vendor_id": "bigint"}
_NUMBER_PATTERN = rf"(-?\d+|{MISSING_KEY})"
_LINE_PATTERN = (
    rf"(?s)\A(.*){KEY_SEPARATOR}{_NUMBER_PATTERN}{KEY_SEPARATOR}{_NUMBER_PATTERN} \S+\z"
)


def with_submission_line(recommendations: DataFrame) -> DataFrame:
    """Add a ``line`` column in the submission format, e.g. ``0004061 X 2 X 57 0``."""
    keys = [
        F.coalesce(F.col(name).cast("string"), F.lit(MISSING_KEY))
        for name in _KEY_TYPES
    ]
    return recommendations.withColumn(
        "line", F.concat(F.concat_ws(KEY_SEPARATOR, *keys), F.lit(f" {TARGET}"))
    )


def write_submission(lines: DataFrame, folder: str, single_file: bool = False) -> None:
    """Write the ``line`` column as text to the ``SUBMISSION`` subdirectory of ``folder``.

    Part files are written in parallel. Only the first contains the header, so concatenating them in name order
    gives the full submission. ``single_file`` writes one sorted file instead and only suits moderate sizes.
    """
    header_df = lines.sparkSession.range(1, numPartitions=1).select(
        F.lit(HEADER).alias("line")
    )
    output_df = header_df.unionByName(lines.select("line"))
    if single_file:
        if lines.count() > MAX_SINGLE_FILE_LINES:
            raise ValueError(
                f"A submission of over {MAX_SINGLE_FILE_LINES:,} lines must be written in parts"
            )
        output_df = output_df.repartition(1).sortWithinPartitions(
            F.col("line") != HEADER, "line"
        )
    output_df.write.text(f"{folder}/{SUBMISSION}", lineSep="\n")


def read_submission(spark: SparkSession, path: str) -> DataFrame:
    """Parse the lines after the header into rows with a line number, the three keys and an ``is_malformed`` flag.

    ``path`` is a text file, a directory of part files, or the output directory of a submission job. Empty lines
    are skipped. Raises :class:`InputError` if the path does not exist or the first line is not the header.
    """
    if not storage.exists(spark, path):
        raise InputError(f"There is no submission at {path}")
    if storage.exists(
        spark, published_path := f"{versions.current_path(spark, path)}/{SUBMISSION}"
    ):
        path = published_path
    lines = read_lines(spark, path).withColumn(
        "line_text", strip_trailing_carriage_return(F.col("line_text"))
    )
    first_line = lines.filter("line_number = 1").orderBy("file_name").first()
    if first_line is None or first_line.line_text != HEADER:
        raise InputError(f"{path} does not begin with the header '{HEADER}'")

    raw_keys = {
        name: F.regexp_extract("line_text", _LINE_PATTERN, group)
        for group, name in enumerate(_KEY_TYPES, 1)
    }
    keys = {
        name: F.nullif(name, F.lit(MISSING_KEY)).try_cast(dtype)
        for name, dtype in _KEY_TYPES.items()
    }
    bad_location, bad_vendor = (
        (F.col(name) != MISSING_KEY) & keys[name].isNull()
        for name in list(_KEY_TYPES)[1:]
    )
    is_header = (F.col("file_name") == first_line.file_name) & (
        F.col("line_number") == 1
    )
    data_lines = lines.filter(~is_header & (F.col("line_text") != ""))
    return data_lines.withColumns(raw_keys).withColumns(
        {**keys, "is_malformed": bad_location | bad_vendor}
    )
