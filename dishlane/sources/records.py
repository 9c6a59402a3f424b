"""Read the records of external CSV files as string columns.

A single expression, :func:`~dishlane.functions.text.csv_fields`, splits every record and header, so a record is
parsed the same way regardless of the rest of its file. Spark's CSV reader is not used because it keeps the quotes
in ``"Ho"me`` and reads each file in a single task in multiline mode.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain, count

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from dishlane.functions.text import csv_fields, has_unquoted_carriage_return
from dishlane.operators.joins import lookup
from dishlane.runtime import materialize
from dishlane.sources.errors import InputError
from dishlane.sources.lines import join_quoted_lines, read_lines


@dataclass(frozen=True)
class _Header:
    """A file's raw header text, parsed column ``names`` and line separator."""

    text: str
    names: list[str]
    line_end: str


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per record from a CSV file, or a folder of files with the same header. Files may be compressed.

    A field that starts with a quote may contain commas and line breaks up to its closing quote, and escapes quotes by
    doubling them. Text after the closing quote is appended to the field. Any other quote is a literal character. Lines
    end in LF, optionally preceded by CRs, or else all end in CR. Blank lines are skipped, and short records are
    padded with nulls. Unnamed columns become ``column_<position>``, and duplicate names are suffixed
    with ``_2``, ``_3`` and so on.

    Raises :class:`InputError` if the header is missing or differs between files, or if a record has too many fields
    or an unclosed quote. The error reports the file and line of the first invalid record.
    """
    header = _read_header(spark, path)
    lines = _read_non_blank_lines(spark, path, header.line_end)
    if _each_line_is_a_record(lines, header):
        records = lines.filter(F.col("text") != header.text).select(
            csv_fields(F.col("text")).alias("fields")
        )
    else:
        records = _read_multiline_records(spark, path, header)
    return records.select(
        *[
            F.get("fields", i).alias(name)
            for i, name in enumerate(_deduplicate_column_names(header.names))
        ]
    )


def _read_header(spark: SparkSession, path: str, line_sep: str = "\n") -> _Header:
    first = _get_first_record(
        _read_non_blank_lines(spark, path, line_sep).filter("block = 0")
    )
    if first is None:
        raise InputError(f"Cannot read {path}: it has no header")
    if first.names is None and not first.has_other_line_end:
        first = _get_first_record(
            _read_non_blank_records(spark, path, line_sep).orderBy(
                "file_name", "line_number"
            )
        )
    if first.has_other_line_end:
        return _read_header(spark, path, "\r")
    if first.names is None:
        raise InputError(
            f"Cannot read {path}: its header has a quote that is never closed"
        )
    return _Header(first.text, first.names, line_sep)


def _get_first_record(records: DataFrame) -> Row | None:
    """Return the first record's ``text`` and ``names``, or nulls if ``has_other_line_end`` (it may be a whole file)."""
    has_unquoted_cr = has_unquoted_carriage_return(F.col("text"))
    text = F.when(~has_unquoted_cr, F.col("text"))
    parsed_df = records.select(text, csv_fields(text), has_unquoted_cr)
    return parsed_df.toDF("text", "names", "has_other_line_end").first()


def _read_non_blank_records(spark: SparkSession, path: str, line_sep: str) -> DataFrame:
    """Read the ``text``, ``file_name`` and starting ``line_number`` of each non-blank record."""
    records = join_quoted_lines(read_lines(spark, path, line_sep), header_may_wrap=True)
    non_blank_df = records.filter(_is_non_blank(F.col("line_text")))
    return non_blank_df.select(
        "file_name", "line_number", _strip_line_ending("line_text").alias("text")
    )


def _read_non_blank_lines(spark: SparkSession, path: str, line_sep: str) -> DataFrame:
    """Read the ``text``, source ``file`` and ``block`` offset of each non-blank line."""
    lines = spark.read.text(path, lineSep=line_sep, recursiveFileLookup=True).filter(
        _is_non_blank(F.col("value"))
    )
    return lines.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        _strip_line_ending("value").alias("text"),
    )


def _each_line_is_a_record(lines: DataFrame, header: _Header) -> bool:
    """Check whether line numbering can be skipped: every line is a valid record and headers are identifiable by text."""
    is_header = F.col("text") == header.text
    first_block_position = F.when(F.col("block") == 0, F.col("place"))
    starts_with_header = F.min(F.when(is_header, first_block_position)) == F.min(
        first_block_position
    )
    all_lines_valid = F.count_if(_is_malformed(csv_fields(F.col("text")), header)) == 0
    is_plain = F.coalesce(
        all_lines_valid & starts_with_header & (F.count_if(is_header) == 1),
        F.lit(False),
    )
    files = (
        lines.withColumn("place", F.monotonically_increasing_id())
        .groupBy("file")
        .agg(is_plain.alias("is_plain"))
    )
    return files.filter(~F.col("is_plain")).isEmpty()


def _read_multiline_records(
    spark: SparkSession, path: str, header: _Header
) -> DataFrame:
    """Read and validate records that may span multiple lines, and return their ``fields``."""
    key_cols = ["file_name", "line_number"]
    fields = csv_fields(F.col("text")).alias("fields")
    records = materialize(
        _read_non_blank_records(spark, path, header.line_end).select(*key_cols, fields)
    )
    headers = records.groupBy("file_name").agg(
        F.min("line_number").alias("line_number"), F.lit(True).alias("is_header")
    )
    records = lookup(records, headers, key_cols)

    matches_header = F.transform("fields", F.lower).eqNullSafe(
        F.transform(F.lit(header.names), F.lower)
    )
    is_invalid = F.when(F.col("is_header"), ~matches_header).otherwise(
        _is_malformed(F.col("fields"), header)
    )
    if invalid_row := records.filter(is_invalid).orderBy(key_cols).first():
        reason = (
            "a quote that is never closed"
            if invalid_row.fields is None
            else "more fields than the header"
        )
        reason = "another header than other files" if invalid_row.is_header else reason
        raise InputError(
            f"Cannot read {path}: line {invalid_row.line_number} of {invalid_row.file_name} has {reason}"
        )
    return records.filter(F.isnull("is_header"))


def _strip_line_ending(line_col: str) -> Column:
    return F.rtrim(line_col, F.lit("\r"))


def _is_non_blank(line: Column) -> Column:
    return line.rlike(r"[^ \t\r]")


def _is_malformed(fields: Column, header: _Header) -> Column:
    return F.coalesce(F.array_size(fields) > len(header.names), F.lit(True))


def _deduplicate_column_names(names: list[str]) -> list[str]:
    """Make column names unique ignoring case, as Spark requires."""
    seen: dict[str, str] = {}
    for position, name in enumerate(names, 1):
        name = name or f"column_{position}"
        candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
        unique_name = next(
            candidate for candidate in candidates if candidate.lower() not in seen
        )
        seen[unique_name.lower()] = unique_name
    return list(seen.values())
