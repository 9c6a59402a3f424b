"""Read text files as numbered lines and reassemble multiline CSV records, without forcing a file into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from dishlane.functions.text import has_unclosed_quote
from dishlane.operators.frames import union_all
from dishlane.operators.joins import broadcast_if_small, lookup
from dishlane.runtime import materialize, materialize_as_parquet
from dishlane.sources import storage

LINES_PER_BLOCK = 100_000


def read_lines(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """Read a file or folder as ``file_name`` (relative to the folder), ``line_number`` and ``line_text``.

    Large files are split into blocks and read in parallel. A line's number is its position within its block
    plus the line count of all preceding blocks.
    """
    escaped_path = F.regexp_replace("_metadata.file_path", r"\A[^/]*+(//[^/]*+)?", "")
    full_path = F.url_decode(F.replace(escaped_path, F.lit("+"), F.lit("%2B")))
    prefix = storage.absolute_path(spark, path).rstrip("/") + "/"
    file_name = F.when(
        full_path.startswith(prefix), F.substr(full_path, F.lit(len(prefix) + 1))
    ).otherwise(full_path)
    lines = materialize_as_parquet(
        spark.read.text(path, lineSep=line_sep, recursiveFileLookup=True).select(
            file_name.alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line_text"),
        )
    )
    lines_before = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("block")
    ) - F.col("n_lines")
    block_offsets = (
        lines.groupBy("file_name", "block")
        .agg(F.count("*").alias("n_lines"), F.min("serial").alias("first_serial"))
        .select(
            "file_name",
            "block",
            (lines_before - F.col("first_serial") + 1).alias("shift"),
        )
    )
    return lookup(lines, block_offsets, ["file_name", "block"], "inner").select(
        "file_name",
        (F.col("serial") + F.col("shift")).alias("line_number"),
        "line_text",
    )


def join_quoted_lines(
    lines: DataFrame,
    lines_per_block: int = LINES_PER_BLOCK,
    header_may_wrap: bool = False,
) -> DataFrame:
    """Merge each CSV record with quoted line breaks into a single row, numbered by its first line.

    The header is treated as one line unless ``header_may_wrap`` is set. For a record with an unclosed quote, only the
    first line is returned. Files in which no line ends inside quotes pass through without a shuffle.
    """
    allow_multiline = F.lit(header_may_wrap) | (F.col("line_number") != 1)
    lines = lines.withColumn(
        "opens", allow_multiline & has_unclosed_quote(F.col("line_text"))
    )
    multiline_files = materialize(lines.filter("opens").select("file_name").distinct())
    if multiline_files.isEmpty():
        return lines.drop("opens")
    multiline_files = broadcast_if_small(multiline_files)

    blocks = lines.join(multiline_files, "file_name", "left_semi").withColumns(
        {
            "stays": allow_multiline
            & has_unclosed_quote(F.concat(F.lit('"'), "line_text")),
            "block": F.floor(F.col("line_number") / lines_per_block),
        }
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_number", "line_text")))[
        "line_text"
    ]
    records = (
        _with_record_bounds(blocks)
        .filter((F.col("line_number") <= F.col("last_end")) | F.col("starts_record"))
        .groupBy("file_name", "previous_end")
        .agg(
            F.min("line_number").alias("line_number"),
            F.array_join(sorted_lines, "\n").alias("line_text"),
        )
    )
    return union_all(
        [
            lines.join(multiline_files, "file_name", "left_anti").drop("opens"),
            records.drop("previous_end"),
        ]
    )


def _with_record_bounds(lines: DataFrame) -> DataFrame:
    """Add a ``starts_record`` flag and the end line numbers of the previous record and the file's last record.

    Each block is evaluated for both initial states: outside and inside quotes. A scan over the per-block
    summaries then determines the actual initial state of each block.
    """
    block_window = Window.partitionBy("file_name", "block").orderBy("line_number")
    file_window = Window.partitionBy("file_name")
    summary_window = file_window.orderBy("block")
    preceding = (Window.unboundedPreceding, -1)
    lines = materialize(lines.withColumns(_compose_quote_states(block_window)))

    def get_last_end_line(in_quotes_col: str) -> Column:
        return F.max(F.when(~F.col(in_quotes_col), F.col("line_number")))

    block_summaries = (
        lines.groupBy("file_name", "block")
        .agg(
            *[
                F.max_by(state_col, "line_number").alias(state_col)
                for state_col in ("opens", "stays")
            ],
            get_last_end_line("opens").alias("end_from_outside"),
            get_last_end_line("stays").alias("end_from_inside"),
        )
        .withColumns(_compose_quote_states(summary_window))
        .withColumn("begins_inside", F.lag("opens", 1, False).over(summary_window))
        .withColumn(
            "end", F.expr("if(begins_inside, end_from_inside, end_from_outside)")
        )
        .select(
            "file_name",
            "block",
            "begins_inside",
            F.max("end")
            .over(summary_window.rowsBetween(*preceding))
            .alias("earlier_end"),
            F.max("end").over(file_window).alias("last_end"),
        )
    )
    ends_in_quotes = F.when(F.col("begins_inside"), F.col("stays")).otherwise(
        F.col("opens")
    )
    return (
        lookup(lines, block_summaries, ["file_name", "block"])
        .withColumn("is_inside", ends_in_quotes)
        .withColumns(
            {
                "previous_end": F.coalesce(
                    get_last_end_line("is_inside").over(
                        block_window.rowsBetween(*preceding)
                    ),
                    "earlier_end",
                ),
                "starts_record": ~F.coalesce(
                    F.lag("is_inside").over(block_window), "begins_inside"
                ),
            }
        )
    )


def _compose_quote_states(window: WindowSpec) -> dict[str, Column]:
    """Compute whether each row ends inside quotes if the window starts outside (``opens``) or inside (``stays``) them.

    Each row preserves the quote state, toggles it, or resets it to a fixed value. The cumulative state depends only
    on the last reset and the number of toggles since.
    """
    opens, stays = F.col("opens"), F.col("stays")
    n_toggles = F.count_if(opens & ~stays).over(window)
    last_reset = F.last(
        F.when(opens == stays, opens.cast("int") - n_toggles), ignorenulls=True
    ).over(window)
    return {
        name: (F.coalesce(last_reset, F.lit(initial)) + n_toggles) % 2 == 1
        for name, initial in (("opens", 0), ("stays", 1))
    }
