"""Helpers for joining a large, possibly skewed table to a lookup table of unknown size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishlane.functions.columns import estimate_total_bytes
from dishlane.runtime import materialize_with_size, get_size_config_bytes

_SIEVE_WORDS = 1 << 18


def lookup(
    rows: DataFrame, table: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose join key may be skewed, to a lookup ``table`` with few rows per key.

    A small table is broadcast. Otherwise adaptive query execution splits the skewed partition, which it does only
    when both sides come directly from a shuffle; materializing ``table`` ensures that plan shape.
    """
    return rows.join(_broadcast_within_limit(*materialize_with_size(table)), on, how)


def sieved_lookup(rows: DataFrame, table: DataFrame, on: str, how: str) -> DataFrame:
    """Run a prefiltered inner, semi or anti :func:`lookup`, for wide ``rows`` that are mostly unmatched.

    The keys of ``table`` are broadcast as a single-hash Bloom filter of bounded size. Only rows that pass the
    filter are joined. Beyond roughly ten million keys, the filter saturates and nearly all rows pass.
    """
    table, size_bytes = materialize_with_size(table)
    word = F.pmod(F.shiftright(F.xxhash64(on), 6), F.lit(_SIEVE_WORDS))
    bit = F.pmod(F.xxhash64(on), F.lit(64))
    bitmask = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), bit.cast("int"))
    ).alias("_sieve_bits")
    bloom_df = table.groupBy(word.alias("_sieve_word")).agg(bitmask)
    probed_df = rows.withColumn("_sieve_word", word).join(
        F.broadcast(bloom_df), "_sieve_word", "left"
    )
    may_match = F.bit_get("_sieve_bits", bit).eqNullSafe(1)
    candidate_df, unmatched_df = (
        probed_df.filter(cond).drop(*bloom_df.columns)
        for cond in (may_match, ~may_match)
    )
    joined_df = candidate_df.join(_broadcast_within_limit(table, size_bytes), on, how)
    return joined_df.unionByName(unmatched_df) if how == "left_anti" else joined_df


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table's measured size is within the session's broadcast threshold.

    Measuring scans the table, so it should be cheap to read. Spark estimates an aggregate to be as large as its
    input, and corrects that only after it has already shuffled the other side of the join.
    """
    return _broadcast_within_limit(
        table, table.agg(estimate_total_bytes(table.schema)).first()[0]
    )


def broadcast_or_shuffle_hash(table: DataFrame) -> DataFrame:
    """Apply :func:`broadcast_if_small`, falling back to a shuffle hash join to avoid sorting the other side."""
    hinted_df = broadcast_if_small(table)
    return table.hint("shuffle_hash") if hinted_df is table else hinted_df


def _broadcast_within_limit(table: DataFrame, size_bytes: int) -> DataFrame:
    threshold = get_size_config_bytes(
        table.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )
    return F.broadcast(table) if size_bytes <= threshold else table
