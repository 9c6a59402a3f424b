"""Drop boilerplate lines that recur across documents, even where their dates, numbers or names differ.

Lines are parsed like log messages, using a fixed-depth parse tree. Tokens that look like values (numbers, addresses,
links) are masked first. The root branches on the number of tokens and each further level on one leading token.
Within a leaf, a token's support is the number of lines that have it in the same position. The tokens with the highest
support form a line's constant part and the rest are variable fields, so lines of one template match in at
least a ``similarity`` fraction of their positions. Unlike an online parser, this produces
the same templates regardless of row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishlane.llm.arrays import (
    as_lists,
    from_lists,
    splitmix64,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    row_sums,
    run_starts,
    rebatch_by_key,
)
from dishlane.llm.documents import (
    KEY_TYPE,
    Columns,
    join_by_document_key,
    document_key,
    map_batches,
    map_texts,
)
from dishlane.llm.words import EncodedWords, hash_strings, matches_pattern, to_numpy
from dishlane.operators.frames import filter_not_null, repartition_for_fanout
from dishlane.operators.joins import lookup
from dishlane.operators.ranking import first_per_group
from dishlane.runtime import materialize, get_shuffle_partitions

# To avoid skew, a leaf with more tokens than this, or than an average partition, is aggregated across tasks.
MAX_LEAF_TOKENS = 2_000_000

_VALUE_TOKEN = r"\p{Nd}|://|\S@\S"
_ONLY_VALUES = rf"^(?:\S*(?:{_VALUE_TOKEN})\S*\s*)+$"
_MASK = 0
_ROUNDING = 1e-9
_PLACES = f"places array<struct<key: {KEY_TYPE}, line: int>>"


@dataclass(frozen=True)
class TemplateTree:
    """Parse tree settings. The tree has ``leading_tokens`` levels below the token count level.

    A template is recurring if it appears in at least two documents. Lines shorter than ``long_tokens`` can match
    by chance, so their templates must appear in at least ``min_documents`` documents.
    """

    leading_tokens: int = 2
    similarity: float = 0.7
    min_documents: int = 3
    long_tokens: int = 10

    def __post_init__(self) -> None:
        if (
            self.leading_tokens < 0
            or not 0 < self.similarity <= 1
            or self.min_documents < 2
        ):
            raise ValueError(
                f"Need leading_tokens >= 0, similarity in (0, 1] and min_documents >= 2, not {self}"
            )


def drop_template_lines(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    keep_first: bool | Literal["long"] = False,
) -> DataFrame:
    """Remove lines with a recurring template from ``text`` and list their zero-based indices in ``dropped_lines``.

    With ``keep_first``, the document with the smallest id keeps its lines of each template, which preserves one copy
    of an article with many near duplicates. With ``"long"`` it keeps only its long lines, and short boilerplate is
    dropped from every document. Exact duplicates count as one document and get the same result.

    Every row is returned, including those with null or duplicate ids. Null texts stay null, blank lines are kept, and
    a text that loses all its lines becomes empty. Lines may be of any length. Tokens tied at the support cutoff are
    all constant. A line containing only values must match verbatim. Other columns pass through; an existing
    ``dropped_lines`` is replaced. Empty input returns no rows.
    """
    occurrences = _with_templates(docs, tree).select(
        "leaf", "template", "is_long", F.inline("places")
    )

    first_content = F.min(F.struct(F.isnull("doc_id"), "doc_id", "content"))["content"]
    recurring = (
        occurrences.groupBy("leaf", "template", "is_long", "key.content")
        .agg(F.min("key.doc_id").alias("doc_id"))
        .groupBy("leaf", "template", "is_long")
        .agg(F.count("*").alias("documents"), first_content.alias("first_content"))
        .filter(
            F.col("documents")
            >= F.when(F.col("is_long"), 2).otherwise(tree.min_documents)
        )
    )
    dropped = lookup(
        occurrences.drop("is_long"),
        recurring.drop("documents"),
        ["leaf", "template"],
        "inner",
    )
    if keep_first:
        dropped = dropped.filter(
            F.expr("key.content != first_content")
            | (~F.col("is_long") & (keep_first == "long"))
        )

    annotated = join_by_document_key(
        docs,
        dropped.groupBy("key").agg(
            F.sort_array(F.collect_set("line")).alias("dropped_lines")
        ),
    )
    return annotated.withColumns(
        {
            "text": F.when(F.isnull("dropped_lines"), F.col("text")).otherwise(
                _without_dropped_lines()
            ),
            "dropped_lines": F.coalesce("dropped_lines", F.array().cast("array<int>")),
        }
    )


def get_original_documents(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and ``text`` of originals that appear in ``docs`` with lines removed, one row per id.

    Only the hashes of the lines are compared.
    """

    def hash_lines(df: DataFrame, output_col: str) -> DataFrame:
        line_hashes = F.transform(
            F.split("text", "\n"), lambda line: F.xxhash64(line)
        ).alias(output_col)
        return first_per_group(
            filter_not_null(df, "doc_id").select("doc_id", document_key(), line_hashes),
            ["doc_id"],
            ["key"],
        )

    joined = hash_lines(originals, "all_lines").join(
        hash_lines(docs, "kept_lines").drop("key"), "doc_id"
    )
    is_subset = F.size(F.array_except("kept_lines", "all_lines")) == 0
    shortened = joined.filter(is_subset & (F.size("kept_lines") < F.size("all_lines")))
    return join_by_document_key(
        originals.select("doc_id", "text"), shortened.select("key"), "left_semi"
    )


def _without_dropped_lines() -> Column:
    def join_remaining_lines(lines):
        remaining_idx = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "dropped_lines"
        )
        return F.array_join(F.transform(remaining_idx, lambda i: lines[i]), "\n")

    # The one-element array binds the lines to a variable, so that the text is split once, not once per line.
    return F.transform(F.array(F.split("text", "\n")), join_remaining_lines)[0]


@dataclass(frozen=True)
class _Lines:
    """Non-blank lines split into ``tokens``, each with its source ``text`` index and line ``number``."""

    text: np.ndarray
    number: np.ndarray
    tokens: pa.ListArray
    only_values: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Lines:
        lines_by_text = pc.split_pattern(texts, "\n")
        counts = pc.list_value_length(lines_by_text).to_numpy()
        lines = pc.ascii_trim_whitespace(lines_by_text.flatten())
        is_non_blank = pc.binary_length(lines).to_numpy() > 0
        lines = lines.filter(is_non_blank)
        positions = (
            row_indices(counts)[is_non_blank],
            concat_ranges(0, counts)[is_non_blank],
        )
        return cls(
            *positions,
            pc.ascii_split_whitespace(lines),
            matches_pattern(lines, _ONLY_VALUES),
        )

    def masked(self, tokens: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of ``tokens``, with values masked, and the token count per line."""
        words = EncodedWords.of_lists(tokens)
        is_masked = matches_pattern(words.vocabulary, _VALUE_TOKEN)[
            words.codes
        ] & ~np.repeat(self.only_values, words.counts)
        return (
            np.where(
                is_masked,
                _MASK,
                hash_strings(words.vocabulary).astype(np.int32)[words.codes],
            ),
            words.counts,
        )

    def leaves(self, tree: TemplateTree) -> Columns:
        """Return the ``leaf`` of each line and its ``size`` in tokens. Only the leading tokens are hashed."""
        sizes = pc.list_value_length(self.tokens).to_numpy()
        depths = np.minimum(sizes, tree.leading_tokens)
        prefixes = as_lists(
            self.tokens.flatten().take(
                concat_ranges(lengths_to_offsets(sizes)[:-1], depths)
            ),
            depths,
        )
        prefix_hashes = row_sums(
            _hash_positional_tokens(*self.masked(prefixes)), depths
        )
        return {
            "leaf": splitmix64(prefix_hashes ^ splitmix64(splitmix64(sizes))).view(
                np.int64
            ),
            "size": sizes,
        }


def _parse_lines(docs: pa.RecordBatch, tree: TemplateTree) -> Columns:
    """Return one row per distinct masked line in a batch, with its leaf, token hashes and occurrences."""
    lines = _Lines.of(docs["text"])
    tokens, counts = lines.masked(lines.tokens)
    line_hashes = row_sums(_hash_positional_tokens(tokens, counts), counts)
    order = np.argsort(line_hashes)
    starts = run_starts(line_hashes[order])
    unique_idx = order[starts]
    keys = docs["key"].take(lines.text[order])
    line_numbers = lines.number[order]
    occurrences = pa.StructArray.from_arrays([keys, line_numbers], ["key", "line"])
    return {
        "leaf": lines.leaves(tree)["leaf"][unique_idx],
        "tokens": as_lists(tokens, counts).take(unique_idx),
        "places": as_lists(occurrences, np.diff(starts, append=len(order))),
    }


def _hash_positional_tokens(tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each token together with its position in its line."""
    return splitmix64(tokens.astype(np.int64) << 32 | concat_ranges(0, lengths))


def _with_templates(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return the ``leaf``, ``template``, ``is_long`` and ``places`` of all lines except those known to be rare."""
    leaves = map_texts(
        docs.select("text"),
        lambda batch: _Lines.of(batch["text"]).leaves(tree),
        "leaf bigint, size int",
    )
    leaf_sizes = materialize(leaves.groupBy("leaf").agg(F.sum("size").alias("size")))
    tokens_per_partition = (
        leaf_sizes.agg(F.sum("size")).first()[0] or 0
    ) / get_shuffle_partitions(docs.sparkSession)
    large_leaves = leaf_sizes.filter(
        F.col("size") > min(tokens_per_partition, MAX_LEAF_TOKENS)
    ).select("leaf", F.lit(True).alias("crowded"))

    keyed = docs.select(document_key(), "text")
    lines = map_texts(
        keyed,
        partial(_parse_lines, tree=tree),
        f"leaf bigint, tokens array<int>, {_PLACES}",
    )
    partition_key = F.when(F.col("crowded"), F.xxhash64("places")).otherwise(
        F.col("leaf")
    )
    partitioned = repartition_for_fanout(
        lookup(lines, large_leaves, "leaf").withColumn("group", partition_key), "group"
    ).sortWithinPartitions("group")
    schema = (
        f"leaf bigint, template bigint, is_long boolean, tokens array<int>, {_PLACES}"
    )
    extracted = map_batches(
        partitioned, partial(_extract_small_leaf_templates, tree=tree), schema
    )
    extracted = materialize(
        extracted.withColumn("row", F.monotonically_increasing_id())
    )
    large_leaf_templates = _extract_large_leaf_templates(
        extracted.filter(F.isnull("template")).drop("template"), tree
    )
    return (
        extracted.filter(F.isnotnull("template"))
        .select(*large_leaf_templates.columns)
        .unionByName(large_leaf_templates)
    )


def _extract_small_leaf_templates(
    batches: Iterator[pa.RecordBatch], tree: TemplateTree
) -> Iterator[Columns]:
    """Extract templates for leaves that fit in one task. Lines of larger leaves pass through with their tokens."""
    for batch in rebatch_by_key(batches, "group"):
        is_long = pc.list_value_length(batch["tokens"]).to_numpy() >= tree.long_tokens
        min_counts = np.where(is_long, 2, tree.min_documents)
        batch = batch.append_column("is_long", pa.array(is_long))
        in_large_leaf = to_numpy(batch["crowded"].is_valid())
        if in_large_leaf.any():
            deferred = batch.filter(in_large_leaf)
            yield {
                **dict(zip(deferred.column_names, deferred.columns)),
                "template": pa.nulls(len(deferred)),
            }

        n_occurrences = pc.list_value_length(batch["places"]).to_numpy()
        is_candidate = ~in_large_leaf & (
            _group_totals(batch["leaf"].to_numpy(), n_occurrences) >= min_counts
        )
        lines = batch.filter(is_candidate)
        n_occurrences = n_occurrences[is_candidate]
        tokens, lengths = from_lists(lines["tokens"])
        token_hashes = _hash_positional_tokens(tokens, lengths) ^ np.repeat(
            splitmix64(lines["leaf"].to_numpy()), lengths
        )
        support = _group_totals(token_hashes, np.repeat(n_occurrences, lengths))

        sorted_support = np.sort(row_indices(lengths) << 40 | support) & (1 << 40) - 1
        n_constant = np.ceil(tree.similarity * lengths - _ROUNDING).astype(np.int64)
        min_support = sorted_support[lengths_to_offsets(lengths)[1:] - n_constant]
        templates = row_sums(
            token_hashes * (support >= np.repeat(min_support, lengths)), lengths
        ).view(np.int64)
        is_frequent = (
            _group_totals(templates, n_occurrences) >= min_counts[is_candidate]
        )
        yield {
            "leaf": lines["leaf"].filter(is_frequent),
            "template": templates[is_frequent],
            "is_long": lines["is_long"].filter(is_frequent),
            "tokens": pa.nulls(is_frequent.sum()),
            "places": lines["places"].filter(is_frequent),
        }


def _group_totals(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum ``values`` by key and return the group total for each entry."""
    groups = pa.array(keys).dictionary_encode().indices.to_numpy()
    return np.bincount(groups, values).astype(np.int64)[groups]


def _extract_large_leaf_templates(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Extract the same templates as for small leaves, but at any size, by aggregating support across the cluster."""
    n_occurrences = F.size("places").alias("repeats")
    exploded = lines.select(
        "row", "leaf", n_occurrences, F.posexplode("tokens").alias("position", "token")
    )
    support = exploded.groupBy("leaf", "position", "token").agg(
        F.sum("repeats").alias("support")
    )
    n_constant = F.ceil(tree.similarity * F.size("cells") - _ROUNDING).cast("int")
    constant_tokens = F.filter(
        "cells", lambda token: token.support >= F.col("least_support")
    )
    templates = (
        lookup(exploded, support, ["leaf", "position", "token"])
        .groupBy("row")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("support", "position", "token")), asc=False
            ).alias("cells")
        )
        .withColumn("least_support", F.element_at("cells", n_constant)["support"])
        .select("row", F.xxhash64(constant_tokens).alias("template"))
    )
    return lookup(lines, templates, "row").select(
        "leaf", "template", "is_long", "places"
    )
