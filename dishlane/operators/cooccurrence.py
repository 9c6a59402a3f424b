"""Exact top-k item similarity based on group co-occurrence, including for very large groups.

Pairs are counted directly within narrow groups, whose size is bounded. Wide groups are not expanded
into pairs. Instead, each item gets a short signature of its widest groups, and co-occurrence in those groups
is the intersection of two signatures. Items with equal signatures differ only in size (their number of groups),
so only the smallest few can be a top neighbor based on wide groups alone.

An item is resolved if its top neighbors from narrow groups beat the upper bound on similarity from wide groups alone.
Wide groups that do not fit in a signature are expanded only for unresolved items.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dishlane.functions.numeric import quantized_sort_key
from dishlane.operators.frames import (
    filter_not_null,
    repartition_for_fanout,
    union_all,
    value_counts,
)
from dishlane.operators.joins import broadcast_if_small, lookup
from dishlane.operators.ranking import first_per_group, top_per_group
from dishlane.runtime import run_concurrently, materialize

WIDE_GROUP_THRESHOLD = 128
SIGNATURE_LENGTH = 32

# Similarities that differ by more than this cannot tie after rounding.
_TIE_TOLERANCE = 2e-9

# Computes similarity from the shared, item and neighbor group counts. It must be increasing in the first and
# non-increasing in the last, and either unnormalized or divided by an increasing function of the item's own size.
SimilarityMeasure = Callable[[Column, Column, Column], Column]


def cosine(shared: Column, size: Column, neighbor_size: Column) -> Column:
    return shared / F.sqrt(size.cast("double") * neighbor_size)


def conditional_share(shared: Column, size: Column, neighbor_size: Column) -> Column:
    """Return the fraction of the item's groups that also contain the neighbor."""
    return shared / size


def top_neighbors(
    memberships: DataFrame,
    k: int,
    measure: SimilarityMeasure = cosine,
    wide_group_threshold: int = WIDE_GROUP_THRESHOLD,
    signature_length: int = SIGNATURE_LENGTH,
) -> DataFrame:
    """Return the ``k`` most similar neighbors of each item, given rows of ``group`` and ``item``.

    The output columns are ``item``, ``rank``, ``neighbor``, ``n_shared`` and ``similarity``. Input rows are
    deduplicated. Ties, after rounding away floating-point error, are broken by ascending ``neighbor``.
    """
    spark = memberships.sparkSession
    memberships = materialize(
        filter_not_null(memberships, "group", "item").select("group", "item").distinct()
    )
    group_widths = value_counts(memberships, "group", count="width")
    items, wide_groups = run_concurrently(
        spark,
        lambda: materialize(value_counts(memberships, "item", count="size")),
        lambda: materialize(group_widths.filter(F.col("width") > wide_group_threshold)),
    )
    if wide_groups.isEmpty():
        pairs = _generate_pairs(memberships.withColumn("tiles", F.lit(1)), F.lit(True))
        items = items.withColumn("signature", F.array())
    else:
        with_salt_counts = memberships.join(
            broadcast_if_small(wide_groups), "group", "left"
        ).withColumn(
            "tiles", F.coalesce(F.ceil(F.col("width") / wide_group_threshold), F.lit(1))
        )
        pairs, items = _build_signature_candidates(
            materialize(with_salt_counts), items, k, measure, signature_length
        )

    order = [quantized_sort_key("similarity").desc(), "neighbor"]
    ranked = top_per_group(
        _score_pairs(pairs, broadcast_if_small(items), measure),
        ["item"],
        order,
        k,
        "rank",
    )
    return ranked.select("item", "rank", "neighbor", "n_shared", "similarity")


def _score_pairs(
    pairs: DataFrame, items: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """Sum each pair's direct counts and signature overlap, and compute its similarity in both directions."""
    neighbors = items.select("item", "size", "signature").toDF(
        "neighbor", "neighbor_size", "neighbor_signature"
    )
    overlap = F.coalesce(
        F.array_size(F.array_intersect("signature", "neighbor_signature")), F.lit(0)
    )
    scored = (
        pairs.groupBy("item", "neighbor")
        .agg(F.sum("counted").alias("counted"))
        .join(items, "item")
        .join(neighbors, "neighbor")
        .withColumn("n_shared", F.col("counted") + overlap)
    )

    def score_pair(item: str, size: str, neighbor: str, neighbor_size: str) -> Column:
        similarity = measure(
            F.col("n_shared"), F.col(size), F.col(neighbor_size)
        ).alias("similarity")
        return F.struct(
            F.col(item).alias("item"),
            F.col(neighbor).alias("neighbor"),
            "n_shared",
            similarity,
        )

    directed_pairs = F.array(
        score_pair("item", "size", "neighbor", "neighbor_size"),
        score_pair("neighbor", "neighbor_size", "item", "size"),
    )
    return scored.select(F.inline(directed_pairs))


def _build_signature_candidates(
    memberships: DataFrame,
    items: DataFrame,
    k: int,
    measure: SimilarityMeasure,
    signature_length: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate pairs for an input with wide groups, and the items with their ``signature``."""
    wide_df = filter_not_null(memberships, "width")
    widest_first = F.struct((-F.col("width")).alias("order"), "group", "tiles")
    signature_entries = materialize(
        first_per_group(wide_df, ["item"], [widest_first], signature_length)
    )
    signatures = signature_entries.groupBy("item").agg(
        F.sort_array(F.collect_list(widest_first)).alias("signature")
    )
    items = materialize(
        items.join(
            signatures.join(value_counts(wide_df, "item", count="n_wide"), "item"),
            "item",
            "left",
        )
    )
    items_with_signatures = items.withColumn("signature", F.col("signature.group"))

    narrow_pairs = _generate_pairs(memberships.filter(F.isnull("width")), F.lit(True))
    narrow_pairs = materialize(
        narrow_pairs.groupBy("item", "neighbor").agg(F.sum("counted").alias("counted"))
    )
    resolved = _find_resolved_items(narrow_pairs, items_with_signatures, k, measure)
    wide_df = materialize(
        wide_df.join(
            signature_entries.select("group", "item", F.lit(True).alias("signed")),
            ["group", "item"],
            "left",
        )
        .join(resolved.select("item", F.lit(True).alias("settled")), "item", "left")
        .fillna(False, ["signed", "settled"])
    )
    pairs = [
        narrow_pairs,
        _expand_pairs_outside_signatures(wide_df),
        _look_up_pairs_outside_signatures(
            _find_unresolved_pairs(narrow_pairs, resolved, measure, signature_length),
            wide_df,
        ),
        _top_candidates_by_signature(items, resolved, k, measure),
    ]
    return union_all(pairs), items_with_signatures


def _find_resolved_items(
    narrow_pairs: DataFrame, items: DataFrame, k: int, measure: SimilarityMeasure
) -> DataFrame:
    """Return the items whose top ``k`` narrow-group neighbors beat the upper bound from wide groups alone.

    The bound is the similarity to a neighbor that is in all of the item's wide groups and no other group.
    ``bar`` is a lower bound on the similarity of those top ``k`` neighbors.
    """
    scored = _score_pairs(narrow_pairs, broadcast_if_small(items), measure)
    ranked = top_per_group(scored, ["item"], [F.desc("similarity")], k, "rank")
    thresholds = ranked.filter(F.col("rank") == k).select(
        "item", F.col("similarity").alias("bar")
    )
    with_threshold = thresholds.join(items.select("item", "size", "n_wide"), "item")
    upper_bound = measure(F.col("n_wide"), F.col("size"), F.col("n_wide"))
    return materialize(
        with_threshold.filter(F.col("bar") > upper_bound + _TIE_TOLERANCE)
    )


def _generate_pairs(memberships: DataFrame, is_probe: Column) -> DataFrame:
    """Return one row per item pair and shared group, where at least one of the two satisfies ``is_probe``."""
    probes = memberships.filter(is_probe).select("group", "tiles", "item")
    neighbors = memberships.select(
        "group", "tiles", F.col("item").alias("neighbor"), is_probe.alias("seeks_too")
    )
    pairs = _salted_join(probes, neighbors).filter(
        ~F.col("seeks_too") | (F.col("item") < F.col("neighbor"))
    )
    return _canonicalize_pairs(pairs, counted=1)


def _expand_pairs_outside_signatures(wide_df: DataFrame) -> DataFrame:
    """Return one row per pair and shared wide group, unless it is in both signatures or both items are resolved."""
    signature_only = wide_df.filter("signed AND NOT settled").select(
        "group", "tiles", "item"
    )
    resolved_only = wide_df.filter("settled AND NOT signed").select(
        "group", "tiles", F.col("item").alias("neighbor")
    )
    mixed_pairs = _canonicalize_pairs(
        _salted_join(signature_only, resolved_only), counted=1
    )
    return _generate_pairs(wide_df, ~F.col("signed") & ~F.col("settled")).unionByName(
        mixed_pairs
    )


def _find_unresolved_pairs(
    narrow_pairs: DataFrame,
    resolved: DataFrame,
    measure: SimilarityMeasure,
    signature_length: int,
) -> DataFrame:
    """Return pairs of resolved items that may share groups outside their signatures and reach either's threshold.

    ``item`` is the side with fewer wide groups.
    """
    item_stats = resolved.select(
        "item", F.struct("n_wide", "item", "size", "bar").alias("first")
    )
    first, second = F.col("first"), F.col("second")
    smaller = F.least(first, second)
    larger = F.greatest(first, second)

    def may_reach_top_k(item: Column, other: Column) -> Column:
        return (
            measure(F.col("counted") + smaller["n_wide"], item["size"], other["size"])
            >= item["bar"] - _TIE_TOLERANCE
        )

    return (
        narrow_pairs.join(item_stats, "item")
        .join(item_stats.toDF("neighbor", "second"), "neighbor")
        .filter(
            (larger["n_wide"] > signature_length)
            & (may_reach_top_k(first, second) | may_reach_top_k(second, first))
        )
        .select(smaller["item"].alias("item"), larger["item"].alias("neighbor"))
    )


def _look_up_pairs_outside_signatures(
    pairs: DataFrame, wide_df: DataFrame
) -> DataFrame:
    """Return one row per given pair and shared wide group, unless the group is in both signatures."""
    members = wide_df.select("group", "item", "signed")
    shared = pairs.join(members, "item").join(
        members.toDF("group", "neighbor", "signed_too"), ["group", "neighbor"]
    )
    return _canonicalize_pairs(shared.filter("NOT (signed AND signed_too)"), counted=1)


def _top_candidates_by_signature(
    items: DataFrame, resolved: DataFrame, k: int, measure: SimilarityMeasure
) -> DataFrame:
    """Return the pairs that could reach an unresolved item's top ``k`` on signature overlap alone.

    A pair is searched for in the narrowest group of its overlap. The rest of the overlap is wider, so within
    a group, items form one equivalence class per distinct signature ``prefix`` up to that group. Every
    step keeps ``k + 1`` neighbors, because an item may match itself.
    """
    entries = items.select(
        "item",
        "size",
        "signature",
        F.posexplode("signature").alias("position", "entry"),
    )
    prefix = F.slice(F.col("signature.group"), 1, F.col("position") + 1).alias("prefix")
    members = entries.select("item", "size", "entry.group", "entry.tiles", prefix)
    class_keys = ["group", "prefix"]

    (max_size,) = items.agg(F.max("size")).first()

    def prune_candidates(neighbors: DataFrame, shared: Column) -> DataFrame:
        """Keep each class's top neighbors, plus possible ties for the largest item, whose scores differ the least."""
        scored = neighbors.withColumn(
            "merit", measure(shared, F.lit(max_size), F.col("size"))
        )
        window = (
            Window.partitionBy(class_keys)
            .orderBy(F.desc("merit"))
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return (
            first_per_group(scored, [*class_keys, "merit"], ["neighbor"], k + 1)
            .withColumn(
                "bar", F.coalesce(F.nth_value("merit", k + 1).over(window), "merit")
            )
            .filter(F.col("merit") >= F.col("bar") - _TIE_TOLERANCE)
        )

    representatives = prune_candidates(
        members.withColumnRenamed("item", "neighbor"), F.lit(1)
    )
    members = members.join(resolved, "item", "left_anti")
    candidates = _salted_join(
        members.select(*class_keys, "tiles").distinct(),
        representatives.withColumnRenamed("prefix", "offered"),
    )
    top_candidates = prune_candidates(
        candidates, F.size(F.array_intersect("prefix", "offered"))
    )
    pairs = lookup(
        members, top_candidates.select(*class_keys, "neighbor"), class_keys, "inner"
    )
    return _canonicalize_pairs(
        pairs.filter(F.col("item") != F.col("neighbor")), counted=0
    )


def _salted_join(left: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Join on ``group``, salting a wide group's neighbors into ``tiles`` buckets to spread it across tasks."""
    replicated = left.withColumn(
        "tile", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1))
    )
    salted = neighbors.withColumn(
        "tile", F.pmod(F.xxhash64("neighbor"), F.col("tiles"))
    ).drop("tiles")
    keys = ["group", "tile"]
    return repartition_for_fanout(replicated, *keys).join(
        repartition_for_fanout(salted, *keys).hint("merge"), keys
    )


def _canonicalize_pairs(pairs: DataFrame, counted: int) -> DataFrame:
    pair_cols = ("item", "neighbor")
    return pairs.select(
        F.least(*pair_cols), F.greatest(*pair_cols), F.lit(counted)
    ).toDF(*pair_cols, "counted")
