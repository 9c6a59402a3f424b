"""Apply URL allowlists and blocklists of any size, using a sort-merge range join built from DataFrame operations.

With their labels reversed, a host and all its subdomains share a prefix, such as ``net.example.``, and the keys
with a given prefix form one interval in sort order. These intervals are nested or disjoint, so a sweep line over
the sorted endpoints and URLs can track the open intervals on a stack. The first sweep finds the rule hosts that
match each URL's host, and the second finds those hosts' rule paths that match its path.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dishlane.operators.frames import union_all
from dishlane.runtime import materialize, get_shuffle_partitions

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# This byte never occurs in UTF-8, so a prefix followed by it sorts after every key that starts with the prefix.
_UPPER_BOUND_SENTINEL = b"\xff"
_PUSH, _LOOK, _POP = 1, 0, -1


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return each page's ``page_id``, the ``host`` and ``path`` of its ``url``, and its ``rule`` and ``verdict``.

    The host follows the first ``://`` and ends before ``/``, ``?`` or ``#``. It includes any port, and its ASCII
    letters are lowercased. The path ends before ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if its path is a prefix
    of the URL's path. The longest rule takes precedence, with ties broken by the longer host, then by ``block``. If no
    rule matches, ``rule`` is null and the verdict is ``default``. A null rule path matches every path. Rules without a
    host or a valid verdict are ignored, and the rest are deduplicated.

    Null ids, duplicate ids and duplicate rows are all preserved. URLs may be of any length. Other columns are ignored.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default verdict must be one of {VERDICTS}")
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    urls = materialize(
        pages.select(
            F.monotonically_increasing_id().alias("row"),
            "page_id",
            _ascii_lower(host).alias("host"),
            path.alias("path"),
        )
    )
    rules = materialize(
        rules.filter((F.col("host") != "") & F.col("verdict").isin(*VERDICTS))
        .groupBy(
            _ascii_lower(F.col("host")).alias("host"),
            F.coalesce("path", F.lit("")).alias("path"),
        )
        .agg(F.bool_or(F.col("verdict") == "block").alias("blocks"))
    )

    host_matches = find_matching_prefixes(
        urls.select(
            _reversed_host().alias("key"), F.struct("row", "path").alias("point")
        ),
        rules.select(
            _reversed_host().alias("key"), F.col("host").alias("value")
        ).distinct(),
    ).select("point.*", F.explode("stack").alias("host"))

    # Hosts never contain "#", so the intervals of different hosts never overlap.
    key, name = F.concat("host", F.lit("#"), "path").alias("key"), F.concat(
        "host", "path"
    ).alias("name")
    ranked_rule = F.struct(
        F.length(name).alias("length"),
        F.length("host").alias("host_length"),
        name,
        "blocks",
    )
    path_matches = find_matching_prefixes(
        host_matches.select(key, F.col("row").alias("point")),
        rules.select(key, ranked_rule.alias("value")),
    )
    best_matches = (
        path_matches.filter(F.size("stack") > 0)
        .groupBy(F.col("point").alias("row"))
        .agg(F.max(F.element_at("stack", -1)).alias("winner"))
    )
    verdict = (
        F.when(F.isnull("winner"), default)
        .when(F.col("winner.blocks"), "block")
        .otherwise("allow")
    )
    return urls.join(best_matches, "row", "left").select(
        "page_id",
        "host",
        "path",
        F.col("winner.name").alias("rule"),
        verdict.alias("verdict"),
    )


def find_matching_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each ``point`` with a ``stack`` holding the ``value`` of every prefix of its ``key``, shortest first.

    ``prefixes`` must have one row per ``key``. Events are range-partitioned evenly, splitting hot keys across
    partitions if needed. An interval that extends into later partitions is reopened in each, so that every partition
    can be swept independently.
    """
    key = F.col("key").cast("binary")
    intervals = prefixes.select(key.alias("prefix"), "value")
    events = union_all(
        [
            intervals.withColumns({"key": F.col("prefix"), "step": F.lit(_PUSH)}),
            intervals.withColumns(
                {
                    "key": F.concat("prefix", F.lit(_UPPER_BOUND_SENTINEL)),
                    "step": F.lit(_POP),
                }
            ),
            points.select(key.alias("key"), F.lit(_LOOK).alias("step"), "point"),
        ]
    )
    sort_keys = ["key", F.desc("step")]
    partitioned = events.repartitionByRange(
        get_shuffle_partitions(points.sparkSession), *sort_keys, F.xxhash64("point")
    )
    events = materialize(partitioned.withColumn("stretch", F.spark_partition_id()))

    reopened = (
        events.filter(F.col("step") != _LOOK)
        .groupBy(F.col("prefix").alias("key"), "value")
        .agg(F.min("stretch").alias("first"), F.max("stretch").alias("last"))
        .filter("first < last")
        .withColumn("stretch", F.explode(F.sequence(F.col("first") + 1, "last")))
        .select("key", "value", "stretch", F.lit(_PUSH).alias("step"))
    )
    events = union_all([events, reopened]).drop("prefix")

    running_window = (
        Window.partitionBy("stretch")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    depth = F.sum("step").over(running_window).cast("int")
    (max_depth,) = (
        events.filter(F.col("step") != _LOOK)
        .select(depth.alias("depth"))
        .agg(F.max("depth"))
        .first()
    )
    # Each stack level holds the value most recently pushed at that depth.
    levels = [
        F.last(
            F.when(
                (F.col("step") == _PUSH) & (F.col("depth") == level), F.col("value")
            ),
            True,
        ).over(running_window)
        for level in range(1, (max_depth or 1) + 1)
    ]
    with_levels = events.withColumn("depth", depth).withColumn(
        "levels", F.array(*levels)
    )
    return with_levels.filter(F.col("step") == _LOOK).select(
        "point", F.slice("levels", 1, F.col("depth")).alias("stack")
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _reversed_host() -> Column:
    return F.concat(F.array_join(F.reverse(F.split("host", r"\.")), "."), F.lit("."))
