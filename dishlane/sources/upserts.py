"""Merge-on-read Parquet tables that support upserts by key without a full rewrite."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dishlane.operators.frames import filter_not_null, create_literal_table, union_all
from dishlane.operators.joins import broadcast_if_small
from dishlane.operators.ranking import first_per_group, with_row_number
from dishlane.sources import storage, versions

# Compaction rewrites the snapshot only once the change sets reach this fraction of its size.
COMPACTION_RATIO = 0.25
ROWS_PER_FILE = 1_000_000

_WRITE_NUMBER = "_write_number"
_LOOKUP_RANGES = 16
_FILE_INDEX = "_index/key_ranges"


@dataclass(frozen=True)
class _TableLayout:
    """The versions that make up a table: an optional snapshot and the change sets written after it."""

    schema: StructType
    snapshot: int | None
    change_sets: list[int]


@dataclass(frozen=True)
class UpsertTable:
    """A table stored as a snapshot plus later change sets, each published as a version of ``folder``.

    The cost of an upsert is proportional to the changed rows. Reads merge them in with a single snapshot scan.
    A row whose ``deleted_if_null`` column is null is a tombstone that deletes its key.

    The last write wins, unless ``newest_by`` lists columns that order the versions of a row. In that case changes
    may arrive out of order or repeatedly. They always override the snapshot, which compaction never rewrites.

    An ``indexed`` table sorts its snapshot and compacted changes by key and records each file's key range.
    Lookups then skip files that cannot contain a requested key, even when the keys are widely scattered.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    deleted_if_null: str | None = None
    max_change_sets: int = 24
    newest_by: Sequence[str] = ()
    indexed: bool = False
    rows_per_file: int = ROWS_PER_FILE

    def exists(self) -> bool:
        return versions.get_current_version(self.spark, self.folder) is not None

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            with versions.publish(
                self.spark, self.folder, kind="empty", schema=schema.jsonValue()
            ):
                pass

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._write(df, self.indexed, kind="snapshot")

    def upsert(self, changes: DataFrame) -> None:
        """Idempotently upsert full rows. Keys must be unique in ``changes`` unless ``newest_by`` is set."""
        layout = self._layout()
        self._write(
            changes.select(layout.schema.names),
            kind="changes",
            on=layout.snapshot,
            after=layout.change_sets,
        )
        if len(layout.change_sets) + 1 >= self.max_change_sets:
            self.compact()

    def compact(self) -> None:
        """Merge the change sets into one, or into a new snapshot if they have grown large."""
        layout = self._layout()
        if not layout.change_sets:
            return
        changed_bytes = sum(map(self._size, layout.change_sets))
        if self.newest_by or (
            layout.snapshot
            and changed_bytes < COMPACTION_RATIO * self._size(layout.snapshot)
        ):
            self._write(
                self._latest(self._changes(layout)),
                self.indexed,
                kind="changes",
                on=layout.snapshot,
                after=[],
            )
        else:
            self.replace(self.read())

    def read(self) -> DataFrame:
        """Return the current rows. Unchanged snapshot rows bypass deduplication."""
        return self._merged()

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return current rows matching ``keys_df``, which must hold the leading key columns and be cheap to read."""
        candidates_df = self._merged(keys_df).filter(
            _build_key_range_filter(keys_df, self.keys[0])
        )
        return candidates_df.join(
            broadcast_if_small(keys_df), keys_df.columns, "left_semi"
        )

    def _merged(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Merge the snapshot and change sets. With ``keys_df``, rows for other keys may be missing or stale."""
        layout, keys = self._layout(), list(self.keys)
        df = self._rows(layout, layout.snapshot, keys_df)
        if layout.change_sets:
            changes = self._changes(layout, keys_df)
            df = union_all(
                [
                    df.join(changes.select(keys), keys, "left_anti"),
                    self._latest(changes),
                ]
            )
        return (
            filter_not_null(df, self.deleted_if_null) if self.deleted_if_null else df
        ).select(layout.schema.names)

    def _latest(self, changes: DataFrame) -> DataFrame:
        newest_first = [
            F.desc_nulls_last(name) for name in (*self.newest_by, _WRITE_NUMBER)
        ]
        return first_per_group(changes, self.keys, newest_first).drop(_WRITE_NUMBER)

    def _write(self, df: DataFrame, indexed: bool = False, **metadata: Any) -> None:
        with versions.publish(
            self.spark, self.folder, **metadata, schema=df.schema.jsonValue()
        ) as path:
            # Salt the sort with a row hash so a skewed key, such as null, can span partitions.
            output_df = (
                df.orderBy(*self.keys, F.xxhash64(*df.columns)) if indexed else df
            )
            output_df.write.option("maxRecordsPerFile", self.rows_per_file).parquet(
                path
            )
            if indexed:
                written_df = filter_not_null(
                    self.spark.read.schema(df.schema).parquet(path), self.keys[0]
                )
                bounds = F.min(self.keys[0]).alias("low"), F.max(self.keys[0]).alias(
                    "high"
                )
                written_df.groupBy("_metadata.file_name").agg(*bounds).write.parquet(
                    f"{path}/{_FILE_INDEX}"
                )

    def _layout(self) -> _TableLayout:
        latest = versions.get_current_version(self.spark, self.folder)
        if latest is None:
            raise FileNotFoundError(f"There is no table in {self.folder}")
        metadata = latest.facts
        schema = StructType.fromJson(latest.facts["schema"])
        if metadata["kind"] == "changes":
            return _TableLayout(
                schema, metadata["on"], [*metadata["after"], latest.number]
            )
        return _TableLayout(
            schema, latest.number if metadata["kind"] == "snapshot" else None, []
        )

    def _rows(
        self, layout: _TableLayout, version: int | None, keys_df: DataFrame | None
    ) -> DataFrame:
        paths = (
            []
            if version is None
            else self._paths(versions.version_path(self.folder, version), keys_df)
        )
        if not paths:
            return create_literal_table(
                self.spark,
                [],
                f"{layout.schema.toNullable().toDDL()}, {_WRITE_NUMBER} int",
            )
        return (
            self.spark.read.schema(layout.schema)
            .parquet(*paths)
            .withColumn(_WRITE_NUMBER, F.lit(version))
        )

    def _paths(self, version_dir: str, keys_df: DataFrame | None) -> list[str]:
        """Return the files that may contain a requested key, or the version directory if none can be pruned."""
        if keys_df is None or not storage.exists(
            self.spark, f"{version_dir}/{_FILE_INDEX}"
        ):
            return [version_dir]
        counts = _count_keys_per_file(
            keys_df,
            self.keys[0],
            self.spark.read.parquet(f"{version_dir}/{_FILE_INDEX}"),
        )
        return (
            [version_dir]
            if all(counts.values())
            else [f"{version_dir}/{name}" for name in counts if counts[name]]
        )

    def _changes(
        self, layout: _TableLayout, keys_df: DataFrame | None = None
    ) -> DataFrame:
        return union_all(
            self._rows(layout, version, keys_df) for version in layout.change_sets
        )

    def _size(self, version: int) -> int:
        return storage.size_in_bytes(
            self.spark, versions.version_path(self.folder, version)
        )


def _build_key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a filter of a few ranges covering all non-null ``key`` values, for Parquet predicate pushdown."""
    partitioned_df = filter_not_null(df.select(key), key).repartitionByRange(
        _LOOKUP_RANGES, key
    )
    bounds = (
        partitioned_df.groupBy(F.spark_partition_id())
        .agg(F.min(key), F.max(key))
        .collect()
    )
    return reduce(
        or_, (F.col(key).between(low, high) for _, low, high in bounds), F.lit(False)
    )


def _count_keys_per_file(
    df: DataFrame, key: str, key_ranges: DataFrame
) -> dict[str, int]:
    """Count the ``key`` values in each file's range by sorting the range bounds together with the values.

    Collects two rows per file to the driver; Spark's own file listing already holds one entry per file.
    """
    bounds = key_ranges.selectExpr(
        "file_name", "stack(2, low, -1, high, 1) AS (value, side)"
    )
    values = filter_not_null(df, key).select(
        F.col(key).alias("value"), F.lit(0).alias("side")
    )
    ranked = with_row_number(
        union_all([bounds, values]), ["value", "side"], "position"
    ).filter("side != 0")
    counts = Counter()
    for n_bounds, (position, name, side) in enumerate(
        sorted(ranked.select("position", "file_name", "side").collect())
    ):
        counts[name] += side * (position - n_bounds)
    return counts
