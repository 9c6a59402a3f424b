"""Point-in-time aggregation: for each row, sum the earlier events with the same key.

Rows and events are unioned into one timeline per group and aggregated with a running sum. A skewed group would run
as a single large task, so its timeline is split at time quantiles. Each split point gets its own slot, as does each
interval between split points. The running sum is computed per interval, then offset by the totals of all earlier slots.
A very frequent timestamp is always a split point: its rows depend only on earlier slots and are never co-located.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dishlane.functions.columns import numeric_array_literal
from dishlane.operators.frames import filter_not_null, union_all
from dishlane.operators.joins import lookup
from dishlane.operators.quantiles import SKETCH_SIZE, estimated_quantiles
from dishlane.runtime import get_shuffle_partitions

_SLICES_PER_TASK = 4


@dataclass(frozen=True)
class Timelines:
    """One timeline per value of ``keys``. Hot keys, whose hashes are in ``crowded``, are split at ``cuts``.

    ``cuts`` are epoch microseconds. The choice of split points and hot keys affects task balance, never the result.
    """

    keys: list[str]
    time: str
    crowded: list[int]
    cuts: list[int]

    @classmethod
    def plan(
        cls, df: DataFrame, time_col: str, *groupings: Sequence[str]
    ) -> list[Timelines]:
        """Build timelines for each grouping from a single scan of the keys and timestamps of all rows and events.

        A key is hot if its hash appears at two adjacent quantiles, so the slice count bounds the number of hot keys.
        """
        n_slices = min(
            _SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession), SKETCH_SIZE // 4
        )
        hashes = [
            F.hash(*keys).alias(f"grouping_{index}")
            for index, keys in enumerate(groupings)
        ]
        hashed_df = df.select(F.unix_micros(time_col).alias("time"), *hashes)
        steps = range(n_slices + 1)
        estimates = estimated_quantiles(
            hashed_df,
            dict.fromkeys(hashed_df.columns, [step / n_slices for step in steps]),
        )
        times, *hash_quantiles = (
            [int(value) for value in values if value is not None]
            for values in estimates.values()
        )
        hot_hashes = [
            sorted({low for low, high in pairwise(quantiles) if low == high})
            for quantiles in hash_quantiles
        ]
        return [
            cls(list(keys), time_col, key_hashes, sorted(set(times)))
            for keys, key_hashes in zip(groupings, hot_hashes)
        ]

    def with_earlier_totals(self, rows: DataFrame, events: DataFrame) -> DataFrame:
        """Add to ``rows`` the sum over strictly earlier events of each non-key, non-time column of ``events``.

        Null values are skipped and an empty sum is 0. A null key or timestamp matches nothing. All rows are returned,
        including duplicates. ``rows`` is read once, ``events`` twice.
        """
        value_cols = [
            name for name in events.columns if name not in (*self.keys, self.time)
        ]
        rows, events = self._with_slot(rows), self._with_slot(
            filter_not_null(events, *self.keys, self.time)
        )
        in_interval = F.col("_slot") % 2 == 1
        timeline = union_all(
            [rows, events.filter(in_interval).withColumn("_is_event", F.lit(True))]
        )
        timeline = timeline.withColumn(
            "_lane", F.when(in_interval, 0).otherwise(F.spark_partition_id())
        )

        window = Window.partitionBy(*self.keys, "_slot", "_lane").orderBy(
            self.time, F.asc_nulls_first("_is_event")
        )
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        rows = timeline.withColumns(
            {
                name: F.zeroifnull(F.sum(name).over(running_window))
                for name in value_cols
            }
        )
        rows = rows.filter(F.isnull("_is_event"))
        if self.crowded:
            rows = lookup(
                rows, self._carried_totals(events, value_cols), [*self.keys, "_slot"]
            )
            rows = rows.withColumns(
                {
                    name: F.col(name) + F.zeroifnull(F.col("_carried")[name])
                    for name in value_cols
                }
            )
        return rows.select(
            [
                name
                for name in timeline.columns
                if name not in ("_slot", "_lane", "_is_event")
            ]
        )

    def _with_slot(self, df: DataFrame) -> DataFrame:
        """Add ``_slot``: even for a split point or null timestamp, odd for an interval (always 1 for non-hot keys)."""
        micros = F.unix_micros(self.time)
        slot = F.when(F.isnull(self.time), 0)
        if self.crowded:
            splits = [-math.inf, *self.cuts, math.inf]
            bucketizer = Bucketizer(
                splits=splits,
                inputCol="_micros",
                outputCol="_cuts_passed",
                handleInvalid="keep",
            )
            df = bucketizer.transform(df.withColumn("_micros", micros.cast("double")))
            bucket = F.col("_cuts_passed").cast("int")
            offset = F.signum(
                micros - F.get(numeric_array_literal(self.cuts, "bigint"), bucket - 1)
            ).cast("int")
            slot = slot.when(
                F.hash(*self.keys).isin(self.crowded),
                2 * bucket + F.coalesce(offset, F.lit(1)),
            )
        return df.withColumn("_slot", slot.otherwise(1)).drop("_micros", "_cuts_passed")

    def _carried_totals(
        self, events: DataFrame, value_cols: Sequence[str]
    ) -> DataFrame:
        """Return the cumulative totals of all earlier slots, for each slot after a hot key's first event."""
        slot_window = Window.partitionBy(*self.keys).orderBy("_slot")
        next_event_slot = F.lead("_slot", default=2 * len(self.cuts) + 2).over(
            slot_window
        )
        running_totals = F.struct(
            *[F.sum(name).over(slot_window).alias(name) for name in value_cols]
        )
        return (
            events.filter(F.hash(*self.keys).isin(self.crowded))
            .groupBy(*self.keys, "_slot")
            .agg(*[F.sum(name).alias(name) for name in value_cols])
            .withColumns({"_carried": running_totals, "_next": next_event_slot})
            .select(
                *self.keys,
                F.explode(F.sequence(F.col("_slot") + 1, "_next")).alias("_slot"),
                "_carried",
            )
        )
