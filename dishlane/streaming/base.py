"""Shared streaming infrastructure: the file source, exactly-once sinks, and fitted state persisted across restarts."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import ClassVar, TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from dishlane.operators.frames import nan_to_null
from dishlane.runtime import get_shuffle_partitions
from dishlane.sources import storage
from dishlane.sources.upserts import UpsertTable

FILES_PER_BATCH = 1_000

# Late records are always accepted, so state is never evicted and must be stored on disk instead of the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_start_lock = threading.Lock()

State = TypeVar("State")


class StreamJob(ABC):
    """Base class for jobs that stream Parquet files from a source and write their output to ``folder``.

    Checkpoints are stored there too, so a job restarted on the same folder resumes
    without losing or duplicating rows.
    """

    schema: ClassVar[StructType]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def sinks(self, df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the writers for the input stream, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output as of the last completed micro-batch."""

    def start(
        self,
        source: str,
        every: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> list[StreamingQuery]:
        """Stream ``source`` with trigger interval ``every`` (e.g. ``"1 minute"``), or ``availableNow`` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        sinks = self.sinks(self._read(source, files_per_batch))
        with _apply_state_store_defaults(self.spark):
            return [
                sink.option("checkpointLocation", f"{self.folder}/progress/{name}")
                .trigger(**trigger)
                .start()
                for name, sink in sinks.items()
            ]

    def follow(
        self,
        source: str,
        every: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> StreamJob:
        """Like :meth:`start`, but await termination. If a query fails, stop all queries and raise its error."""
        queries = self.start(source, every, files_per_batch)
        try:
            while not all([query.awaitTermination(5) for query in queries]):
                continue
        finally:
            for query in queries:
                query.stop()
        return self

    def _read(self, source: str, files_per_batch: int) -> DataFrame:
        if storage.is_file(self.spark, source):
            # The file source requires a directory or glob, so convert a single file path to a glob.
            parent, slash, name = source.rpartition("/")
            source = f"{parent}{slash}{{{name}}}"
        # By default, Spark ignores new files with a timestamp more than a week older than the latest file.
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
        )
        return nan_to_null(reader.schema(self.schema).parquet(source))

    def _append(self, df: DataFrame, table: str) -> DataStreamWriter:
        """Build an append-only Parquet writer. Spark's file sink commits each micro-batch exactly once."""
        schema_file = f"{self.folder}/schemas/{table}.json"
        if not storage.exists(self.spark, schema_file):
            storage.write_json(self.spark, schema_file, df.schema.jsonValue())
        return df.writeStream.format("parquet").option("path", f"{self.folder}/{table}")

    def _appended(self, table: str) -> DataFrame:
        schema = StructType.fromJson(
            storage.read_json(self.spark, f"{self.folder}/schemas/{table}.json")
        )
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}")

    @staticmethod
    def _upsert(totals: DataFrame, table: UpsertTable) -> DataStreamWriter:
        """Build a writer that upserts updated aggregate rows. Rows hold running totals, so replays are idempotent."""
        table.create(totals.schema)
        return totals.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: table.upsert(batch_df)
        )

    def _fitted_once(self, state_cls: type[State], fit: Callable[[], State]) -> State:
        """Load the fitted state, fitting and saving it only on the first run."""
        path = f"{self.folder}/fitted.json"
        if not storage.exists(self.spark, path):
            storage.save_fitted_state(self.spark, path, fit())
        return storage.load_fitted_state(self.spark, path, state_cls)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream.

    Streaming deduplication shuffles every row, which would send all duplicates of a hot row to one task.
    To limit this skew, each Arrow batch is deduplicated map-side first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates()


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults for unset session configs. A query copies them when it starts."""
    defaults = {
        **_STATE_DEFAULTS,
        "spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark)),
    }
    with _start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
