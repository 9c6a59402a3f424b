"""Batch processing helpers for document DataFrames, which have ``doc_id``, ``text`` and any other columns."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dishlane.llm.arrays import bounded_slices
from dishlane.operators.joins import lookup, sieved_lookup
from dishlane.runtime import materialize, distribute_package

# Texts are processed in slices of about this size to bound task memory. A single text is never split.
SLICE_BYTES = 2 << 20

KEY_TYPE = "struct<doc_id: bigint, content: bigint>"

Columns = dict[str, np.ndarray | pa.Array]


def document_key() -> Column:
    """Build a join ``key`` from ``doc_id`` and a text hash, to distinguish documents with null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64("text")).cast(KEY_TYPE).alias("key")


def join_by_document_key(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``results`` (one row per :func:`document_key`) to ``docs``, replacing columns of the same name."""
    key_col = temp_column_name()
    join_fn = lookup if how == "left" else sieved_lookup
    results = results.withColumnRenamed("key", key_col)
    return join_fn(
        docs.drop(*results.columns).withColumn(key_col, document_key()),
        results,
        key_col,
        how,
    ).drop(key_col)


def temp_column_name() -> str:
    """Return a temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def preserve_columns(
    docs: DataFrame, names: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that uses ``names`` as temporary columns, preserving any input columns with those names."""
    aliases = {
        name: temp_column_name() for name in docs.columns if name.lower() in names
    }
    return (
        transform(docs.withColumnsRenamed(aliases))
        .drop(*names)
        .withColumnsRenamed({v: k for k, v in aliases.items()})
    )


def map_batches(
    df: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``work`` to each partition's Arrow batches and cast the column dicts it yields to ``schema``."""
    distribute_package(df.sparkSession)
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def process_partition(batches):
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in work(batches)
        )
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_slices(
    docs: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like :func:`map_batches`, but on slices of bounded size. Null texts are passed as empty strings."""

    def process_slices(batches):
        return work(
            batch[row_slice]
            for batch in batches
            for row_slice in _slice_by_bytes(batch["text"], slice_bytes)
        )

    return map_batches(
        docs.withColumn("text", _valid_utf8_text()), process_slices, schema
    )


def map_texts(
    docs: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``work`` to each slice of documents independently. It may return any number of rows."""
    return map_slices(docs, partial(map, work), schema, slice_bytes)


def annotate(
    docs: DataFrame, work: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add or replace the columns that ``work`` computes from ``text``. Null texts are passed as empty strings."""
    distribute_package(docs.sparkSession)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def annotate_batch(texts: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(work(texts[row_slice]), arrow_schema)
            for row_slice in _slice_by_bytes(texts)
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    annotate_udf = F.arrow_udf(annotate_batch, return_type).asNondeterministic()
    temp_col = temp_column_name()
    annotated = docs.withColumn(temp_col, annotate_udf(_valid_utf8_text()))
    return annotated.withColumns(
        {field: F.col(temp_col)[field] for field in return_type.names}
    ).drop(temp_col)


def sample_training_rows(
    df: DataFrame, limit: int, stratum: Column | None = None
) -> DataFrame:
    """Sample at most ``limit`` rows per stratum by hashing ``doc_id``. Smaller strata are kept in full.

    Only about ``limit`` hash values per stratum are shuffled to find its cutoff. The input rows are not shuffled.
    """
    stratum_col = temp_column_name()
    cutoff_col = temp_column_name()
    draw = F.xxhash64(F.lit("sample"), "doc_id") / 2.0**64 + 0.5
    # With a literal as the only stratum, Spark would turn the joins below into cross joins.
    df = df.withColumn(stratum_col, draw < 0 if stratum is None else stratum)
    draws = df.select(stratum_col, draw.alias("draw"))
    candidates = lookup(
        draws, draws.groupBy(stratum_col).count(), stratum_col, "inner"
    ).where(F.expr("draw * count") <= limit)
    ranked = candidates.withColumn(
        "rank", F.count("*").over(Window.partitionBy(stratum_col).orderBy("draw"))
    )
    cutoffs = (
        ranked.where(F.col("rank") <= limit)
        .groupBy(stratum_col)
        .agg(F.max("draw").alias(cutoff_col))
    )
    return (
        lookup(df, cutoffs, stratum_col, "inner")
        .where(draw <= F.col(cutoff_col))
        .drop(stratum_col, cutoff_col)
    )


def sample_labelled_documents(
    labelled: DataFrame, corpus: DataFrame, limit: int
) -> DataFrame:
    """Sample ``labelled`` with :func:`sample_training_rows`, joining ``text`` from ``corpus`` if the column is missing.

    The sample is small enough to broadcast, which avoids shuffling the corpus.
    """
    sample = sample_training_rows(labelled, limit)
    if "text" in labelled.columns:
        return sample
    return corpus.select("doc_id", "text").join(
        F.broadcast(materialize(sample)), "doc_id"
    )


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def _slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    return bounded_slices(pc.binary_length(texts).to_numpy(), slice_bytes)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch({name: columns[name] for name in schema.names}).cast(schema)
