"""Spark runtime utilities: session setup, shared temporary storage and concurrency."""

from __future__ import annotations

import io
import re
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from importlib import resources
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession

from dishlane.functions.columns import estimate_total_bytes
from dishlane.sources import storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_STEPS = 8

_setup_lock = threading.RLock()
_contexts_with_library = weakref.WeakSet()


def build_session(app_name: str) -> SparkSession:
    """Build the SparkSession for CLI jobs. The master, resources and directories come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if not folder:
            if not _is_local_mode(spark):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
                )
            folder = tempfile.mkdtemp(prefix="dishlane-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for use when the caller specifies no output path."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the estimated size in bytes, observed during the write."""
    observation = Observation()
    checkpointed_df = materialize(
        df.observe(observation, estimate_total_bytes(df.schema).alias("size"))
    )
    return checkpointed_df, observation.get["size"]


def materialize_packed(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but coalesce small partitions, as Spark packs small files in a table scan.

    Otherwise, the filtered output of a wide shuffle would carry its original task count into every later shuffle.
    """
    spark, (checkpointed_df, size_bytes) = df.sparkSession, materialize_with_size(df)
    n_partitions = (
        size_bytes // get_size_config_bytes(spark, "spark.sql.files.maxPartitionBytes")
        + 1
    )
    return checkpointed_df.coalesce(
        max(n_partitions, spark.sparkContext.defaultParallelism)
    )


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but as Parquet: costlier to write, but allows column pruning and filter pushdown."""
    spark = df.sparkSession
    path = f"{storage.create_temp_folder(spark, get_shared_folder(spark))}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors so that Python workers can import it without installing it."""
    with _setup_lock:
        if spark.sparkContext in _contexts_with_library:
            return
        path = f"{storage.create_temp_folder(spark, get_shared_folder(spark))}/{__package__}-{uuid.uuid4().hex}.zip"
        storage.write_bytes(spark, path, _zip_package_sources())
        spark.sparkContext.addPyFile(path)
        _contexts_with_library.add(spark.sparkContext)


def _zip_package_sources() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        pending = [(__package__, resources.files(__package__))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    return buffer.getvalue()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that small stages do not leave the cluster idle.

    Results are returned in the order of ``steps``. If a step fails, its exception is raised after the others finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for CPU-heavy work, leaving room to scale out unless running in local mode."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if _is_local_mode(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def get_size_config_bytes(spark: SparkSession, key: str) -> int:
    """Read a Spark size config, such as ``10MB``, and convert it to bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def _is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None
