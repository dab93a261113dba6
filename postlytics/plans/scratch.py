"""Scratch directories on shared storage, and lineage truncation by materializing DataFrames to them.

All data is written under ``spark.checkpoint.dir``, which is accessible to every executor, so
materialized data survives executor loss.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from postlytics.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_folders: ContextVar[list[Folder]] = ContextVar("scoped_folders")


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared storage root. If none is configured, only local mode falls back to a temp directory."""
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor of {master} can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="postlytics-"))
    return spark.sparkContext.getCheckpointDir()


def generate_unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared storage root."""
    return f"{get_shared_root(spark)}/postlytics/{purpose}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Create a directory for intermediate data that is deleted when the application exits."""
    folder = Folder(spark, generate_unique_path(spark, purpose))
    folder.make_temporary()
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created in the block on exit. Every streaming micro-batch needs this."""
    folders: list[Folder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.discard()


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to scratch storage and return them as a Parquet scan.

    This truncates the lineage and gives Spark accurate size statistics for choosing a join strategy.
    Downstream joins also get a plain shuffle as input, which AQE can split if it is skewed.
    """
    return materialize_with_metrics(rows, purpose)[0]


def materialize_with_metrics(
    rows: DataFrame, purpose: str, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also compute the named aggregate metrics in the same pass."""
    return write_measured(
        rows, create_scratch_folder(rows.sparkSession, purpose).path, **measures
    )


def write_measured(
    rows: DataFrame, path: str, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Write ``rows`` to a new or empty directory and return the Parquet scan and the observed metrics."""
    observation = Observation()
    if measures:
        rows = rows.observe(
            observation, *(measure.alias(name) for name, measure in measures.items())
        )
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), (
        observation.get if measures else {}
    )


def materialize_and_clean_up(
    spark: SparkSession, purpose: str, steps: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``steps``, then delete its intermediate tables and shuffle files.

    Spark would otherwise retain the shuffle files until garbage collection triggers their cleanup.
    """
    output_folder = create_scratch_folder(spark, purpose)
    cleanup_was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_SETTING).lower() == "false"
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with scratch_scope():
            return write_measured(steps(), output_folder.path)[0]
    finally:
        if cleanup_was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")


class IterationState:
    """Materialized state of an iterative job. Only the latest version is retained in storage."""

    def __init__(self, purpose: str):
        self._purpose = purpose
        self._folder: Folder | None = None

    def save(
        self, rows: DataFrame, **measures: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like :func:`materialize_with_metrics`. The previous version is deleted and can no longer be read."""
        previous_folder, self._folder = self._folder, create_scratch_folder(
            rows.sparkSession, self._purpose
        )
        result = write_measured(rows, self._folder.path, **measures)
        if previous_folder is not None:
            previous_folder.discard()
        return result


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse within the context. Lost cache blocks are recomputed from the lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
