"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names."""

import contextlib
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from billfold.storage.files import TemporaryFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_application_folders: dict[str, TemporaryFolder] = {}
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_folder", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        _application_folders[app_id] = TemporaryFolder(spark, get_shared_folder(spark))
    return _application_folders[app_id]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique shared path, cleaned up when the application or ``scratch_scope`` exits."""
    folder = _scoped_folder.get() or _get_application_folder(spark)
    return f"{folder.path}/{label}-{uuid.uuid4().hex}"


@contextlib.contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that this thread created inside the block."""
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def materialize(df: DataFrame, label: str = "table") -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint,
    the table has size statistics and supports column pruning.
    """
    return _write_and_reload(df, scratch_path(df.sparkSession, label))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame], label: str = "result"
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables.

    During the call, Spark deletes shuffle files after each step instead of waiting for garbage
    collection. A long job then needs disk space for its largest step rather than for all steps.
    """
    path = scratch_path(spark, label)
    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        with scratch_scope(spark):
            return _write_and_reload(compute(), path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_cleanup)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
