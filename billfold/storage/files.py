"""Utilities for folders and small metadata files on any file system configured in Spark."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

from billfold.storage.in_tasks import REPLACED


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark's readers report it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return a file's modification time in epoch milliseconds."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, creating parent folders as needed."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON file, creating parent folders as needed."""
    write_bytes(spark, path, json.dumps(content, indent=2).encode())


def commit_json(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create a JSON file, raising ``FileExistsError`` if it already exists."""
    folder, _, name = path.rpartition("/")
    staging_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    write_json(spark, staging_path, content)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve_hadoop_path(spark, staging_path)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} was committed by another run")


class TemporaryFolder:
    """A temporary folder under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/billfold-{uuid.uuid4().hex}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


class StagingFolder:
    """Context manager for a hidden sibling folder that replaces ``target`` on success.

    The previous target is archived, not deleted. On failure, the staging folder is deleted.
    """

    def __init__(self, spark: SparkSession, target: str):
        parent, _, name = qualify_path(spark, target).rpartition("/")
        unique_name = f"{name}.{uuid.uuid4().hex}"
        self._file_system, self._target = _resolve_hadoop_path(spark, target)
        self._draft = _resolve_hadoop_path(spark, f"{parent}/.{unique_name}")[1]
        self._aside = _resolve_hadoop_path(spark, f"{parent}/{REPLACED}/{unique_name}")[
            1
        ]

    def __enter__(self) -> str:
        return self._draft.toString()

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        fs = self._file_system
        if exc_type:
            fs.delete(self._draft, True)
            return
        fs.mkdirs(self._aside.getParent())
        if not fs.rename(self._target, self._aside):
            raise OSError(f"{self._target} cannot be replaced")
        if not fs.rename(self._draft, self._target):
            fs.rename(self._aside, self._target)
            raise OSError(f"{self._draft} cannot be put in place")


class OwnedFolders:
    """Tracks the folders created by this run, which are the only ones it may delete."""

    def __init__(self):
        self._paths: set[str] = set()

    def add(self, path: str) -> None:
        self._paths.add(path)

    def remove(self, spark: SparkSession, path: str) -> None:
        """Delete the folder only if this run created it."""
        if path in self._paths:
            self._paths.remove(path)
            fs, hadoop_path = _resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)
