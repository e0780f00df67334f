"""Shared storage access for executor tasks, where Spark's file system API is unavailable.

A location may be a shared path, or any URI that ``pyarrow.fs`` supports.
"""

import hashlib
import re
import sys
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark import cloudpickle

# Pickle these functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Archive folder for replaced data. Readers skip names that start with an underscore.
REPLACED = "_replaced"

_UNSAFE_IN_PATHS = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def resolve_location(location: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path or URI to a PyArrow file system and a path within it."""
    if location.startswith("file:") or "://" not in location:
        return LocalFileSystem(), re.sub("^file:(//)?", "", location)
    scheme, authority, path = re.fullmatch("(?s)(.*?)://([^/]*)(.*)", location).groups()
    fs, root = FileSystem.from_uri(f"{re.sub('^s3[an]$', 's3', scheme)}://{authority}/")
    return fs, root.rstrip("/") + path


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    fs, path = resolve_location(location)
    return fs.open_input_file(path)


def digest_files(locations: pa.Array) -> pa.Array:
    """Return the SHA-256 hex digest of the file at each location."""

    def hash_file(location: str) -> str:
        hasher = hashlib.sha256()
        with open_file(location) as stream:
            while chunk := stream.read(2**20):
                hasher.update(chunk)
        return hasher.hexdigest()

    return pa.array(map(hash_file, locations.to_pylist()), pa.string())


def partition_folder_name(column: str, value: object) -> str:
    """Return the escaped ``column=value`` folder name that Spark uses for a partition."""
    return f"{column}={_UNSAFE_IN_PATHS.sub(lambda match: f'%{ord(match[0]):02X}', str(value))}"


def withdraw_slices(
    batches: Iterator[pa.RecordBatch], table: str
) -> Iterator[pa.RecordBatch]:
    """Archive the table's partitions for the values in ``batches``, skipping missing ones."""
    fs, root = resolve_location(table)
    for batch in batches:
        for value in batch[0].to_pylist():
            name = partition_folder_name(batch.schema.names[0], value)
            if fs.get_file_info(f"{root}/{name}").type != FileType.NotFound:
                fs.create_dir(f"{root}/{REPLACED}")
                fs.move(
                    f"{root}/{name}", f"{root}/{REPLACED}/{name}.{uuid.uuid4().hex}"
                )
        yield batch
