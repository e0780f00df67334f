"""Read every file under a folder as one row, regardless of size.

Each row has ``file_path``, ``landed_at``, ``file_bytes`` and a SHA-256 ``digest`` of the content.
Spark's ``binaryFile`` source skips empty files and fails on very large ones. Empty files are
therefore recovered from the file listing, and large files have null ``file_bytes`` and are streamed
from their path by the task that needs them. As usual in Spark, names starting with a dot or an
underscore are ignored.
"""

import re
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.functions import col
from billfold.storage.files import get_modification_time, qualify_path
from billfold.storage.in_tasks import digest_files

INLINE_LIMIT = "spark.billfold.inlineFileBytes"
DEFAULT_INLINE_LIMIT = 64 * 2**20

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_SCHEME = r"^[^/]*/+"


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the file at ``path``, or all files under it recursively if it is a folder."""
    scan = _scan_binary_files(spark, path)
    files = _inline_small_files(scan)
    zero_byte_files = _find_empty_files(scan)
    return files if zero_byte_files is None else files.unionByName(zero_byte_files)


def watch_files(spark: SparkSession, folder: str, **options: object) -> DataFrame:
    """Stream files as they arrive in a folder. Empty files are skipped; see ``empty_files``."""
    load = spark.readStream.options(recursiveFileLookup=True, **options).load
    return _inline_small_files(load(folder, "binaryFile", _BINARY_FILE_SCHEMA))


def empty_files(spark: SparkSession, folder: str) -> DataFrame | None:
    """Return the folder's zero-byte files, or ``None`` if there are none."""
    return _find_empty_files(_scan_binary_files(spark, folder))


def _scan_binary_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.load(path, "binaryFile", recursiveFileLookup=True)


def _inline_small_files(scan: DataFrame) -> DataFrame:
    """Populate ``file_bytes`` only for files within the inline size limit.

    The ``length`` filters are pushed down to the reader, so the scan never loads a large file.
    """
    max_bytes = int(scan.sparkSession.conf.get(INLINE_LIMIT, str(DEFAULT_INLINE_LIMIT)))
    overrides = {
        "file_bytes": F.lit(None).cast("binary"),
        "digest": F.arrow_udf(digest_files, "string")("file_path"),
    }
    large_files = _select_file_columns(
        scan.filter(col("length") > max_bytes)
    ).withColumns(overrides)
    return _select_file_columns(scan.filter(col("length") <= max_bytes)).unionByName(
        large_files
    )


def _find_empty_files(scan: DataFrame) -> DataFrame | None:
    """Return any of the scan's input files that produce no row."""
    spark, uris = scan.sparkSession, scan.inputFiles()
    if len(uris) == scan.count():
        return None
    listing = pa.table(
        {"uri": uris, "place": [re.sub(_SCHEME, "", unquote(uri)) for uri in uris]}
    )
    read_paths = scan.select(F.regexp_replace("path", _SCHEME, "").alias("place"))
    skipped_files = (
        spark.createDataFrame(listing).join(read_paths, "place", "left_anti").collect()
    )
    paths = [qualify_path(spark, unquote(file.uri)) for file in skipped_files]
    mtimes = pa.array(
        [get_modification_time(spark, path) for path in paths],
        pa.timestamp("ms", "UTC"),
    )
    zero_byte_files = pa.table(
        {"path": paths, "modificationTime": mtimes, "content": [b""] * len(paths)}
    )
    return _select_file_columns(spark.createDataFrame(zero_byte_files))


def _select_file_columns(scan: DataFrame) -> DataFrame:
    return scan.select(
        col("path").alias("file_path"),
        col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        col("content").alias("file_bytes"),
        F.sha2("content", 256).alias("digest"),
    )
