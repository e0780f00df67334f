"""Table size estimates for choosing task counts and join strategies."""

import math

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from billfold.functions import col
from billfold.storage.scratch import materialize

BROADCAST_LIMIT = "spark.billfold.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 16 * 2**20
TASK_BYTES = 32 * 2**20

_SLOT_BYTES = 8


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate: compressed size for a table, pessimistic for a query."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def choose_task_count(spark: SparkSession, size_bytes: float) -> int:
    """Return a task count that uses the available cores, with at most ``TASK_BYTES`` per task."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return max(parallelism, math.ceil(size_bytes / TASK_BYTES))


class MaterialisedLookup:
    """A lookup materialised in scratch space, with its in-memory size measured during the write.

    File size is not a safe bound for a broadcast, because repetitive text can compress 100x.
    """

    def __init__(self, lookup: DataFrame):
        observation = Observation()
        field_sizes = [
            _bytes_in_memory(col(field.name), field.dataType) for field in lookup.schema
        ]
        total_bytes = F.sum(sum(field_sizes, F.lit(_SLOT_BYTES))).alias("bytes")
        self.rows = materialize(lookup.observe(observation, total_bytes), "lookup")
        self.size: int = observation.get["bytes"] or 0

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is within the session's broadcast limit."""
        limit = self.rows.sparkSession.conf.get(
            BROADCAST_LIMIT, str(DEFAULT_BROADCAST_LIMIT)
        )
        return self.size <= int(limit)

    def hinted(self) -> DataFrame:
        """Return the lookup with a broadcast hint if it fits, or a sort-merge hint otherwise."""
        return self.rows.hint("broadcast" if self.fits_broadcast else "merge")


def _bytes_in_memory(value: Column, data_type: DataType) -> Column:
    """Estimate a value's uncompressed size: its fixed-width slot plus any variable-length data."""
    slot_bytes = F.lit(_SLOT_BYTES).cast("bigint")
    if isinstance(data_type, (StringType, BinaryType)):
        data_bytes = F.octet_length(value)
    elif isinstance(data_type, ArrayType):
        data_bytes = F.aggregate(
            value,
            slot_bytes,
            lambda acc, x: acc + _bytes_in_memory(x, data_type.elementType),
        )
    elif isinstance(data_type, MapType):
        key_bytes = _bytes_in_memory(F.map_keys(value), ArrayType(data_type.keyType))
        data_bytes = key_bytes + _bytes_in_memory(
            F.map_values(value), ArrayType(data_type.valueType)
        )
    elif isinstance(data_type, StructType):
        data_bytes = sum(
            (
                _bytes_in_memory(value[field.name], field.dataType)
                for field in data_type
            ),
            slot_bytes,
        )
    else:
        return slot_bytes
    return slot_bytes + F.zeroifnull(data_bytes)
