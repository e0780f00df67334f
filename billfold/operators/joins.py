"""Skew-aware joins between billing rows and lookup tables.

Billing data is skewed: a standing order, a house account or the blank key can account for a
third of all lines. Some lookups are tiny and others grow with the business. ``join_lookup``
therefore measures the lookup, broadcasts it if it is small, and otherwise salts the skewed keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billfold.functions import SEQ, col
from billfold.operators.sizing import MaterialisedLookup, get_shuffle_partitions

KEY = "_key"
SALT = "_salt"

_SLOTS_PER_PARTITION = 32


def join_lookup(
    df: DataFrame,
    lookup: DataFrame | MaterialisedLookup,
    on: Sequence[str],
    how: str = "left",
    num_partitions: int | None = None,
) -> DataFrame:
    """Equi-join ``df``, whose keys may be skewed, to a lookup with few rows per key.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. For ``left``, the lookup must
    have one row per key, so that the join adds no rows. Pass a ``MaterialisedLookup`` to reuse a
    lookup across joins. See ``salted_join`` for ``num_partitions``.
    """
    materialised = (
        lookup if isinstance(lookup, MaterialisedLookup) else MaterialisedLookup(lookup)
    )
    if materialised.fits_broadcast:
        return df.join(materialised.hinted(), list(on), how)
    return salted_join(df, materialised.rows, on, how, num_partitions)


def join_lookup_by_key(
    df: DataFrame,
    key: Column,
    lookup: DataFrame | MaterialisedLookup,
    how: str = "left",
) -> DataFrame:
    """Apply ``join_lookup``, matching a computed join key to the lookup's ``KEY`` column."""
    return join_lookup(df.withColumn(KEY, key), lookup, [KEY], how).drop(KEY)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Run a shuffle join that splits each skewed key across tasks in proportion to its row count.

    Only the lookup rows for skewed keys are replicated. ``num_partitions`` sets the number of
    shuffle partitions and defaults to the session setting.
    """
    salted_df, salt_count = add_salt(
        df, on, num_partitions or get_shuffle_partitions(df.sparkSession)
    )
    salted_lookup = lookup.withColumn(
        SALT, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    if num_partitions:
        keys = [*map(col, on), col(SALT)]
        salted_df, salted_lookup = (
            side.repartition(num_partitions, *keys)
            for side in (salted_df, salted_lookup)
        )
    if how == "left":
        # Provably unique keys let Spark prune this join when the next join counts rows for skew.
        salted_lookup = salted_lookup.dropDuplicates([*on, SALT])
    # Force a sort-merge join, or Spark would broadcast a large lookup that compresses well.
    return salted_df.join(salted_lookup.hint("merge"), [*on, SALT], how).drop(SALT)


def add_salt(
    df: DataFrame, on: Sequence[str], num_partitions: int
) -> tuple[DataFrame, Column]:
    """Return ``df`` with a ``SALT`` column that splits skewed keys, and the salt count per key.

    Keys are hashed into a fixed number of buckets, and one scan of the key columns counts the
    rows per bucket. An oversized bucket gets one salt per average partition's worth of rows. The
    salt is a hash of the row's identifier (``seq``, or else its first non-key column) and its
    source partition. This spreads even identical rows and is deterministic across task retries.
    """
    # Equal keys of different types, such as int and bigint, must hash to the same bucket.
    keys = [col(name).try_cast(df.schema[name].dataType) for name in on]
    bucket = F.pmod(F.xxhash64(*keys), F.lit(num_partitions * _SLOTS_PER_PARTITION))
    skewed_buckets = _find_skewed_slots(df, bucket, num_partitions)
    salts_by_bucket = F.map_from_arrays(
        F.lit(list(skewed_buckets)), F.lit(list(skewed_buckets.values()))
    )
    salt_count = F.coalesce(
        F.try_element_at(salts_by_bucket.cast("map<bigint, int>"), bucket), F.lit(1)
    )

    id_columns = (
        [SEQ] if SEQ in df.columns else [c for c in df.columns if c not in on][:1]
    )
    row_hash = F.xxhash64(F.spark_partition_id(), *map(col, id_columns))
    return df.withColumn(SALT, F.pmod(row_hash, salt_count).cast("int")), salt_count


def _find_skewed_slots(
    df: DataFrame, bucket: Column, num_partitions: int
) -> dict[int, int]:
    """Return the salt count for each hash bucket with more rows than an average partition.

    The result always has fewer than ``num_partitions`` entries.
    """
    bucket_counts = df.groupBy(bucket.alias("slot")).count()
    rows_per_partition = bucket_counts.agg(F.sum("count") / num_partitions).scalar()
    salt_counts = bucket_counts.select(
        "slot", F.ceil(col("count") / rows_per_partition).alias("salts")
    )
    return dict(salt_counts.filter(col("salts") > 1).collect())
