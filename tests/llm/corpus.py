"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int"
BENCHMARK_SCHEMA = "item_id bigint, text string"

# Names that collide with the operators' internal columns.
COLLIDING_COLUMNS = (
    "key",
    "row",
    "spans",
    "score",
    "kept",
    "size",
    "lot",
    "group",
    "_salt",
    "a.b",
)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with ``COLLIDING_COLUMNS`` added. Omitted trailing values become null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    data = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    extra_columns = [F.lit("extra").alias(name) for name in COLLIDING_COLUMNS]
    return spark.createDataFrame(data).coalesce(3).select("*", *extra_columns)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, DOCUMENTS_SCHEMA, enumerate(texts))


def words(
    seed: object, count: int, letters: str = "abcdefghijklmnoprstuv"
) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(count)]


def prose(seed: object, count: int, letters: str = "abcdefghijklmnoprstuv") -> str:
    return " ".join(words(seed, count, letters))


def replace_random_words(text: str, seed: object, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in ``text``."""
    result = text.split(" ")
    positions = random.Random(str(seed)).sample(range(len(result)), num_replacements)
    for position, word in zip(positions, words(("edit", seed), num_replacements)):
        result[position] = word
    return " ".join(result)


def junk(seed: int, count: int) -> str:
    """Generate low-quality text: symbol-heavy, uppercase or repetitive, depending on ``seed``."""
    tokens = words(("junk", seed), count)
    variants = (
        ["#$ ".join(tokens)],
        [word.upper() for word in tokens],
        tokens[:1] * count,
    )
    return " ".join(variants[seed % 3])
