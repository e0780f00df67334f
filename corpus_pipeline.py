"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output documents and the input folder.
All stages except the last preserve the document columns.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from billfold.llm.decontamination import drop_contaminated
from billfold.llm.near_duplicates import drop_near_duplicates
from billfold.llm.packing import pack_documents
from billfold.llm.quality_classifier import fit_quality_model, keep_good_documents
from billfold.llm.queries import default_tokenizer_path, read_table, with_checksums
from billfold.llm.repeated_passages import remove_repeated_passages
from billfold.storage.scratch import materialize_result

# About 50 tokens. Fifty words of prose exceed this, so any 50-word repeat is removed.
PASSAGE_BYTES = 200


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in ``sf_dir`` and drop the documents it rejects."""
    return keep_good_documents(
        docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (5-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every passage that occurs more than once, and drop documents that become empty."""
    return remove_repeated_passages(docs, PASSAGE_BYTES)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word-level 10-gram with a benchmark item in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning one row per segment with its IDs."""
    return with_checksums(pack_documents(docs, default_tokenizer_path()))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("near_duplicates", deduplicate_documents),
    ("repeated_passages", deduplicate_passages),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir), name)
    return docs
