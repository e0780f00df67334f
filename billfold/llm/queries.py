"""Queries that run each operator with standard settings on the full tables of an input directory.

The directory contains Parquet tables: ``documents`` (``doc_id``, ``text``, ``lang``, ``source``),
``labels`` (``doc_id``, ``quality``), ``benchmark`` (``item_id``, ``text``) and ``pages``
(``page_id``, ``url``, ``html``). Text outputs are replaced by digests in the results.
"""

import os
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.functions import col
from billfold.llm.decontamination import find_contamination
from billfold.llm.jaccard import JaccardSimilarity
from billfold.llm.language_id import fit_languages, identify_languages
from billfold.llm.near_duplicates import find_near_duplicates
from billfold.llm.packing import pack_documents
from billfold.llm.quality_classifier import KEEP_THRESHOLD, fit_quality_model
from billfold.llm.quality_rules import apply_rules, calibrate_cutoffs, measure_documents
from billfold.llm.repeated_passages import find_repeated_passages
from billfold.llm.url_filters import ALLOW, BLOCK, apply_url_rules, create_rule_table
from billfold.llm.warc import read_archives, write_archives
from billfold.storage.publish import resolve_output_folder

TOKENIZER_FILE = "byte_bpe_50k.json"

# Each rule is (host, path, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from the input directory."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def default_tokenizer_path() -> str:
    """Return the default tokenizer path, based on the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def held_out(folds: int, fold: int) -> Column:
    """Flag documents in the holdout fold by the CRC-32 of their ID. Null IDs are never held out."""
    return (
        (F.crc32(col("doc_id").cast("string")) % folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's probability of being good, training on 80% of the labels."""
    docs, labels = (
        read_table(spark, input_dir, name) for name in ("documents", "labels")
    )
    is_held_out = held_out(folds=5, fold=0)
    model = fit_quality_model(docs.filter(~is_held_out), labels.filter(~is_held_out))
    scored = docs.select("doc_id", is_held_out, model.score(col("text")).alias("score"))
    return scored.withColumn("predicted", (col("score") >= KEEP_THRESHOLD).cast("int"))


def languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language, training on the ``lang`` of two thirds of the documents."""
    docs = read_table(spark, input_dir, "documents")
    is_held_out = held_out(folds=3, fold=1)
    predictions = identify_languages(docs, fit_languages(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out, "lang_pred", "score", "bits_per_byte"
    )


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` to each page. Pages that match no rule are allowed."""
    pages = read_table(spark, input_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, create_rule_table(spark, URL_RULES)).drop("url")


def contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    docs, items = (
        read_table(spark, input_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def packed_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pack documents into mixed-source 1,024-token sequences and return each piece's position."""
    pieces = pack_documents(
        read_table(spark, input_dir, "documents"), default_tokenizer_path()
    )
    return with_checksums(pieces).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of each packed piece's token IDs."""
    checksum = F.crc32("ids").alias("ids_crc32")
    layout_columns = ("doc_tokens", "sequence_id", "offset")
    return pieces.select(
        "doc_id", "start", "length", checksum, *layout_columns, "source", "ids"
    )


def archived_pages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives with the current timestamp and read back record metadata."""
    pages = read_table(spark, input_dir, "pages")
    folder = resolve_output_folder(spark, output_dir)
    index = write_archives(pages, folder, datetime.now(timezone.utc))
    return read_archives(index).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity of at least 0.8 on 4-word shingles."""
    docs = read_table(spark, input_dir, "documents")
    return find_near_duplicates(docs, JaccardSimilarity(shingle_words=4))


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise each document's removed and retained text after dropping 400-byte repeats."""
    return find_repeated_passages(read_table(spark, input_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def rule_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's metrics and rule results, with cutoffs calibrated per language."""
    doc_metrics = measure_documents(read_table(spark, input_dir, "documents"))
    cutoffs = calibrate_cutoffs(doc_metrics, read_table(spark, input_dir, "labels"))
    return apply_rules(doc_metrics, cutoffs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("broken_rules", ",").alias("broken_rules"),
    )
