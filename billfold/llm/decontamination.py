"""Detect benchmark contamination in documents with a prefix-filtered set containment join.

Each benchmark item is split into sliding *windows* of words, and each window is represented by its
three-word *shingles* and their offsets. The *containment* of a window in a document span of the
same length is the fraction of those shingles that occur at the same offsets in the span.

If a match may miss at most ``k`` shingles, it must include at least one of any ``k + 1``. Each
window's shingles are therefore sorted by corpus frequency, and only the rarest ``k + 1``, its
*prefix*, are joined with the documents. This keeps common phrases from generating candidates.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billfold.functions import col
from billfold.llm.batches import (
    Words,
    to_byte_arrays,
    chunks,
    ranges,
    shingles,
    split_words,
)
from billfold.llm.bloom import BloomFilter
from billfold.llm.documents import (
    KEY_TYPE,
    SPANS_TYPE,
    covered_length,
    document_key,
    merge_spans,
    join_findings,
)
from billfold.operators.joins import join_lookup
from billfold.operators.sizing import MaterialisedLookup
from billfold.storage.scratch import materialize, materialize_result

SHINGLE_WORDS = 3

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_PROBE_SCHEMA = f"key {KEY_TYPE}, n_words int, shingle bigint, at int, skipped int, context array<binary>"
_ROWS_PER_BATCH = 2**14


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    containment: float = 1.0,
) -> DataFrame:
    """Find matches of ``benchmark`` (``item_id``, ``text``) windows in the documents.

    Words are runs of ASCII letters, digits and any non-ASCII characters, with only A-Z lowercased.
    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    A window matches where the fraction of its shingles present is at least ``containment``. The
    default requires an exact match.

    Returns one row per input row: ``doc_id``, ``n_words``, the merged ``spans`` of matched words
    (zero-based, end-exclusive), their word count ``n_hit``, the sorted ``item_ids`` as strings, and
    ``contaminated``. Null text has no words. Duplicate items count once, and items with a null ID
    produce matches but are not listed. Each row is evaluated on its own text, regardless of its ID.
    """
    return _compute_contamination(docs, benchmark, window_words, containment).select(
        "key.doc_id",
        col("n_words").cast("bigint"),
        "spans",
        covered_length(col("spans")).alias("n_hit"),
        "item_ids",
        (F.size("spans") > 0).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    containment: float = 1.0,
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` and return the rest unchanged."""
    contaminated = _compute_contamination(
        docs, benchmark, window_words, containment
    ).filter(F.size("spans") > 0)
    joined = join_findings(
        docs, contaminated.select("key", F.lit(True).alias("contaminated")).distinct()
    )
    return joined.filter(col("contaminated").isNull()).select("row.*")


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int, containment: float
) -> DataFrame:
    """Compute and materialize ``key``, ``n_words``, ``spans`` and ``item_ids`` for each row."""
    if window < 1 or not 0 < containment <= 1:
        raise ValueError("window_words must be positive, and containment in (0, 1]")
    texts = docs.select(document_key(), "text")

    def build_findings() -> DataFrame:
        windows = materialize(
            _build_item_windows(benchmark, window, containment), "windows"
        )
        widths = windows.agg(F.collect_set("width")).first()[0]
        prefixes = MaterialisedLookup(_build_prefix_index(windows, texts, widths))
        probe_fn = partial(
            _generate_probes,
            wanted=_broadcast_bloom_filter(prefixes.rows),
            widths=widths,
            window=window,
        )
        probes = materialize(texts.mapInArrow(probe_fn, _PROBE_SCHEMA), "probes")

        matches = materialize(
            _find_window_matches(probes.filter(col("shingle").isNotNull()), prefixes),
            "hits",
        )
        matched_items = matches.groupBy("key").agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids")
        )
        return (
            probes.filter(col("shingle").isNull())
            .join(merge_spans(matches), "key", "left")
            .join(matched_items, "key", "left")
            .select(
                "key",
                "n_words",
                F.coalesce("spans", F.array().cast(SPANS_TYPE)).alias("spans"),
                F.coalesce("item_ids", F.array().cast("array<string>")).alias(
                    "item_ids"
                ),
            )
        )

    return materialize_result(docs.sparkSession, build_findings, "contamination")


def _build_item_windows(
    benchmark: DataFrame, window: int, containment: float
) -> DataFrame:
    """Return each item's distinct windows, their shingles and the count ``needed`` to match."""
    windows = benchmark.select(col("item_id").cast("string"), "text").mapInArrow(
        partial(_extract_windows, window=window),
        "item_id string, words array<binary>, shingles array<bigint>",
    )
    return windows.distinct().withColumns(
        {
            "window": F.monotonically_increasing_id(),
            "width": F.least(F.size("words"), F.lit(SHINGLE_WORDS)),
            "needed": F.ceil(
                F.size("shingles") * F.lit(containment).cast("decimal(10, 9)")
            ),
        }
    )


def _build_prefix_index(
    windows: DataFrame, texts: DataFrame, widths: list[int]
) -> DataFrame:
    """Return one row per window and prefix ``shingle``, with the shingle's ``offset``.

    Shingles are ranked by ascending corpus frequency, with ties broken by window frequency.
    """
    tokens = windows.select(
        "window", F.posexplode("shingles").alias("offset", "shingle")
    )
    count_fn = partial(
        _count_shingles, wanted=_broadcast_bloom_filter(tokens), widths=widths
    )
    corpus_counts = texts.select("text").mapInArrow(
        count_fn, "shingle bigint, in_corpus bigint"
    )
    window_counts = tokens.select("shingle", F.lit(1).alias("in_windows"))
    frequencies = (
        corpus_counts.unionByName(window_counts, allowMissingColumns=True)
        .groupBy("shingle")
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("in_corpus", "in_windows")
            )
        )
        .filter(col("in_windows") > 0)
    )
    token = F.struct("in_corpus", "in_windows", "shingle", "offset")
    sorted_tokens = (
        join_lookup(tokens, frequencies, ["shingle"])
        .groupBy("window")
        .agg(F.sort_array(F.collect_list(token)).alias("tokens"))
    )
    prefix = F.slice("tokens", 1, (F.size("tokens") - col("needed") + 1).cast("int"))
    return (
        windows.join(sorted_tokens, "window")
        .select("item_id", "words", "width", "needed", F.inline(prefix))
        .drop("in_corpus", "in_windows")
    )


def _find_window_matches(probes: DataFrame, prefixes: MaterialisedLookup) -> DataFrame:
    """Return the document spans [``start``, ``end``) that match a benchmark window."""
    length = F.size("words")
    start = col("at") - col("offset")
    long_enough = col("n_words") >= length
    in_bounds = (start >= 0) & (start + length <= col("n_words"))
    candidate_words = F.slice("context", start - col("skipped") + 1, length)
    matched_positions = F.filter(
        F.sequence(F.lit(1), length - col("width") + 1),
        lambda pos: F.slice(candidate_words, pos, col("width"))
        == F.slice("words", pos, col("width")),
    )
    return (
        join_lookup(probes, prefixes, ["shingle"], "inner")
        .filter(
            F.when(long_enough & in_bounds, F.size(matched_positions) >= col("needed"))
        )
        .select("key", "item_id", start.alias("start"), (start + length).alias("end"))
    )


def _broadcast_bloom_filter(tokens: DataFrame) -> Broadcast:
    return tokens.sparkSession.sparkContext.broadcast(
        BloomFilter.of(tokens, "shingle").words
    )


def _slice_to_lists(
    values: pa.Array, starts: np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    """Build a list array with one slice of ``values`` per start and length."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values.take(ranges(starts, lengths)))


def _iter_column_batches(*columns: np.ndarray) -> Iterator[list[np.ndarray]]:
    for start in range(0, len(columns[0]), _ROWS_PER_BATCH):
        yield [column[start : start + _ROWS_PER_BATCH] for column in columns]


def _extract_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        words = split_words(to_byte_arrays(chunk["text"]), _SEPARATORS)
        tokens = shingles(words.hashes, min(window, SHINGLE_WORDS))
        hashes = pa.array(tokens.values.view(np.int64))
        window_sizes = np.minimum(words.hashes.lengths, window)
        n_windows = np.where(
            window_sizes > 0, words.hashes.lengths - window_sizes + 1, 0
        )
        for item_idx, starts in _iter_column_batches(
            np.repeat(range(len(n_windows)), n_windows), ranges(0, n_windows)
        ):
            word_offsets = words.hashes.bounds[item_idx] + starts
            n_shingles = np.maximum(window_sizes[item_idx] - SHINGLE_WORDS + 1, 1)
            yield pa.record_batch(
                {
                    "item_id": chunk["item_id"].take(item_idx),
                    "words": _slice_to_lists(
                        words.spellings, word_offsets, window_sizes[item_idx]
                    ),
                    "shingles": _slice_to_lists(
                        hashes, tokens.bounds[item_idx] + starts, n_shingles
                    ),
                }
            )


def _filter_shingles(
    words: Words, wanted: Broadcast, widths: list[int]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the hashes, document indices and word positions of Bloom filter hits for each width."""
    for width in widths:
        tokens = shingles(words.hashes, width)
        hashes = tokens.values.view(np.int64)
        hit_idx = BloomFilter(wanted.value).passing(hashes)
        doc_idx = np.searchsorted(tokens.bounds, hit_idx, side="right") - 1
        yield hashes[hit_idx], doc_idx, hit_idx - tokens.bounds[doc_idx]


def _count_shingles(
    batches: Iterator[pa.RecordBatch], wanted: Broadcast, widths: list[int]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        words = split_words(to_byte_arrays(chunk["text"]), _SEPARATORS)
        for hashes, _, _ in _filter_shingles(words, wanted, widths):
            yield pa.record_batch(
                list(np.unique_counts(hashes)), ["shingle", "in_corpus"]
            )


def _generate_probes(
    batches: Iterator[pa.RecordBatch], wanted: Broadcast, widths: list[int], window: int
) -> Iterator[pa.RecordBatch]:
    """Emit one null-shingle row per document and one probe row per prefix shingle occurrence.

    Probe rows carry the surrounding words as ``context`` to avoid shuffling the full text.
    """
    for chunk in chunks(batches):
        words = split_words(to_byte_arrays(chunk["text"]), _SEPARATORS)
        n_words = words.hashes.lengths
        doc_columns = {"key": chunk["key"], "n_words": pa.array(n_words, pa.int32())}
        probe_types = {"shingle": pa.int64(), "at": pa.int32(), "skipped": pa.int32()}
        probe_types["context"] = pa.list_(pa.binary())
        yield pa.record_batch(
            doc_columns
            | {name: pa.nulls(len(n_words), probe_types[name]) for name in probe_types}
        )
        for hits in _filter_shingles(words, wanted, widths):
            for hashes, doc_idx, positions in _iter_column_batches(*hits):
                context_starts = np.maximum(positions - window + 1, 0)
                lengths = (
                    np.minimum(positions + window, n_words[doc_idx]) - context_starts
                )
                context = _slice_to_lists(
                    words.spellings,
                    words.hashes.bounds[doc_idx] + context_starts,
                    lengths,
                )
                probe_columns = [
                    hashes,
                    positions.astype(np.int32),
                    context_starts.astype(np.int32),
                    context,
                ]
                hit_doc_columns = {
                    name: column.take(doc_idx) for name, column in doc_columns.items()
                }
                yield pa.record_batch(
                    hit_doc_columns | dict(zip(probe_types, probe_columns))
                )
