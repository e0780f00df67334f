"""Pack documents into training sequences that each match a target source mixture.

Each source is a token queue with its documents ordered by hash. ``mixture.Schedule`` consumes the
queues by deficit round-robin. To place its documents, a task only needs their token offsets within
their queues. These prefix sums are computed over hash ranges, so a source of any size is
distributed across all tasks and the result is independent of the partitioning.
"""

import os
from collections.abc import Iterator, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from billfold.functions import col
from billfold.llm.batches import Ragged, to_byte_arrays, chunks
from billfold.llm.mixture import Schedule
from billfold.llm.tokenizing import Encoder
from billfold.operators.sizing import get_shuffle_partitions
from billfold.storage.scratch import materialize

_TOKENIZED_SCHEMA = "doc_id bigint, source string, doc_tokens bigint, tokens binary"
_PIECE_SCHEMA = (
    "doc_id bigint, source string, doc_tokens bigint, start bigint, length bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)
_ENCODE_BYTES = 4 * 2**20


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | os.PathLike,
    window: int = 1024,
    mixture: Mapping[str | None, float] | None = None,
    separator_id: int = 0,
    max_queues: int = 64,
) -> DataFrame:
    """Tokenize documents, append ``separator_id``, and pack into sequences of ``window`` tokens.

    ``mixture`` maps each ``source`` to a positive weight. Unlisted and null sources share one
    queue, weighted by the ``None`` entry or, by default, by their share of all tokens. Without a
    mixture, the corpus proportions are used, so every sequence is representative of the corpus;
    sources outside the ``max_queues`` largest then share a queue. When a queue is exhausted, the
    others take over its share. No token is dropped or duplicated, and only the last sequence can
    be short.

    Returns one row per piece: ``doc_id``, ``source``, ``doc_tokens``, the piece's ``start`` and
    ``length`` in its document, its ``sequence_id`` and ``offset`` in that sequence, and its ``ids``
    as little-endian unsigned 32-bit integers. Null text is treated as empty and yields only the
    separator. Rows with a null or duplicate ID are packed normally.
    """
    if window < 1 or not all(weight > 0 for weight in (mixture or {}).values()):
        raise ValueError("the window and all weights must be positive")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(
        separator_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
    )
    id_type = np.min_scalar_type(max_token_id)
    tokenize = partial(
        _tokenize,
        definition=docs.sparkSession.sparkContext.broadcast(tokenizer_json),
        separator_id=separator_id,
        id_type=id_type,
    )
    texts = docs.select(
        col("doc_id").cast("bigint"),
        col("source").cast("string"),
        F.make_valid_utf8("text").alias("text"),
    )
    tokenized = texts.mapInArrow(tokenize, _TOKENIZED_SCHEMA)
    tokenized = materialize(
        tokenized.withColumn("lot", F.xxhash64("doc_id", "tokens")), "tokens"
    )

    queue, schedule = _plan_packing(tokenized, window, mixture, max_queues)
    queued = _with_queue_offsets(tokenized.withColumn("queue", queue))
    return queued.mapInArrow(
        partial(_split_into_pieces, schedule=schedule, id_type=id_type), _PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, padding_id: int = 0
) -> DataFrame:
    """Concatenate pieces by ``sequence_id``, returning ``n_tokens``, ``ids`` and ``boundaries``.

    The boundaries are the start offsets of the pieces, used for attention masking. A short
    sequence is padded to ``window`` unless its length is a power of two.
    """
    n_tokens = col("n_tokens")
    pad_length = (
        F.when(F.bit_count(n_tokens) == 1, 0).otherwise(window - n_tokens).cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(padding_id.to_bytes(4, "little").hex()), pad_length)
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
        )
        .select(
            "sequence_id",
            "n_tokens",
            F.concat(token_ids, padding).alias("ids"),
            F.col("pieces.offset").alias("boundaries"),
        )
    )


def _plan_packing(
    tokenized: DataFrame,
    window: int,
    mixture: Mapping[str | None, float] | None,
    max_queues: int,
) -> tuple[Column, Schedule]:
    """Return the queue ID column and the schedule. Sources with no dedicated queue use queue 0."""
    if mixture:
        sources = sorted(source for source in mixture if source is not None)
    else:
        by_source = tokenized.dropna(subset="source").groupBy("source")
        source_sizes = by_source.agg(F.sum("doc_tokens").alias("n"))
        top_sources = source_sizes.orderBy(F.desc("n"), "source").limit(max_queues)
        sources = sorted(row.source for row in top_sources.collect())
    queue = F.zeroifnull(
        F.array_position(F.lit(sources).cast("array<string>"), col("source"))
    )
    tokens_by_queue = dict(tokenized.groupBy(queue).sum("doc_tokens").collect())
    totals = [tokens_by_queue.get(queue_id, 0) for queue_id in range(len(sources) + 1)]

    weights = totals
    if mixture:
        weights = [mixture[source] for source in sources]
        default_weight = totals[0] * sum(weights) / max(sum(totals[1:]), 1)
        weights = [mixture.get(None, default_weight), *weights]
    return queue, Schedule.of(
        window, weights if any(weights) else [1] * len(totals), totals
    )


def _with_queue_offsets(tokenized: DataFrame) -> DataFrame:
    """Add ``first``, the token offset of each document within its queue."""
    range_bits = get_shuffle_partitions(tokenized.sparkSession).bit_length() + 2
    bucketed = tokenized.withColumn("range", F.shiftright("lot", 64 - range_bits))

    def sum_preceding_tokens(window_spec: WindowSpec) -> Column:
        preceding_rows = window_spec.rowsBetween(Window.unboundedPreceding, -1)
        return F.zeroifnull(F.sum("doc_tokens").over(preceding_rows))

    range_start = sum_preceding_tokens(Window.partitionBy("queue").orderBy("range"))
    range_starts = (
        bucketed.groupBy("queue", "range")
        .agg(F.sum("doc_tokens").alias("doc_tokens"))
        .select("queue", "range", range_start.alias("range_start"))
    )
    by_hash = Window.partitionBy("queue", "range").orderBy("lot", "doc_id", "source")
    offset_in_range = sum_preceding_tokens(by_hash)
    joined = bucketed.withColumn("first", offset_in_range).join(
        range_starts, ["queue", "range"]
    )
    return joined.withColumn("first", col("first") + col("range_start"))


def _tokenize(
    batches: Iterator[pa.RecordBatch],
    definition: Broadcast,
    separator_id: int,
    id_type: np.dtype,
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(definition.value)
    for chunk in chunks(batches, size=_ENCODE_BYTES):
        ids = encoder.encode(chunk["text"])
        terminated_ids = np.insert(
            ids.values.astype(id_type), ids.bounds[1:], separator_id
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "source": chunk["source"],
                "doc_tokens": ids.lengths + 1,
                "tokens": Ragged.of_lengths(
                    terminated_ids, ids.lengths + 1
                ).to_binary(),
            }
        )


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], schedule: Schedule, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, "tokens"):
        queue_columns = (
            chunk[name].to_numpy() for name in ("queue", "first", "doc_tokens")
        )
        pieces = schedule.place(*queue_columns)
        ids = to_byte_arrays(chunk["tokens"]).values.view(id_type).astype("<u4")
        doc_metadata = chunk.select(["doc_id", "source", "doc_tokens"]).take(
            pieces.document
        )
        yield pa.record_batch(
            dict(zip(doc_metadata.column_names, doc_metadata.columns))
            | {
                "start": pieces.start,
                "length": pieces.length,
                "sequence_id": pieces.position // schedule.window,
                "offset": pieces.position % schedule.window,
                "ids": Ragged.of_lengths(ids, pieces.length).to_binary(),
            }
        )
