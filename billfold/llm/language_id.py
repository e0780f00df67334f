"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language is represented by the suffix automaton of a text sample. A document is parsed into
the longest phrases found in that sample. Cross entropy is estimated as phrases per byte times the
logarithm of the sample length, and the language with the lowest estimate is predicted.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billfold.functions import col
from billfold.llm.batches import Ragged, to_byte_arrays, chunks
from billfold.llm.suffix_automaton import PADDING, SuffixAutomaton

UNDETERMINED = "und"

# The full text is split into lanes of this many bytes for vectorized parsing. Phrases end at lane
# boundaries, which are the same for all languages.
LANE_BYTES = 256

_PARSE_BYTES = 4 * 2**20
_LETTERS_AND_SPACES = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
)


@dataclass(frozen=True)
class LanguageProfile:
    """A language's name, with the suffix automaton and byte length of its training sample."""

    name: str
    automaton: SuffixAutomaton
    sample_bytes: int


def fit_languages(
    docs: DataFrame,
    sample_docs: int = 256,
    sample_chars: int = 2**16,
    max_languages: int = 256,
) -> list[LanguageProfile]:
    """Fit a profile for each non-null ``lang`` from its documents that contain a letter.

    Each sample is capped at ``sample_chars`` characters, taken evenly from the middle of about
    ``sample_docs`` distinct texts selected by hash. Raises ``ValueError`` if there are more than
    ``max_languages`` labels, because every task holds all the automata in memory.
    """
    labelled = docs.filter(col("lang").isNotNull() & _has_letter(col("text")))
    labelled = labelled.select("lang", "text", F.xxhash64("text").alias("lot"))
    lang_stats = labelled.groupBy("lang").agg(
        F.approx_count_distinct("lot").alias("texts"), F.min("lot").alias("first_lot")
    )
    stats_table = lang_stats.limit(max_languages + 1).toArrow()
    if stats_table.num_rows > max_languages:
        raise ValueError(f"more than {max_languages} languages are labelled")

    is_sampled = col("lot") <= col("first_lot") + 2.0**64 * sample_docs / col("texts")
    length = F.ceil(sample_chars / F.least("texts", F.lit(sample_docs))).cast("int")
    offset = (F.greatest(F.length("text") - length, F.lit(0)) / 2).cast("int")
    sample_text = F.array_join(F.sort_array(F.collect_set("excerpt")), " ")
    excerpts = (
        labelled.join(
            F.broadcast(docs.sparkSession.createDataFrame(stats_table)), "lang"
        )
        .filter(is_sampled)
        .select(
            "lang",
            F.make_valid_utf8("text").substr(offset + 1, length).alias("excerpt"),
        )
        .groupBy("lang")
        .agg(F.substring(sample_text, 1, sample_chars).alias("sample"))
        .toArrow()
        .sort_by("lang")
    )
    samples = normalize(excerpts["sample"].combine_chunks()).to_binary().to_pylist()
    return [
        LanguageProfile(name, SuffixAutomaton.of(sample), len(sample))
        for name, sample in zip(excerpts["lang"].to_pylist(), samples)
    ]


def identify_languages(docs: DataFrame, profiles: list[LanguageProfile]) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``bits_per_byte`` for each input row.

    The score is the predicted language's softmax weight over negated costs, measured in phrases,
    so it approaches 1 with more evidence. Ties go to the first language by name. The result is
    ``und`` with a score of 0 if the text is null or has no letters, or if ``profiles`` is empty.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(profiles)
    )

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_profiles = cloudpickle.loads(broadcast_profiles.value)
        for chunk in chunks(batches, size=_PARSE_BYTES):
            predictions = _predict_languages(normalize(chunk["text"]), local_profiles)
            yield pa.record_batch({"doc_id": chunk["doc_id"], **predictions})

    text = F.when(_has_letter(col("text")), F.make_valid_utf8("text"))
    return docs.select(col("doc_id").cast("bigint"), text.alias("text")).mapInArrow(
        predict_batches,
        "doc_id bigint, lang_pred string, score double, bits_per_byte double",
    )


def normalize(texts: pa.Array) -> Ragged:
    """Lowercase the texts and collapse each run of non-letter ASCII characters to one space."""
    lowercased = to_byte_arrays(pc.utf8_lower(texts))
    cleaned = np.frombuffer(
        lowercased.values.tobytes().translate(_LETTERS_AND_SPACES), np.uint8
    )
    keep_mask = cleaned != ord(" ")
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[lowercased.bounds[:-1][lowercased.lengths > 0]] = True
    return Ragged.of_lengths(cleaned[keep_mask], lowercased.totals(keep_mask))


def count_phrases(texts: Ragged, automata: list[SuffixAutomaton]) -> np.ndarray:
    """Return a matrix of phrase counts with one row per automaton and one column per text."""
    lanes_per_text = -(-texts.lengths // LANE_BYTES)
    lanes = Ragged.of_lengths(
        np.full((lanes_per_text.sum(), LANE_BYTES), PADDING, np.uint8), lanes_per_text
    )
    for first_lane, text in zip(
        lanes.bounds.tolist(), np.split(texts.values, texts.bounds[1:-1])
    ):
        lanes.values[first_lane:].reshape(-1)[: len(text)] = text
    transposed = np.ascontiguousarray(lanes.values.T)
    return np.array(
        [lanes.totals(automaton.count_phrases(transposed)) for automaton in automata]
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _predict_languages(
    texts: Ragged, profiles: list[LanguageProfile]
) -> dict[str, pa.Array]:
    """Compute the ``lang_pred``, ``score`` and ``bits_per_byte`` columns for the texts."""
    names = pa.array([UNDETERMINED, *(profile.name for profile in profiles)])
    has_prediction = (texts.lengths > 0) & bool(profiles)
    best_idx, score, bits = np.zeros((3, len(has_prediction)))
    if profiles:
        bits_per_phrase = np.log2([[profile.sample_bytes + 1] for profile in profiles])
        costs = (
            count_phrases(texts, [profile.automaton for profile in profiles])
            * bits_per_phrase
        )
        best_idx = costs.argmin(axis=0) + 1
        bits = costs.min(axis=0)
        score = 1 / np.exp((bits - costs) / bits_per_phrase.mean()).sum(axis=0)
    return {
        "lang_pred": names.take(np.where(has_prediction, best_idx, 0).astype(np.int64)),
        "score": pa.array(np.where(has_prediction, score, 0.0)),
        "bits_per_byte": pa.array(
            bits / np.maximum(texts.lengths, 1), mask=~has_prediction
        ),
    }
