"""Test token IDs against the tokenizer and packing against a reference deficit round-robin."""

import itertools
from collections import Counter, defaultdict
from fractions import Fraction
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from billfold.llm import tokenizing
from billfold.llm.mixture import PARTS_PER_TOKEN, Schedule
from billfold.llm.packing import assemble_sequences, pack_documents
from billfold.llm.queries import default_tokenizer_path
from tests.llm import brute_force
from tests.llm.corpus import DOCUMENTS_SCHEMA, documents, prose, table
from tests.support.frames import to_multiset

EDGE_CASE_STRINGS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000'.<|7aZéß語😀\0",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer_path())


def decode_token_ids(content: bytes) -> list[int]:
    return np.frombuffer(content, "<u4").tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MOST_REMEMBERED", 200)
    tokenizer_json = (
        Path(default_tokenizer_path()).with_name(name).read_text(encoding="utf-8")
    )
    encoder = tokenizing.Encoder(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=400)
    @given(
        st.lists(
            st.none()
            | st.lists(st.sampled_from(EDGE_CASE_STRINGS), max_size=30).map("".join)
        )
    )
    def assert_token_ids_match(texts):
        ids = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            reference.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids.values[start:end].tolist()
            for start, end in itertools.pairwise(ids.bounds)
        ] == expected

    assert_token_ids_match()


@settings(max_examples=200)
@given(
    st.integers(1, 16),
    st.lists(
        st.tuples(st.integers(1, 40), st.lists(st.integers(1, 30), max_size=4)),
        max_size=4,
    ),
)
def test_document_placement_matches_sequential_deficit_round_robin(window, queues):
    weights, sizes = zip(*queues, (5, [3]))
    schedule = Schedule.of(window, weights, list(map(sum, sizes)))
    quanta = [Fraction(int(quantum), PARTS_PER_TOKEN) for quantum in schedule.quanta]
    expected = brute_force.deficit_round_robin(quanta, schedule.totals.tolist())
    placements = {}
    for queue, lengths in enumerate(sizes):
        for doc_offset, length in zip(itertools.accumulate([0, *lengths]), lengths):
            pieces = schedule.place(*np.array([[queue], [doc_offset], [length]]))
            for _, start, count, position in zip(*pieces):
                assert 0 < count <= window - position % window
                placements |= {
                    position + i: (queue, doc_offset + start + i) for i in range(count)
                }
    assert placements == dict(enumerate(expected))


def test_packs_each_token_exactly_once_without_gaps(spark, tokenizer):
    rows = [(i, prose(i, i * 3), None, "ab"[i % 2]) for i in range(30)]
    rows += [
        (30, None),
        (31, "a<|endoftext|>b"),
        (32, prose(0, 60_000), None, "c"),
        (None, "é😀"),
    ]
    docs = table(spark, DOCUMENTS_SCHEMA, rows)
    pieces = pack_documents(docs, default_tokenizer_path(), 100, max_queues=2)

    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in sorted(
        pieces.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    ):
        document = by_document[piece.doc_id]
        sequence = by_sequence[piece.sequence_id]
        assert (piece.start, piece.offset) == (len(document), len(sequence))
        document += decode_token_ids(piece.ids)
        sequence += decode_token_ids(piece.ids)
    assert by_document == {
        row[0]: [*tokenizer.encode(row[1] or "").ids, 0] for row in rows
    }
    assert all(
        len(by_sequence[seq_id]) == 100 for seq_id in range(len(by_sequence) - 1)
    )
    for row in assemble_sequences(pieces, 100).collect():
        assert decode_token_ids(row.ids)[: row.n_tokens] == by_sequence[row.sequence_id]


def test_sequences_follow_mixture_weights_regardless_of_partitioning(spark, configure):
    rows = [(i // 6, prose(i // 6, 80), None, "abc"[i % 3]) for i in range(90)]
    docs = table(spark, DOCUMENTS_SCHEMA, rows)
    mixture = {"a": 0.6, "b": 0.395, None: 0.005}
    pieces = pack_documents(docs, default_tokenizer_path(), 64, mixture).collect()
    token_counts = defaultdict(Counter)
    for piece in pieces:
        token_counts[piece.sequence_id][piece.source] += piece.length
    assert all(abs(token_counts[seq_id]["a"] - 0.6 * 64) < 3 for seq_id in range(100))
    assert sum(token_counts[seq_id]["c"] for seq_id in range(100)) == pytest.approx(
        32, abs=1
    )

    configure("spark.sql.shuffle.partitions", 3)
    assert to_multiset(
        pack_documents(docs.repartition(5), default_tokenizer_path(), 64, mixture)
    ) == to_multiset(pieces)


def test_pads_short_sequence_unless_length_is_power_of_two(spark):
    schema = "sequence_id bigint, offset bigint, length bigint, ids binary"
    pieces = table(
        spark, schema, [(count, 0, count, b"\1\0\0\0" * count) for count in (3, 4)]
    )
    sequences = assemble_sequences(pieces, window=6, padding_id=9).collect()
    assert sorted(decode_token_ids(row.ids) for row in sequences) == [
        [1, 1, 1, 1],
        [1, 1, 1, 9, 9, 9],
    ]


def test_empty_input_returns_no_rows_and_invalid_weights_raise(spark):
    assert (
        pack_documents(documents(spark, []), default_tokenizer_path()).collect() == []
    )
    with pytest.raises(ValueError, match="positive"):
        pack_documents(documents(spark, []), default_tokenizer_path(), mixture={"a": 0})
