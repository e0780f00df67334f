"""Test the queries on realistic tables against SQL, brute force or held-out labels."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from billfold.llm import queries, sql
from tests.llm import brute_force
from tests.support.frames import assert_matches_sql, assert_rows, query


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return dict(query(sample_dir, "SELECT doc_id, text FROM documents"))


@pytest.fixture(scope="module")
def quality(sample_dir) -> dict[int, int]:
    return dict(query(sample_dir, "SELECT doc_id, quality FROM labels"))


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.url_verdicts, sql.URL_VERDICTS),
        (queries.contamination, sql.CONTAMINATION),
        (queries.archived_pages, sql.ARCHIVED_PAGES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, sample_dir, job, statement):
    assert assert_matches_sql(job(spark, sample_dir), sample_dir, statement) > 0


def test_quality_predictions_match_held_out_labels(spark, sample_dir, texts, quality):
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in texts
    }
    held_out = [row for row in rows if row.held_out and row.doc_id in quality]
    assert np.mean([row.predicted == quality[row.doc_id] for row in held_out]) > 0.97


def test_language_predictions_match_held_out_labels(spark, sample_dir):
    labels = dict(query(sample_dir, "SELECT doc_id, lang FROM documents"))
    held_out = queries.languages(spark, sample_dir).filter("held_out").collect()
    assert {row[0] for row in held_out} == {
        doc_id for doc_id in labels if zlib.crc32(b"%d" % doc_id) % 3 == 1
    }
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.98


def test_packed_token_ids_match_tokenizer(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(queries.default_tokenizer_path())
    ids = {
        doc_id: np.array([*tokenizer.encode(text).ids, 0], "<u4")
        for doc_id, text in texts.items()
    }
    token_counts = Counter()
    for piece in queries.packed_pieces(spark, sample_dir).collect():
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
        assert piece.offset + piece.length <= 1024 and piece.doc_tokens == len(
            ids[piece.doc_id]
        )
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {doc_id: len(tokens) for doc_id, tokens in ids.items()}


def test_near_duplicates_match_brute_force(spark, sample_dir, texts):
    expected = brute_force.near_duplicates(texts, 4, "0.8")
    assert_rows(queries.near_duplicates(spark, sample_dir), expected)


def test_repeated_passages_match_brute_force(spark, sample_dir, texts):
    expected = [
        (doc_id, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for doc_id, (spans, kept_bytes) in zip(
            texts, brute_force.repeated_passages(texts.values(), 400)
        )
    ]
    actual = queries.repeated_passages(spark, sample_dir)
    assert_rows(actual, expected, "doc_id", "n_spans", "kept_sha256")


def test_rules_keep_good_documents_and_reject_most_bad_ones(
    spark, sample_dir, texts, quality
):
    rows = queries.rule_verdicts(spark, sample_dir).collect()
    expected = {doc_id: brute_force.measures(text) for doc_id, text in texts.items()}
    assert {row.doc_id: row[1:6] for row in rows} == expected
    outcomes = Counter(
        (quality.get(row.doc_id), row.kept) for row in rows if not row.base_failed
    )
    assert (
        outcomes[1, False] <= 0.05 * outcomes[1, True]
        and outcomes[0, False] > outcomes[0, True]
    )
