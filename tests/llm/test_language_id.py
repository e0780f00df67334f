"""Test cross-parsing against brute force and language ID on unseen text in synthetic languages."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from billfold.llm.batches import to_byte_arrays
from billfold.llm.language_id import (
    LANE_BYTES,
    fit_languages,
    identify_languages,
    count_phrases,
)
from billfold.llm.suffix_automaton import SuffixAutomaton
from tests.llm import brute_force
from tests.llm.corpus import DOCUMENTS_SCHEMA, documents, prose, table
from tests.support.frames import assert_rows

ALPHABETS = {"xa": "aeiklmnst", "xb": "aeiobdnrs", "xc": "абвгдеж"}


@settings(max_examples=150)
@given(
    st.text("abc", min_size=1, max_size=60),
    st.lists(st.text("abcé", max_size=60), min_size=1),
)
def test_phrase_counts_match_brute_force(sample, texts):
    texts = [text.encode() * (i + 1) for i, text in enumerate(texts)]
    (counts,) = count_phrases(
        to_byte_arrays(pa.array(texts)), [SuffixAutomaton.of(sample.encode())]
    )
    for text, count in zip(texts, counts):
        chunks = [
            text[start : start + LANE_BYTES]
            for start in range(0, len(text), LANE_BYTES)
        ]
        assert count == sum(
            brute_force.phrase_count(chunk, sample.encode()) for chunk in chunks
        )


def test_classifies_unseen_texts_with_imbalanced_training_data(spark):
    sizes = {"xa": 300, "xb": 10, "xc": 3}
    labelled = [
        (1, prose(i, 60, ALPHABETS[lang]), lang)
        for lang in sizes
        for i in range(sizes[lang])
    ]
    labelled += [
        (2, "text", None),
        (3, None, "null"),
        (4, "123", "digits"),
        *labelled[:5],
    ]
    languages = fit_languages(
        table(spark, DOCUMENTS_SCHEMA, labelled), sample_docs=50, sample_chars=9000
    )
    assert [language.name for language in languages] == list(sizes)
    assert languages[0].sample_bytes < 9100

    seeds = range(1000, 1020)
    cases = [
        (prose(seed, 20, ALPHABETS[lang]).title(), lang)
        for lang in sizes
        for seed in seeds
    ]
    cases += [
        (f"{prose(0, 500, ALPHABETS['xa'])} {prose(0, 900_000, ALPHABETS['xb'])}", "xb")
    ]
    cases += [(None, "und"), ("", "und"), ("12 € 😀 ½", "und")]
    predictions = sorted(
        identify_languages(documents(spark, dict(cases)), languages).collect()
    )
    assert [row.lang_pred for row in predictions] == [lang for _, lang in cases]
    assert all(
        0.9 < row.score <= 1 or (row.lang_pred, row.score) == ("und", 0)
        for row in predictions
    )


def test_breaks_ties_alphabetically_and_rejects_too_many_languages(spark):
    docs = table(spark, DOCUMENTS_SCHEMA, [(None, "same", "b"), (None, "same", "a")])
    predictions = identify_languages(docs, fit_languages(docs))
    assert_rows(predictions, [(None, "a", 0.5)] * 2, "doc_id", "lang_pred", "score")
    with pytest.raises(ValueError, match="languages"):
        fit_languages(docs, max_languages=1)


def test_language_is_undetermined_without_labels(spark):
    languages = fit_languages(documents(spark, []))
    assert_rows(
        identify_languages(documents(spark, ["text"]), languages), [(0, "und", 0, None)]
    )
    assert identify_languages(documents(spark, []), languages).collect() == []
