"""End-to-end tests on a synthetic corpus with a test case for each of the five pipeline stages."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from billfold.llm.queries import default_tokenizer_path
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    replace_random_words,
    junk,
    prose,
    table,
)


def store(spark, data_dir, documents, labels, benchmark) -> str:
    table(spark, DOCUMENTS_SCHEMA, documents).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, LABELS_SCHEMA, labels).write.parquet(f"{data_dir}/labels.parquet")
    table(spark, BENCHMARK_SCHEMA, benchmark).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_removes_injected_defects_and_packs_clean_documents_intact(spark, tmp_path):
    clean = {i: prose(i, 40 + 5 * i) for i in range(60)}
    clean |= {60: None, 61: "", None: prose(62, 99)}
    low_quality = {100 + i: junk(i, 40 + 10 * i) for i in range(30)}
    passage = prose("passage", 51)
    question = prose("question", 12)
    injected = {
        200: clean[30],
        201: replace_random_words(clean[50], 0, 2),
        202: f"{prose(202, 80)}{passage}",
        203: f"{passage}{prose(203, 80)}",
        204: f"{prose(204, 80)} {question}",
    }
    labels = [(doc_id, 1) for doc_id in range(0, 62, 2)] + [
        (doc_id, 0) for doc_id in range(100, 130, 2)
    ]
    documents = [*(clean | low_quality | injected).items(), (1, clean[1])]
    pieces = corpus_pipeline.run(
        spark, store(spark, tmp_path, documents, labels, [(1, question)])
    )

    token_ids = {}
    for piece in sorted(pieces.collect(), key=lambda piece: piece.start):
        token_ids.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    decode = Tokenizer.from_file(default_tokenizer_path()).decode
    expected = clean | {60: "", 202: prose(202, 80), 203: prose(203, 80)}
    assert {
        doc_id: decode(tokens[:-1]) for doc_id, tokens in token_ids.items()
    } == expected


def test_empty_tables_return_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, store(spark, tmp_path, [], [], [])).collect() == []
    )
