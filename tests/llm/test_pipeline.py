"""Tests that each pipeline stage processes the previous stage's output. The email address is synthetic."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.texts import (
    bag,
    make_table_with_conflicting_columns,
    make_edge_case_documents,
    prose,
)
from tillwise.llm import corpus


def test_every_stage_takes_effect(spark, folder_of):
    benchmark_item = prose(500, 30)
    clean_rows = [(n, prose(n, 150)) for n in range(40)]
    spam_rows = [(n, f"BUY{n}!! NOW### " * 60) for n in range(40, 60)]
    injected_rows = [
        (60, prose(1, 150)),
        (61, f"{prose(61, 150)}\n{benchmark_item}"),
        (62, f"{prose(62, 150)} me@home.example"),
    ]
    data_dir = folder_of(
        labels=[(n, int(n < 40), 0) for n in range(5, 55)],
        benchmark=[(1, benchmark_item)],
    )
    docs = make_table_with_conflicting_columns(
        spark, clean_rows + spam_rows + injected_rows + make_edge_case_documents()
    )
    input_columns = docs.columns
    remaining_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus.materialise(stage(spark, docs, data_dir), name)
        assert docs.columns == input_columns
        remaining_ids_by_stage.append(
            {doc_id for (doc_id,) in bag(docs.filter("doc_id < 9000"), "doc_id")}
            - set(range(40))
        )
    assert remaining_ids_by_stage == [{60, 61, 62}, {61, 62}, {62}, {62}]
    masked_row = docs.filter("doc_id = 62").first()
    assert (masked_row.text, masked_row.n_chars) == (
        f"{prose(62, 150)} [EMAIL]",
        len(masked_row.text),
    )

    packed = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert bag(packed.filter("piece = 0"), "doc_id") == bag(docs, "doc_id")
    assert docs.filter("doc_id < 40 or doc_id = 9007").count() == 42


def test_handles_empty_corpus(spark, folder_of):
    packed = corpus_pipeline.run(
        spark, folder_of(documents=[], labels=[], benchmark=[])
    )
    assert packed.isEmpty() and {"ids", "sequence_id", "offset"} <= set(packed.columns)
