"""Tests for word statistics against a naive reference and for line removal against hand-computed results."""

from __future__ import annotations

import re
from collections import Counter

from tests.llm.texts import (
    bag,
    make_table_with_conflicting_columns,
    make_edge_case_documents,
    prose,
)
from tillwise.llm import queries
from tillwise.llm.quality_rules import STATISTICS, QualityThresholds, apply_rules


def reference_statistics(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_statistics_match_reference(spark, folder_of):
    texts = [
        "a a a a",
        "a b c\na b c\n \n \na b c \n<#> 5% & $",
        "x y",
        "z x y z",
        prose(1, 49),
        prose(2, 50),
    ]
    texts += [
        f"{prose(3, 15)} {prose(3, 15)} {prose(4, n_words)}" for n_words in (29, 30)
    ]
    rows = [*enumerate(texts), *make_edge_case_documents()]
    result = queries.line_quality(spark, folder_of(documents=rows))
    assert bag(result, "doc_id", *STATISTICS, "base_failed") == Counter(
        (doc_id, *reference_statistics(text or "")) for doc_id, text in rows
    )
    assert set(bag(result, "base_failed", "kept")) == {(True, False), (False, True)}


def test_removes_boilerplate_per_host_and_rejects_documents_left_too_short(spark):
    boilerplate = prose(99, 44).replace("\n", " ")
    rows = [
        (
            doc_id,
            f"{prose(doc_id, 60)}\n  Page {doc_id}\t{boilerplate.upper()}",
            None,
            "a",
        )
        for doc_id in range(4)
    ]
    rows += [
        (4, f"page 70 {boilerplate}\n{prose(4, 45)}", None, "a"),
        (5, f"{prose(5, 20)}\npage 1 {boilerplate}", None, "b"),
    ]
    rows += [(6, prose(6, 60), None, None)] * 7
    results = {
        row.doc_id: row
        for row in apply_rules(
            make_table_with_conflicting_columns(spark, rows)
        ).collect()
    }
    assert (results[0].kept, results[0].n_removed_lines, results[0].text) == (
        True,
        1,
        prose(0, 60),
    )
    assert (results[4].kept, results[4].base_failed, results[4].n_kept_words) == (
        False,
        False,
        45,
    )
    assert all(
        results[doc_id].kept and results[doc_id].text == rows[doc_id][1]
        for doc_id in (5, 6)
    )


def test_removes_line_only_when_both_thresholds_are_exceeded(spark):
    docs = make_table_with_conflicting_columns(
        spark,
        [
            (doc_id, prose(doc_id, 60) + "\nshared" * (doc_id < 5))
            for doc_id in range(10)
        ],
    )
    for thresholds, expected_count in [
        (QualityThresholds(), 5),
        (QualityThresholds(max_line_documents=5), 0),
        (QualityThresholds(max_line_share=0.5), 0),
    ]:
        assert (
            apply_rules(docs.drop("source"), thresholds)
            .filter("n_removed_lines = 1")
            .count()
            == expected_count
        )


def test_empty_input_returns_no_rows(spark):
    assert apply_rules(make_table_with_conflicting_columns(spark, [])).isEmpty()
