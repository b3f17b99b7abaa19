"""Tests for detecting verbatim and reparameterised benchmark items. All questions are synthetic."""

from __future__ import annotations

from collections import Counter

from tests.llm.texts import (
    bag,
    make_table_with_conflicting_columns,
    make_edge_case_documents,
    prose,
)
from tillwise.llm import corpus, decontamination, queries

RACE_TEMPLATE = "{} runs {} {} each morning while {} walks to school. If {} rests for {} minutes, how far ahead of {} is {}?"
BENCHMARK_ITEM = RACE_TEMPLATE.format(
    "Alma", 12, "miles", "Boris", "Alma", 5, "Boris", "Alma"
)
BENCHMARK = [
    (1, BENCHMARK_ITEM),
    (1, BENCHMARK_ITEM),
    (2, prose(77, 40)),
    (3, "Which river flows through old Vell?"),
    (4, "Yes or no?"),
]
EDGE_CASE_ITEMS = [(5, None), (6, ""), (None, prose(78, 30))]


def embedded(text: str) -> str:
    return f"{prose(1, 30)} {text} {prose(2, 30).lower()}"


def test_detects_verbatim_and_reparameterised_items(spark):
    cases = {
        BENCHMARK_ITEM: ([1], False),
        BENCHMARK_ITEM.upper().replace(" ", "\n "): ([1], False),
        RACE_TEMPLATE.format(
            "Mary Ann",
            "3.5",
            "km",
            "Chen",
            "Mary Ann",
            "twenty five",
            "Chen",
            "Mary Ann",
        ): ([1], True),
        RACE_TEMPLATE.format(
            "Dana", 3, "km", "Emil", "Farid", 9, "Greta", "Hugo"
        ): None,
        RACE_TEMPLATE.format("Dana", 3, "km", "Dana", "Dana", 9, "Dana", "Dana"): None,
        " ".join(prose(77, 40).split()[5:18]): ([2], False),
        " ".join(prose(77, 40).split()[5:17]): None,
        prose(77, 40).replace(".\n", ", and so on.\n")
        + " and "
        + BENCHMARK_ITEM: ([1, 2], False),
        "Which river flows through old Tarn?": ([3], True),
        "Yes or no?": None,
        prose(78, 30): ([], False),
    }
    docs = make_table_with_conflicting_columns(spark, enumerate(map(embedded, cases)))
    result = decontamination.detect_contamination(
        docs,
        make_table_with_conflicting_columns(
            spark, BENCHMARK + EDGE_CASE_ITEMS, "benchmark"
        ),
    ).orderBy("doc_id")
    detections = [
        (row.item_ids, row.reparameterised) if row.contaminated else None
        for row in result.collect()
    ]
    assert dict(zip(cases, detections)) == cases


def test_drops_only_contaminated_rows(spark):
    contaminated_rows = [
        (9007, embedded(BENCHMARK_ITEM)),
        (None, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
        (1, prose(3, 400_000) + " " + BENCHMARK_ITEM),
    ]
    docs = make_table_with_conflicting_columns(
        spark, make_edge_case_documents() + contaminated_rows
    )
    decontaminated = decontamination.drop_contaminated(
        docs, make_table_with_conflicting_columns(spark, BENCHMARK, "benchmark")
    )
    assert decontaminated.columns == docs.columns
    assert bag(decontaminated, "doc_id", "text") == Counter(make_edge_case_documents())


def test_flags_exactly_the_sample_documents_containing_an_item(spark, medium_folder):
    items = [
        row.text.lower()
        for row in corpus.read(spark, medium_folder, "benchmark").collect()
    ]
    docs = corpus.read(spark, medium_folder).collect()
    expected = Counter(
        (row.doc_id, any(item in row.text.lower() for item in items)) for row in docs
    )
    assert (
        bag(
            queries.benchmark_contamination(spark, medium_folder),
            "doc_id",
            "contaminated",
        )
        == expected
    )


def test_handles_empty_tables(spark):
    empty_benchmark = make_table_with_conflicting_columns(spark, [], "benchmark")
    benchmark = make_table_with_conflicting_columns(spark, BENCHMARK, "benchmark")
    assert (
        not decontamination.detect_contamination(
            make_table_with_conflicting_columns(spark, [(1, BENCHMARK_ITEM)]),
            empty_benchmark,
        )
        .first()
        .contaminated
    )
    assert decontamination.detect_contamination(
        make_table_with_conflicting_columns(spark, []), benchmark
    ).isEmpty()
