"""Tests for PII detection against reference regexes and for disclosure risk against hand-computed results.

All addresses, numbers and names are synthetic.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    bag,
    make_table_with_conflicting_columns,
    make_edge_case_documents,
    prose,
)
from tillwise.llm import personal_data, queries
from tillwise.llm.identifiers import find_identifiers

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a_@. -+(é",
    "a@b.c",
    "0.",
    "25.",
    "256",
    "0001",
    "4111",
    "1111 ",
    "4111111111111111",
    "+1 555",
]


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, match: str) -> bool:
        digits = [int(digit) for digit in reversed(re.findall("[0-9]", match))]
        if kind == "card":
            doubled = [sum(divmod(2 * digit, 10)) for digit in digits[1::2]]
            return 13 <= len(digits) <= 19 and sum(digits[::2] + doubled) % 10 == 0
        if kind == "ip":
            return all(int(octet) <= 255 for octet in match.split("."))
        return kind == "email" or 9 <= len(digits) <= 15

    return [
        (kind, *m.span())
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
        if is_valid(kind, m[0])
    ]


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_identifiers_match_reference_regexes(text):
    assert [identifier[:3] for identifier in find_identifiers(text)] == reference_spans(
        text
    )


def test_long_character_runs_are_not_rescanned():
    text = f"{'a' * 500_000} {'9' * 500_000}.1.1.1 {'7 ' * 200_000} x@y.example"
    assert [identifier.value for identifier in find_identifiers(text)] == [
        "x@y.example"
    ]


def test_reports_identifier_counts_and_span_digest(spark, folder_of):
    text = "😀 +1 (555) 010-9999, 192.0.2.7 or 192.0.2.256; é 4111-1111-1111-1111 a.b@mail.example c@d.example"
    serialised_spans = ",".join(
        f"{kind}:{start}:{end}" for kind, start, end in reference_spans(text)
    )
    expected = Counter(
        (doc_id, 0, 0, 0, 0, hashlib.sha256().hexdigest(), "", 0)
        for doc_id, _ in make_edge_case_documents()
    )
    expected[
        None,
        2,
        1,
        1,
        1,
        hashlib.sha256(serialised_spans.encode()).hexdigest(),
        serialised_spans,
        0,
    ] = 3
    data_dir = folder_of(documents=make_edge_case_documents() + [(None, text)] * 3)
    assert bag(queries.personal_data_spans(spark, data_dir)) == expected


def test_quasi_identifiers_are_generalised_or_redacted(spark):
    # "Bacewick" and "Quorzel" occur only with the email address, but other words share the prefix "bac".
    pii_rows = [
        (n, f"Née Quorzel of Bacewick, q@clinic.example, wrote {word}")
        for n, word in enumerate("xyz")
    ]
    clean_rows = [(10 + n, f"Née of bacon wrote {prose(n, 5)}") for n in range(60)]
    edge_case_rows = [
        (None, "Lonely Zyx, +1 555 010 1234@fax.example."),
        (1, None),
        (2, ""),
    ]
    docs = make_table_with_conflicting_columns(
        spark, pii_rows + clean_rows + edge_case_rows
    )
    sanitised = personal_data.sanitise(docs)
    masked_rows = [
        (n, f"Née [REDACTED] of bac*, [EMAIL], wrote {word}")
        for n, word in enumerate("xyz")
    ]
    assert sanitised.columns == docs.columns
    assert bag(sanitised, "doc_id", "text") == Counter(
        [*masked_rows, *clean_rows, (None, "Lonely Zyx, [PHONE]."), *edge_case_rows[1:]]
    )


def test_redacts_terms_adjacent_to_unicode_punctuation(spark):
    templates = ["«{}»", "😀{}’s", "¿{}…", "—{}\N{NO-BREAK SPACE}"]
    pii_rows = [
        (n, f"{template.format('Quörzel')} q@clinic.example")
        for n, template in enumerate(templates)
    ]
    clean_rows = [(10 + n, f"It’s {prose(n, 5)}") for n in range(60)]
    masked_rows = [
        (n, f"{template.format('[REDACTED]')} [EMAIL]")
        for n, template in enumerate(templates)
    ]
    assert bag(
        personal_data.sanitise(
            make_table_with_conflicting_columns(spark, pii_rows + clean_rows)
        ),
        "doc_id",
        "text",
    ) == Counter(masked_rows + clean_rows)


def test_disclosure_threshold_is_fraction_of_entity_information_content(spark):
    # The entity appears in 4 of 64 documents and the term in 8, so the term discloses 3 of the entity's 4 bits.
    rows = [
        (n, f"w{n} {'harbour' * (n < 8)} {'192.0.2.1' * (n < 4)} all@all.example")
        for n in range(64)
    ]
    for threshold, expected_count in [(0.74, 4), (0.76, 0)]:
        result = personal_data.find_personal_data(
            make_table_with_conflicting_columns(spark, rows),
            personal_data.DisclosureConfig(threshold),
        )
        assert (
            result.filter("array_contains(spans.kind, 'term')").count()
            == expected_count
        )


def test_empty_input_returns_no_rows(spark):
    assert personal_data.sanitise(
        make_table_with_conflicting_columns(spark, [])
    ).isEmpty()
