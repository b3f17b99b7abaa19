"""Sentence-based licence detection (after German, Manabe and Inoue, 2010) using only built-in SQL functions.

Each text is converted to a sequence of sentence ids, one or more per known sentence. The rules are applied to
that sequence in order, each replacing the ids it matches with its licence. No shuffle is required.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    concat,
    flatten,
    get,
    length,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from tillwise.llm.license_rules import (
    CATEGORIES,
    LEGAL_KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

PROSE, UNKNOWN = "prose", "unknown"

# Don't split on a single line break, because notices are hard-wrapped, or on the period in "v. 2.0".
_SENTENCE_END_PATTERN = r"(?<!\bv)[.!?]\s|\n[^\w\n]*\n"
# Allow headings, list numbers and extra remarks between the sentences of a rule.
_GAP_PATTERN = f"(?: {PROSE}| {UNKNOWN}){{0,3}}"
# Treat a "rights reserved" notice in a licence's copyright header as part of that licence.
_HEADER_PATTERN = (
    "(?: copyright rights_reserved(?: copyright(?: rights_reserved)?){0,9})?"
)


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    legal_keywords: Sequence[str] = LEGAL_KEYWORDS,
) -> DataFrame:
    """Detect the licences declared in the full text of each document.

    Returns one row per input row, regardless of its id, with ``doc_id``; ``licenses`` in order of first
    appearance; the most restrictive ``license`` and its ``category`` (the earliest on a tie, null if there is
    none); ``sentence_ids``, the matched sentences in order; and ``n_unknown``, the number of sentences that
    contain a legal keyword but match no pattern. Null and empty texts have no matches. Empty input returns no
    rows, and other columns are ignored.
    """

    def has_legal_keyword(text: Column) -> Column:
        return reduce(
            operator.or_, (text.contains(keyword) for keyword in legal_keywords)
        )

    def classify_sentence(sentence: Column) -> Column:
        return when(sentence.isNull(), array(lit(PROSE))).otherwise(
            _match_sentence_ids(sentence, sentence_patterns)
        )

    text = col("text")
    legal_sentences = transform(
        split(text, _SENTENCE_END_PATTERN),
        lambda part: when(has_legal_keyword(part), _normalise_sentence(part)),
    )
    sentence_ids = when(
        has_legal_keyword(text), flatten(transform(legal_sentences, classify_sentence))
    ).otherwise(array())
    restrictiveness = map_from_arrays(
        *map(lit, map(list, zip(*_rank_by_restrictiveness(rules).items())))
    )
    most_restrictive = aggregate(
        "licenses",
        get("licenses", 0),
        lambda acc, name: when(
            restrictiveness[name] > restrictiveness[acc], name
        ).otherwise(acc),
    )
    return (
        docs.select("doc_id", lower("text").alias("text"))
        .select("doc_id", sentence_ids.alias("sequence"))
        .withColumn("licenses", _match_licenses(col("sequence"), rules))
        .withColumn("license", most_restrictive)
        .select(
            "doc_id",
            "licenses",
            "license",
            get(lit(list(CATEGORIES)), restrictiveness[col("license")]).alias(
                "category"
            ),
            F.filter(
                "sequence", lambda sentence_id: ~sentence_id.isin(PROSE, UNKNOWN)
            ).alias("sentence_ids"),
            size(F.filter("sequence", lambda sentence_id: sentence_id == UNKNOWN))
            .cast("bigint")
            .alias("n_unknown"),
        )
    )


def _rank_by_restrictiveness(rules: Sequence[LicenseRule]) -> dict[str, int]:
    return {rule.license: CATEGORIES.index(rule.category) for rule in rules}


def _normalise_sentence(sentence: Column) -> Column:
    return trim(
        regexp_replace(
            replace(sentence, lit("licenc"), lit("licens")), "[^a-z0-9]+", " "
        )
    )


def _match_sentence_ids(
    sentence: Column, sentence_patterns: Mapping[str, str]
) -> Column:
    """Return the ids of the patterns that match a normalised sentence, ordered by match end position."""
    match_ends = array(
        *(
            length(regexp_substr(sentence, lit(f"^.*?(?:{pattern})")))
            for pattern in sentence_patterns.values()
        )
    )
    indexed_ends = transform(
        match_ends, lambda end, index: struct(end.alias("place"), index.alias("number"))
    )
    matches = sort_array(F.filter(indexed_ends, lambda match: match["place"] > 0))
    matched_ids = array_join(
        transform(
            matches, lambda match: get(lit(list(sentence_patterns)), match["number"])
        ),
        " ",
    )
    return split(regexp_replace(matched_ids, "^$", UNKNOWN), " ")


def _match_licenses(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    rewritten = regexp_replace(
        concat(lit(" "), array_join(sentence_ids, " ")), r" denial \w+_named", ""
    )
    for rule in rules:
        first, *rest = rule.sentences.split()
        subpatterns = (
            (
                f"(?:{_GAP_PATTERN} {name[:-1]})?"
                if name.endswith("?")
                else f"{_GAP_PATTERN} {name}"
            )
            for name in rest
        )
        rewritten = regexp_replace(
            rewritten,
            rf"{_HEADER_PATTERN} {first}{''.join(subpatterns)}\b",
            f" ={rule.license}",
        )
    return array_distinct(regexp_extract_all(rewritten, lit(r"=(\S+)")))
