"""Detection and redaction of personal data and the terms that disclose it (after Sánchez and Batet, 2016).

Identifiers are the protected entities. Masking one is not enough if the text also contains a rare name or place
that almost always co-occurs with it. A term *t* discloses the fraction PMI(e; t) / IC(e) of an entity *e*, where
IC(e) = -log p(e), PMI(e; t) = log p(e, t) / (p(e) p(t)), and probabilities are fractions of all documents. In
documents that contain the entity, a term above the threshold is generalised to its prefix, or redacted if the
prefix is also above the threshold.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    log,
)

from tillwise.llm import batches, corpus, identifiers
from tillwise.llm.batches import Columns
from tillwise.llm.words import WordsWithOffsets, hash_strings, split_words, values
from tillwise.operators.joins import look_up

TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REDACTED]"

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, replacement: string>>"
# A term is a run of letters, combining marks and digits. Split on all other characters so they cannot hide a term.
_ASCII_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7f\pL\pM\pN]"


@dataclass(frozen=True)
class DisclosureConfig:
    """Settings for detecting and generalising disclosive terms.

    A term is disclosive if it reveals at least ``max_share`` of an entity's information content and co-occurs
    with it in at least ``min_texts`` distinct texts, as fewer are insufficient evidence. Its generalised form
    keeps the first ``kept_characters`` characters.
    """

    max_share: float = 0.9
    min_texts: int = 3
    kept_characters: int = 3


class _Terms(NamedTuple):
    """Tokenised texts, with indices into ``forms`` for each vocabulary entry's full (``own``) and prefix (``general``) form."""

    words: WordsWithOffsets
    forms: pa.Array
    own: np.ndarray
    general: np.ndarray

    def uses(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, form index) pairs as two parallel arrays."""
        text_offsets = self.words.owners * len(self.forms)
        pairs = np.sort(
            np.concatenate(
                [
                    text_offsets + form_indices[self.words.codes]
                    for form_indices in (self.own, self.general)
                ]
            )
        )
        return np.divmod(pairs[batches.run_starts(pairs)], max(len(self.forms), 1))


def find_personal_data(
    docs: DataFrame, config: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Find the spans to mask in the full text of each document.

    Returns one row per input row with ``key``, ``doc_id`` and ``spans``. A span has a ``kind``, a ``start`` and
    exclusive ``end`` in code points, and a ``replacement``. Identifier spans come first, ordered by kind and
    start, and may overlap across kinds; term spans follow, ordered by start. Null and empty texts have no spans.
    Duplicate rows count as separate documents but as one distinct text, and ids do not affect detection. An
    entity that occurs in every document has zero information content, so no term can disclose it.
    Empty input returns no rows, and other columns are ignored.
    """
    identifier_spans, term_spans = _find_identifiers_and_terms(docs, config)
    spans = concat("spans", coalesce("terms", array())).alias("spans")
    return identifier_spans.join(term_spans, "text_hash", "left").select(
        "key", "key.doc_id", spans
    )


def sanitise(
    docs: DataFrame, config: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Replace every ``find_personal_data`` span in ``text``, preserving all other columns.

    Overlapping spans are merged and use the first span's replacement. Texts without spans, including nulls, are
    unchanged. Identifiers are detected again during redaction, so only the term spans, which few texts have,
    need to be joined to the documents.
    """
    _, term_spans = _find_identifiers_and_terms(docs, config)
    redacted_text = coalesce(
        _redact_text(corpus.to_valid_utf8(docs["text"]), term_spans["terms"]),
        docs["text"],
    )
    joined = docs.join(
        term_spans, corpus.row_key(docs)["text_hash"] == term_spans["text_hash"], "left"
    )
    return joined.withColumn("text", redacted_text).drop(
        term_spans["text_hash"], term_spans["terms"]
    )


def _find_identifiers_and_terms(
    docs: DataFrame, config: DisclosureConfig
) -> tuple[DataFrame, DataFrame]:
    """Return identifier ``spans`` for every row, and disclosive ``terms`` by ``text_hash`` for texts that have any."""
    texts = corpus.select_keyed_texts(docs)
    schema = (
        f"{corpus.KEY_FIELD}, spans {_SPANS_TYPE}, entities array<string>, text string"
    )
    identifier_spans = corpus.materialise(
        batches.map_slices(texts, _extract_identifiers, schema), "identifiers"
    )
    identifier_spans = identifier_spans.withColumn("text_hash", col("key.text_hash"))
    mentions = corpus.materialise(
        _find_entity_mentions(identifier_spans, config), "mentions"
    )
    entity_texts = (
        identifier_spans.select("text_hash", "text")
        .join(mentions, "text_hash", "left_semi")
        .dropDuplicates(["text_hash"])
    )
    entity_texts = corpus.materialise(entity_texts, "holders")

    disclosive_forms = _find_disclosive_forms(
        entity_texts,
        mentions,
        _count_document_frequencies(texts, config),
        identifier_spans.count(),
        config,
    )
    term_spans = batches.map_slices(
        entity_texts.join(disclosive_forms, "text_hash"),
        lambda rows: _find_term_spans(rows, config),
        f"text_hash bigint, terms {_SPANS_TYPE}",
    )
    return identifier_spans, corpus.materialise(term_spans, "terms")


def _texts_with_identifiers(
    texts: pa.Array,
) -> Iterator[tuple[int, str, list[identifiers.Identifier]]]:
    for row_index in np.flatnonzero(
        values(pc.match_substring_regex(texts, identifiers.PREFILTER_PATTERN))
    ):
        text = texts[row_index].as_py()
        if matches := list(identifiers.find_identifiers(text)):
            yield row_index, text, matches


def _build_mask_spans(matches: Iterable[identifiers.Identifier]) -> list[dict]:
    return [
        dict(kind=kind, start=start, end=end, replacement=f"[{kind.upper()}]")
        for kind, start, end, _ in matches
    ]


def _extract_identifiers(rows: pa.RecordBatch) -> Columns:
    """Return each text's identifiers, and the text with them replaced by spaces (null if it has none)."""
    spans = [[]] * len(rows)
    entities = [[]] * len(rows)
    blanked_texts = [None] * len(rows)
    for row_index, text, matches in _texts_with_identifiers(rows["text"]):
        spans[row_index], blanked_texts[row_index] = _build_mask_spans(
            matches
        ), _blank_identifiers(text, matches)
        entities[row_index] = sorted(
            {f"{kind}:{value}" for kind, _, _, value in matches}
        )
    span_type = pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "replacement": pa.string(),
        }
    )
    return [rows["key"], pa.array(spans, pa.list_(span_type)), entities, blanked_texts]


def _blank_identifiers(text: str, matches: Iterable[identifiers.Identifier]) -> str:
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").copy()
    for identifier in matches:
        code_points[identifier.start : identifier.end] = ord(" ")
    return code_points.tobytes().decode("utf-32-le")


def _find_entity_mentions(
    identifier_spans: DataFrame, config: DisclosureConfig
) -> DataFrame:
    """Return (text, entity) pairs with ``copies`` and ``entity_documents`` counts, for entities in at least ``min_texts`` texts.

    Entities that occur in exactly the same texts have identical statistics and are merged, so a list of thousands
    of addresses is not joined to its terms thousands of times.
    """
    occurrences = (
        identifier_spans.select("text_hash", explode("entities").alias("name"))
        .groupBy("name", "text_hash")
        .count()
    )
    entity_stats = occurrences.groupBy("name").agg(
        count("*").alias("texts"),
        F.sum("count").alias("entity_documents"),
        bit_xor("text_hash").alias("entity"),
    )
    frequent_entities = corpus.materialise(
        entity_stats.where(col("texts") >= config.min_texts), "entities"
    )
    mentions = occurrences.join(frequent_entities, "name")
    return mentions.select(
        "text_hash", col("count").alias("copies"), "entity", "entity_documents"
    ).distinct()


def _count_document_frequencies(
    texts: DataFrame, config: DisclosureConfig
) -> DataFrame:
    """Compute the corpus-wide document frequency of each term and generalised form, keyed by its hash."""

    def count_forms(rows: pa.RecordBatch) -> Columns:
        terms = _extract_terms(rows["text"], config)
        return [hash_strings(terms.forms).view(np.int64), np.bincount(terms.uses()[1])]

    partial_counts = batches.map_slices(
        texts.select("text"), count_forms, "form bigint, documents bigint"
    )
    return partial_counts.groupBy("form").agg(
        F.sum("documents").alias("form_documents")
    )


def _find_disclosive_forms(
    entity_texts: DataFrame,
    mentions: DataFrame,
    form_counts: DataFrame,
    n_documents: int,
    config: DisclosureConfig,
) -> DataFrame:
    """Return the ``forms`` in each text that reach the disclosure threshold for any of its entities."""

    def list_forms(rows: pa.RecordBatch) -> Columns:
        terms = _extract_terms(rows["text"], config)
        text_indices, form_indices = terms.uses()
        return [
            rows["text_hash"].take(text_indices),
            hash_strings(terms.forms).view(np.int64)[form_indices],
        ]

    cooccurrences = batches.map_slices(
        entity_texts, list_forms, "text_hash bigint, form bigint"
    ).join(mentions, "text_hash")
    information_content = log(n_documents / col("entity_documents"))
    mutual_information = information_content + log(
        col("shared_documents") / col("form_documents")
    )
    disclosive_pairs = (
        cooccurrences.groupBy("entity", "entity_documents", "form")
        .agg(count("*").alias("texts"), F.sum("copies").alias("shared_documents"))
        .where(col("texts") >= config.min_texts)
        .transform(look_up, form_counts, ["form"], "inner")
        .where(
            (information_content > 0)
            & (mutual_information >= config.max_share * information_content)
        )
    )
    disclosive_pairs = corpus.materialise(
        disclosive_pairs.select("entity", "form"), "revealing-forms"
    )
    disclosive_occurrences = cooccurrences.join(
        disclosive_pairs, ["entity", "form"], "left_semi"
    )
    return disclosive_occurrences.groupBy("text_hash").agg(
        collect_set("form").alias("forms")
    )


def _extract_terms(texts: pa.Array, config: DisclosureConfig) -> _Terms:
    words = split_words(
        pc.replace_substring_regex(texts, _NON_ASCII_SEPARATOR_PATTERN, " "),
        _ASCII_SEPARATORS,
    )
    full_forms = pc.utf8_lower(words.vocabulary).cast(pa.string())
    prefix_forms = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(full_forms, 0, config.kept_characters), "*", ""
    )
    forms = pa.concat_arrays([full_forms, prefix_forms]).dictionary_encode()
    return _Terms(words, forms.dictionary, *np.split(forms.indices.to_numpy(), 2))


def _find_term_spans(rows: pa.RecordBatch, config: DisclosureConfig) -> Columns:
    terms = _extract_terms(rows["text"], config)
    words = terms.words
    form_hashes = hash_strings(terms.forms).view(np.int64)
    text_indices, _ = batches.expand_group_indices(
        rows["forms"].value_lengths().to_numpy()
    )
    disclosive_index = pd.MultiIndex.from_arrays(
        [text_indices, rows["forms"].flatten().to_numpy()]
    )
    is_disclosive, is_prefix_disclosive = (
        disclosive_index.get_indexer(
            pd.MultiIndex.from_arrays(
                [words.owners, form_hashes[form_indices[words.codes]]]
            )
        )
        >= 0
        for form_indices in (terms.own, terms.general)
    )
    word_indices = np.flatnonzero(is_disclosive)
    codes = words.codes[word_indices]
    fits_in_prefix = (
        pc.utf8_length(words.vocabulary).to_numpy()[codes] <= config.kept_characters
    )
    replacements = pc.if_else(
        is_prefix_disclosive[word_indices] | fits_in_prefix,
        REDACTION_PLACEHOLDER,
        terms.forms.take(terms.general[codes]),
    )
    fields = [
        pa.repeat(TERM_KIND, len(word_indices)),
        *words.character_spans(word_indices, word_indices),
        replacements,
    ]
    spans = pa.StructArray.from_arrays(fields, ["kind", "start", "end", "replacement"])
    return [
        rows["text_hash"],
        batches.to_list_array(spans, words.sum_by_text(is_disclosive)),
    ]


def _redact_text(text: Column, term_spans: Column) -> Column:
    """Replace the identifiers and disclosive terms in a text. Returns null if it has no identifiers."""

    @arrow_udf("string")
    def redact(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        redacted = [None] * len(texts)
        for row_index, original, matches in _texts_with_identifiers(texts):
            redacted[row_index] = _replace_spans(
                original,
                _build_mask_spans(matches) + (span_lists[row_index].as_py() or []),
            )
        return pa.array(redacted, pa.string())

    return redact(text, term_spans)


def _replace_spans(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], span["replacement"]]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
