"""Normalize texts into templates: numbers, units and names become typed placeholders, and other words are lowercased."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm.batches import sizes_to_offsets, run_starts, mix64
from tillwise.llm.words import find_words, hash_strings, values

WORD, NUMBER, UNIT, NAME = range(4)

# Spelled-out English numbers.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
billion dozen""".split()

# Units of length, mass, volume, time, speed, money and angle. Matched only after a number, including plural forms.
UNITS = """mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches ft foot
feet yard mile mg g kg milligram gram kilogram ton tonne oz ounce lb pound ml l milliliter millilitre liter litre cup
pint quart gallon sec second min minute h hr hour day week month year mph kph knot cent dollar euro yen rupee usd eur
percent degree radian""".split()
UNIT_SIGNS = "%$€£¥°"

# English words that are capitalised because they start a sentence, not because they are names.
SENTENCE_STARTERS = """a after all an and are as at before but by calculate can did do does each every find for from given he
her his how i if in is it its let of on she so solve suppose that the their then there these they this to was we what
when where which while who why with you""".split()

_TOKEN_PATTERN = re.compile(rf"[^\W\d_]+|\d+(?:[.,]\d+)*|[{UNIT_SIGNS}]")


class Template(NamedTuple):
    """Per-token arrays for a batch: text index, kind, value hash and symbol (a word's hash or a placeholder's kind)."""

    owners: np.ndarray
    kinds: np.ndarray
    values: np.ndarray
    symbols: np.ndarray

    def windows(self, length: int, min_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each n-gram of ``length`` tokens within a single text.

        N-grams with fewer than ``min_words`` non-placeholder tokens are skipped.
        """
        num_windows = max(len(self.symbols) - length + 1, 0)
        hashes = np.zeros(num_windows, np.uint64)
        for offset in range(length):
            hashes = mix64(hashes + self.symbols[offset : offset + num_windows])
        word_prefix_sums = sizes_to_offsets(self.kinds == WORD)
        is_same_text = self.owners[:num_windows] == self.owners[length - 1 :]
        starts = np.flatnonzero(
            is_same_text
            & (word_prefix_sums[length:] - word_prefix_sums[:num_windows] >= min_words)
        )
        return starts, hashes[starts]


def readings(texts: pa.Array) -> Iterator[Template]:
    """Yield two templates for the texts: one that treats capitalised words as names, and one that is case-insensitive.

    Punctuation is dropped. Adjacent placeholders of the same kind, as in "Mary Ann" or "twenty five", are merged.
    """
    words = find_words(texts, _TOKEN_PATTERN)
    lower_vocab = pc.utf8_lower(words.vocabulary)
    text_indices = words.owners

    def match_vocab(terms: list[str]) -> np.ndarray:
        return values(pc.is_in(lower_vocab, pa.array(terms, lower_vocab.type)))

    is_number = (
        match_vocab(NUMBER_WORDS)
        | values(pc.match_substring_regex(lower_vocab, r"^\pN"))
    )[words.codes]
    follows_number = np.zeros(len(text_indices), bool)
    follows_number[1:] = is_number[:-1] & (text_indices[1:] == text_indices[:-1])
    is_unit_word = (
        match_vocab([*UNITS, *(f"{unit}s" for unit in UNITS)])[words.codes]
        & follows_number
    )
    is_unit = is_unit_word | match_vocab(list(UNIT_SIGNS))[words.codes]
    is_name = (
        values(pc.match_substring_regex(words.vocabulary, r"^\p{Lu}\p{Ll}"))
        & ~match_vocab(SENTENCE_STARTERS)
    )[words.codes]
    token_hashes = hash_strings(lower_vocab)[words.codes]

    for name_kind in (NAME, WORD):
        kinds = np.select(
            [is_number, is_unit, is_name], [NUMBER, UNIT, name_kind], WORD
        )
        starts = run_starts(text_indices, kinds, np.cumsum(kinds == WORD))
        kinds = kinds[starts]
        merged_hashes = np.add.reduceat(token_hashes, starts)
        yield Template(
            text_indices[starts],
            kinds,
            merged_hashes,
            np.where(kinds == WORD, merged_hashes, kinds.astype(np.uint64)),
        )
