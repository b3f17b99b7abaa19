"""Pattern-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex

# Luhn checksum contribution of each digit when doubled (every second position from the right).
_LUHN_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


class Identifier(NamedTuple):
    """A match spanning code points [``start``, ``end``). Matches with equal ``value`` are the same identifier."""

    kind: str
    start: int
    end: int
    value: str


def _extract_digits(match: str) -> str:
    return "".join(filter(str.isdigit, match))


def _parse_ip_address(match: str) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return (
        ".".join(octets)
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
        else None
    )


def _parse_card_number(match: str) -> str | None:
    digits = _extract_digits(match)
    checksum = sum(
        _LUHN_DOUBLED_DIGITS[int(digit)] if position % 2 else int(digit)
        for position, digit in enumerate(reversed(digits))
    )
    return digits if 13 <= len(digits) <= 19 and checksum % 10 == 0 else None


def _parse_phone_number(match: str) -> str | None:
    digits = _extract_digits(match)
    return digits if 9 <= len(digits) <= 15 else None


# Maps each kind to its pattern and a function that normalises a match or returns None if it is invalid. The
# lookbehinds do not affect results; they avoid retrying a long run of letters or digits at every character.
_DETECTORS: dict[str, tuple[regex.Pattern, Callable[[str], str | None]]] = {
    "email": (
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
        ),
        str.lower,
    ),
    "ip": (regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _parse_ip_address),
    "card": (regex.compile(r"[0-9](?:[\x20-]?[0-9]++)++"), _parse_card_number),
    "phone": (regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), _parse_phone_number),
}

KINDS = tuple(_DETECTORS)
# Every identifier contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"


def find_identifiers(text: str) -> Iterator[Identifier]:
    """Yield each kind's valid leftmost matches, ordered by kind and start. Invalid matches are not rescanned."""
    for kind, (pattern, normalise) in _DETECTORS.items():
        for match in pattern.finditer(text):
            if value := normalise(match[0]):
                yield Identifier(kind, *match.span(), value)
