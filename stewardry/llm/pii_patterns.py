"""Regex-based detection of PII in standard formats."""

from __future__ import annotations

import re
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    """A PII span with a `kind` from PII_KINDS and code point offsets; `end` is exclusive."""

    kind: str
    start: int
    end: int


def _extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def _is_ip_address(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(value: str) -> bool:
    return 8 <= len(_extract_digits(value)) <= 15


# Per PII kind: trigger characters (a match needs at least one), the regex, and a validator.
# The alternative outside the capture group consumes runs in which no match can start, which keeps
# the scan linear.
_PATTERNS = {
    "email": (
        "@",
        r"([A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+",
        bool,
    ),
    "ip": ("0123456789", r"([0-9]+\.[0-9]+\.[0-9]+\.[0-9]+)|[0-9]+", _is_ip_address),
    "card": ("0123456789", r"([0-9](?:[ -]?[0-9])+)", _is_card),
    "phone": ("+", r"(\+[0-9][ ().0-9-]+[0-9])", _is_phone),
}


def find_pattern_spans(text: str) -> list[Span]:
    """Find each PII kind's leftmost non-overlapping matches and return those that pass validation."""
    return [
        Span(kind, *match.span())
        for kind, (trigger_chars, pattern, is_valid) in _PATTERNS.items()
        if any(character in text for character in trigger_chars)
        for match in re.finditer(pattern, text)
        if match[1] and is_valid(match[1])
    ]
