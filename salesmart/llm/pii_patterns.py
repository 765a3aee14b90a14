"""Regex-based detection and validation of emails, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehind skips starts inside a run of digits, which would also match from its first digit.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A PII span with code point offsets `start` (inclusive) and `end` (exclusive)."""

    kind: str
    start: int
    end: int
    by_pattern: bool = False


def find_pattern_spans(text: str) -> list[Span]:
    """Find the leftmost non-overlapping matches of each PII kind and return the valid ones."""
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, is_ip_address),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        valid_matches = (
            match for match in pattern.finditer(text) if is_valid(match[0])
        )
        spans += [Span(kind, *match.span(), by_pattern=True) for match in valid_matches]
    return spans


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def is_ip_address(dotted: str) -> bool:
    """Return whether every dot-separated octet is at most 255."""
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in dotted.split("."))


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by scanning backwards from each at sign.

    This runs in linear time, unlike trying every start position in a long word.
    """
    cursor = 0
    for domain in _AT_DOMAIN.finditer(text):
        prefix = text[cursor : domain.start()]
        start = cursor + len(prefix.rstrip(_LOCAL_PART))
        cursor = domain.start()
        if start < domain.start():
            cursor = domain.end()
            yield Span("email", start, cursor, by_pattern=True)


def _extract_digits(number: str) -> str:
    return re.sub("[^0-9]", "", number)


def _is_card(number: str) -> bool:
    return (
        len(number) >= 12
        and 12 <= len(digits := _extract_digits(number)) <= 19
        and passes_luhn(digits)
    )


def _is_phone(number: str) -> bool:
    return 9 <= len(_extract_digits(number)) <= 15
