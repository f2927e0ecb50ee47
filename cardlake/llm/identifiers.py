"""Detect direct identifiers in text: e-mail and IP addresses, card and phone numbers."""

import re
from typing import NamedTuple

import regex

KINDS = ("email", "ip", "card", "phone")

# The lookbehinds only skip start positions that cannot match, which avoids quadratic time on long runs.
_EMAIL = regex.compile(
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
)
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_NOT_DIGIT = re.compile("[^0-9]")


class Identifier(NamedTuple):
    """The span of an identifier in a text, with its normalised ``value``."""

    kind: str
    start: int
    end: int
    value: str


def find_identifiers(text: str) -> list[Identifier]:
    """Return the leftmost matches of each kind that pass validation, sorted by start and then in ``KINDS`` order.

    A match that fails validation is discarded entirely; its substrings are not retried.
    """
    identifiers = []
    if "@" in text:
        identifiers += [
            Identifier("email", *match.span(), match[0].lower())
            for match in _EMAIL.finditer(text)
        ]
    if any(digit in text for digit in "0123456789"):
        identifiers += [
            Identifier("ip", *match.span(), match[0])
            for match in _IP.finditer(text)
            if _is_valid_ip(match[0])
        ]
        for kind, pattern, is_valid in (
            ("card", _CARD, _is_valid_card_number),
            ("phone", _PHONE, _is_valid_phone_number),
        ):
            candidates = [
                (match.span(), _NOT_DIGIT.sub("", match[0]))
                for match in pattern.finditer(text)
            ]
            identifiers += [
                Identifier(kind, *span, digits)
                for span, digits in candidates
                if is_valid(digits)
            ]
    return sorted(identifiers, key=lambda identifier: identifier.start)


def _is_valid_ip(address: str) -> bool:
    octets = [octet.lstrip("0") for octet in address.split(".")]
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_valid_card_number(digits: str) -> bool:
    """Return whether the number has 14 to 19 digits and passes the Luhn check."""
    if not 14 <= len(digits) <= 19:
        return False
    doubled = [sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_valid_phone_number(digits: str) -> bool:
    return 10 <= len(digits) <= 15
