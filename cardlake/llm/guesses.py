"""Estimate password guess counts by minimum-cost segmentation (based on Wheeler, USENIX Security 2016).

The modelled attacker tries ranked dictionary words, dates, repeats, keyboard walks, brute force and
concatenations of these. Costs are log10 of the guess count, so segment costs are additive and dynamic
programming finds the minimum-cost segmentation in time linear in the password length.
"""

import math
import re
import string
from collections.abc import Iterator, Mapping
from typing import NamedTuple

# Each additional segment pays for the choice among the five pattern types.
SEGMENT_PENALTY = math.log10(5)

# Brute force takes ten guesses per character, which assumes the attacker exploits letter frequencies.
CHARACTER_COST = 1.0

# Maximum lengths of a word or walk, and of a repeat unit. Longer ones are split into several segments.
MAX_SEGMENT_LENGTH = 32
MAX_REPEAT_UNIT_LENGTH = 12

# US keyboard rows, unshifted and shifted. Each row is offset half a key to the right of the one above.
_KEYBOARD_ROWS = ("`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./")
_SHIFTED_KEYBOARD_ROWS = (
    "~!@#$%^&*()_+",
    " QWERTYUIOP{}|",
    ' ASDFGHJKL:"',
    " ZXCVBNM<>?",
)
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}

# Maps leetspeak substitutions back to letters.
_UNLEET_TABLE = str.maketrans("4@3!105$7", "aaeiiosst")

_DAY = "(?:0?[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0?[1-9]|1[0-2])"
_YEAR = "(?:19|20)?[0-9]{2}"
_FULL_YEAR = re.compile("(?:19|20)[0-9]{2}")
_DATE = re.compile(
    rf"{_DAY}([-/._]?){_MONTH}\1{_YEAR}|{_MONTH}([-/._]?){_DAY}\2{_YEAR}|{_YEAR}([-/._]?){_MONTH}\3{_DAY}"
)
_N_YEARS = 100


class Segment(NamedTuple):
    pattern: str
    start: int
    end: int
    cost: float


def estimate_guess_cost(password: str, ranks: Mapping[str, int]) -> float:
    """Return log10 of the estimated guess count for a password, or 0 if it is empty."""
    segments = find_min_cost_segments(password, ranks)
    return sum(segment.cost for segment in segments) + SEGMENT_PENALTY * max(
        len(segments) - 1, 0
    )


def find_min_cost_segments(password: str, ranks: Mapping[str, int]) -> list[Segment]:
    """Return the minimum-cost segmentation. ``ranks`` maps lower-case words to their rank, with 1 the most likely."""
    length = len(password)
    suffix_cost = [0.0] * (length + 1)
    best_segment = {}

    # Brute force has a constant cost per character, so its best end position is a running minimum.
    brute_force_end = length
    for start, candidates in match_patterns(password, ranks):
        brute_force = Segment(
            "brute_force",
            start,
            brute_force_end,
            (brute_force_end - start) * CHARACTER_COST,
        )
        best_segment[start] = best = min(
            [*candidates, brute_force],
            key=lambda segment: segment.cost + suffix_cost[segment.end],
        )
        suffix_cost[start] = SEGMENT_PENALTY + best.cost + suffix_cost[best.end]
        if suffix_cost[start] < brute_force.cost + suffix_cost[brute_force_end]:
            brute_force_end = start

    segments, start = [], 0
    while start < length:
        segments.append(best_segment[start])
        start = best_segment[start].end
    return segments


def match_patterns(
    password: str, ranks: Mapping[str, int]
) -> Iterator[tuple[int, list[Segment]]]:
    """Yield each position in reverse order, with the words, dates, walks and repeats that start there."""
    lcp_by_period, unit_costs = (
        dict.fromkeys(range(1, MAX_REPEAT_UNIT_LENGTH + 1), 0),
        {},
    )
    for start in reversed(range(len(password))):
        # Longest common prefix (LCP) length of the suffixes at start and start + period.
        lcp_by_period = {
            period: (
                lcp + 1 if password.startswith(password[start], start + period) else 0
            )
            for period, lcp in lcp_by_period.items()
        }
        walks = [
            walk
            for layout in _KEYBOARD_LAYOUTS
            for walk in _match_keyboard_walks(password, start, layout)
        ]
        repeats = _match_repeats(password, start, lcp_by_period, unit_costs, ranks)
        yield start, [
            *_match_dictionary_words(password, start, ranks),
            *_match_dates(password, start),
            *walks,
            *repeats,
        ]


def _match_dictionary_words(
    password: str, start: int, ranks: Mapping[str, int]
) -> Iterator[Segment]:
    """Yield dictionary matches. The base guess count is the rank, doubled if reversed or quadrupled for leetspeak."""
    window = password[start : start + MAX_SEGMENT_LENGTH]
    lower = window.lower()
    unleeted = lower.translate(_UNLEET_TABLE)
    for length in range(2, len(window) + 1):
        word = lower[:length]
        variant_ranks = (
            ranks.get(word),
            2 * ranks.get(word[::-1], 0),
            4 * ranks.get(unleeted[:length], 0),
        )
        if any(variant_ranks):
            rank = min(filter(None, variant_ranks))
            yield Segment(
                "word",
                start,
                start + length,
                math.log10(rank * _count_case_variants(window[:length])),
            )


def _count_case_variants(word: str) -> int:
    """Return the number of case variants an attacker tries to reach this capitalisation."""
    n_upper = sum(map(str.isupper, word))
    n_lower = sum(map(str.islower, word))
    if not n_upper:
        return 1
    if not n_lower or (n_upper == 1 and word[0].isupper()):
        return 2
    return sum(
        math.comb(n_upper + n_lower, count)
        for count in range(min(n_upper, n_lower) + 1)
    )


def _match_dates(password: str, start: int) -> Iterator[Segment]:
    if not password[start].isdigit():
        return
    if _FULL_YEAR.match(password, start):
        yield Segment("date", start, start + 4, math.log10(_N_YEARS))
    for end in range(start + 6, min(start + 10, len(password)) + 1):
        if _DATE.fullmatch(password, start, end):
            separator_variants = 1 if password[start:end].isdigit() else 4
            yield Segment(
                "date", start, end, math.log10(365 * _N_YEARS * separator_variants)
            )


def _build_keyboard_layout(*levels: tuple[str, ...]) -> dict[str, tuple[int, int, int]]:
    """Map each key to its row, column and shift level."""
    return {
        key: (row, column, level)
        for level, rows in enumerate(levels)
        for row, keys in enumerate(rows)
        for column, key in enumerate(keys)
        if key != " "
    }


# Alphabetic and numeric sequences are modelled as single-row keyboards.
_KEYBOARD_LAYOUTS = (
    _build_keyboard_layout(_KEYBOARD_ROWS, _SHIFTED_KEYBOARD_ROWS),
    _build_keyboard_layout((string.ascii_lowercase,), (string.ascii_uppercase,)),
    _build_keyboard_layout((string.digits,)),
)


def _match_keyboard_walks(
    password: str, start: int, layout: dict[str, tuple[int, int, int]]
) -> Iterator[Segment]:
    """Yield keyboard walks, costed by start key, length, a direction per turn and a factor of 2 per shift change."""
    prev_key = layout.get(password[start])
    direction = None
    guesses = len(layout)
    for end in range(start + 2, min(start + MAX_SEGMENT_LENGTH, len(password)) + 1):
        key = layout.get(password[end - 1])
        if (
            not prev_key
            or not key
            or (offset := (key[0] - prev_key[0], key[1] - prev_key[1]))
            not in _ADJACENT_KEY_OFFSETS
        ):
            return
        guesses *= (1 if offset == direction else len(_ADJACENT_KEY_OFFSETS)) * (
            1 if prev_key[2] == key[2] else 2
        )
        prev_key, direction = key, offset
        if end - start >= 3:
            yield Segment("walk", start, end, math.log10(guesses * (end - start)))


def _match_repeats(
    password: str,
    start: int,
    lcp_by_period: dict[int, int],
    unit_costs: dict[str, float],
    ranks: Mapping[str, int],
) -> Iterator[Segment]:
    """Yield repeats, whose guess count is that of the shortest unit times the repeat count.

    Beyond ``MAX_SEGMENT_LENGTH``, only the maximal repeat is yielded.
    """
    for period, lcp in lcp_by_period.items():
        unit = password[start : start + period]
        max_count = lcp // period + 1
        if max_count < 2 or unit in (unit + unit)[1:-1]:
            continue
        if unit not in unit_costs:
            unit_costs[unit] = estimate_guess_cost(unit, ranks)
        for count in {
            *range(2, min(max_count, MAX_SEGMENT_LENGTH // period) + 1),
            max_count,
        }:
            yield Segment(
                "repeat",
                start,
                start + count * period,
                unit_costs[unit] + math.log10(count),
            )
