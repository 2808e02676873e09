"""Estimate the guesses needed to crack a password using common patterns (Wheeler, 2016).

Each substring that matches a word, date, repeat, sequence or keyboard walk is scored by the size of
that pattern's search space. Dynamic programming finds the minimum-cost segmentation of the value
into these matches and brute-force segments. Costs are base-10 logarithms, so they are additive.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

# Top entries of public leaked-password lists, in roughly descending order of frequency.
COMMON_PASSWORDS = """
password 123456 qwerty admin letmein welcome iloveyou monkey dragon abc123 login secret master
football baseball princess sunshine shadow superman batman trustno1 changeme default root guest test
pass hello freedom whatever starwars hunter summer winter spring autumn access computer internet
""".split()

SHORTEST_WORD, LONGEST_WORD = 3, 24

# US keyboard rows from top to bottom, unshifted and shifted. Each starts half a key further right.
_KEY_ROWS = ("`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./")
_SHIFTED_KEY_ROWS = ("~!@#$%^&*()_+", " QWERTYUIOP{}|", ' ASDFGHJKL:"', " ZXCVBNM<>?")
_KEY_STEPS = {(0, 1), (0, -1), (1, 0), (1, -1), (-1, 0), (-1, 1)}
_KEY_POSITIONS = {
    key: (row, column, is_shifted)
    for is_shifted, rows in enumerate((_KEY_ROWS, _SHIFTED_KEY_ROWS))
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
    if key != " "
}

# Map leetspeak digits and symbols back to letters; 1 can be either i or l.
_LEET_TRANSLATIONS = [
    str.maketrans("@43!05$71", "aaeiosst" + letter) for letter in "il"
]

_DAY = r"(?:0[1-9]|[12]\d|3[01])"
_MONTH = r"(?:0[1-9]|1[0-2])"
_YEAR = r"(?:19|20)\d\d"
_DATE_PATTERNS = [
    (re.compile(rf"(?=({first}([-./_]?){second}\2{third}))", re.ASCII), 365 * 100)
    for year in (_YEAR, r"\d\d")
    for first, second, third in (
        (year, _MONTH, _DAY),
        (_DAY, _MONTH, year),
        (_MONTH, _DAY, year),
    )
] + [(re.compile(rf"(?=({_YEAR}()))", re.ASCII), 100)]

_MAX_REPEAT_UNIT_LENGTH = 16

# An attacker also has to guess which of six patterns comes next.
SEGMENT_JOIN_COST = math.log10(6)


class Segment(NamedTuple):
    """A span of a value, with the pattern it matches and its cost in log10 guesses."""

    pattern: str
    start: int
    end: int
    cost: float


def total_cost(segments: list[Segment]) -> float:
    """Return the total cost of a segmentation in log10 guesses."""
    return sum(segment.cost for segment in segments) + SEGMENT_JOIN_COST * max(
        len(segments) - 1, 0
    )


def brute_force_cost(character: str) -> float:
    """Return the cost of brute-forcing a character's class: digits, single-case letters or symbols."""
    return math.log10(10 if character.isdigit() else 26 if character.isalpha() else 33)


def _count_case_variants(word: str) -> int:
    if word.islower() or not any(map(str.isupper, word)):
        return 1
    if word.isupper() or word[1:].islower():
        return 2
    return math.comb(
        sum(map(str.isalpha, word)), sum(c.isupper() and c.isalpha() for c in word)
    )


def _match_dates(value: str, start: int) -> Iterator[Segment]:
    for pattern, guesses in (
        _DATE_PATTERNS if value[start : start + 2].isdigit() else ()
    ):
        if match := pattern.match(value, start):
            yield Segment(
                "date",
                start,
                match.end(1),
                math.log10(guesses * (4 if match[2] else 1)),
            )


def _match_keyboard_walks(value: str, start: int) -> Iterator[Segment]:
    keys = (
        _KEY_POSITIONS.get(character)
        for character in value[start : start + LONGEST_WORD]
    )
    previous = next(keys)
    direction = None
    guesses = len(_KEY_POSITIONS)
    for length, key in enumerate(keys, start=2):
        step = previous and key and (key[0] - previous[0], key[1] - previous[1])
        if step not in _KEY_STEPS:
            return
        guesses *= 1 if step == direction else len(_KEY_STEPS)
        guesses *= 1 if key[2] == previous[2] else 2
        previous, direction = key, step
        if length >= 3:
            yield Segment("walk", start, start + length, math.log10(guesses * length))


def _match_sequences(value: str, start: int) -> Iterator[Segment]:
    for end in range(start + 3, min(start + LONGEST_WORD, len(value)) + 1):
        first, second, third = map(ord, value[end - 3 : end])
        if abs(second - first) != 1 or third - second != second - first:
            return
        cost = brute_force_cost(value[start]) + math.log10(2 * (end - start))
        yield Segment("sequence", start, end, cost)


class GuessEstimator:
    """Estimates guess cost from a ranked dictionary: common passwords, then `words` (most frequent first)."""

    def __init__(self, words: Iterable[str] = ()) -> None:
        vocabulary = dict.fromkeys(chain(COMMON_PASSWORDS, words))
        self._ranks = {word: rank for rank, word in enumerate(vocabulary, start=1)}
        self._openings = {word[:SHORTEST_WORD] for word in vocabulary}

    def matches(self, value: str, start: int) -> Iterator[Segment]:
        """Yield every pattern match that begins at `start`."""
        for matcher in (
            self._words,
            self._repeats,
            _match_dates,
            _match_keyboard_walks,
            _match_sequences,
        ):
            yield from matcher(value, start)

    def cheapest(self, value: str) -> list[Segment]:
        """Return the segmentation that minimizes `total_cost`, in time linear in the value's length."""
        best: list[tuple[float, Segment | None]] = [(0.0, None)] + [
            (math.inf, None)
        ] * len(value)

        def update_best(segment: Segment) -> None:
            cost = best[segment.start][0] + SEGMENT_JOIN_COST + segment.cost
            if cost < best[segment.end][0]:
                best[segment.end] = (cost, segment)

        brute_start, brute_cost = 0, 0.0
        for position, character in enumerate(value):
            for segment in self.matches(value, position):
                update_best(segment)
            if best[position][0] < best[brute_start][0] + brute_cost:
                brute_start, brute_cost = position, 0.0
            brute_cost += brute_force_cost(character)
            update_best(Segment("brute", brute_start, position + 1, brute_cost))
        segments, end = [], len(value)
        while end:
            segments.append(best[end][1])
            end = segments[-1].start
        return segments[::-1]

    def _words(self, value: str, start: int) -> Iterator[Segment]:
        original = value[start : start + LONGEST_WORD]
        lowercase = "".join(character.lower()[0] for character in original)
        for candidate in dict.fromkeys(
            [lowercase, *(lowercase.translate(table) for table in _LEET_TRANSLATIONS)]
        ):
            if candidate[:SHORTEST_WORD] not in self._openings:
                continue
            for length in range(SHORTEST_WORD, len(candidate) + 1):
                if rank := self._ranks.get(candidate[:length]):
                    leet_variants = 2 ** sum(
                        map(str.__ne__, lowercase, candidate[:length])
                    )
                    guesses = (
                        rank * leet_variants * _count_case_variants(original[:length])
                    )
                    yield Segment("word", start, start + length, math.log10(guesses))

    def _repeats(self, value: str, start: int) -> Iterator[Segment]:
        """Yield maximal runs of a repeated unit, scored as the unit's guesses times the repeat count."""
        for unit_length in range(
            1, min(_MAX_REPEAT_UNIT_LENGTH, (len(value) - start) // 2) + 1
        ):
            unit = value[start : start + unit_length]
            end = start + unit_length
            if not value.startswith(unit, end) or value.endswith(unit, 0, start):
                continue
            while value.startswith(unit, end):
                end += unit_length
            if unit not in (unit + unit)[1:-1]:
                cost = total_cost(self.cheapest(unit)) + math.log10(
                    (end - start) // unit_length
                )
                yield Segment("repeat", start, end, cost)
