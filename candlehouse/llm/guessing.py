"""Estimate password strength against an attacker who knows common password patterns.

A value is segmented into matches: ranked dictionary words, dates, repeats, keyboard walks, alphabetic sequences and
brute-force spans. Each match costs log2 of the number of guesses it requires, plus a small penalty for the choice of
match kind. Dynamic programming finds the minimum-cost segmentation of the whole value, regardless of its length, in
linear time with a table of 13 bytes per character.
"""

import re
import string
from array import array
from collections.abc import Iterable, Iterator
from heapq import merge
from itertools import chain, groupby, islice
from math import comb, inf, log2
from operator import attrgetter, countOf, eq
from typing import NamedTuple

MATCH_KINDS = ("brute", "word", "date", "repeat", "walk")
MATCH_KIND_BITS = log2(len(MATCH_KINDS))
SHORTEST, LONGEST = 3, 32

# Common passwords and placeholder words, ranked ahead of all corpus words.
COMMON_WORDS = """
password admin welcome letmein login secret test example changeme default root user guest master iloveyou monkey dragon
football baseball sunshine princess shadow superman hunter trustno your here token key api access pass sample dummy
placeholder redacted hidden none null true false required optional string value insert replace enter change with the
""".split()

# US keyboard rows: unshifted keys, shifted keys, and the row's offset from the left in keys.
_KEYBOARD_ROWS = (
    ("`1234567890-=", "~!@#$%^&*()_+", 0),
    ("qwertyuiop[]\\", "QWERTYUIOP{}|", 1),
    ("asdfghjkl;'", 'ASDFGHJKL:"', 1),
    ("zxcvbnm,./", "ZXCVBNM<>?", 1),
)
_ALPHABET_ROWS = ((string.ascii_lowercase, string.ascii_uppercase, 0),)

# Each row is staggered half a key to the right of the one above, so a key has six neighbours. Offsets are (down, right).
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}
_TURN_BITS, _SHIFT_BITS = 4, 2

# Leetspeak substitutions. "1" can represent either "i" or "l".
_LEET_TRANSLATIONS = [
    str.maketrans("013457@$!", f"o{letter}eastasi") for letter in "il"
]

# Brute-force character sets. Any other character is assumed to come from a set about the size of a typical script.
_CHARSETS = [
    frozenset(characters)
    for characters in (
        string.digits,
        string.hexdigits.lower(),
        string.hexdigits.upper(),
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.ascii_letters + string.digits,
        string.ascii_letters + string.digits + string.punctuation + " ",
    )
]
_ANY_CHARACTER_BITS = 8
_UNKNOWN_CHARACTER_BITS = [*[inf] * len(_CHARSETS), _ANY_CHARACTER_BITS]
_CHARACTER_BITS = {
    character: [
        *(log2(len(charset)) if character in charset else inf for charset in _CHARSETS),
        _ANY_CHARACTER_BITS,
    ]
    for character in chain(*_CHARSETS)
}

_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)?[0-9]{2}"
_DATE_ORDERS = ((_YEAR, _MONTH, _DAY), (_DAY, _MONTH, _YEAR), (_MONTH, _DAY, _YEAR))
_DATE_SEPARATORS = ("", "-", "/", r"\.")
_DATE_PATTERN = re.compile(
    "|".join(
        separator.join(order)
        for order in _DATE_ORDERS
        for separator in _DATE_SEPARATORS
    )
)
_YEAR_PATTERN = re.compile("(?:19|20)[0-9]{2}")
_YEAR_BITS = log2(200)
_DATE_BITS = log2(200 * 366)


class PatternMatch(NamedTuple):
    kind: str
    start: int
    stop: int
    bits: float


def _build_key_layout(
    rows: Iterable[tuple[str, str, int]],
) -> dict[str, tuple[int, int, int]]:
    """Map each character to its row, column and Shift state."""
    return {
        character: (row, column, shifted)
        for row, (*layers, offset) in enumerate(rows)
        for shifted, keys in enumerate(layers)
        for column, character in enumerate(keys, offset)
    }


_LAYOUTS = [_build_key_layout(_KEYBOARD_ROWS), _build_key_layout(_ALPHABET_ROWS)]


class _SegmentationTable:
    """A dynamic programming table of each prefix's lowest cost so far, and the start and kind of its last match."""

    def __init__(self, length: int):
        self.costs = array("d", [inf]) * (length + 1)
        self.costs[0] = 0.0
        self._starts = array("i", [0]) * (length + 1)
        self._kinds = bytearray(length + 1)

    def offer(self, kind: str, start: int, stop: int, cost: float) -> None:
        if cost < self.costs[stop]:
            self.costs[stop], self._starts[stop], self._kinds[stop] = (
                cost,
                start,
                MATCH_KINDS.index(kind),
            )

    def backwards(self) -> Iterator[PatternMatch]:
        stop = len(self.costs) - 1
        while stop:
            start = self._starts[stop]
            yield PatternMatch(
                MATCH_KINDS[self._kinds[stop]],
                start,
                stop,
                self.costs[stop] - self.costs[start] - MATCH_KIND_BITS,
            )
            stop = start


class StrengthEstimator:
    """Estimates password strength using ``COMMON_WORDS`` followed by ``words`` (lowercase, most likely first)."""

    def __init__(self, words: Iterable[str] = ()):
        self.ranks = {
            word: rank
            for rank, word in enumerate(dict.fromkeys(chain(COMMON_WORDS, words)), 1)
        }
        # Index word lengths by prefix, since no word starts at most positions of a random value.
        self._lengths = {
            prefix: sorted(set(map(len, group)))
            for prefix, group in groupby(
                sorted(self.ranks), lambda word: word[:SHORTEST]
            )
            if len(prefix) == SHORTEST
        }

    def bits(self, value: str) -> float:
        """Return the minimum segmentation cost of the whole value in bits, or 0 if it is empty."""
        return self._cheapest(value).costs[-1]

    def split(self, value: str) -> list[PatternMatch]:
        """Return the matches of the minimum-cost segmentation, in order. Ties are broken deterministically."""
        return list(self._cheapest(value).backwards())[::-1]

    def patterns(self, value: str) -> Iterator[PatternMatch]:
        """Return all candidate matches except brute-force spans, ordered by start offset."""
        lowercased = value.translate(
            {ord(character): character.lower()[0] for character in set(value)}
        )
        words = (
            self._words(value, lowercased, normalized)
            for normalized in dict.fromkeys(
                map(lowercased.translate, _LEET_TRANSLATIONS)
            )
        )
        repeats = (
            _match_repeats(value, period)
            for period in range(1, min(LONGEST, len(value) // 2) + 1)
        )
        walks = (_match_keyboard_walks(value, layout) for layout in _LAYOUTS)
        return merge(
            *words, _match_dates(value), *repeats, *walks, key=attrgetter("start")
        )

    def _cheapest(self, value: str) -> _SegmentationTable:
        table = _SegmentationTable(len(value))
        matches = self.patterns(value)
        match = next(matches, None)
        # Brute force has a constant cost per character, so track only the best open span for each character set.
        spans = [(inf, 0)] * len(_UNKNOWN_CHARACTER_BITS)
        for i, character in enumerate(value):
            base_cost = table.costs[i] + MATCH_KIND_BITS
            while match and match.start == i:
                table.offer(match.kind, i, match.stop, base_cost + match.bits)
                match = next(matches, None)
            spans = [
                (cost + bits, start) if cost <= base_cost else (base_cost + bits, i)
                for (cost, start), bits in zip(spans, character_bits(character))
            ]
            cost, start = min(spans)
            table.offer("brute", start, i + 1, cost)
        return table

    def _words(
        self, value: str, lowercased: str, normalized: str
    ) -> Iterator[PatternMatch]:
        """Yield dictionary matches, each costing log2 of its rank, plus capitalization bits and one bit per leet substitution."""
        for start in range(len(value)):
            for length in self._lengths.get(normalized[start : start + SHORTEST], ()):
                stop = start + length
                if stop <= len(value) and (
                    rank := self.ranks.get(normalized[start:stop])
                ):
                    substitutions = length - sum(
                        map(eq, lowercased[start:stop], normalized[start:stop])
                    )
                    yield PatternMatch(
                        "word",
                        start,
                        stop,
                        log2(rank)
                        + _capitalization_bits(value[start:stop])
                        + substitutions,
                    )


def character_bits(character: str) -> list[float]:
    """Return a character's brute-force cost in each character set, or infinity for sets that do not contain it."""
    return _CHARACTER_BITS.get(character, _UNKNOWN_CHARACTER_BITS)


def _capitalization_bits(word: str) -> float:
    num_upper = sum(map(str.isupper, word))
    if not num_upper:
        return 0
    return (
        1
        if word.isupper() or (num_upper == 1 and word[0].isupper())
        else 1 + log2(comb(len(word), num_upper))
    )


def _match_dates(value: str) -> Iterator[PatternMatch]:
    for start in (i for i, character in enumerate(value) if character in string.digits):
        if _YEAR_PATTERN.match(value, start):
            yield PatternMatch("date", start, start + 4, _YEAR_BITS)
        for stop in range(start + 6, min(start + 10, len(value)) + 1, 2):
            if _DATE_PATTERN.fullmatch(value, start, stop):
                yield PatternMatch(
                    "date",
                    start,
                    stop,
                    _DATE_BITS + (0 if value[start:stop].isdigit() else 2),
                )


def _match_repeats(value: str, period: int) -> Iterator[PatternMatch]:
    """Yield matches for one or more repeats of the preceding ``period`` characters, which are scored separately."""
    start = period
    for is_repeat, run in groupby(map(eq, value, islice(value, period, None))):
        end = start + countOf(run, is_repeat)
        if is_repeat and end - start >= period:
            for stop in chain(range(start + period, end, period), [end]):
                yield PatternMatch("repeat", start, stop, 1 + log2(stop - start))
        start = end


def _match_keyboard_walks(
    value: str, layout: dict[str, tuple[int, int, int]]
) -> Iterator[PatternMatch]:
    """Yield runs of adjacent keys, scored by starting key, length, direction changes and Shift toggles."""
    keys = [layout.get(character) for character in value]
    for start in (i for i, key in enumerate(keys) if key):
        bits, direction = log2(len(layout)), (0, 1)
        for i in range(start + 1, min(start + LONGEST, len(value))):
            prev_key, key = keys[i - 1], keys[i]
            step = key and (key[0] - prev_key[0], key[1] - prev_key[1])
            if step not in _ADJACENT_KEY_OFFSETS:
                break
            bits = (
                bits
                + _TURN_BITS * (step != direction)
                + _SHIFT_BITS * (key[2] != prev_key[2])
            )
            direction = step
            if i + 1 - start >= SHORTEST:
                yield PatternMatch("walk", start, i + 1, bits + log2(i + 1 - start))
