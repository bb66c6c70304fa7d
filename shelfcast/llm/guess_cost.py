"""Estimate a value's guessability from its minimum-cost segmentation into common password patterns.

Costs are in bits (log2 of the number of guesses), so they are additive across segments.
Based on Wheeler, "zxcvbn: Low-Budget Password Strength Estimation" (2016).
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property
from math import inf, log2
from string import ascii_lowercase, digits
from typing import NamedTuple

# Common placeholder words, then additional common password words, each ordered most likely first.
PLACEHOLDER_WORDS = """
    password secret admin test pass user root key token api example change me your my here the
    default none null true false empty required optional hidden redacted masked unknown invalid
    incorrect wrong expired missing string value placeholder sample dummy fake demo temp todo foo
    bar baz insert enter replace new old
""".split()
PASSWORD_WORDS = """
    guest login welcome hello let in master access private super love you dragon monkey shadow
    sunshine princess football baseball soccer hockey batman superman star wars trust no freedom
    whatever computer internet summer winter spring autumn monday friday flower cookie cheese coffee
    chocolate orange purple yellow silver golden tiger hunter ranger killer angel baby family friend
    happy lucky magic money pepper ginger secure server system database company office passwort
    geheim hallo bonjour soleil amour hola clave
""".split()
KEYBOARD_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
UNSHIFT_TABLE = str.maketrans('!@#$%^&*()_+{}:"<>?', "1234567890-=[];',./")
LOWERCASE_TABLE = str.maketrans(ascii_lowercase.upper(), ascii_lowercase)
LEET_TABLE = str.maketrans("4@31!05$7", "aaeiiosst")

# Per-segment overhead for guessing which of the five segment kinds comes next.
SEGMENT_BITS = log2(5)
# A keyboard walk has a base cost for its start key and direction, plus a cost for each additional
# key, turn and shift toggle.
KEYBOARD_WALK_BITS = log2(4 * sum(map(len, KEYBOARD_ROWS)))
STEP_BITS, TURN_BITS, SHIFT_BITS = 0.4, 2, 1

_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)[0-9][0-9]"
# Maps each date pattern to its number of possible values.
DATE_PATTERNS = {
    re.compile(_YEAR): 200,
    re.compile(rf"{_YEAR}([-./]?){_MONTH}\1{_DAY}"): 200 * 366 * 4,
    re.compile(rf"{_DAY}([-./]?){_MONTH}\1{_YEAR}"): 200 * 366 * 4,
    re.compile(rf"{_MONTH}([-./]?){_DAY}\1{_YEAR}"): 200 * 366 * 4,
    re.compile(rf"{_DAY}([-./]?){_MONTH}\1[0-9][0-9]"): 100 * 366 * 4,
    re.compile(rf"{_MONTH}([-./]?){_DAY}\1[0-9][0-9]"): 100 * 366 * 4,
}


def _build_adjacency_map(
    rows: Sequence[str], directions: Sequence[tuple[int, int]]
) -> dict[str, tuple[int, int]]:
    """Map each pair of adjacent keys in a layout to the direction between them."""
    keys = {(y, x): key for y, row in enumerate(rows) for x, key in enumerate(row)}
    return {
        key + keys[y + dy, x + dx]: (dy, dx)
        for (y, x), key in keys.items()
        for dy, dx in directions
        if (y + dy, x + dx) in keys
    }


# Alphabetic and numeric sequences are treated as walks along a keyboard row.
ADJACENCY_MAPS = (
    _build_adjacency_map(
        KEYBOARD_ROWS, [(0, 1), (0, -1), (1, 0), (1, -1), (-1, 0), (-1, 1)]
    ),
    _build_adjacency_map([ascii_lowercase, digits], [(0, 1), (0, -1)]),
)


class Segment(NamedTuple):
    """``value[start:end]`` classified as a word, date, repeat, walk or brute-force span."""

    kind: str
    start: int
    end: int
    bits: float


def character_bits(character: str) -> float:
    """Return the brute-force cost of one character, based on the size of its character class."""
    if not character.isascii():
        return log2(128)
    return log2(10 if character.isdigit() else 26 if character.islower() else 52)


def _variant_bits(variant: str, word: str) -> int:
    """Return one bit for a capitalized or uppercase variant, else one per changed character."""
    n_changed = sum(a != b for a, b in zip(variant, word))
    return (
        min(n_changed, 1) if variant in (word.upper(), word.capitalize()) else n_changed
    )


def find_periodic_runs(value: str) -> Iterator[tuple[int, int, int]]:
    """Yield (start, end, minimal period) for every run of two or more periods, of any length.

    Every run contains a recurring aligned block of half a period, so only those are compared.
    """
    known_ends = {}
    for period in range(1, len(value) // 2 + 1):
        block_size, pos = (period + 1) // 2, 0
        while pos + period + block_size <= len(value):
            end = known_ends.pop((period, pos), None)
            is_candidate = value[pos] == value[pos + period] and not end
            if is_candidate and value.startswith(
                value[pos : pos + block_size], pos + period
            ):
                start, end = pos, pos + period + block_size
                while start and value[start - 1] == value[start - 1 + period]:
                    start -= 1
                while end < len(value) and value[end] == value[end - period]:
                    end += 1
                if end - start >= 2 * period:
                    yield start, end, period
                for multiple in range(2 * period, (end - start) // 2 + 1, period):
                    known_ends[multiple, start + -start % ((multiple + 1) // 2)] = end
            pos = (
                (end - period) // block_size if end else pos // block_size
            ) * block_size + block_size


def _keyboard_walk_costs(value: str, adjacency: dict) -> list[tuple[float, float]]:
    """Return, per key, the costs of starting a walk two keys back and extending it to this key."""
    keys = value.translate(LOWERCASE_TABLE).translate(UNSHIFT_TABLE)
    shifted = [character != key for character, key in zip(value, keys)]
    costs = [(inf, inf)] * len(value)
    for i in range(2, len(value)):
        if (prev_direction := adjacency.get(keys[i - 2 : i])) and (
            direction := adjacency.get(keys[i - 1 : i + 1])
        ):
            first, second, third = shifted[i - 2 : i + 1]
            costs[i] = (
                KEYBOARD_WALK_BITS + SHIFT_BITS * (first + (first != second)),
                STEP_BITS
                + TURN_BITS * (direction != prev_direction)
                + SHIFT_BITS * (second != third),
            )
    return costs


class GuessCostEstimator:
    """Finds minimum-cost segmentations using a ``dictionary`` ordered most likely word first.

    A word's cost is based on its best rank in either the dictionary or the built-in word lists.
    """

    def __init__(self, dictionary: Sequence[str] = ()):
        self.dictionary = dictionary

    @cached_property
    def ranks(self) -> dict[str, int]:
        """The one-based rank of each known word."""
        word_lists = (PLACEHOLDER_WORDS + PASSWORD_WORDS, self.dictionary)
        ranked = (entry for words in word_lists for entry in enumerate(words, 1))
        return {word.lower(): rank for rank, word in sorted(ranked, reverse=True)}

    @cached_property
    def prefixes(self) -> set[str]:
        """All prefixes of known words."""
        return {word[:end] for word in self.ranks for end in range(1, len(word) + 1)}

    def patterns(self, value: str) -> Iterator[Segment]:
        """Yield every word, date and repeat match in ``value``, ordered by start offset.

        A repeat covers all consecutive copies of the substring immediately before it.
        """
        lowercased = value.translate(LOWERCASE_TABLE)
        repeat_lengths = defaultdict(list)
        normalized_forms = sorted({lowercased, lowercased.translate(LEET_TABLE)})
        for run_start, end, period in find_periodic_runs(value):
            for start in range(run_start + period, end - period + 1):
                repeat_lengths[start].append((end - start) // period * period)
        for start in range(len(value)):
            for normalized in normalized_forms:
                yield from self._words(value, normalized, start)
            for pattern, n_values in (
                DATE_PATTERNS.items() if value[start].isdigit() else ()
            ):
                if date_match := pattern.match(value, start):
                    yield Segment("date", start, date_match.end(), log2(n_values))
            for length in repeat_lengths.pop(start, ()):
                yield Segment("repeat", start, start + length, log2(1 + length))

    def _words(self, value: str, normalized: str, start: int) -> Iterator[Segment]:
        end = start + 1
        while end <= len(value) and (word := normalized[start:end]) in self.prefixes:
            if word in self.ranks:
                bits = log2(self.ranks[word]) + _variant_bits(value[start:end], word)
                yield Segment("word", start, end, bits)
            end += 1

    def cheapest(self, value: str) -> list[Segment]:
        """Return the minimum-cost segmentation of ``value`` in roughly linear time.

        Each segment's cost includes ``SEGMENT_BITS``. Ties go to the first candidate found.
        Keyboard walks and brute-force spans accrue cost per character, so only the cheapest open
        candidate of each kind is tracked and their length is unbounded.
        """
        min_cost = [0.0] + [inf] * len(value)
        backpointers: list[tuple[str, int] | None] = [None] * (len(value) + 1)

        def update_best(kind: str, start: int, end: int, cost: float) -> None:
            if cost < min_cost[end]:
                min_cost[end], backpointers[end] = cost, (kind, start)

        patterns = self.patterns(value)
        pattern = next(patterns, None)
        brute_cost, brute_start = inf, 0
        walk_costs = [
            _keyboard_walk_costs(value, adjacency) for adjacency in ADJACENCY_MAPS
        ]
        walks = [(inf, 0)] * len(ADJACENCY_MAPS)
        for i, character in enumerate(value):
            base_cost = min_cost[i] + SEGMENT_BITS
            while pattern and pattern.start == i:
                update_best(pattern.kind, i, pattern.end, base_cost + pattern.bits)
                pattern = next(patterns, None)
            for layout, costs in enumerate(walk_costs):
                start_cost, step_cost = costs[i]
                cost, start = min(
                    walks[layout], (min_cost[i - 2] + SEGMENT_BITS + start_cost, i - 2)
                )
                walks[layout] = cost + step_cost, start
                update_best("walk", start, i + 1, cost + step_cost)
            if base_cost < brute_cost:
                brute_cost, brute_start = base_cost, i
            brute_cost += character_bits(character)
            update_best("brute", brute_start, i + 1, brute_cost)

        segments, end = [], len(value)
        while end:
            kind, start = backpointers[end]
            segments.append(Segment(kind, start, end, min_cost[end] - min_cost[start]))
            end = start
        return segments[::-1]
