"""Recompression (Jeż, 2015) of a sequence of words, and the anchor that it gives each window.

Each round replaces every run of equal symbols by one symbol, colours the symbols left or right, and replaces
every left-right pair by one symbol. A symbol's name is a 64-bit digest of what it replaces and its colour is a
bit of that name, so all tasks of a cluster name and colour alike without exchanging a dictionary.

Equal passages are thus parsed alike except near their ends. Each symbol carries its *context*: the words that
force it to arise wherever they occur. It is *interior* to the windows that hold its whole context, and a
window's *anchor* is its highest-ranking interior symbol. Equal windows therefore always have equal anchors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wardlight.llm.batches import padded_bytes, positions_within_groups

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)
_LOW_BYTE_MASKS = np.uint64([(1 << 8 * count) - 1 for count in range(9)])


class Symbols(NamedTuple):
    """Symbols that stand for the words ``start:end`` and have the context ``low:high``."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, chosen: np.ndarray) -> Symbols:
        return Symbols(*(field[chosen] for field in self))


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)


def hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _mix_hash(left * _GOLDEN + right.astype(np.uint64, copy=False))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The names of the words of all texts in one sequence, and each text's offset in it."""
    content, offsets = padded_bytes(texts, 8)
    blank = (content == 0x20) | (content - 0x09 <= 0x0D - 0x09)
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts = edges[::2]
    lengths = edges[1::2] - edges[::2]
    eight_bytes_at = np.ndarray(len(content) - 7, "<u8", content, strides=1)
    names = hash_pair(
        _mix_hash(eight_bytes_at[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]),
        lengths,
    )

    long = np.flatnonzero(lengths > 8)
    further = (lengths[long] - 1) // 8
    word = np.repeat(long, further)
    skipped = 8 * (positions_within_groups(further) + 1)
    tails = (
        eight_bytes_at[starts[word] + skipped]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word] - skipped, 8)]
    )
    np.add.at(names, word, hash_pair(_mix_hash(tails), -skipped))
    return names, np.searchsorted(starts, offsets)


def _previous_context_low(low: np.ndarray) -> np.ndarray:
    return np.concatenate([np.full(1, -1, low.dtype), low[:-1]])


def _next_context_high(level: Symbols) -> np.ndarray:
    return np.concatenate([level.high[1:], level.end[-1:] + 1])


def _group_bounds(joins_next: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and the last member of each group, given which symbols join their successor."""
    tails = np.flatnonzero(np.append(~joins_next, True))
    return np.append(0, tails[:-1] + 1), tails


def _compress_runs(level: Symbols, words: np.ndarray) -> tuple[Symbols, np.ndarray]:
    heads, tails = _group_bounds(level.name[1:] == level.name[:-1])
    name = level.name[heads]
    start = level.start[heads]
    end = level.end[tails]
    new = np.flatnonzero(tails > heads)
    name[new] = hash_pair(name[new], tails[new] - heads[new])
    # One word usually shows that the run cannot go on. Otherwise it takes the neighbour's whole context.
    low = np.where(
        words.take(start - 1, mode="clip") != words[end - 1],
        start - 1,
        _previous_context_low(level.low)[heads],
    )
    high = np.where(
        words.take(end, mode="clip") != words[start],
        end + 1,
        _next_context_high(level)[tails],
    )
    return (
        Symbols(
            name,
            start,
            end,
            np.minimum(low, level.low[heads]),
            np.maximum(high, level.high[tails]),
        ),
        new,
    )


def _compress_pairs(level: Symbols, round_no: int) -> tuple[Symbols, np.ndarray]:
    is_left = (level.name >> round_no & 1).astype(bool)
    heads, tails = _group_bounds(is_left[:-1] & ~is_left[1:])
    name = level.name[heads]
    new = np.flatnonzero(tails > heads)
    name[new] = hash_pair(name[new], level.name[tails[new]])
    # A symbol stays single only because of the colour of the neighbour that it faces.
    low = np.where(is_left, level.low, _previous_context_low(level.low))[heads]
    high = np.where(is_left, _next_context_high(level), level.high)[tails]
    return Symbols(name, level.start[heads], level.end[tails], low, high), new


def recompress(words: np.ndarray, rounds: int) -> Iterator[Symbols]:
    """The words as symbols, and then the symbols that each half of each round makes."""
    position = np.arange(len(words))
    level = Symbols(words, position, position + 1, position, position + 1)
    yield level
    for round_no in range(rounds):
        level, new = _compress_runs(level, words)
        yield level.take(new)
        level, new = _compress_pairs(level, round_no)
        yield level.take(new)


def select_anchors(words: np.ndarray, window: int) -> tuple[Symbols, np.ndarray]:
    """The symbols that fit in a window, and for the window at each position the number of its anchor.

    Longer symbols rank higher up to a quarter of the window, which is enough to be rarely shared by chance.
    Then a shorter context ranks higher, as it serves more windows. ``words`` holds fewer than 2^23 names.
    """
    # A round shortens the sequence by about a quarter.
    rounds = math.ceil(math.log(max(window / 3, 1), 4 / 3))
    made = [
        level.take(np.flatnonzero(level.high - level.low <= window))
        for level in recompress(words, rounds)
    ]
    symbols = Symbols(*map(np.concatenate, zip(*made, strict=True)))
    length = np.minimum(symbols.end - symbols.start, math.ceil(window / 4))
    served = window + 1 - (symbols.high - symbols.low)
    rank = (
        length << 52
        | served << 40
        | (symbols.name >> 48).astype(np.int64) << 24
        | np.arange(len(served))
    )
    best = _max_over_covering_ranges(
        symbols.high, served, rank, len(words) + window + 2
    )
    return symbols, best[window : len(words) + 1] & (1 << 24) - 1


def _max_over_covering_ranges(
    start: np.ndarray, length: np.ndarray, value: np.ndarray, size: int
) -> np.ndarray:
    """For each position, the greatest value of the ranges over it. Two equal powers of two make up a range."""
    power = _floor_log2(length)
    table = np.zeros((power.max() + 1, size), np.int64)
    for first in (start, start + length - (1 << power)):
        np.maximum.at(table.ravel(), power * size + first, value)
    for row in range(len(table) - 1, 0, -1):
        half, below = 1 << row - 1, table[row - 1]
        np.maximum(below, table[row], out=below)
        np.maximum(below[half:], table[row, :-half], out=below[half:])
    return table[0]


def hash_passages(words: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Names of the passages ``start:end`` that depend on their words alone, found by doubling."""
    power = _floor_log2(end - start)
    table = np.empty((power.max(initial=0) + 1, len(words)), np.uint64)
    table[0] = words
    for row in range(1, len(table)):
        table[row] = hash_pair(table[row - 1], np.roll(table[row - 1], -(1 << row - 1)))
    return hash_pair(
        hash_pair(table[power, start], end - start), table[power, end - (1 << power)]
    )


def hash_windows(words: np.ndarray, start: np.ndarray, window: int) -> np.ndarray:
    """Two independent names for each of the windows at ``start``."""
    names = np.uint64([[1], [2]])
    for offset in range(window):
        names = hash_pair(names, words[start + offset])
    return names


def _floor_log2(values: np.ndarray) -> np.ndarray:
    return (np.frexp(np.arange(values.max(initial=0) + 1))[1] - 1).astype(np.int64)[
        values
    ]
