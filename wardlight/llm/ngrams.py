"""Hashed character n-gram features for the classifiers, computed over the full text."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8

from wardlight.llm.columns import text_or_empty

CHARS_PER_CHUNK = 1 << 17

_SPACE = ord(" ")
# An odd multiplier near 2^32 divided by the golden ratio.
_MULTIPLIER = np.uint32(0x9E3779B1)


def to_valid_utf8(text: Column | str) -> Column:
    """Convert text to the non-null, valid UTF-8 input that ``CharNgramHasher`` expects."""
    return make_valid_utf8(text_or_empty(text))


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and combining marks and maps the rest to a space."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    # Unicode planes above the first two are almost entirely ideographs, so they are left unchanged.
    characters = map(chr, range(0x20000))
    table[:0x20000] = [
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else _SPACE
        for char in characters
    ]
    return table


@dataclass(frozen=True)
class CharNgramHasher:
    """Hashes the n-grams of each lowercased, space-padded run of letters into ``2 ** bits`` buckets."""

    orders: Sequence[int]
    bits: int

    @property
    def buckets(self) -> int:
        return 1 << self.bits

    def of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices and buckets of all n-gram occurrences in bounded chunks, each sorted by row."""
        padded = [f" {text} " for text in texts.to_pylist()]
        joined = "".join(padded)
        offsets = np.cumsum([0, *map(len, padded)])
        max_order = max(self.orders)
        for start in range(0, len(joined), CHARS_PER_CHUNK):
            size = min(CHARS_PER_CHUNK, len(joined) - start)
            chunk = joined[start : start + size + max_order].ljust(size + max_order)
            code_points = _build_case_fold_table()[
                np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
            ]
            is_letter = code_points != _SPACE
            row_indices = np.repeat(
                np.arange(len(padded)), np.diff(np.clip(offsets, start, start + size))
            )
            hashes = np.zeros(size, np.uint32)
            has_letter = np.zeros(size, bool)
            within_word = np.ones(size, bool)
            for i in range(max_order):
                hashes = (
                    hashes ^ (hashes >> 15) ^ code_points[i : i + size]
                ) * _MULTIPLIER
                has_letter |= is_letter[i : i + size]
                if i + 1 in self.orders:
                    valid_starts = np.flatnonzero(has_letter & within_word)
                    yield row_indices[valid_starts], (
                        hashes[valid_starts] >> 32 - self.bits
                    ).astype(np.int64)
                if i:
                    within_word &= is_letter[i : i + size]

    def present(
        self, texts: pa.Array, bucket_mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (row index, bucket) pairs in ascending order, optionally filtered by ``bucket_mask``."""
        chunks = [np.empty(0, np.int64)]
        n_buffered = 0
        max_buffered = 16 * CHARS_PER_CHUNK
        for row_indices, buckets in self.of(texts):
            pairs = row_indices << self.bits | buckets
            chunks.append(pairs if bucket_mask is None else pairs[bucket_mask[buckets]])
            n_buffered += len(chunks[-1])
            if n_buffered > max_buffered:
                chunks, n_buffered = [_sorted_unique(chunks)], 0
        pairs = _sorted_unique(chunks)
        return pairs >> self.bits, pairs & self.buckets - 1


def _sorted_unique(chunks: list[np.ndarray]) -> np.ndarray:
    values = np.sort(np.concatenate(chunks))
    return values[np.diff(values, prepend=-1) != 0]
