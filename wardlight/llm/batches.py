"""Helpers for processing Arrow text batches in slices that keep task memory bounded."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of at most ``max_bytes`` each, excluding their last text. Texts must not be null."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(lengths) - lengths) // max_bytes
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
    return (slice(*bounds) for bounds in pairwise(boundaries))


def padded_bytes(texts: pa.Array, padding: int) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with ``padding`` spaces on both sides and return the concatenated UTF-8 bytes and offsets."""
    spaces, separator = (
        pa.scalar(value, pa.large_binary()) for value in (b" " * padding, b"")
    )
    padded = pc.binary_join_element_wise(
        spaces, texts.cast(pa.large_binary()), spaces, separator
    )
    _, offsets, data_buffer = padded.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(padded) + 1)
    return np.frombuffer(data_buffer, np.uint8, offsets[-1]), offsets


def positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``range(count)`` for each group size in ``counts``."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
