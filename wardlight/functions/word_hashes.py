"""Vectorized feature hashing for Arrow batches of text, with term counts matching Spark ML's ``HashingTF``."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_SEED = 42
_IS_WORD_BYTE = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyz0123456789"))
_LOW_BYTE_MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF], np.uint32)


def normalized_term_frequencies(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalized term frequencies as (rows, slots, values), hashing each word with and without a '#' suffix."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    text_bytes = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ]
    # Append a separator to each text and replace all separators with '#', so every word is followed by '#'.
    text_bytes = np.insert(text_bytes, offsets[1:] - offsets[0], 0)
    in_word = _IS_WORD_BYTE[text_bytes]
    text_bytes[~in_word] = ord("#")
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    word_rows = np.arange(len(texts)).repeat(np.diff(offsets) + 1)[starts]
    flat_idx = [
        word_rows * width
        + _murmur3(text_bytes, starts, ends - starts + suffix_len).astype(int) % width
        for suffix_len in (0, 1)
    ]
    flat_idx, counts = np.unique(np.concatenate(flat_idx), return_counts=True)
    row_idx, slot_idx = np.divmod(flat_idx, width)
    return (
        row_idx,
        slot_idx,
        counts / np.sqrt(np.bincount(row_idx, np.square(counts)))[row_idx],
    )


def _murmur3(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute the signed 32-bit MurmurHash3 of each byte range."""
    blocks = np.ndarray(len(data) + 1, "<u4", data.tobytes() + bytes(4), strides=(1,))
    hashes = np.full(len(starts), _SEED, np.uint32)
    active_idx = np.arange(len(starts))
    offset = 0
    while len(active_idx := active_idx[lengths[active_idx] >= offset + 4]):
        mixed = hashes[active_idx] ^ _mix_k1(blocks[starts[active_idx] + offset])
        hashes[active_idx], offset = (
            _rotate_left(mixed, 13) * 5 + 0xE6546B64,
            offset + 4,
        )
    hashes ^= _mix_k1(
        blocks[starts + (lengths & ~3)] & _LOW_BYTE_MASKS[lengths & 3]
    ) ^ lengths.astype(np.uint32)
    hashes = (hashes ^ hashes >> 16) * 0x85EBCA6B
    hashes = (hashes ^ hashes >> 13) * 0xC2B2AE35
    return (hashes ^ hashes >> 16).view(np.int32)


def _mix_k1(k1: np.ndarray) -> np.ndarray:
    return _rotate_left(k1 * 0xCC9E2D51, 15) * 0x1B873593


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 32 - bits
