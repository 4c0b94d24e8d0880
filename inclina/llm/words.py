"""Vectorized 64-bit hashing of words and word sequences."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from inclina.llm.batches import lengths_to_offsets, concat_ranges, wrap_texts, to_utf8

# Word separator sets: ASCII whitespace, or all non-alphanumeric ASCII bytes.
WHITE_SPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# The golden-ratio increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Word hashes for a batch of texts in reading order, with each text's offsets into them."""

    hashes: np.ndarray
    bounds: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def extended(sequences: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the hash of each sequence after appending one word."""
    return mix64(sequences * GOLDEN_GAMMA + words)


def hash_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Tokenize on ``separators``, lowercase ASCII letters, and hash each word in full."""
    data, text_offsets = to_utf8(wrap_texts(texts, " ", ""))
    data = data.lower() + b" " * 8
    in_word = np.frombuffer(
        data.translate(bytes(b not in separators for b in range(256))), bool
    )
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix64(uint64_windows[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)])
    long_word_idx = np.flatnonzero(lengths > 8)
    num_tail_chunks = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, num_tail_chunks)
    chunk_offsets = 8 * concat_ranges(1, num_tail_chunks)
    chunks = uint64_windows[starts[word_idx] + chunk_offsets]
    chunks &= _BYTE_PREFIX_MASKS[np.minimum(lengths[word_idx] - chunk_offsets, 8)]
    chunks = extended(mix64(chunks), chunk_offsets.astype(np.uint64))
    hashes[long_word_idx] += np.add.reduceat(
        chunks, lengths_to_offsets(num_tail_chunks)[:-1]
    )
    return Words(
        extended(hashes, lengths.astype(np.uint64)),
        np.searchsorted(starts, text_offsets),
    )
