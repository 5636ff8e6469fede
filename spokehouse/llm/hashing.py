"""Word tokenization and 64-bit hash functions that are deterministic across processes."""

import re
from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMALIZATION_TABLE = bytes(
    code if WORD.match(chr(code)) else ord(" ") for code in range(256)
).lower()

# The increment and the two multipliers of the SplitMix64 generator.
_STEP, _FIRST, _SECOND = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)


def tokenize_words(text: str | None) -> list[bytes]:
    """Split text into UTF-8 encoded words, lowercasing ASCII letters only. Return an empty list for null."""
    return text.encode().translate(_NORMALIZATION_TABLE).split() if text else []


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def random_at_index(seeds: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the value at the given index of each seed's pseudorandom sequence."""
    return mix64(seeds + (indices + 1).astype(np.uint64) * _STEP)


def combine_hashes(parts: Sequence[np.ndarray]) -> np.ndarray:
    """Combine arrays of the same shape element-wise into order-sensitive hashes."""
    combined = parts[0]
    for part in parts[1:]:
        combined = combined * _STEP + part
    return mix64(combined)


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive values."""
    n_windows = max(len(values) - width + 1, 0)
    return combine_hashes(
        [values[offset : offset + n_windows] for offset in range(width)]
    )


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs ``(i, k)`` with ``0 <= k < counts[i]`` as two parallel arrays."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - (np.cumsum(counts) - counts)[group_indices],
    )
