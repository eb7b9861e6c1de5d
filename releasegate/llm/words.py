"""Words of a text as 64-bit hashes, and hashes of windows of words."""

from __future__ import annotations

import numpy as np
import xxhash

_ODD = np.random.default_rng(20240229).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


# Longer words, in bytes, are hashed each time, so the memory of the others is bounded.
LONGEST_KEPT = 64


class WordHashes(dict):
    """Hashes of the words seen so far; it is emptied when it holds ``limit``."""

    def __init__(self, limit: int = 400_000):
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(word) > LONGEST_KEPT:
            return xxhash.xxh3_64_intdigest(word)
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` words, in order."""
    count = len(words) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(width):
        total += mixed(words[i : i + count] + _ODD[i]) * _ODD[i + 1]
    return mixed(total)
