"""Word and shingle hashes of whole texts, computed inside Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import xxhash

# Words a worker remembers; beyond that it starts afresh, so its memory stays bounded.
REMEMBERED_WORDS = 1_000_000


class WordHashes(dict):
    """Maps a word (UTF-8 bytes) to a 64-bit hash, computed once per worker."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


WORDS = WordHashes()


@contextmanager
def remembered_words() -> Iterator[None]:
    """Around a task: afterwards its worker, which Spark uses again, gives the memory back."""
    try:
        yield
    finally:
        WORDS.clear()
        pa.default_memory_pool().release_unused()


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def multipliers(n: int, seed: int = 0) -> np.ndarray:
    """``n`` fixed odd 64-bit factors."""
    return mixed(np.arange(1, n + 1, dtype="u8") * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


def word_hashes(text: bytes | None) -> np.ndarray:
    """Hashes of the words of a text in order; A-Z count as a-z, ASCII white space separates words."""
    words = (text or b"").lower().split()
    return np.fromiter(map(WORDS.__getitem__, words), "u8", len(words))


def shingle_hashes(text: bytes | None, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words in order; a shorter text is one run, no words give none."""
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(size, len(words))
    factors, n = multipliers(size, size), len(words) - size + 1
    total = words[:n] * factors[0]
    for i in range(1, size):
        total += words[i : i + n] * factors[i]
    return mixed(total)
