"""Hashing of word shingles (overlapping word n-grams)."""

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import xxhash

SEED = 42
WINDOW_BYTES = 1 << 18

_SPACE = re.compile(rb"\s")


def shingle_hashes(
    text: bytes, shingle_size: int, window_bytes: int = WINDOW_BYTES
) -> Iterator[np.ndarray]:
    """Yield XXH64 hashes of all space-joined shingles of `shingle_size` words, keeping duplicates.

    Words are split on ASCII whitespace and only A-Z are lowercased. A text with fewer than
    `shingle_size` words produces one shingle, or none if it has no words. Hashes are yielded in
    order, in non-empty arrays that each cover about `window_bytes` of text, so a long text's words
    are never all in memory at once.
    """
    words, start, is_short = [], 0, True
    while start < len(text):
        space = _SPACE.search(text, start + window_bytes)
        end = space.start() if space else len(text)
        words += text[start:end].lower().split()
        if len(words) >= shingle_size:
            yield _hash_ngrams(words, shingle_size)
            words = words[len(words) - shingle_size + 1 :]
            is_short = False
        start = end
    if words and is_short:
        yield _hash_ngrams(words, len(words))


def _hash_ngrams(words: list[bytes], n: int) -> np.ndarray:
    ngrams = zip(*(words[offset:] for offset in range(n)), strict=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, ngrams), repeat(SEED)), np.uint64
    )
