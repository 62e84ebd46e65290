"""Process Arrow text batches a few megabytes at a time, without a Python object per word."""

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

# Byte lookup table that lowercases A-Z and maps non-alphanumeric ASCII to 0.
_WORD_BYTES = np.arange(256, dtype=np.uint8)
_WORD_BYTES[[ord(c) for c in string.ascii_uppercase]] += ord("a") - ord("A")
_WORD_BYTES[[code for code in range(128) if not chr(code).isalnum()]] = 0


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose weight, excluding the last item, is at most `limit`."""
    starts = np.cumsum(weights, dtype=np.int64) - weights
    boundaries = np.flatnonzero(np.diff(starts // limit, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*boundaries, len(weights)]))


def text_slices(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Yield the texts in slices of about `SLICE_BYTES`, replacing nulls with empty strings."""
    for texts in batches:
        sizes = pc.binary_length(texts).fill_null(0).to_numpy()
        for row_slice in slice_by_weight(sizes, SLICE_BYTES):
            yield texts[row_slice].fill_null("")


def as_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets delimiting each string."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split UTF-8 `data` into strings at the given start offsets."""
    offset_buffer = pa.py_buffer(np.append(starts, len(data)))
    return pa.LargeStringArray.from_buffers(
        len(starts), offset_buffer, pa.py_buffer(data)
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words and the offsets delimiting each text's words.

    A word is a run of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
    """
    data, offsets = as_bytes(texts)
    normalized = _WORD_BYTES[data]
    is_word_byte = normalized != 0
    follows_boundary = np.insert(~is_word_byte, 0, True)
    follows_boundary[offsets] = True
    is_word_start = is_word_byte & follows_boundary[:-1]
    words = split_at_offsets(
        normalized[is_word_byte], np.flatnonzero(is_word_start[is_word_byte])
    )
    return words, np.searchsorted(np.flatnonzero(is_word_start), offsets)


def lookup_indices(values: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each value's index in `vocabulary`, or -1 if it is missing."""
    return pc.index_in(values, vocabulary).fill_null(-1).to_numpy()
