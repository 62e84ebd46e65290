import pytest
import xxhash

from betaline.llm.shingles import SEED, shingle_hashes
from tests.llm.support import EDGE_CASE_TEXTS, generate_text

TEXTS = [
    *(text or "" for text in EDGE_CASE_TEXTS),
    generate_text(300),
    "A" * 99 + " " * 99 + "b\vc\fd\re  ",
]


@pytest.mark.parametrize("length", [1, 3, 5])
@pytest.mark.parametrize("window_bytes", [1, 7, 64, 10_000])
def test_windowing_does_not_drop_or_duplicate_shingles(length, window_bytes):
    for text in map(str.encode, TEXTS):
        words = text.lower().split()
        starts = range(max(len(words) - length + 1, bool(words)))
        shingles = (b" ".join(words[start : start + length]) for start in starts)
        batches = [
            batch.tolist() for batch in shingle_hashes(text, length, window_bytes)
        ]
        assert all(batches)
        assert sum(batches, []) == [
            xxhash.xxh64_intdigest(shingle, SEED) for shingle in shingles
        ]


def test_long_text_is_hashed_in_bounded_batches():
    batch_sizes = [
        len(batch) for batch in shingle_hashes(b"a " * 50_000, 3, window_bytes=1000)
    ]
    assert sum(batch_sizes) == 49_998 and max(batch_sizes) <= 500
