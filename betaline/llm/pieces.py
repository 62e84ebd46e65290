"""Column functions for SentencePiece BPE encoding and decoding.

Encoding starts from individual characters. A priority queue holds the adjacent pairs that would
form a piece, and the highest-scoring pair is merged until none remain. No merge can span two bytes
that are never adjacent in a piece, so texts are split at those positions and each task caches the
result for every distinct segment. In each Arrow batch, uncached segments are also encoded with the
sentencepiece library, and the task fails if the results differ.
"""

from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from betaline.llm.batches import (
    SLICE_BYTES,
    as_bytes,
    split_at_offsets,
    slice_by_weight,
    text_slices,
)
from betaline.llm.piece_model import SPACE_MARK, PieceModel

# A task clears its segment cache once it reaches approximately this size.
MEMO_BYTES = 96 << 20
_MEMO_ENTRY_BYTES = 160

# Python's surrogateescape handler maps each invalid UTF-8 byte to one of these code points.
_REPLACE_BAD_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}")


def encode(text: Column | str, model: PieceModel, begin_and_end: bool = True) -> Column:
    """Encode text as piece ids, exactly matching the sentencepiece library without sampling.

    When pairs have equal scores, the leftmost is merged first. Null or empty text produces only the
    BOS and EOS ids. Strings such as `<s>` in the input are treated as ordinary text.
    """

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(model)
        for texts in text_slices(batches):
            yield encoder.encode(texts, begin_and_end)

    return encode_udf(text)


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode piece ids to text, exactly matching the sentencepiece library.

    Control ids and null ids are skipped, and a null list decodes to an empty string. Each invalid
    UTF-8 byte becomes U+FFFD. An out-of-vocabulary id raises an error.
    """
    decoder = _Decoder(model)

    @arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        sizes = id_lists.value_lengths().fill_null(0).to_numpy()
        chunks = [
            decoder.decode(id_lists[batch])
            for batch in slice_by_weight(sizes, SLICE_BYTES // 4)
        ]
        return pa.chunked_array(chunks, pa.string()).combine_chunks()

    return decode_udf(ids)


def round_trip(text: Column | str, model: PieceModel) -> Column:
    """Encode text with BOS and EOS ids and decode it again, in one pass through a Python worker.

    Returns a struct with the `decoded` text and the ids as `token_bytes`: unsigned little-endian
    32-bit integers, the format that training data loaders memory-map.
    """
    decoder = _Decoder(model)

    @arrow_udf("token_bytes binary, decoded string")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(model)
        for texts in text_slices(batches):
            id_lists = encoder.encode(texts, begin_and_end=True)
            packed = pa.array(
                [ids.values.to_numpy().astype("<u4").tobytes() for ids in id_lists]
            )
            columns = [packed, decoder.decode(id_lists)]
            yield pa.StructArray.from_arrays(columns, ["token_bytes", "decoded"])

    return round_trip_udf(text)


def merge_by_score(segment: str, costs: dict[str, float]) -> list[str]:
    """Merge adjacent symbols, lowest cost first, until no adjacent pair is in `costs`."""
    size = len(segment)
    ends = list(range(1, size + 1))
    starts = list(range(-1, size))
    heap = [
        (costs[pair], left, left + 1, left + 2)
        for left in range(size - 1)
        if (pair := segment[left : left + 2]) in costs
    ]
    heapify(heap)
    while heap:
        _, left, right, end = heappop(heap)
        if ends[left] != right or ends[right] != end:
            continue
        ends[left], ends[right], starts[end] = end, 0, left
        if left and (pair := segment[starts[left] : end]) in costs:
            heappush(heap, (costs[pair], starts[left], left, end))
        if end < size and (pair := segment[left : ends[end]]) in costs:
            heappush(heap, (costs[pair], left, end, ends[end]))
    return [segment[start:end] for start, end in enumerate(ends) if end]


class _Encoder:
    def __init__(self, model: PieceModel):
        self.model = model
        self.library = sentencepiece.SentencePieceProcessor(
            model_proto=model.file_without_added_space()
        )
        self.memo: dict[str, bytes] = {}
        self.memo_bytes = 0
        data, bounds = as_bytes(pa.array(model.ids.keys(), pa.string()))
        self.cuttable = np.arange(1 << 16) & 0xC0 != 0x80
        self.cuttable[np.delete(_with_previous_byte(data), bounds[:-1])] = False

    def encode(self, texts: pa.Array, begin_and_end: bool) -> pa.ListArray:
        ids, bounds = self._flat_ids(texts)
        if begin_and_end:
            bos_eos_ids = np.tile([self.model.begin_id, self.model.end_id], len(texts))
            ids = np.insert(ids, np.repeat(bounds, 2)[1:-1], bos_eos_ids)
            bounds = bounds + 2 * np.arange(len(bounds))
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), ids)

    def _flat_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids of all texts and the offsets that delimit each text."""
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        if self.model.adds_space:
            prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        data, bounds = as_bytes(texts)
        is_boundary = np.append(self.cuttable[_with_previous_byte(data)], True)
        is_boundary[bounds] = True
        starts = np.flatnonzero(is_boundary[:-1])
        segments = split_at_offsets(data, starts).dictionary_encode()
        encoded = self._packed_ids(
            segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        packed, offsets = as_bytes(encoded.take(segments.indices))
        return packed.view(np.int32), offsets[np.searchsorted(starts, bounds)] // 4

    def _packed_ids(self, segments: list[str]) -> pa.Array:
        if self.memo_bytes > MEMO_BYTES:
            self.memo, self.memo_bytes = {}, 0
        uncached = [segment for segment in segments if segment not in self.memo]
        for segment, expected in zip(
            uncached, self.library.encode(uncached, num_threads=1), strict=True
        ):
            ids = self._ids(segment)
            if ids != expected:
                raise ValueError(
                    f"The sentencepiece library encodes {segment[:80]!r} otherwise."
                )
            self.memo[segment] = array("i", ids).tobytes()
            self.memo_bytes += _MEMO_ENTRY_BYTES + len(segment) + 4 * len(ids)
        return pa.array([self.memo[segment] for segment in segments], pa.large_binary())

    def _ids(self, segment: str) -> list[int]:
        vocabulary, ids = self.model.ids, []
        for symbol in merge_by_score(segment, self.model.costs):
            if symbol in vocabulary:
                ids.append(vocabulary[symbol])
            else:
                ids.extend(self.model.byte_ids[byte] for byte in symbol.encode())
        return ids


class _Decoder:
    def __init__(self, model: PieceModel):
        self.surfaces = pa.array(model.surfaces, pa.large_binary())
        all_ids = np.arange(len(model.surfaces))
        self.is_control = np.isin(all_ids, model.control_ids)
        leading_space_ids = [
            piece_id for piece, piece_id in model.ids.items() if piece[0] == " "
        ]
        self.has_added_space = np.isin(all_ids, leading_space_ids) & model.adds_space

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        values = id_lists.flatten()
        rows = id_lists.value_parent_indices().filter(values.is_valid()).to_numpy()
        ids = values.drop_null().to_numpy()
        data, offsets = as_bytes(self.surfaces.take(ids))
        bounds = np.searchsorted(rows, np.arange(len(id_lists) + 1))
        # Split at control ids so that the bytes on either side never decode as one character.
        split_points = np.union1d(bounds, np.flatnonzero(self.is_control[ids]) + 1)
        chunks_by_row: list[list[str]] = [[] for _ in range(len(id_lists))]
        for start_idx, end_idx in pairwise(split_points.tolist()):
            if not self.is_control[ids[start_idx]]:
                chunks = chunks_by_row[rows[start_idx]]
                byte_start = offsets[start_idx] + (
                    not chunks and self.has_added_space[ids[start_idx]]
                )
                chunks.append(
                    _decode_utf8_lenient(data[byte_start : offsets[end_idx]].tobytes())
                )
        return pa.array(["".join(chunks) for chunks in chunks_by_row], pa.string())


def _with_previous_byte(data: np.ndarray) -> np.ndarray:
    pairs = data.astype(np.uint16)
    pairs[1:] |= pairs[:-1] << 8
    return pairs


def _decode_utf8_lenient(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(_REPLACE_BAD_BYTES)
