"""Conversions between Arrow list columns and NumPy arrays, for code that runs on executors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_numpy_arrays(list_array: pa.Array) -> list[np.ndarray]:
    """Convert each list to a separate NumPy array."""
    end_offsets = np.cumsum(pc.list_value_length(list_array).to_numpy())
    return np.split(pc.list_flatten(list_array).to_numpy(), end_offsets)[:-1]


def as_matrix(
    list_array: pa.Array | pa.ChunkedArray, fill_value: float = 0.0
) -> np.ndarray:
    """Stack the lists as matrix rows, right-padding shorter ones with `fill_value`."""
    lengths = pc.list_value_length(list_array).to_numpy()
    mask = np.arange(lengths.max(initial=0)) < lengths[:, None]
    matrix = np.full(mask.shape, fill_value)
    matrix[mask] = pc.list_flatten(list_array).to_numpy()
    return matrix


def as_lists(matrix: np.ndarray, mask: np.ndarray) -> pa.ListArray:
    """Convert each matrix row to an Arrow list of the values where `mask` is true."""
    offsets = np.concatenate([[0], np.cumsum(mask.sum(axis=1))])
    return pa.ListArray.from_arrays(offsets, matrix[mask])
