"""Conversions between Arrow list columns and NumPy matrices, for use inside tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of lists of length ``width`` to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(list_array)).reshape(len(list_array), width)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without risk of overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margin)
