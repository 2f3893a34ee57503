"""Row numbers for the numpy arrays that a task holds."""

from __future__ import annotations

import numpy as np


def distinct_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first of each kind of bitwise equal rows, in rising order, and each row's place among those."""
    records = (
        np.ascontiguousarray(matrix)
        .view(f"V{matrix.shape[1] * matrix.itemsize}")
        .ravel()
    )
    _, first, kind = np.unique(records, return_index=True, return_inverse=True)
    is_first = np.zeros(len(matrix), dtype=bool)
    is_first[first] = True
    return np.flatnonzero(is_first), (np.cumsum(is_first) - 1)[first][kind]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """So many consecutive numbers from each start, one run after another."""
    numbers = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    numbers += np.arange(len(numbers))
    return numbers
