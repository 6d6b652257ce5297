"""Helpers for ragged arrays, stored as a flat array of values plus row offsets (``bounds``)."""

import numpy as np


def lengths_to_bounds(lengths: np.typing.ArrayLike) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1`` of all rows."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    is_nonempty = np.diff(bounds) > 0
    sums = np.zeros((len(is_nonempty), *values.shape[1:]), values.dtype)
    sums[is_nonempty] = np.add.reduceat(values, bounds[:-1][is_nonempty])
    return sums


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive equal values."""
    is_bound = np.ones(len(values) + 1, bool)
    is_bound[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_bound)


def subdivide(bounds: np.ndarray, chunk_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Split rows into chunks of at most ``chunk_size``; return the chunk bounds and each row's chunk range."""
    chunk_counts = -(-np.diff(bounds) // chunk_size)
    starts = np.repeat(bounds[:-1], chunk_counts) + chunk_size * concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    return np.append(starts, bounds[-1]), lengths_to_bounds(chunk_counts)
