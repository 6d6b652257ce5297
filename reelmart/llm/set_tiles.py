"""Exact verification of a tile of candidate pairs, aggregating links per node instead of emitting every pair."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmart.llm.tasks import Columns

TILE_LINKS_SCHEMA = "node long, other long, links long"

_COLUMNS_PER_BATCH = 2048


def check_tile(threshold: Fraction, tile: pa.Table) -> Columns:
    """Return each matched set's ``node``, its component's minimum node (``other``) and its neighbours' total weight.

    A tile compares the sets in its ``left`` and ``right`` parts. To count each pair only once, a pair is a
    candidate if it co-occurs in one of the tile's ``own`` lists but shares no ``earlier`` list and no core.
    """
    left, right = (
        np.flatnonzero(pc.equal(tile["part"], tile[side])) for side in ("left", "right")
    )
    nodes, sizes, weights = (
        tile[name].to_numpy() for name in ("node", "size", "weight")
    )
    cores = (
        tile["core"]
        .combine_chunks()
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
    )
    is_candidate = _candidate_mask(tile["own"], left, right) & ~_candidate_mask(
        tile["earlier"], left, right
    )
    is_candidate &= (cores[left, None] != cores[right]) | (cores[right] < 0)
    if np.array_equal(left, right):
        is_candidate = np.triu(is_candidate, 1)
    rows = is_candidate.any(1)
    columns = is_candidate.any(0)
    left = left[rows]
    right = right[columns]
    is_candidate = is_candidate[rows][:, columns]

    shingles = tile["shingles"].combine_chunks()
    overlaps = _count_overlaps(
        shingles.value_parent_indices().to_numpy(), shingles.flatten(), left, right
    )
    union_sizes = sizes[left, None] + sizes[right] - overlaps
    rows, columns = np.nonzero(
        is_candidate
        & (overlaps * threshold.denominator >= union_sizes * threshold.numerator)
    )
    edges = left.astype(np.int32)[rows], right.astype(np.int32)[columns]
    src = np.concatenate(edges)
    dst = np.concatenate(edges[::-1])
    link_weights = np.bincount(src, weights[dst], len(nodes)).astype(np.int64)
    linked_rows = np.flatnonzero(link_weights)
    return (
        nodes[linked_rows],
        _min_reachable_nodes(nodes, src, dst)[linked_rows],
        link_weights[linked_rows],
    )


def _candidate_mask(
    postings: pa.ChunkedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the left/right pairs that share a posting list scanned by at least one of the two."""
    postings = postings.combine_chunks()
    rows = postings.value_parent_indices().to_numpy()
    entries = postings.flatten()
    list_ids = entries.field("list")
    index_only = ~np.asarray(entries.field("scans"))
    return _count_overlaps(rows, list_ids, left, right) > _count_overlaps(
        rows[index_only], list_ids.filter(index_only), left, right
    )


def _count_overlaps(
    rows: np.ndarray, values: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the ``values`` shared by each pair of left and right rows by scanning their posting lists.

    Each list is a column of a binary incidence matrix, so one matrix product scans thousands of lists.
    """
    counts = np.zeros((len(left), len(right)), np.int64)
    if not (len(values) and counts.size):
        return counts
    codes = values.dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    rows = rows[is_shared[codes]]
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    num_rows = max(left[-1], right[-1], rows.max(initial=0)) + 1
    num_columns = is_shared.sum()
    for start in range(0, num_columns, _COLUMNS_PER_BATCH):
        matrix = _incidence_matrix(
            rows,
            columns - start,
            (num_rows, min(_COLUMNS_PER_BATCH, num_columns - start)),
        )
        counts += (matrix[left] @ matrix[right].T).astype(np.int64)
    return counts


def _incidence_matrix(
    rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    matrix = np.zeros(shape, np.float32)
    in_bounds = (columns >= 0) & (columns < shape[1])
    matrix[rows[in_bounds], columns[in_bounds]] = 1
    return matrix


def _min_reachable_nodes(
    nodes: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum node id in each row's connected component. Edges must be given in both directions."""
    order = np.argsort(nodes)
    labels, prev_labels = np.argsort(order), None
    while not np.array_equal(labels, prev_labels):
        prev_labels = labels.copy()
        np.minimum.at(labels, src, prev_labels[dst])
        labels = labels[order[labels]]
    return nodes[order[labels]]
