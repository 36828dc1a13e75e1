"""Per-tile steps of the Jaccard join: filter group pairs, expand them and verify the candidates."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ratecraft.llm.arrays import distinct

MATRIX_CELLS = 2**22


class SimilarPairs(NamedTuple):
    """Similar pairs as row indices into a tile, with their intersection and union sizes."""

    left: np.ndarray
    right: np.ndarray
    common: np.ndarray
    union: np.ndarray


def similar_pairs(tile: pa.Table, percent: int) -> pa.Table:
    """Return every pair in the tile that meets the similarity threshold."""
    ids = tile["doc_id"].to_numpy()
    pairs = _find_similar_pairs(tile, percent)
    doc_a, doc_b = np.sort([ids[pairs.left], ids[pairs.right]], axis=0)
    return pa.table(
        {"doc_a": doc_a, "doc_b": doc_b, "similarity": pairs.common / pairs.union}
    )


def spanning_edges(tile: pa.Table, percent: int) -> pa.Table:
    """Return the edges of a forest with the same components as the tile's similar pairs."""
    ids = tile["doc_id"].to_numpy()
    pairs = _find_similar_pairs(tile, percent)
    ids, node_index = np.unique(ids, return_inverse=True)
    left = node_index[pairs.left]
    right = node_index[pairs.right]
    root = np.arange(len(ids))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        unmerged = root[left] != root[right]
        left = root[left[unmerged]]
        right = root[right[unmerged]]
    non_root = ids != ids[root]
    return pa.table({"node": ids[non_root], "other": ids[root][non_root]})


def _find_similar_pairs(tile: pa.Table, percent: int) -> SimilarPairs:
    """Find similar pairs across the tile's two chunks, or within its only chunk."""
    chunk, size, group = (
        tile[name].to_numpy() for name in ("chunk", "n_shingles", "group_key")
    )
    left, right = np.flatnonzero(chunk == chunk.min()), np.flatnonzero(
        chunk == chunk.max()
    )

    _, left_first, left_group = np.unique(
        group[left], return_index=True, return_inverse=True
    )
    _, right_first, right_group = np.unique(
        group[right], return_index=True, return_inverse=True
    )
    first_rows = (left[left_first], right[right_first])
    prefixes = tile["prefix"]
    overlaps = (
        _intersection_sizes(
            *([prefixes[row].values.to_numpy() for row in rows] for rows in first_rows)
        )
        > 0
    )
    sizes = size[first_rows[0], None], size[first_rows[1]]
    group_pairs = overlaps & (100 * np.minimum(*sizes) >= percent * np.maximum(*sizes))

    candidates = group_pairs[left_group][:, right_group]
    if chunk.min() == chunk.max():
        candidates = np.triu(candidates, 1)
    in_left = candidates.any(axis=1)
    in_right = candidates.any(axis=0)
    left, right, candidates = (
        left[in_left],
        right[in_right],
        candidates[in_left][:, in_right],
    )

    sets = [
        np.frombuffer(shingles, np.int64) for shingles in tile["shared"].to_pylist()
    ]
    intersection = _intersection_sizes(
        [sets[row] for row in left], [sets[row] for row in right]
    )
    union = size[left, None] + size[right] - intersection
    matches = np.nonzero(candidates & (100 * intersection >= percent * union))
    return SimilarPairs(
        left[matches[0]], right[matches[1]], intersection[matches], union[matches]
    )


def _intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices of bounded size."""
    overlaps = np.zeros((len(left), len(right)), np.int64)
    if not overlaps.size:
        return overlaps
    values = np.concatenate(left), np.concatenate(right)
    common = np.intersect1d(*map(distinct, values), assume_unique=True)
    set_indices = [
        np.repeat(np.arange(len(sets)), list(map(len, sets))) for sets in (left, right)
    ]
    block_width = max(1, MATRIX_CELLS // max(overlaps.shape))
    for start in range(0, len(common), block_width):
        columns = common[start : start + block_width]
        matrices = []
        for shingles, set_index, num_rows in zip(values, set_indices, overlaps.shape):
            in_range = np.flatnonzero(
                (shingles >= columns[0]) & (shingles <= columns[-1])
            )
            column_index = columns.searchsorted(shingles[in_range])
            present = columns[column_index] == shingles[in_range]
            matrices.append(np.zeros((num_rows, len(columns)), np.float32))
            matrices[-1][set_index[in_range[present]], column_index[present]] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlaps
