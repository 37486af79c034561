"""Compute one tile of a sparse binary matrix times its transpose and reduce it to similarity links within the task."""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from tapewick.llm.arrays import (
    lengths_to_offsets,
    from_list_array,
    row_indices,
    concat_ranges,
    slice_by_weight,
)

LINKS = "set_id bigint, joins bigint, n_links bigint"

# Dense multiplication is faster for columns that contribute to more than this fraction of a tile's cells.
_DENSE_SHARE = 1 / 512
_CELLS_AT_ONCE = 2**21

SparseRows = tuple[np.ndarray, np.ndarray]


def count_overlaps(left: SparseRows, right: SparseRows) -> np.ndarray:
    """Count the columns shared by each pair of left and right rows.

    Both inputs are in CSR form: (column indices, row offsets), with no duplicate columns in a row.
    """
    overlaps = np.zeros((len(left[1]) - 1, len(right[1]) - 1), np.int32)
    unique_cols, inverse = np.unique(
        np.concatenate([left[0], right[0]]), return_inverse=True
    )
    left_cols, right_cols = np.split(inverse, [len(left[0])])
    left_rows = row_indices(np.diff(left[1]))
    right_rows = row_indices(np.diff(right[1]))
    right_counts = np.bincount(right_cols, minlength=len(unique_cols))
    is_dense = (
        np.bincount(left_cols, minlength=len(unique_cols)) * right_counts
        > _DENSE_SHARE * overlaps.size
    )

    dense_cols = np.flatnonzero(is_dense)
    panel_width = max(1, _CELLS_AT_ONCE // max(overlaps.shape))
    for start in range(0, len(dense_cols), panel_width):
        panel_cols = dense_cols[start : start + panel_width]
        panel_index = np.full(len(unique_cols), -1)
        panel_index[panel_cols] = np.arange(len(panel_cols))
        left_panel = _build_dense_panel(
            left_rows, panel_index[left_cols], (overlaps.shape[0], len(panel_cols))
        )
        right_panel = _build_dense_panel(
            right_rows, panel_index[right_cols], (overlaps.shape[1], len(panel_cols))
        )
        overlaps += (left_panel @ right_panel.T).astype(np.int32)

    sparse_entries = np.flatnonzero(
        ~is_dense[left_cols] & (right_counts[left_cols] > 0)
    )
    if len(sparse_entries):
        postings = right_rows[np.argsort(right_cols)]
        posting_offsets = lengths_to_offsets(right_counts)
        for batch_slice in slice_by_weight(
            right_counts[left_cols[sparse_entries]], _CELLS_AT_ONCE
        ):
            rows = left_rows[sparse_entries[batch_slice]]
            cols = left_cols[sparse_entries[batch_slice]]
            matching_rows = postings[
                concat_ranges(posting_offsets[cols], right_counts[cols])
            ]
            np.add.at(
                overlaps.ravel(),
                np.repeat(rows * overlaps.shape[1], right_counts[cols]) + matching_rows,
                np.int32(1),
            )
    return overlaps


def link_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each linked set's connected component (`joins`) and linked document count (`n_links`) in a tile.

    `joins` is the component's minimum set id. This preserves connectivity while emitting one row per
    near-duplicate instead of one per pair. A pair that shares several blocks is counted only in the
    first, and pairs within the same `clique` are skipped.
    """
    tile = tile.sort_by("set_id")
    is_left = tile["slice"].to_numpy() == tile["left_slice"][0].as_py()
    is_diagonal = tile["left_slice"][0] == tile["right_slice"][0]
    left = np.flatnonzero(is_left)
    right = np.flatnonzero(is_left if is_diagonal else ~is_left)

    def count_shared_values(column_name: str) -> np.ndarray:
        return count_overlaps(
            from_list_array(tile[column_name].take(left)),
            from_list_array(tile[column_name].take(right)),
        )

    # Jaccard test overlap / (a + b - overlap) >= t, in integer arithmetic: overlap * (1 + t) - t * a >= t * b.
    scaled_sizes = tile["n_shingles"].to_numpy() * threshold.numerator
    scaled_overlaps = count_shared_values("shared") * np.int64(
        threshold.numerator + threshold.denominator
    )
    scaled_overlaps -= scaled_sizes[left, None]
    clique = tile["clique"].to_numpy()
    is_link = (
        (scaled_overlaps >= scaled_sizes[right])
        & (count_shared_values("earlier_blocks") == 0)
        & (clique[left, None] != clique[right])
    )
    rows, cols = np.nonzero(np.triu(is_link, 1) if is_diagonal else is_link)
    src, dst = left[rows], right[cols]

    set_ids = tile["set_id"].to_numpy()
    doc_counts = tile["copies"].to_numpy()
    n_links = np.bincount(src, doc_counts[dst], len(tile)) + np.bincount(
        dst, doc_counts[src], len(tile)
    )
    component_ids = set_ids[_connected_components(src, dst, len(tile))]
    return pa.table(
        {"set_id": set_ids, "joins": component_ids, "n_links": n_links.astype(np.int64)}
    ).filter(n_links > 0)


def _build_dense_panel(
    rows: np.ndarray, cols: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    panel = np.zeros(shape, np.float32)
    panel[rows[cols >= 0], cols[cols >= 0]] = 1
    return panel


def _connected_components(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node with the minimum node in its component, using root hooking and pointer jumping."""
    parent = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        crosses_components = parent[src] != parent[dst]
        src = parent[src[crosses_components]]
        dst = parent[dst[crosses_components]]
    return parent
