"""Conversions between Arrow columns and NumPy arrays."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ROWS_PER_BLOCK = 2_000


def column_to_vector(table: pa.Table, name: str) -> np.ndarray:
    return table[name].to_numpy()


def column_to_matrix(table: pa.Table, name: str) -> np.ndarray:
    """Convert a numeric or equal-length list column to a matrix with one row per record. Nulls become NaN."""
    column = (
        table[name].chunk(0)
        if table[name].num_chunks == 1
        else table[name].combine_chunks()
    )
    flat = column.flatten() if pa.types.is_list(column.type) else column
    return flat.to_numpy(zero_copy_only=False).reshape(
        len(table), len(flat) // max(len(table), 1)
    )


def coordinates(table: pa.Table) -> np.ndarray:
    """Return the ``loc`` column as a matrix with one row per axis."""
    return np.ascontiguousarray(column_to_matrix(table, "loc").T)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def row_blocks(num_rows: int) -> Iterator[slice]:
    """Split ``num_rows`` rows into slices to bound the memory used by neighbour computations."""
    return (
        slice(start, start + _ROWS_PER_BLOCK)
        for start in range(0, num_rows, _ROWS_PER_BLOCK)
    )


def with_columns(table: pa.Table, columns: dict) -> pa.Table:
    return pa.table({**dict(zip(table.column_names, table.columns)), **columns})


def split_groups(table: pa.Table) -> Iterator[pa.Table]:
    """Split the table by ``group``, sorting each group by ``slot`` if that column exists."""
    order = pc.sort_indices(
        table,
        [
            (name, "ascending")
            for name in ("group", "slot")
            if name in table.column_names
        ],
    )
    table = (
        table.combine_chunks()
        if np.array_equal(order, np.arange(len(table)))
        else table.take(order)
    )
    _, starts, sizes = np.unique(
        column_to_vector(table, "group"), return_index=True, return_counts=True
    )
    return map(table.slice, starts, sizes)


def get_group_id(part: pa.Table) -> int:
    return part["group"][0].as_py()
