"""Convert array columns between Arrow batches and NumPy matrices inside a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def complete_row_mask(column: pa.Array, width: int) -> np.ndarray:
    """Return a boolean mask of the rows with exactly ``width`` values and no nulls."""
    if _is_packed(column):
        return column.is_valid().to_numpy(zero_copy_only=False)
    is_complete = column.value_lengths().fill_null(-1).to_numpy() == width
    values = column.flatten()
    if values.null_count:
        end_offsets = np.cumsum(column.value_lengths().fill_null(0))
        is_complete[
            np.searchsorted(end_offsets, pc.indices_nonzero(values.is_null()), "right")
        ] = False
    return is_complete


def to_matrix(column: pa.Array, width: int) -> np.ndarray:
    """Convert an array column, or a binary column from :func:`pack`, to a matrix with one row per entry."""
    if _is_packed(column):
        dtype_by_size = {width: np.uint8, 4 * width: np.float32}
        return np.stack(
            [
                np.frombuffer(row, dtype_by_size.get(len(row), float))
                for row in column.to_pylist()
            ]
        )
    if not complete_row_mask(column, width).all():
        raise ValueError(
            f"every example must hold exactly {width} values, none of them null"
        )
    return column.flatten().to_numpy().reshape(-1, width)


def to_lists(matrix: np.ndarray, valid_mask: np.ndarray | None = None) -> pa.ListArray:
    """Convert matrix rows to an array column, inserting a null wherever ``valid_mask`` is false."""
    if valid_mask is None:
        valid_mask = np.ones(len(matrix), bool)
    offsets = np.concatenate([[0], np.cumsum(valid_mask) * matrix.shape[1]])
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=pa.array(~valid_mask))


def pack(matrix: np.ndarray) -> pa.Array:
    """Serialize each row losslessly, using one byte per value where possible and four or eight otherwise."""
    with np.errstate(invalid="ignore"):
        as_uint8 = matrix.astype(np.uint8)
    fits_uint8 = (as_uint8 == matrix).all(1)
    float_dtype = np.float32 if matrix.dtype == np.float32 else float
    rows = (
        byte_row if fits else row.astype(float_dtype)
        for row, byte_row, fits in zip(matrix, as_uint8, fits_uint8)
    )
    return pa.array([row.tobytes() for row in rows], pa.binary())


def slice_batches(
    batches: Iterable[pa.RecordBatch | pa.Array], max_rows: int
) -> Iterator:
    """Split Arrow batches into zero-copy slices of at most ``max_rows`` rows."""
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            yield batch.slice(start, max_rows)


def _is_packed(column: pa.Array) -> bool:
    return pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type)
