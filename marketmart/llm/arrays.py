"""Vectorized conversion of variable-length rows between Arrow and NumPy."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_ids_and_positions(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run ID and its position within that run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - lengths_to_offsets(lengths)[run_ids]


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each slice of ``values`` between consecutive offsets into one Arrow binary value."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def from_binary(array: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string array into values and offsets; the inverse of :func:`to_binary`."""
    if len(array) == 0:
        return np.empty(0, dtype), np.zeros(1, np.int64)
    array = array.cast(pa.large_binary())
    _, byte_offsets, data = array.buffers()
    offsets = np.frombuffer(byte_offsets, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
