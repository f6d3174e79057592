"""Zero-copy conversion of data between Arrow binary arrays and flat NumPy arrays."""

import numpy as np
import pyarrow as pa


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array by slicing ``data`` at ``offsets``, given in elements, not bytes."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def get_data_and_offsets(
    values: pa.BinaryArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the data as a flat ``dtype`` array, along with each value's element offset into it."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    elements = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return elements, (offsets - offsets[0]) // elements.itemsize
