"""Pack numeric arrays into binary payloads, so a shuffle handles one row per payload."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def parcels(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split ``values`` at the row offsets ``starts`` and pack each slice as one binary value."""
    values = np.ascontiguousarray(values)
    offsets = pa.array(np.append(starts, len(values)) * values[:1].nbytes, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def unpack_payloads(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode a column of payloads created by :func:`parcels` into one flat array."""
    return np.frombuffer(b"".join(column.to_numpy()), dtype)
