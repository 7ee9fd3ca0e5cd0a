"""Conversions between Arrow batches and NumPy arrays."""

from __future__ import annotations

import gc
import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 16 << 20
MAX_BUFFERED_BYTES = 256 << 20
# A GC-tracked object count above this means the worker has imported additional libraries.
LIBRARY_OBJECT_THRESHOLD = 30_000
# Upper bound on the size of the temporary arrays allocated in a pass.
REUSED_BYTES = 16 << 20

Batches = Iterator[pa.RecordBatch]


def list_array_to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array. Inverse of :func:`list_array_to_matrix`."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def unpack_bits(words: np.ndarray, count: int) -> np.ndarray:
    """Unpack the lowest ``count`` bits of each row of packed words into zeros and ones."""
    return np.unpackbits(
        words.astype("<i8").view(np.uint8), axis=1, count=count, bitorder="little"
    )


def build_feature_matrix(
    numeric: pa.Array, bits: pa.Array, bit_count: int
) -> np.ndarray:
    """Concatenate each row's numeric features and unpacked binary features."""
    return np.column_stack(
        [
            list_array_to_matrix(numeric),
            unpack_bits(list_array_to_matrix(bits), bit_count),
        ]
    )


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values.flat[indices]`` without the bounds check, which costs more than the read."""
    return values.take(indices, mode="wrap")


def downcast_integers(values: np.ndarray) -> np.ndarray:
    """Downcast integers to the smallest dtype that fits, unless any are negative."""
    return (
        values if values.min() < 0 else values.astype(np.min_scalar_type(values.max()))
    )


def change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from the previous row. The first row is all True."""
    changed = np.ones(values.shape, bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distinct value to its indices, in ascending order."""
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return dict(zip(distinct.tolist(), np.split(order, starts[1:])))


def chunk_by_size(
    items: Iterable, size_of: Callable, target_size: int
) -> Iterator[list]:
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += size_of(item)
        if size >= target_size:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def buffer_output[T](
    blocks: Iterable[T], size_of: Callable[[T], int] = len
) -> Iterator[T]:
    """Buffer a task's output until its input is consumed or ``MAX_BUFFERED_BYTES`` is reached.

    On some systems a worker's socket deadlocks if its send and receive buffers fill up at once.
    """
    return chain.from_iterable(chunk_by_size(blocks, size_of, MAX_BUFFERED_BYTES))


def pack_blocks(
    build: Callable[[pa.Table], object], key: str, lot_bytes: int, batches: Batches
) -> Batches:
    """Convert a partition to pickled (key, block) pairs, reading ``lot_bytes`` at a time."""

    def pickle_blocks() -> Iterator[bytes]:
        for chunk in chunk_by_size(batches, lambda batch: batch.nbytes, lot_bytes):
            table = pa.Table.from_batches(chunk).combine_chunks()
            for value, indices in group_indices_by_value(table[key].to_numpy()).items():
                yield pickle.dumps((value, build(table.take(indices))))

    return (
        pa.record_batch({"block": [block]}) for block in buffer_output(pickle_blocks())
    )


def map_blocks(
    statistic: Callable[[tuple], Iterable], pairs: Iterable[tuple]
) -> Iterator:
    """Apply ``statistic`` to each (key, block) pair in a partition and flatten the results.

    Workers run garbage collection after every task, and traversing library objects takes
    longer than a short pass. Those objects are frozen once so that later collections skip them.

    The C allocator returns freed memory to the OS unless a larger allocation was freed before.
    Freeing one large buffer up front lets temporary arrays reuse memory and avoid page faults.
    """
    np.empty(REUSED_BYTES, np.uint8)
    if len(gc.get_objects()) > LIBRARY_OBJECT_THRESHOLD:
        gc.collect()
        gc.freeze()
    return chain.from_iterable(map(statistic, pairs))


def map_block_runs(
    statistic: Callable[[tuple], Iterable], pairs: Iterable[tuple]
) -> Iterator:
    """Like :func:`map_blocks`, but chain consecutive blocks with the same key into one iterator."""
    chained_pairs = (
        (key, chain.from_iterable(block for _, block in group))
        for key, group in groupby(pairs, lambda pair: pair[0])
    )
    return map_blocks(statistic, chained_pairs)


def map_groups(
    function: Callable[[Batches], Batches], key: str, batches: Batches
) -> Batches:
    """Stream each group through ``function``. The partition must be sorted by ``key``."""
    slices = (
        batch.slice(indices[0], len(indices))
        for batch in batches
        for indices in group_indices_by_value(batch[key].to_numpy()).values()
    )
    groups = groupby(slices, lambda batch_slice: batch_slice[key][0].as_py())
    results = chain.from_iterable(function(group) for _, group in groups)
    return buffer_output(results, lambda batch: batch.nbytes)
