"""Rebatch a task's Arrow batches, which Spark splits by row count, into the units that an operator processes."""

import tempfile
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillscope.llm.arrays import lengths_to_offsets, run_offsets

Batches = Iterable[pa.RecordBatch]

_SPOOL_MEMORY_BYTES = 16 << 20


def rebatch_by_size(batches: Batches, target_bytes: int) -> Iterator[pa.RecordBatch]:
    """Yield non-empty batches of about ``target_bytes``. Rows are never split, so a batch may overshoot by one row."""
    buffered, remaining_bytes = [], target_bytes
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            sum(_row_bytes(column) for column in batch.columns)
        )
        start = 0
        while (
            end := int(
                np.searchsorted(byte_offsets, byte_offsets[start] + remaining_bytes)
            )
        ) <= batch.num_rows:
            buffered.append(batch.slice(start, end - start))
            start, remaining_bytes = end, target_bytes
            yield _flush_batches(buffered)
        if start < batch.num_rows:
            buffered.append(batch.slice(start))
            remaining_bytes -= byte_offsets[-1] - byte_offsets[start]
    if buffered:
        yield _flush_batches(buffered)


def rebatch_by_group(
    batches: Batches, keys: Sequence[str], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by integer keys like :func:`rebatch_by_size`, without splitting a group across batches.

    The caller must ensure that group sizes are bounded.
    """
    buffered = []
    for batch in rebatch_by_size(batches, target_bytes):
        last_group_start = int(group_offsets(batch, keys)[-2])
        if last_group_start:
            buffered.append(batch.slice(0, last_group_start))
        if buffered and any(
            buffered[-1][key][-1].as_py() != batch[key][-1].as_py() for key in keys
        ):
            yield _flush_batches(buffered)
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield _flush_batches(buffered)


def group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the offsets of the groups of consecutive rows with equal integer keys."""
    null_masks = (
        batch[key].is_null().to_numpy(zero_copy_only=False)
        for key in keys
        if batch[key].null_count
    )
    return run_offsets(
        *(batch[key].fill_null(0).to_numpy() for key in keys), *null_masks
    )


def spool_batches(
    batches: Batches, memory_budget: int = _SPOOL_MEMORY_BYTES
) -> Iterator[pa.RecordBatch]:
    """Buffer all batches before yielding any, spilling to a temporary file after ``memory_budget`` bytes."""
    buffered, spilled = deque(), []
    with tempfile.TemporaryFile() as spill_file:
        for batch in batches:
            if memory_budget > 0:
                buffered.append(batch)
                memory_budget -= batch.get_total_buffer_size()
            else:
                spilled.append((spill_file.write(batch.serialize()), batch.schema))
        while buffered:
            yield buffered.popleft()
        spill_file.seek(0)
        for size, schema in spilled:
            yield pa.ipc.read_record_batch(pa.py_buffer(spill_file.read(size)), schema)


def reads_first(task: Callable[..., Batches]) -> Callable[..., Batches]:
    """Decorate a generator with large output so that it consumes all its input before yielding anything.

    Input and output share one socket. A worker that writes megabytes while its unread input fills that socket
    can deadlock. If the input is smaller than the output, pass the input through :func:`spool_batches` instead.
    """

    @wraps(task)
    def wrapper(*args) -> Batches:
        return spool_batches(task(*args))

    return wrapper


def release_memory() -> None:
    """Release unused memory to the OS from both Arrow's pool and the C allocator, which numpy uses."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def releases_memory(task: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Decorate a memory-intensive generator to release unused memory when it finishes.

    Spark keeps idle Python workers alive, and each would otherwise retain its peak memory.
    """

    @wraps(task)
    def wrapper(*args) -> Iterator:
        yield from task(*args)
        release_memory()

    return wrapper


def _flush_batches(buffered: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate the buffered slices and clear the list, so that their parent batches can be freed."""
    combined = pa.concat_batches(buffered)
    buffered.clear()
    pa.default_memory_pool().release_unused()
    return combined


def _row_bytes(column: pa.Array) -> np.ndarray:
    # Spark sends empty arrays without offsets, so reading their offsets returns garbage.
    if not len(column):
        return np.zeros(0, np.int64)
    if pa.types.is_list(column.type):
        return (
            np.diff(
                lengths_to_offsets(_row_bytes(column.values))[column.offsets.to_numpy()]
            )
            + 4
        )
    if pa.types.is_struct(column.type):
        return sum(map(_row_bytes, column.flatten()), np.ones(len(column), np.int64))
    if column.type in (pa.string(), pa.binary(), pa.large_string(), pa.large_binary()):
        return pc.binary_length(column).fill_null(0).to_numpy() + 4
    return np.full(len(column), 8)
