"""Convert between Arrow batches and flat numpy arrays inside a task, in blocks of bounded size.

A ragged array is stored as a flat array and its *offsets*: row ``i`` is
``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

# Token ids in binary columns are little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")


def to_flat(
    values: pa.Array, dtype: np.dtype | type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat data and offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary())
    values = values.fill_null(b"") if values.null_count else values
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    flat = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return flat.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize


def to_binary(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat data and row offsets."""
    offsets_buffer = pa.array(offsets * flat.itemsize).cast(pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(flat))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data]
    )


def to_lists(flat: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat data and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert row lengths to offsets, starting at zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any key changes value."""
    mask = np.zeros(len(keys[0]), bool)
    mask[:1] = True
    for key in keys:
        mask[1:] |= key[1:] != key[:-1]
    return mask


def blocks(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``. A larger element gets its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each value in a string or binary array, or zero for nulls."""
    return pc.binary_length(values).fill_null(0).to_numpy()


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds up to about ``target_bytes`` bytes of ``column``."""
    for batch in batches:
        for block in blocks(byte_lengths(batch[column]), target_bytes):
            yield batch[block]


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    """Yield each row as a dict. Intended for tables in which each row is a large block."""
    for batch in batches:
        yield from (dict(zip(batch.schema.names, row)) for row in zip(*batch.columns))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of whole groups with their offsets. Rows must be sorted by numeric ``keys``."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        if batch.num_rows:
            starts = np.flatnonzero(
                run_start_mask(*(batch[key].to_numpy() for key in keys))
            )
            pending = batch[starts[-1] :]
            if len(starts) > 1:
                yield batch[: starts[-1]], starts
    if pending is not None:
        yield pending, np.array([0, pending.num_rows])


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values in place. Distinct values stay distinct."""
    values *= np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(32)
    return values


def hash_values(values: Sequence[bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each value."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Split unsigned 32-bit integers into byte planes (byte shuffle) and compress with zstd."""
    planes = numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(planes.tobytes(), 1)


def unpack_numbers(packed: pa.Scalar) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8).reshape(
        4, -1
    )
    return np.stack(planes, axis=1).view("<u4").ravel()
