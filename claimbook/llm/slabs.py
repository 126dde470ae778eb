"""NumPy views of Arrow string arrays, in chunks (slabs) sized independently of the batch and its longest text."""

import ctypes
import re
import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLAB_BYTES = 1 << 17
SLAB_ROWS = 1 << 10

_CHARACTER_START = re.compile(rb"[^\x80-\xbf]")


class Slab(NamedTuple):
    """A chunk of UTF-8 bytes from consecutive texts. The first and last texts may be partial."""

    rows: slice
    data: np.ndarray
    # Start offset of each text in ``data``, followed by the end offset of the last.
    offsets: np.ndarray
    # Number of leading bytes that overlap with the previous slab.
    lead: int

    def row_of_bytes(self) -> np.ndarray:
        """Return the slab-relative row index of each byte."""
        return np.repeat(
            np.arange(len(self.offsets) - 1, dtype=np.uint32), np.diff(self.offsets)
        )

    def starts_character(self) -> np.ndarray:
        """Return a boolean mask of the bytes that start a UTF-8 character."""
        return self.data & 0xC0 != 0x80


class CharacterTable:
    """Lookup table from characters to positive numbers, computed lazily and cached for each distinct character."""

    def __init__(self, map_char: Callable[[str], int], dtype: type) -> None:
        self._function = map_char
        self._values = np.zeros(0x110000, dtype)

    def translate(self, slab: Slab) -> np.ndarray:
        """Return the mapped value of each character in the slab."""
        code_points = np.frombuffer(str(slab.data, "utf-8").encode("utf-32-le"), "<u4")
        values = self._values.take(code_points)
        if values.all():
            return values
        uncached = np.unique(code_points[values == 0])
        self._values[uncached] = [
            self._function(chr(code_point)) for code_point in uncached
        ]
        return self._values.take(code_points)


def slabs(
    texts: pa.Array,
    target_bytes: int | None = None,
    context: int = 0,
    border: re.Pattern = _CHARACTER_START,
) -> Iterator[Slab]:
    """Split texts into slabs of about ``target_bytes`` bytes, at the end of a text or where ``border`` matches.

    A slab that starts mid-text overlaps the previous one by the whole characters in the preceding ``context`` bytes.
    Null and empty texts have no bytes and may not appear in any slab.
    """
    data, offsets = buffers(texts)
    start = offsets[0]
    while start < offsets[-1]:
        start_row = np.searchsorted(offsets, start, "right") - 1
        target_end = min(
            start + (target_bytes or SLAB_BYTES),
            offsets[min(start_row + SLAB_ROWS, len(texts))],
        )
        end_row = np.searchsorted(offsets, target_end)
        boundary_match = border.search(data, target_end, offsets[end_row])
        end = boundary_match.start() if boundary_match else offsets[end_row]
        context_start = _CHARACTER_START.search(
            data, max(start - context, offsets[start_row])
        ).start()
        slab_offsets = (
            offsets[start_row : end_row + 1].clip(context_start, end) - context_start
        )
        yield Slab(
            slice(start_row, end_row),
            data[context_start:end],
            slab_offsets,
            start - context_start,
        )
        start = end


def split_batches_by_size(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``max_bytes`` bytes in a string or binary column, or a single row.

    After the last batch, memory freed by the task is released to the OS.
    """
    for batch in batches:
        _, offsets = buffers(batch[column])
        start_row = 0
        while start_row < len(batch):
            end_row = max(
                start_row + 1,
                np.searchsorted(offsets, offsets[start_row] + max_bytes, "right") - 1,
            )
            yield batch.slice(start_row, end_row - start_row)
            start_row = end_row
    release_memory()


def release_memory() -> None:
    """Release freed memory to the OS. Reused workers would otherwise hold their peak memory while the JVM needs it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary())
    if values.null_count:
        values = values.fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ``items`` in a zero-copy Arrow binary array, split at ``offsets`` given in elements rather than bytes."""
    byte_offsets = (offsets * items.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(items)],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
