"""Words, lines and fingerprints of whole batches of texts, computed on their UTF-8 bytes.

A batch is one byte array and the offsets at which its texts begin, which is how
Arrow stores a string column, so nothing is copied. Fingerprints are polynomials
over random 64-bit values, read from prefix sums: the fingerprint of any span
costs the same, however long it is.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U = np.uint64
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    x = x ^ (x >> U(30))
    x = x * U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> U(27))
    x = x * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=U) * U(_BASE))
# Only A-Z are folded, so the words of other scripts stay as they are.
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[65:91] = BYTE_CODES[97:123]
# Space, tab, line feed, vertical tab, form feed and carriage return part words.
SEPARATOR = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])

_powers = {1: np.ones(1, U), -1: np.ones(1, U)}


def _power(sign: int, n: int) -> np.ndarray:
    """The first n powers of the base, or of its inverse modulo 2**64."""
    if len(_powers[sign]) < n:
        step = U(_BASE if sign > 0 else pow(_BASE, -1, 2**64))
        _powers[sign] = np.cumprod(np.concatenate([[U(1)], np.full(max(n, 1 << 20), step)]), dtype=U)
    return _powers[sign][:n]


class Fingerprints:
    """Fingerprints of spans of a sequence of 64-bit codes."""

    def __init__(self, codes: np.ndarray):
        self.sums = np.zeros(len(codes) + 1, U)
        np.cumsum(codes * _power(1, len(codes)), out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _power(-1, len(self.sums))[starts])

    def runs(self, length: int) -> np.ndarray:
        """Fingerprints of all spans of one length, by start."""
        n = len(self.sums) - length
        if n <= 0:
            return np.zeros(0, U)
        return mix((self.sums[length:] - self.sums[:n]) * _power(-1, n))


def frees_memory(run: Callable) -> Callable:
    """Let a function over Arrow batches give its memory back at the end of each task.

    Workers serve many tasks, and without this they keep what the largest one needed.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from run(batches)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
            if trim:
                trim(0)

    return task


def text_slices(column: pa.Array, limit: int = 1 << 21) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, bytes and offsets of consecutive pieces of a string column.

    A piece holds about ``limit`` bytes, or one longer text. A null text counts as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        end = min(end, len(column))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words of all texts, and the first word of each text.

    The last array has one more entry than there are texts: words ``firsts[i]`` to
    ``firsts[i + 1]`` are those of text i.
    """
    inside = ~SEPARATOR[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def owners(firsts: np.ndarray) -> np.ndarray:
    """For each word, the text it belongs to."""
    return np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))


def word_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    return Fingerprints((FOLDED_CODES if fold_case else BYTE_CODES)[data]).of(starts, ends)


def shingles(codes: np.ndarray, firsts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of each text's runs of ``width`` words, and the text of each.

    A text of fewer words has one shingle, its whole word sequence; one without words has none.
    """
    marks = Fingerprints(codes)
    owner = owners(firsts)
    runs = marks.runs(width)
    whole = firsts[owner[: len(runs)] + 1] >= np.arange(len(runs)) + width
    counts = np.diff(firsts)
    short = np.flatnonzero((counts > 0) & (counts < width))
    found = np.concatenate([runs[whole], marks.of(firsts[short], firsts[short + 1])])
    at = np.concatenate([owner[: len(runs)][whole], short])
    order = np.argsort(at, kind="stable")
    return found[order], at[order]


def distinct_in_texts(values: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of each text, in ascending order within it."""
    order = np.lexsort((values, at))
    values, at = values[order], at[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (at[1:] != at[:-1])
    return values[new], at[new]


def whole_groups(batches: Iterator[pa.RecordBatch], column: str, rows: int = 400_000) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables of about ``rows`` rows that never part equal values of ``column``."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        keys = table.column(column).to_numpy()
        cut = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
        if cut:
            yield table.slice(0, cut)
        held = table.slice(cut).to_batches()
        count = len(table) - cut
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def strings(data: np.ndarray, bounds: np.ndarray, kind: pa.DataType = pa.string()) -> pa.Array:
    """A column of the texts that lie between the bounds."""
    return pa.Array.from_buffers(
        kind, len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    )


def with_nulls(values: pa.Array, like: pa.Array) -> pa.Array:
    """The values, but null where the other column is."""
    return pc.if_else(pc.is_valid(like), values, pa.scalar(None, values.type)) if like.null_count else values
