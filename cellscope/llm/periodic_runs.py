"""Stretches of words that repeat with a fixed period, found by recompression.

The words of a batch of texts are compressed in rounds: first each block of one repeated
symbol becomes a symbol, then each pair of a "left" symbol and the "right" one after it. Equal
stretches are compressed alike except at their ends, so two places are compared by climbing
while their symbols agree and descending where they part: a few steps per round, however
long the match.

A run with period q and at least k repeats matches itself, shifted by q, over (k - 1) * q
words. So comparing only every (k - 1) * q-th word with the one q further on meets every run;
for all periods together these are about n log n / (k - 1) places.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from cellscope.llm import text as tx

# Places compared at a time, so that a long text needs no long list of them.
PLACES = 1 << 21
RUN = StructType().add("start", LongType()).add("length", LongType()).add("period", LongType())


@dataclass
class Level:
    """The symbols after one round, and which symbols of the round before each one stands for."""

    symbols: np.ndarray
    first: np.ndarray
    parent: np.ndarray
    blocks: bool


def _named(symbols: np.ndarray, heads: np.ndarray, joined: np.ndarray, detail: np.ndarray, fresh: int):
    """The heads' symbols, where those that join others get a number for symbol and detail."""
    out = symbols[heads]
    key = out[joined] * np.int64(detail.max(initial=0) + 1) + detail
    kinds, number = np.unique(key, return_inverse=True)
    out[joined] = fresh + number
    return out, fresh + len(kinds)


def grammar(symbols: np.ndarray) -> list[Level]:
    """All rounds over the symbols. Negative ones are walls: each occurs once and never joins another."""
    levels = [Level(symbols, np.arange(len(symbols) + 1), np.arange(len(symbols)), False)]
    fresh = int(symbols.max(initial=0)) + 1
    turn = 0
    while ((symbols[1:] >= 0) & (symbols[:-1] >= 0)).any():
        starts = np.ones(len(symbols), bool)
        blocks = bool((symbols[1:] == symbols[:-1]).any())
        if blocks:
            starts[1:] = symbols[1:] != symbols[:-1]
            first = np.append(np.flatnonzero(starts), len(symbols))
            size = np.diff(first)
            joined = size > 1
            detail = size[joined]
        else:
            turn += 1
            left = (tx.mix(symbols.astype(tx.U) + tx.mix(np.array([turn], tx.U))) & tx.U(1)).astype(bool)
            free = symbols >= 0
            pair = left[:-1] & ~left[1:] & free[:-1] & free[1:]
            other = ~left[:-1] & left[1:] & free[:-1] & free[1:]
            pair = pair if pair.sum() >= other.sum() else other
            if not pair.any():
                continue
            starts[1:] = ~pair
            first = np.append(np.flatnonzero(starts), len(symbols))
            joined = np.diff(first) > 1
            detail = symbols[first[:-1][joined] + 1]
        symbols, fresh = _named(symbols, first[:-1], joined, detail, fresh)
        levels.append(Level(symbols, first, np.cumsum(starts) - 1, blocks))
    return levels


def extension(levels: list[Level], left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
    """How many words agree from ``left`` and ``right`` on, both included; ``step`` is 1 or -1."""
    a, b = left.copy(), right.copy()
    parted = np.zeros(len(a), np.int64)
    open_ = np.arange(len(a))
    depth = 0
    while True:
        x, y = a[open_], b[open_]
        same = levels[depth].symbols[x] == levels[depth].symbols[y]
        parted[open_[~same]] = depth
        open_, x, y = open_[same], x[same], y[same]
        if not len(open_):
            break
        above = levels[depth + 1]
        p, q = above.parent[x], above.parent[y]
        rest_x = above.first[p + 1] - x if step > 0 else x - above.first[p] + 1
        rest_y = above.first[q + 1] - y if step > 0 else y - above.first[q] + 1
        whole = (rest_x == above.first[p + 1] - above.first[p]) & (rest_y == above.first[q + 1] - above.first[q])
        # What is left of one symbol above agrees with what is left of the other, up to the shorter.
        move = np.where(whole, 0, np.minimum(rest_x, rest_y)) * step
        x, y = x + move, y + move
        level_here = ~whole & (rest_x != rest_y)
        a[open_[level_here]], b[open_[level_here]] = x[level_here], y[level_here]
        parted[open_[level_here]] = depth
        climb = ~level_here
        open_ = open_[climb]
        a[open_], b[open_] = above.parent[x[climb]], above.parent[y[climb]]
        depth += 1
    for depth in range(int(parted.max(initial=0)), 0, -1):
        here = np.flatnonzero(parted >= depth)
        level, below = levels[depth], levels[depth - 1].symbols
        p, q = a[here], b[here]
        x = level.first[p] if step > 0 else level.first[p + 1] - 1
        y = level.first[q] if step > 0 else level.first[q + 1] - 1
        shared = np.minimum(np.diff(level.first)[p], np.diff(level.first)[q]) if level.blocks else 1
        move = np.where(below[x] == below[y], shared, 0) * step
        a[here], b[here] = x + move, y + move
    return np.abs(a - left)


def _matches(words: np.ndarray, owner: np.ndarray, longest: int, repeats: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the grids where a word equals the one a period further on, and the periods."""
    periods = np.arange(1, longest // repeats + 1)
    counts = np.maximum(len(words) - periods, 0) // (periods * (repeats - 1)) + 1
    ends = np.cumsum(counts)
    low = 0
    while low < len(periods):
        done = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, done + PLACES, "right")))
        period = np.repeat(periods[low:high], counts[low:high])
        number = np.arange(len(period)) - np.repeat(ends[low:high] - counts[low:high] - done, counts[low:high])
        place = number * period * (repeats - 1)
        inside = place + period < len(words)
        place, period = place[inside], period[inside]
        found = (words[place] == words[place + period]) & (owner[place] == owner[place + period]) & (words[place] >= 0)
        yield place[found], period[found]
        low = high


def find(words: np.ndarray, firsts: np.ndarray, repeats: int = 4, least: int = 6) -> tuple[np.ndarray, ...]:
    """Text, start, length and period of all runs, in that order of texts, starts and periods.

    ``words`` holds a number per word, ``firsts`` the first word of each text and the end.
    """
    texts = len(firsts) - 1
    walled = np.insert(words.astype(np.int64), firsts, -1 - np.arange(texts + 1))
    owner = np.repeat(np.arange(texts + 1), np.append(np.diff(firsts) + 1, 1))
    levels = grammar(walled)
    starts, ends, periods = ([np.zeros(0, np.int64)] for _ in range(3))
    for place, period in _matches(walled, owner, int(np.diff(firsts).max(initial=0)), repeats):
        end = place + period + extension(levels, place, place + period, 1)
        start = place - extension(levels, place - 1, place + period - 1, -1)
        long = end - start >= np.maximum(least, repeats * period)
        starts.append(start[long])
        ends.append(end[long])
        periods.append(period[long])
    start, end, period = (np.concatenate(c) for c in (starts, ends, periods))
    # A multiple of a run's period gives the same start and end; the least one counts.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[new], end[new], period[new]
    text = owner[start]
    order = np.lexsort((period, start))
    return text[order], (start - text - 1 - firsts[text])[order], (end - start)[order], period[order]


def word_numbers(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A number per word, equal for equal words only."""
    bounds = np.concatenate([[0], np.cumsum(ends - starts)])
    letters = data[~tx.SEPARATOR[data]]
    column = pa.Array.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(letters))]
    )
    return column.dictionary_encode().indices.to_numpy()


def joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, firsts: np.ndarray) -> pa.Array:
    """The words of each text with one space between them."""
    sizes = ends - starts + 1
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    take = np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)
    out = np.where(take < np.repeat(ends, sizes), data[np.minimum(take, max(len(data) - 1, 0))], 32).astype(np.uint8)
    full = np.diff(firsts) > 0
    keep = np.ones(len(out), bool)
    keep[bounds[firsts[1:][full]] - 1] = False
    cuts = bounds[firsts] - np.concatenate([[0], np.cumsum(full)])
    return tx.strings(out[keep], cuts)


def collapse_runs(docs: DataFrame, repeats: int = 4, least: int = 6) -> DataFrame:
    """Find the runs of each ``text`` and keep only the first period of each.

    A run is a stretch of words that repeats with some least period, at least ``repeats`` times over and
    ``least`` words long, and goes no further on either side. Adds ``n_words``; ``runs``, an array of
    ``(start, length, period)`` in words, by start and period; and ``collapsed``, the words that no run holds
    after its first period, joined by one space. A null text counts as empty and gives no runs and an empty
    ``collapsed``. Each row stands for itself, so repeated ids and rows do not matter; columns that have the names
    of the added ones are replaced.
    """
    added = ["n_words", "runs", "collapsed"]
    names = [c for c in docs.columns if c not in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in tx.text_slices(batch.column("text")):
                starts, ends, firsts = tx.words(data, offsets)
                text, start, length, period = find(word_numbers(data, starts, ends), firsts, repeats, least)
                change = np.zeros(len(starts) + 1, np.int64)
                np.add.at(change, firsts[text] + start + period, 1)
                np.add.at(change, firsts[text] + start + length, -1)
                kept = np.cumsum(change[:-1]) == 0
                left = np.concatenate([[0], np.cumsum(kept)])[firsts]
                runs = pa.StructArray.from_arrays([pa.array(c) for c in (start, length, period)], names=RUN.names)
                bounds = np.searchsorted(text, np.arange(len(offsets)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(n).slice(row, len(offsets) - 1) for n in names]
                    + [
                        pa.array(np.diff(firsts)),
                        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs),
                        joined(data, starts[kept], ends[kept], left),
                    ],
                    names=names + added,
                )

    schema = StructType([docs.schema[n] for n in names])
    schema = schema.add("n_words", LongType()).add("runs", ArrayType(RUN)).add("collapsed", StringType())
    return docs.mapInArrow(run, schema)
