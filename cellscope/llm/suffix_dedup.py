"""Removing byte strings that an earlier document has too, found by deep-shallow suffix sorting.

Suffixes that may repeat are sorted in groups that share an anchor (see ``repeats``). A
multikey sort orders them by their first bytes, eight at a time, down to a shallow depth. Those still equal
go into blind tries, which keep only the places where suffixes part: each trie
compares its suffixes with one of them, and parts them by where and how they first differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.llm import repeats
from cellscope.llm import text as tx

SHALLOW = 16


def _ties(group: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Part each group by a letter; returns new groups, in sorted order, and their sizes at each member."""
    order = np.lexsort((letter, group))
    new = np.ones(len(order), bool)
    new[1:] = (group[order][1:] != group[order][:-1]) | (letter[order][1:] != letter[order][:-1])
    parted = np.empty(len(order), np.int64)
    parted[order] = np.cumsum(new) - 1
    return parted, np.bincount(parted)[parted] if len(order) else parted


def sort_classes(letters: np.ndarray, starts: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """Number suffixes so that those of a group that agree in ``length`` bytes share a number."""
    found = np.arange(len(starts)) + len(starts)
    alive, depth = np.arange(len(starts)), 0
    while depth < min(SHALLOW, length) and len(alive):
        width = min(8, length - depth)
        letter = np.zeros(len(alive), tx.U)
        for i in range(width):
            letter = letter << tx.U(8) | letters[starts[alive] + depth + i].astype(tx.U)
        group, size = _ties(group, letter)
        alive, group, depth = alive[size > 1], group[size > 1], depth + width
    while len(alive):
        _, first, member = np.unique(group, return_index=True, return_inverse=True)
        leader = alive[first][member]
        parts = np.full(len(alive), length, np.int64)
        byte = np.zeros(len(alive), np.int64)
        for i in range(length - 1, depth - 1, -1):
            other = letters[starts[alive] + i]
            differs = other != letters[starts[leader] + i]
            parts[differs], byte[differs] = i, other[differs]
        same = parts == length
        found[alive[same]] = leader[same]
        alive, member, parts, byte = (x[~same] for x in (alive, member, parts, byte))
        group, size = _ties(member, parts * 256 + byte)
        alive, group = alive[size > 1], group[size > 1]
    return found


RESULT = "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"


def remove_repeated_bytes(docs: DataFrame, length: int = 50, anchor: int = 20) -> DataFrame:
    """Cut every byte out of each text that lies in ``length`` bytes which a document with a smaller id has too.

    Returns ``doc_id, kept, n_bytes, n_removed, n_spans``; ``kept`` holds the bytes that are left,
    which may part a character. A null text counts as empty. Rows without a ``doc_id`` stay whole.
    Rows that share one count as the same document, and each loses what repeats in either.
    """
    windows = repeats.Windows(length, anchor, words=False, across=True)
    found = repeats.find_repeats(docs, windows, sort_classes)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in tx.text_slices(batch.column("text")):
                texts = len(offsets) - 1
                gone = repeats.covered(batch.column("found").slice(row, texts), offsets, length)
                sums = np.concatenate([[0], np.cumsum(gone)])
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                firsts = offsets[:-1][np.diff(offsets) > 0]
                begins[firsts] = gone[firsts]
                spans = np.concatenate([[0], np.cumsum(begins)])
                kept = tx.strings(data[~gone], offsets - sums[offsets], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, texts), kept]
                    + [pa.array(np.diff(x)) for x in (offsets, sums[offsets], spans[offsets])],
                    names=[f.split()[0] for f in RESULT.split(", ")],
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.join(found, "doc_id", "left").mapInArrow(cut, RESULT)
