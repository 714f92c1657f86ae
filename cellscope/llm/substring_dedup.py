"""Removing passages that repeat earlier text, found with partitioned suffix trees.

The suffixes that may repeat are split into groups by the smallest anchor in their first ``length`` words,
and where a group would be large, by all of these words (see ``repeats``). For each group a tree is
built from the top: the suffixes at a node part by their next words, and a suffix that is alone
ends in a leaf. The nodes that are left at full depth are the repeated passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructType

from cellscope.llm import repeats
from cellscope.llm import text as tx

EDGE = 4


def deep_nodes(letters: np.ndarray, starts: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """Number the nodes that suffixes reach at depth ``length``; a suffix that is alone gets its own number."""
    labels = tx.Fingerprints(letters)
    node = group.astype(tx.U)
    alive = np.arange(len(starts))
    reached = np.arange(len(starts)) + len(starts)
    for depth in range(0, length, EDGE):
        edge = labels.of(starts[alive] + depth, starts[alive] + min(depth + EDGE, length))
        _, child, count = np.unique(tx.mix(node) + edge, return_inverse=True, return_counts=True)
        shared = count[child] > 1
        alive, node = alive[shared], child[shared].astype(tx.U)
    reached[alive] = node
    return reached


def remove_repeats(docs: DataFrame, length: int = 20, anchor: int = 10) -> DataFrame:
    """Cut every word out of ``text`` that lies in ``length`` words which start earlier in the corpus too.

    Earlier means a smaller ``doc_id``, or the same one and an earlier place. Adds ``n_words``
    and ``n_removed``. Other columns and the white space between kept words stay. A null text stays
    null, with no words. Rows without a ``doc_id`` stay whole. Rows that share one count as the same place, and
    each loses what repeats in either.
    """
    windows = repeats.Windows(length, anchor, words=True, across=False)
    found = repeats.find_repeats(docs, windows, deep_nodes)
    added = ["n_words", "n_removed"]
    names = [c for c in docs.columns if c not in added]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, words, removed = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for row, data, offsets in tx.text_slices(batch.column("text")):
                starts, _, firsts = tx.words(data, offsets)
                gone = repeats.covered(batch.column("repeats_found").slice(row, len(offsets) - 1), firsts, length)
                # A removed word takes the white space after it along.
                change = np.zeros(len(data) + 1, np.int64)
                ends = np.minimum(np.append(starts[1:], len(data)), np.repeat(offsets[1:], np.diff(firsts)))
                change[starts[gone]] += 1
                np.add.at(change, ends[gone], -1)
                keep = np.cumsum(change[:-1]) == 0
                bounds = np.concatenate([[0], np.cumsum(keep)])[offsets]
                texts.append(tx.strings(data[keep], bounds))
                words.append(np.diff(firsts))
                removed.append(np.diff(np.concatenate([[0], np.cumsum(gone)])[firsts]))
            text = tx.with_nulls(pa.concat_arrays(texts) if texts else pa.array([], pa.string()), batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [text if n == "text" else batch.column(n) for n in names]
                + [pa.array(np.concatenate(words)), pa.array(np.concatenate(removed))],
                names=names + added,
            )

    schema = StructType([StructType().add("text", StringType())[0] if n == "text" else docs.schema[n] for n in names])
    for name in added:
        schema = schema.add(name, LongType())
    found = found.withColumnsRenamed({"doc_id": "repeats_doc_id", "found": "repeats_found"})
    joined = docs.select(*names).join(found, docs["doc_id"] == found["repeats_doc_id"], "left").drop("repeats_doc_id")
    return joined.mapInArrow(tx.frees_memory(cut), schema)
