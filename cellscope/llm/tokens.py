"""Token ids of whole texts, made by encoding each distinct piece of text once.

Byte-level tokenizers never join text across a change from other characters to white space. So texts are cut
there, and each distinct piece (mostly a word and the space before it) is encoded once per worker.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructType

from cellscope.llm import text as tx

# White space beyond ASCII, in UTF-8: next line, no-break space, ogham mark, general punctuation spaces, separators, ideographic.
WIDE_SPACE = re.compile(
    rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80"
)
MOST_PIECES = 4_000_000
_encoders: dict[str, "Encoder"] = {}


class Encoder:
    """A tokenizer with the ids of all pieces seen so far; it forgets them when they become too many."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        # Fingerprints of the known pieces in ascending order, and the number of each.
        self.codes, self.numbers = np.zeros(0, tx.U), np.zeros(0, np.int64)
        self.ids, self.ends = np.zeros(1 << 20, np.uint32), np.zeros(1 << 18, np.int64)

    def _learn(self, codes: np.ndarray, pieces: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        first = len(self.codes)
        at = int(self.ends[first])
        ends = at + np.cumsum([len(ids) for ids in found])
        while ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while first + len(found) + 1 > len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        self.ids[at : ends[-1]] = np.fromiter(chain.from_iterable(found), np.uint32, int(ends[-1]) - at)
        self.ends[first + 1 : first + 1 + len(found)] = ends
        codes = np.concatenate([self.codes, codes])
        order = np.argsort(codes, kind="stable")
        self.codes = codes[order]
        self.numbers = np.concatenate([self.numbers, np.arange(first, first + len(found))])[order]

    def pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the pieces of all texts, and the first piece of each text."""
        if len(self.codes) > MOST_PIECES:
            self.forget()
        gap = tx.SEPARATOR[data]
        cut = np.zeros(len(data), bool)
        cut[1:] = gap[1:] & ~gap[:-1]
        raw = data.tobytes()
        for match in WIDE_SPACE.finditer(raw):
            text = np.searchsorted(offsets, match.start(), "right") - 1
            cut[offsets[text] : offsets[text + 1]] = False
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        codes = tx.Fingerprints(tx.BYTE_CODES[data]).of(starts, ends)
        distinct, first, which = np.unique(codes, return_index=True, return_inverse=True)
        new = np.ones(len(distinct), bool)
        if len(self.codes):
            at = np.minimum(np.searchsorted(self.codes, distinct), len(self.codes) - 1)
            new = self.codes[at] != distinct
        if new.any():
            texts = [raw[a:b].decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())]
            self._learn(distinct[new], texts)
        numbers = self.numbers[np.searchsorted(self.codes, distinct)]
        return numbers[which], np.searchsorted(starts, offsets)


def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def encode(column: pa.Array, path: str, end_id: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, ids and their bounds, for consecutive pieces of the column; every text ends with ``end_id``."""
    own = encoder(path)
    for row, data, offsets in tx.text_slices(column, 1 << 22):
        numbers, firsts = own.pieces(data, offsets)
        low, high = own.ends[numbers], own.ends[numbers + 1]
        ends = np.concatenate([[0], np.cumsum(high - low)])
        bounds = ends[firsts] + np.arange(len(firsts))
        ids = np.full(bounds[-1], end_id, np.uint32)
        take = np.arange(ends[-1]) + np.repeat(low - ends[:-1], high - low)
        inside = np.ones(len(ids), bool)
        inside[bounds[1:] - 1] = False
        ids[inside] = own.ids[take]
        yield row, ids, bounds


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Replace ``text`` by ``n_tokens``, the number of its token ids and one end mark; a null text counts as empty."""
    names = [c for c in docs.columns if c not in ("text", "n_tokens")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer)
        try:
            for batch in batches:
                counts = [np.zeros(0, np.int64)]
                for _, data, offsets in tx.text_slices(batch.column("text"), 1 << 22):
                    numbers, firsts = own.pieces(data, offsets)
                    sums = np.concatenate([[0], np.cumsum(own.ends[numbers + 1] - own.ends[numbers])])
                    counts.append(np.diff(sums[firsts]) + 1)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(n) for n in names), pa.array(np.concatenate(counts))], names=[*names, "n_tokens"]
                )
        finally:
            # The worker may go on with other work that needs the memory.
            own.forget()

    return docs.mapInArrow(tx.frees_memory(run), StructType([docs.schema[n] for n in names]).add("n_tokens", LongType()))
