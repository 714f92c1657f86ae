"""Finding the stretches of text that a corpus holds more than once, however long or frequent they are.

A window is ``length`` units (words or bytes) in a row; it is repeated if an earlier text
has the same window. Windows are not shuffled one by one:

1. Each window is filed under its smallest anchor, a run of ``anchor`` units. Neighbouring
   windows mostly share one, so they travel together as a stretch of which only
   fingerprints are sent. Equal windows always have equal anchors.
2. Of equal stretches all but the first are repeats. A stretch whose anchor no other
   stretch has holds no repeat.
3. The rest share part of their text with another stretch. Their texts are gathered by anchor, and an
   index over their suffixes (given by the caller) tells which windows are equal.

A frequent passage never meets in one task: batches settle their own repeats
before the shuffle, and groups with many different stretches are split by whole windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.llm import text as tx
from cellscope.session import job_dir

# In one batch, an anchor with more different stretches than this is settled by whole windows.
CROWD = 16
STRETCH = "key long, span long, doc_id long, at int, size int, state int"
OPEN, REPEAT, UNCLEAR, MARKER = range(4)

# Takes the letters of all suffixes, where each suffix starts and its group; returns equal
# numbers for suffixes of a group that agree in the first ``length`` letters.
Index = Callable[[np.ndarray, np.ndarray, np.ndarray, int], np.ndarray]


@dataclass(frozen=True)
class Windows:
    """What a window is: ``across`` counts only repeats of what another document has."""

    length: int
    anchor: int
    words: bool
    across: bool

    def letters(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The units of each text as codes, and where each text begins in them."""
        if not self.words:
            return data, offsets
        starts, ends, firsts = tx.words(data, offsets)
        return tx.word_codes(data, starts, ends), firsts


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - width + span], values[width - span :]) if span < width else values


def _stretches(windows: Windows, letters: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor, fingerprint, text, first window and number of windows of each stretch."""
    count = len(letters) - windows.length + 1
    if count <= 0:
        return (np.zeros(0, tx.U), np.zeros(0, tx.U), *[np.zeros(0, np.int64)] * 3)
    marks = tx.Fingerprints(letters if windows.words else tx.BYTE_CODES[letters])
    anchors = marks.runs(windows.anchor)
    least = _smallest(anchors, windows.length - windows.anchor + 1)[:count]
    owner = tx.owners(firsts)
    new = np.ones(count, bool)
    new[1:] = (least[1:] != least[:-1]) | (owner[1:count] != owner[: count - 1])
    if not windows.across:
        # A window that loses its anchor and finds an equal one further on begins a stretch of its own, so that text
        # that repeats itself without a break is more than one stretch.
        new[1:] |= anchors[: count - 1] == least[:-1]
    starts = np.flatnonzero(new)
    ends = np.minimum(np.append(starts[1:], count), firsts[owner[starts] + 1] - windows.length + 1)
    starts, ends = starts[ends > starts], ends[ends > starts]
    texts = owner[starts]
    return least[starts], marks.of(starts, ends + windows.length - 1), texts, starts - firsts[texts], ends - starts


def _sift(key: np.ndarray, span: np.ndarray, doc: np.ndarray, at: np.ndarray, across: bool) -> tuple[np.ndarray, ...]:
    """Which stretches repeat an earlier one, and how many different ones have the same anchor."""
    order = np.lexsort((at, doc, span, key))
    k, s, d, a = key[order], span[order], doc[order], at[order]
    new_key, new_span = np.ones(len(k), bool), np.ones(len(k), bool)
    new_key[1:] = k[1:] != k[:-1]
    new_span[1:] = new_key[1:] | (s[1:] != s[:-1])
    first = np.maximum.accumulate(np.where(new_span, np.arange(len(k)), 0))
    group = np.cumsum(new_key) - 1
    repeat, others = np.zeros(len(k), bool), np.zeros(len(k), np.int64)
    repeat[order] = (d != d[first]) | ((a != a[first]) & (not across))
    others[order] = np.bincount(group, new_span).astype(np.int64)[group] if len(k) else 0
    return repeat, others


def _columns(names: str, *columns: np.ndarray) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [f.split() for f in names.split(", ")]
    arrays = [
        c if isinstance(c, pa.Array) else pa.array(c.view(np.int64) if c.dtype == tx.U else c).cast(kinds[kind])
        for (_, kind), c in zip(fields, columns)
    ]
    return pa.RecordBatch.from_arrays(arrays, names=[name for name, _ in fields])


def _file_stretches(windows: Windows) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            parts = []
            for row, data, offsets in tx.text_slices(batch.column("text")):
                key, span, texts, at, size = _stretches(windows, *windows.letters(data, offsets))
                parts.append((key, span, ids[row + texts], at, size))
            if not parts:
                continue
            key, span, doc, at, size = (np.concatenate(c) for c in zip(*parts))
            repeat, others = _sift(key, span, doc, at, windows.across)
            crowd = others > CROWD
            state = np.where(repeat, REPEAT, np.where(crowd, UNCLEAR, OPEN))
            # What is settled here goes to any task; a marker tells the others that the anchor is shared.
            spread = tx.mix(span + at.astype(tx.U) * tx.U(31) + doc.astype(tx.U))
            marked = np.unique(key[crowd])
            none = np.zeros(len(marked), np.int64)
            # Its anchor goes along in place of the fingerprint.
            span = np.where(state == UNCLEAR, key, span)
            yield _columns(STRETCH, np.where(state == OPEN, key, spread), span, doc, at, size, state)
            yield _columns(STRETCH, marked, tx.mix(marked), none, none, none, none + MARKER)

    return run


def _settle(windows: Windows) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tx.whole_groups(batches, "key"):
            key, span, doc, at, size, state = (table.column(n).to_numpy() for n in table.column_names)
            filed = (state == OPEN) | (state == MARKER)
            repeat, others = _sift(key[filed], span[filed], doc[filed], at[filed], windows.across)
            key, state = np.where(state == UNCLEAR, span, key), state.copy()
            state[filed] = np.where(
                state[filed] == MARKER, MARKER, np.where(repeat, REPEAT, np.where(others > 1, UNCLEAR, OPEN))
            )
            kept = (state == REPEAT) | (state == UNCLEAR)
            yield _columns(STRETCH, *(c[kept] for c in (key, span, doc, at, size, state)))

    return run


TEXTS = "key long, doc_id long, at int, size int, stretch binary"


def _cut_out(windows: Windows, index: Index) -> Callable:
    """The text of each unclear stretch; of large groups, every window on its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("found")
            rows = np.repeat(np.arange(len(found)), found.value_lengths().to_numpy())
            key, at, size, large = (found.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(4))
            ids = batch.column("doc_id").to_numpy()
            for row, data, offsets in tx.text_slices(batch.column("text")):
                starts, ends, firsts = tx.words(data, offsets) if windows.words else (None, None, offsets)
                mine = slice(*np.searchsorted(rows, [row, row + len(offsets) - 1]))
                begin = firsts[rows[mine] - row] + at[mine]
                k, n, doc, a = key[mine], size[mine], ids[rows[mine]], at[mine]
                if (split := large[mine]).any():
                    each = np.where(split, n, 1)
                    step = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
                    k, n, doc, a, begin, split = (np.repeat(c, each) for c in (k, n, doc, a, begin, split))
                    begin, a, n = begin + step, a + step, np.where(split, 1, n)
                end = begin + n + windows.length - 1
                low, high = (starts[begin], ends[end - 1]) if windows.words else (begin, end)
                if split.any():
                    # Of words, only the words count and not the white space between them.
                    codes = tx.word_codes(data, starts, ends) if windows.words else tx.BYTE_CODES[data]
                    k = np.where(split, tx.Fingerprints(codes).of(begin, end).view(np.int64), k)
                    # A window that this piece of the corpus has earlier is settled now: it goes as its own repeat.
                    repeat, _ = _sift(k, k, doc, a, windows.across)
                    gone = repeat & split
                    yield _columns(TEXTS, tx.mix(k[gone].view(tx.U) + a[gone].astype(tx.U) + doc[gone].astype(tx.U)), doc[gone], a[gone], n[gone], pa.nulls(int(gone.sum()), pa.binary()))
                    k, doc, a, n, low, high = (c[~gone] for c in (k, doc, a, n, low, high))
                bounds = np.concatenate([[0], np.cumsum(high - low)])
                take = np.arange(bounds[-1]) + np.repeat(low - bounds[:-1], high - low)
                texts = pa.Array.from_buffers(
                    pa.binary(), len(k), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data[take])]
                )
                yield _columns(TEXTS, k, doc, a, n, texts)

    return run


def _compare(windows: Windows, index: Index) -> Callable:
    """Windows that an earlier one of their group equals."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tx.whole_groups(batches, "key", 100_000):
            known = table.column("stretch").is_null().to_numpy()
            if known.any():
                yield _columns("doc_id long, at int, size int", *(table.column(c).to_numpy()[known] for c in ("doc_id", "at", "size")))
                table = table.filter(pa.array(~known))
            if not len(table):
                continue
            key, doc, at, size = (table.column(c).to_numpy() for c in ("key", "doc_id", "at", "size"))
            texts = table.column("stretch").combine_chunks()
            _, bounds, data = texts.buffers()
            bounds = np.frombuffer(bounds, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
            letters, firsts = windows.letters(np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0])
            row = np.repeat(np.arange(len(size)), size)
            step = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
            same = index(letters, firsts[row] + step, np.unique(key, return_inverse=True)[1][row], windows.length)
            repeat, _ = _sift(same, same, doc[row], at[row] + step, windows.across)
            yield _columns("doc_id long, at int, size int", doc[row][repeat], (at[row] + step)[repeat], np.ones(repeat.sum(), np.int64))

    return run


def find_repeats(docs: DataFrame, windows: Windows, index: Index, group_limit: int = 50_000) -> DataFrame:
    """Per text with repeated windows: ``doc_id`` and ``found``, an array of ``(at, size)``.

    Each entry stands for ``size`` windows from unit ``at`` on; entries may overlap. Takes
    ``doc_id`` and ``text``. Rows without an id or text have no repeats and cause none. Anchors
    with more than ``group_limit`` unclear stretches are compared by whole windows.
    """
    spark, docs = docs.sparkSession, docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    folder = job_dir(spark, "repeats")
    (
        docs.filter("doc_id is not null and text is not null")
        .mapInArrow(tx.frees_memory(_file_stretches(windows)), STRETCH)
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(tx.frees_memory(_settle(windows)), STRETCH)
        .drop("span")
        .write.parquet(f"{folder}/stretches")
    )
    stretches = spark.read.parquet(f"{folder}/stretches")
    unclear = stretches.filter(F.col("state") == UNCLEAR)
    large = unclear.groupBy("key").count().filter(F.col("count") > group_limit).select("key", F.lit(True).alias("large"))
    wanted = (
        unclear.join(large, "key", "left")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("key", "at", "size", F.coalesce("large", F.lit(False)).alias("large"))).alias("found"))
    )
    compared = (
        docs.join(wanted, "doc_id")
        .mapInArrow(tx.frees_memory(_cut_out(windows, index)), TEXTS)
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(tx.frees_memory(_compare(windows, index)), "doc_id long, at int, size int")
    )
    return (
        stretches.filter(F.col("state") == REPEAT)
        .select("doc_id", "at", "size")
        .union(compared)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("at", "size")).alias("found"))
    )


def covered(found: pa.Array, firsts: np.ndarray, length: int) -> np.ndarray:
    """Which units the windows listed for each text cover; ``firsts`` tells where each text begins."""
    lengths = found.value_lengths().fill_null(0).to_numpy()
    rows = np.repeat(np.arange(len(found)), lengths)
    at, size = (found.flatten().field(i).to_numpy() for i in range(2))
    begin = np.minimum(firsts[rows] + at, firsts[rows + 1])
    change = np.zeros(firsts[-1] + 1, np.int64)
    np.add.at(change, begin, 1)
    np.add.at(change, np.minimum(begin + size + length - 1, firsts[rows + 1]), -1)
    return np.cumsum(change[:-1]) > 0
