"""Groups of nearly equal texts, found by MinHash with tensored banding.

A text is its set of word shingles. Instead of drawing fresh minhashes for every hash table, a few short
collections of them are drawn, and each pair of collections is the key of one table: 14
collections of 3 give 91 tables of 6 hashes each for the cost of 42 hashes. Texts that
meet in a table may be alike; whether they are is decided on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.llm import text as tx
from cellscope.llm.components import connected_components
from cellscope.session import job_dir


def _sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, distinct shingles and their bounds, for consecutive pieces of the column."""
    for row, data, offsets in tx.text_slices(column):
        starts, ends, firsts = tx.words(data, offsets)
        values, at = tx.shingles(tx.word_codes(data, starts, ends, fold_case=True), firsts, width)
        values, at = tx.distinct_in_texts(values, at)
        yield row, values, np.searchsorted(at, np.arange(len(offsets)))


def _signatures(width: int, collections: int, rows: int):
    rng = np.random.default_rng(11)
    seeds = rng.integers(1, 2**63, (collections * rows, 2), dtype=np.uint64) * tx.U(2) + tx.U(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, values, bounds in _sets(batch.column("text"), width):
                size = np.diff(bounds)
                full = np.flatnonzero(size)
                begin = bounds[:-1][full]
                print_ = np.zeros((2, len(size)), tx.U)
                bands = np.zeros((len(size), collections), tx.U)
                if len(full):
                    print_[0, full] = np.add.reduceat(values, begin)
                    print_[1, full] = np.add.reduceat(tx.mix(values), begin)
                    for i, (flip, spread) in enumerate(seeds):
                        least = np.minimum.reduceat((values ^ flip) * spread, begin)
                        bands[full, i // rows] = tx.mix(bands[full, i // rows] + least)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(size) + 1) * collections, pa.int32()), pa.array(bands.ravel().view(np.int64))
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(row, len(size)),
                        pa.array(size.astype(np.int64)),
                        *(pa.array(p.view(np.int64)) for p in print_),
                        lists,
                    ],
                    names=["doc_id", "n_shingles", "print1", "print2", "bands"],
                )

    return run


def _stars(key: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort by key; return the order, the smallest document of each one's key, and whether it is that one."""
    order = np.lexsort((doc, key))
    new = np.ones(len(order), bool)
    new[1:] = key[order][1:] != key[order][:-1]
    first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    return order, doc[order][first], new


def _met(key: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(a), pa.array(b)], names=["key", "a", "b"])


def _tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """File texts in all tables; those that meet within a batch are linked to the first at once."""
    for batch in batches:
        docs = batch.column("doc_id").to_numpy()
        if not len(docs):
            continue
        bands = batch.column("bands").flatten().to_numpy().view(tx.U).reshape(len(docs), -1)
        pairs = list(combinations(range(bands.shape[1]), 2))
        key = np.concatenate([tx.mix(bands[:, i] + tx.mix(bands[:, j] + tx.U(i * 1000 + j))) for i, j in pairs])
        doc = np.tile(docs, len(pairs))
        order, leader, new = _stars(key, doc)
        key, doc = key[order], doc[order]
        yield _met(key[new], doc[new], doc[new])
        linked = np.unique(np.stack([leader[~new], doc[~new]], 1), axis=0)
        yield _met(tx.mix(linked[:, 1].astype(tx.U)), linked[:, 0].copy(), linked[:, 1].copy())


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in tx.whole_groups(batches, "key"):
        key, a, b = (table.column(c).to_numpy() for c in ("key", "a", "b"))
        filed = a == b
        order, leader, new = _stars(key[filed], a[filed])
        links = np.stack([np.append(leader[~new], a[~filed]), np.append(a[filed][order][~new], b[~filed])], 1)
        links = np.unique(links, axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(links[:, i].copy()) for i in (0, 1)], names=["a", "b"])


def _link(docs: np.ndarray, values: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """The smallest document that each one is linked with, over any number of links; ``docs`` ascend."""
    codes = np.unique(values, return_inverse=True)[1]
    marks = np.zeros(codes.max() + 1, np.int32)
    size, found = np.diff(bounds), docs.copy()
    rest, flat = np.arange(len(docs)), codes
    while len(rest) > 1:
        queue = [rest[0]]
        root = docs[rest[0]]
        flat, rest = flat[size[rest[0]] :], rest[1:]
        while queue and len(rest):
            one = queue.pop()
            own = codes[bounds[one] : bounds[one + 1]]
            marks[own] = 1
            begin = np.cumsum(size[rest]) - size[rest]
            both = np.add.reduceat(marks[flat], begin)
            marks[own] = 0
            alike = 100 * both >= percent * (size[one] + size[rest] - both)
            if alike.any():
                found[rest[alike]] = root
                queue.extend(rest[alike])
                flat, rest = flat[np.repeat(~alike, size[rest])], rest[~alike]
    return found


def near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, collections: int = 16, rows: int = 3, block: int = 10_000
) -> DataFrame:
    """Put every text into the group of those it is linked with.

    Two texts are linked if their sets of ``width``-word shingles (A-Z in lower case) share at least ``percent`` % of
    their union. A shorter text has one shingle, all its words. Returns ``doc_id, n_shingles, component_id, kept``:
    ``component_id`` is the smallest id reachable over links, and that document is ``kept``. Null, empty and blank
    texts are linked with nothing; rows without an id are left out. Rows that repeat an id are one document
    if their texts are alike. A pair at exactly the limit is missed by all tables with a chance below 1 in 1,000.

    Texts that meet in tables form loose groups, and each is compared in one task, which
    keeps only what is not linked yet. Loose groups of more than ``block`` texts are compared block by block.
    """
    spark = docs.sparkSession
    folder = job_dir(spark, "near-duplicates")
    docs = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    docs.mapInArrow(tx.frees_memory(
        _signatures(width, collections, rows)),
        "doc_id long, n_shingles long, print1 long, print2 long, bands array<long>",
    ).write.parquet(f"{folder}/signatures")
    signatures = spark.read.parquet(f"{folder}/signatures")
    prints = ["n_shingles", "print1", "print2"]
    (
        signatures.filter("n_shingles > 0")
        .groupBy(*prints)
        .agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"))
        .write.parquet(f"{folder}/classes")
    )
    classes = spark.read.parquet(f"{folder}/classes")
    met = (
        classes.select(F.col("first_id").alias("doc_id"), "bands")
        .mapInArrow(tx.frees_memory(_tables), "key long, a long, b long")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(tx.frees_memory(_meet), "a long, b long")
    )
    loose = connected_components(met)
    # Each text of a group in n blocks goes to every pair of blocks that its own is part of.
    blocks = loose.groupBy("component").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = (
        loose.join(blocks, "component")
        .select("node", "component", own.alias("own"), other.alias("other"))
        .select("node", F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("key"))
    )

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, values, bounds in _sets(batch.column("text"), width):
                own = [batch.column(c).slice(row, len(bounds) - 1) for c in ("key", "doc_id")]
                yield pa.RecordBatch.from_arrays(
                    [*own, tx.strings(values.view(np.uint8), bounds * 8, pa.binary())], names=["key", "doc_id", "shingles"]
                )

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tx.whole_groups(batches, "key", 2_000):
            table = table.sort_by([("key", "ascending"), ("doc_id", "ascending")]).combine_chunks()
            key, doc = table.column("key").to_numpy(), table.column("doc_id").to_numpy()
            sets = table.column("shingles").combine_chunks()
            _, offsets, data = sets.buffers()
            bounds = np.frombuffer(offsets, np.int32)[sets.offset : sets.offset + len(sets) + 1].astype(np.int64) // 8
            values = np.frombuffer(data, tx.U)
            cuts = np.concatenate([[0], np.flatnonzero(key[1:] != key[:-1]) + 1, [len(key)]])
            found = [
                _link(doc[a:b], values[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a], percent)
                for a, b in zip(cuts, cuts[1:])
            ]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(doc)], names=["a", "b"])

    links = (
        docs.join(placed.hint("merge"), docs["doc_id"] == placed["node"])
        .select("key", "doc_id", "text")
        .mapInArrow(tx.frees_memory(shingled), "key long, doc_id long, shingles binary")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(tx.frees_memory(linked), "a long, b long")
    )
    groups = connected_components(links)
    classes = classes.join(groups, classes["first_id"] == groups["node"], "left").select(
        *prints, F.coalesce("component", "first_id").alias("component_id")
    )
    component = F.coalesce("component_id", "doc_id")
    return signatures.join(classes, prints, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )
