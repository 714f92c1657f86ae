"""Finding test items inside documents by size-partitioned MinHash containment search.

MinHash compares sets of like size, and a short item is a tiny part of a long document. So items are
partitioned by size, and for each partition every document is cut into overlapping stretches of about
that size: whoever holds an item has a stretch that resembles it (after "LSH Ensemble", Zhu
et al., 2016). Items of one or two shingles resemble no stretch enough and are looked up by these. Whether a stretch really contains an item is decided on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.llm import text as tx
from cellscope.session import job_dir

HASHES = 48
TILE = 8
# Items of up to so many distinct shingles have these as keys, and 0 as their size partition.
FEW = 2
# Up to so many keys of items (32 MB) go to every task, which then sends only stretches that meet one.
MOST_KEYS = 4_000_000
_SEEDS = np.random.default_rng(17).integers(1, 2**63, (HASHES, 2), dtype=np.uint64) * tx.U(2) + tx.U(1)


def _shingles(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, shingles in reading order and their bounds, for consecutive pieces of the column."""
    for row, data, offsets in tx.text_slices(column):
        starts, ends, firsts = tx.words(data, offsets)
        values, at = tx.shingles(tx.word_codes(data, starts, ends, fold_case=True), firsts, width)
        long_enough = np.diff(firsts)[at] >= width
        yield row, values[long_enough], np.searchsorted(at[long_enough], np.arange(len(offsets)))


def _partition(size: np.ndarray) -> np.ndarray:
    """The size partition of an item: the next power of two, at least one tile; 0 for items of few shingles."""
    return np.where(size <= FEW, 0, np.maximum(TILE, 2 ** np.ceil(np.log2(np.maximum(size, 1))).astype(np.int64)))


def _key(least: np.ndarray, hash_: int, partition: np.ndarray | int) -> np.ndarray:
    return tx.mix(least + tx.mix(np.atleast_1d(np.asarray(partition, tx.U)) * tx.U(HASHES) + tx.U(hash_)))


def _item_keys(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, values, bounds in _shingles(batch.column("text"), width):
                values, at = tx.distinct_in_texts(values, np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)))
                size = np.bincount(at, minlength=len(bounds) - 1)
                full = np.flatnonzero(size)
                if not len(full):
                    continue
                begin = np.searchsorted(at, full)
                part = _partition(size[full])
                keys = np.stack(
                    [_key(np.minimum.reduceat((values ^ a) * b, begin), i, part) for i, (a, b) in enumerate(_SEEDS)], 1
                )
                few = part == 0
                for i in range(FEW):
                    keys[few, i] = _key(values[np.minimum(begin[few] + i, len(values) - 1)], 0, 0)
                held = np.arange(HASHES) < np.where(few, size[full], HASHES)[:, None]
                lists = lambda x, n: pa.ListArray.from_arrays(pa.array(n, pa.int32()), pa.array(x.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("item_id").take(pa.array(row + full)),
                        pa.array(part),
                        lists(keys[held], np.append(0, np.cumsum(held.sum(1)))),
                        lists(values, np.append(begin, len(values))),
                    ],
                    names=["item_id", "part", "keys", "item_shingles"],
                )

    return run


def _stretches(width: int, parts: list[int], known):
    """Stretches of each document that have a key of some item, with the keys they share and their shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = known.value if known else None
        if wanted is not None:
            # A bit for each leading part of a key rules most keys out at the cost of one lookup.
            bits = np.zeros(1 << 22, bool)
            bits[wanted >> tx.U(42)] = True

        def hits_of(key: np.ndarray) -> np.ndarray:
            if wanted is None:
                return np.arange(len(key))
            hit = np.flatnonzero(bits[key >> tx.U(42)])
            return hit[np.isin(key[hit], wanted)]

        for batch in batches:
            ids = batch.column("doc_id")
            for row, values, bounds in _shingles(batch.column("text"), width):
                if not len(values):
                    continue
                size = np.diff(bounds)
                tiles = -(-size // TILE)
                first_tile = np.concatenate([[0], np.cumsum(tiles)])
                text = np.repeat(np.arange(len(size)), tiles)
                begin = bounds[text] + (np.arange(len(text)) - first_tile[text]) * TILE
                least = [np.minimum.reduceat((values ^ a) * b, begin) for a, b in _SEEDS]
                for part in parts:
                    # Stretches of two partition sizes, each starting one size after the one before.
                    span = max(part, TILE)
                    step = span // TILE
                    count = np.maximum(-(-tiles // step) - 1, 1) * (tiles > 0)
                    owner = np.repeat(np.arange(len(size)), count)
                    first = np.cumsum(count) - count
                    low = first_tile[owner] + (np.arange(len(owner)) - np.repeat(first, count)) * step
                    high = np.minimum(low + 2 * step, first_tile[owner + 1])
                    cuts = np.stack([low, high], 1).ravel()
                    found_at, found = [], []
                    for i in range(HASHES if part else 0):
                        key = _key(np.minimum.reduceat(np.append(least[i], least[i][-1]), cuts)[::2], i, part)
                        hit = hits_of(key)
                        found_at.append(hit)
                        found.append(key[hit])
                    if not part:
                        key = _key(values, 0, 0)
                        hit = hits_of(key)
                        inside = np.searchsorted(bounds, hit, "right") - 1
                        tile = (hit - bounds[inside]) // TILE
                        # A tile lies in the stretch that starts with it and in the one before.
                        for at in (tile - 1, tile):
                            found_at.append(first[inside] + np.clip(at, 0, count[inside] - 1))
                            found.append(key[hit])
                    found_at, found = np.concatenate(found_at), np.concatenate(found)
                    order = np.argsort(found_at, kind="stable")
                    hits, starts = np.unique(found_at[order], return_index=True)
                    if not len(hits):
                        continue
                    a = begin[low[hits]]
                    b = np.minimum(a + 2 * span, bounds[owner[hits] + 1])
                    ends = np.concatenate([[0], np.cumsum(b - a)])
                    take = np.arange(ends[-1]) + np.repeat(a - ends[:-1], b - a)
                    lists = lambda x, n: pa.ListArray.from_arrays(pa.array(n, pa.int32()), pa.array(x.view(np.int64)))
                    yield pa.RecordBatch.from_arrays(
                        [
                            ids.take(pa.array(row + owner[hits])),
                            lists(found[order], np.append(starts, len(order))),
                            lists(values[take], ends),
                        ],
                        names=["doc_id", "keys", "shingles"],
                    )

    return run


def find_items(docs: DataFrame, items: DataFrame, width: int = 5, containment: float = 0.8) -> DataFrame:
    """Which documents hold which test items: ``doc_id, item_id, containment``, one row per pair.

    An item (``item_id``, ``text``) is found if a stretch of the document, up to about four times as long, has at least
    ``containment`` of the item's distinct ``width``-word shingles (in lower case). Null, empty and
    shorter texts hold nothing and are found nowhere. Rows without an id are ignored; rows that repeat one count as
    one. Items of one or two distinct shingles are never missed, and larger ones at exactly the default limit with a
    chance of below one in 10,000.
    """
    spark, folder = docs.sparkSession, job_dir(docs.sparkSession, "decontamination")
    lower = F.lower("text").alias("text")
    items.filter("item_id is not null").select("item_id", lower).mapInArrow(tx.frees_memory(
        _item_keys(width)),
        f"item_id {items.schema['item_id'].dataType.simpleString()}, part long, keys array<long>, item_shingles array<long>",
    ).write.parquet(f"{folder}/items")
    wanted = spark.read.parquet(f"{folder}/items")
    parts = sorted(r.part for r in wanted.select("part").distinct().collect())  # powers of two, so a few dozen at most
    keys = wanted.select("item_id", "part", F.explode("keys").alias("key"))
    known = None
    if (n := keys.count()) <= MOST_KEYS:
        listed = keys.select("key").distinct().toArrow().column("key").to_numpy().view(tx.U) if n else np.zeros(0, tx.U)
        known = spark.sparkContext.broadcast(np.sort(listed))
    docs.filter("doc_id is not null").select("doc_id", lower).mapInArrow(tx.frees_memory(
        _stretches(width, parts, known)),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, keys array<long>, shingles array<long>",
    ).write.parquet(f"{folder}/stretches")
    stretches = spark.read.parquet(f"{folder}/stretches").withColumn("stretch", F.xxhash64("doc_id", "shingles"))
    pairs = (
        stretches.select("doc_id", "stretch", F.explode("keys").alias("key"))
        .join(keys.select("item_id", "key"), "key")
        .select("doc_id", "stretch", "item_id")
        .distinct()
    )
    shared = F.size(F.array_intersect("shingles", "item_shingles")) / F.size("item_shingles")
    return (
        pairs.join(stretches.select("doc_id", "stretch", "shingles"), ["doc_id", "stretch"])
        .join(wanted.select("item_id", "item_shingles"), "item_id")
        .select("doc_id", "item_id", shared.alias("containment"))
        .filter(F.col("containment") >= containment)
        .groupBy("doc_id", "item_id")
        .agg(F.max("containment").alias("containment"))
    )
