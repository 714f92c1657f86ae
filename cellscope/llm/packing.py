"""Packing documents into training sequences of several permitted lengths.

Best-fit, longest pieces first: a piece goes where it leaves the least room. If it fits
nowhere, a sequence is opened. Each permitted length is tried out on the pieces that are still to come, and the one that
costs least for each token it would hold is opened. In the end every sequence shrinks to the shortest permitted
length that holds its contents.
Documents are packed in groups of bounded size, so any number of tasks can share the work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.llm import text as tx
from cellscope.llm.files import spread
from cellscope.session import job_dir

PLACES = "doc_id long, piece_start long, piece_tokens long, sequence_id long, position long, sequence_length long"


def training_costs(capacities: tuple[int, ...], width: int = 2048) -> tuple[float, ...]:
    """Relative cost of training on a sequence of each capacity, for a transformer of this width.

    Attention makes each token dearer the longer its sequence: it adds length / (6 * width) to the cost of the other layers.
    """
    return tuple(c * (1 + c / (6 * width)) for c in capacities)


def fill(room: int, lengths: int, left: np.ndarray) -> int:
    """How many of ``room`` tokens the pieces still to come would take, the longest that fits going first.

    Bit n of ``lengths`` is set if pieces of n tokens are left, and ``left[n]`` is their number.
    """
    free = room
    while free:
        fitting = lengths & ((1 << (free + 1)) - 1)
        if not fitting:
            break
        length = fitting.bit_length() - 1
        free -= length * min(int(left[length]), free // length)
        lengths &= (1 << length) - 1
    return room - free


def best_fit(lengths: np.ndarray, capacities: tuple[int, ...], costs: tuple[float, ...]) -> tuple[np.ndarray, ...]:
    """Sequence and position of each piece (in the order given), and the final length of each sequence."""
    left = np.bincount(lengths, minlength=1)  # pieces still to come, by length
    coming = sum(1 << int(n) for n in np.flatnonzero(left))
    open_at: dict[int, list[int]] = {}  # sequences by the room they have left
    rooms = 0  # bit r is set if a sequence has room r
    filled: list[int] = []
    sequence, position = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        left[length] -= 1
        if not left[length]:
            coming ^= 1 << length
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            one = open_at[room].pop()
            if not open_at[room]:
                rooms &= ~(1 << room)
        else:
            # Of equal costs the longest wins.
            room = min(
                (cost / (length + fill(c - length, coming, left)), -c, c) for c, cost in zip(capacities, costs) if c >= length
            )[-1]
            one = len(filled)
            filled.append(0)
        sequence[i], position[i] = one, filled[one]
        filled[one] += length
        if room > length:
            open_at.setdefault(room - length, []).append(one)
            rooms |= 1 << (room - length)
    sizes = np.array(sorted(capacities))
    return sequence, position, sizes[np.searchsorted(sizes, filled)] if filled else np.zeros(0, np.int64)


def pack(
    docs: DataFrame,
    capacities: tuple[int, ...] = (2048, 4096, 8192),
    costs: tuple[float, ...] | None = None,
    group_size: int = 50_000,
) -> DataFrame:
    """Place every document (``doc_id``, ``n_tokens``) in sequences of the permitted ``capacities``.

    Returns a row per piece: ``doc_id, piece_start, piece_tokens, sequence_id, position, sequence_length``. Documents longer than the
    greatest capacity are cut into pieces of that size and a rest. ``costs`` are those of a sequence of each
    capacity; by default, those of training on it. Documents with no tokens or a null count get one piece of no tokens, and
    no sequence. Rows with equal or null ids are placed one by one. Other columns are ignored.
    """
    costs = tuple(float(c) for c in (costs or training_costs(capacities)))
    longest = max(capacities)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens"))
    # The counts may have been costly to make, so they are kept and not made anew for each use.
    folder = job_dir(docs.sparkSession, "packing")
    docs.write.parquet(f"{folder}/lengths")
    docs = docs.sparkSession.read.parquet(f"{folder}/lengths")
    groups = max(1, -(-docs.count() // group_size))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tx.whole_groups(batches, "pack_group", 1):
            table = table.sort_by([("pack_group", "ascending"), ("doc_id", "ascending"), ("n_tokens", "ascending")])
            group, tokens = table.column("pack_group").to_numpy(), table.column("n_tokens").to_numpy()
            for one in np.unique(group):
                low, high = np.searchsorted(group, [one, one + 1])
                count = np.maximum(-(-tokens[low:high] // longest), 1)
                row = np.repeat(np.arange(low, high), count)
                start = (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * longest
                size = np.minimum(tokens[row] - start, longest)
                full = size > 0
                sequence, position, lengths = best_fit(size[full], capacities, costs)
                columns = np.zeros((3, len(row)), np.int64)
                columns[:, full] = (int(one) << 32) + sequence, position, lengths[sequence]
                yield pa.RecordBatch.from_arrays(
                    [table.column("doc_id").combine_chunks().take(pa.array(row)), pa.array(start), pa.array(size)]
                    + [pa.array(c, mask=~full) for c in columns],
                    names=[f.split()[0] for f in PLACES.split(", ")],
                )

    # Long documents are spread by their place in the hash order like all others.
    group = F.pmod(F.xxhash64("doc_id", "n_tokens"), F.lit(groups))
    return (
        spread(docs.withColumn("pack_group", group), "pack_group")
        .sortWithinPartitions("pack_group")
        .mapInArrow(tx.frees_memory(placed), PLACES)
    )
