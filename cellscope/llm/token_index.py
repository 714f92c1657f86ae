"""Token ids in compressed files that answer questions without being unpacked as a whole.

Each file is a wavelet matrix: one plane of bits for every bit of an id, from the highest down. After
each plane, ids with a 0 there move before those with a 1. Counts of ones along the planes then lead
from a position to its id, and from an id to its number of occurrences and their positions.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellscope.llm.files import read_file, spread, write_file
from cellscope.llm.tokens import encode
from cellscope.session import job_dir

MAGIC = b"WVLT0001"
SHARD_TOKENS = 4_000_000


class WaveletMatrix:
    """A sequence of ids with ``access``, ``rank``, ``select`` and ``all``."""

    def __init__(self, planes: list[np.ndarray], length: int):
        self.planes, self.length = planes, length
        # Ones before every byte of a plane.
        self.ones = [np.concatenate([[0], np.cumsum(np.bitwise_count(p), dtype=np.int64)]) for p in planes]
        self.zeros = [length - int(ones[-1]) for ones in self.ones]

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        planes = []
        for bit in range(max(int(ids.max(initial=0)).bit_length(), 1) - 1, -1, -1):
            ones = (ids >> bit & 1).astype(bool)
            planes.append(np.packbits(ones))
            ids = np.concatenate([ids[~ones], ids[ones]])
        return cls(planes, len(ids))

    def _ones_before(self, level: int, at: int) -> int:
        byte, bit = divmod(at, 8)
        rest = int(self.planes[level][byte]) >> (8 - bit) if bit else 0
        return int(self.ones[level][byte]) + rest.bit_count()

    def access(self, at: int) -> int:
        """The id at a position."""
        found = 0
        for level, plane in enumerate(self.planes):
            one, before = int(plane[at // 8]) >> (7 - at % 8) & 1, self._ones_before(level, at)
            at = self.zeros[level] + before if one else at - before
            found = found * 2 + one
        return found

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences before ``end`` lie after the last plane."""
        low, high = 0, end
        if token >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            a, b = self._ones_before(level, low), self._ones_before(level, high)
            one = token >> (len(self.planes) - 1 - level) & 1
            low, high = (self.zeros[level] + a, self.zeros[level] + b) if one else (low - a, high - b)
        return low, high

    def rank(self, token: int, end: int | None = None) -> int:
        """How often the token occurs before position ``end``, or at all."""
        low, high = self._range(token, self.length if end is None else end)
        return high - low

    def select(self, token: int, k: int) -> int:
        """The position of the token's occurrence number ``k``, from 0."""
        low, high = self._range(token, self.length)
        if not 0 <= k < high - low:
            raise IndexError(k)
        at = low + k
        for level in range(len(self.planes) - 1, -1, -1):
            one = token >> (len(self.planes) - 1 - level) & 1
            nth = at - self.zeros[level] if one else at
            # The last byte with no more than nth such bits before it holds the one wanted.
            before = self.ones[level] if one else np.arange(len(self.ones[level])) * 8 - self.ones[level]
            byte = int(np.searchsorted(before, nth, "right")) - 1
            bits = np.flatnonzero(np.unpackbits(self.planes[level][byte : byte + 1]) == one)
            at = byte * 8 + int(bits[nth - int(before[byte])])
        return at

    def all(self) -> np.ndarray:
        """The whole sequence, rebuilt from the last plane up."""
        ids = np.zeros(self.length, np.uint32)
        for depth, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            ones = np.unpackbits(plane, count=self.length).astype(bool)
            before = np.empty_like(ids)
            before[~ones], before[ones] = ids[:zeros], ids[zeros:] | np.uint32(1 << depth)
            ids = before
        return ids


def write_shard(uri: str, doc_ids: list, ends: np.ndarray, ids: np.ndarray) -> None:
    """One file: a header, the ids of the documents and where each ends, and the bit planes."""
    matrix = WaveletMatrix.of(ids)
    parts = [json.dumps(doc_ids).encode(), np.diff(ends, prepend=0).astype("<u4").tobytes(), *(p.tobytes() for p in matrix.planes)]
    packed = [pa.compress(p, codec="zstd", asbytes=True) if p else b"" for p in parts]
    head = json.dumps({"tokens": len(ids), "parts": [[len(p), len(z)] for p, z in zip(parts, packed)]}).encode()
    write_file(uri, [MAGIC, len(head).to_bytes(4, "little"), head, *packed])


def read_shard(uri: str) -> tuple[list, np.ndarray, WaveletMatrix]:
    """Document ids, the end of each document, and the token ids of one file."""
    data = read_file(uri)
    if data[:8] != MAGIC:
        raise ValueError(f"{uri} is no token file")
    at = 12 + int.from_bytes(data[8:12], "little")
    head, parts = json.loads(data[12:at]), []
    for size, packed in head["parts"]:
        parts.append(pa.decompress(data[at : at + packed], size, codec="zstd", asbytes=True) if size else b"")
        at += packed
    planes = [np.frombuffer(p, np.uint8) for p in parts[2:]]
    return json.loads(parts[0]), np.cumsum(np.frombuffer(parts[1], "<u4"), dtype=np.int64), WaveletMatrix(planes, head["tokens"])


SHARDS = "uri string, first_id long, n_docs long, n_tokens long"


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Encode all texts and write them in ascending ``doc_id`` order; returns the files, in that order by ``first_id, uri``.

    Ranges of ids are encoded side by side. Null texts count as empty, rows without an id come first,
    and rows that repeat an id follow each other in the order of their texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs_held, ends_held, ids_held, total, number = [], [], [], 0, 0

        def flush() -> pa.RecordBatch:
            uri = f"{folder}/tokens-{TaskContext.get().partitionId():06d}-{number:04d}.wvlt"
            write_shard(uri, docs_held, np.concatenate(ends_held), np.concatenate(ids_held))
            row = {"uri": uri, "first_id": docs_held[0], "n_docs": len(docs_held), "n_tokens": total}
            return pa.RecordBatch.from_pylist([row], pa.schema([("uri", pa.string()), *((n, pa.int64()) for n in list(row)[1:])]))

        for batch in batches:
            for row, ids, bounds in encode(batch.column("text"), tokenizer, end_id):
                docs_held += batch.column("doc_id").slice(row, len(bounds) - 1).to_pylist()
                ends_held.append(bounds[1:] + total)
                ids_held.append(ids)
                total += len(ids)
                if total >= SHARD_TOKENS:
                    yield flush()
                    docs_held, ends_held, ids_held, total, number = [], [], [], 0, number + 1
        if docs_held:
            yield flush()

    return (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(run, SHARDS)
    )


def read_tokens(shards: DataFrame) -> DataFrame:
    """Per document of the files: ``doc_id, start`` (ids of all documents before it), ``n_tokens, ids_crc32``."""
    # One row per file of millions of ids, so the running sum is over a small table.
    before = F.sum("n_tokens").over(Window.orderBy("first_id", "uri").rowsBetween(Window.unboundedPreceding, -1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, base in zip(*(c.to_pylist() for c in batch.columns)):
                docs, ends, matrix = read_shard(uri)
                starts = np.concatenate([[0], ends[:-1]])
                ids = matrix.all().astype("<u4")
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs, pa.int64()), pa.array(starts + base), pa.array(ends - starts), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    placed = spread(shards.select("uri", F.coalesce(before, F.lit(0)).alias("base")), "uri")
    return placed.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def index_tokens(docs: DataFrame, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Write the token files of all documents, and return what they hold."""
    spark, folder = docs.sparkSession, job_dir(docs.sparkSession, "tokens")
    write_tokens(docs, folder, tokenizer, end_id).write.parquet(f"{folder}/shards")
    return read_tokens(spark.read.parquet(f"{folder}/shards"))
