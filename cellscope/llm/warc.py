"""Web archives: writing them, and making archives that were compressed as a whole readable record by record.

A WARC file that is one gzip stream must be inflated from its start to reach any record. The
normaliser inflates such a stream once, writes every record as a gzip member of its own, and puts
an index of their offsets beside the file, so that later readers go straight to a record.
"""

from __future__ import annotations

import hashlib
import json
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.llm.files import read_file, spread, write_file
from cellscope.session import job_dir

PIECE = 1 << 20
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def _record(page_id, url, payload: bytes, digest: str, refers_to) -> bytes:
    """One record; a revisit names the record with the same payload and has no block of its own."""
    revisit = refers_to is not None
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:?#[]@!$&'()*+,;=~-._"),
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "X-Payload-Length": str(len(payload)),
        "Content-Length": str(0 if revisit else len(payload)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + (b"" if revisit else payload) + b"\r\n\r\n"


def _headers(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if line)


def _deflated(records: Iterator[bytes]) -> Iterator[bytes]:
    stream = zlib.compressobj(6, zlib.DEFLATED, 31)
    for record in records:
        yield stream.compress(record)
    yield stream.flush()


def _inflated(data: bytes) -> Iterator[bytes]:
    """The content of a gzip file, of one member or many, in pieces of bounded size."""
    while data:
        stream = zlib.decompressobj(31)
        while not stream.eof and data:
            yield stream.decompress(data, PIECE)
            data = stream.unconsumed_tail
        data = stream.unused_data


def split_records(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """Cut a stream of WARC content into whole records, by the lengths that their headers state."""
    held = bytearray()
    need = None
    for piece in pieces:
        held += piece
        while True:
            if need is None:
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                length = re.search(rb"\r\nContent-Length: *(\d+)", bytes(held[:end]), re.IGNORECASE)
                need = end + 4 + int(length[1]) + 4
            if len(held) < need:
                break
            yield bytes(held[:need])
            del held[:need]
            need = None


def normalise(uri: str, to: str) -> tuple[int, int]:
    """Rewrite one archive with a member for each record, and ``to`` + ``.index`` beside it; returns records and bytes."""
    index, at = [], 0

    def members() -> Iterator[bytes]:
        nonlocal at
        for record in split_records(_inflated(read_file(uri))):
            stream = zlib.compressobj(6, zlib.DEFLATED, 31)
            member = stream.compress(record) + stream.flush()
            name = _headers(record[: record.find(b"\r\n\r\n")])["WARC-Record-ID"]
            index.append(json.dumps({"id": name, "offset": at, "length": len(member)}) + "\n")
            at += len(member)
            yield member

    size = write_file(to, members())
    write_file(f"{to}.index", [line.encode() for line in index])
    return len(index), size


def read_records(uri: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and payload of every record of a normalised archive, found through its index."""
    data = read_file(uri)
    for line in read_file(f"{uri}.index").splitlines():
        entry = json.loads(line)
        record = zlib.decompress(data[entry["offset"] : entry["offset"] + entry["length"]], 31)
        end = record.find(b"\r\n\r\n")
        yield _headers(record[:end]), record[end + 4 : -4]


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 100) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) as archives that are one gzip stream each; returns their ``uri``.

    Pages with equal payloads of at least ``least_bytes`` are stored once, by the smallest ``page_id``; the
    others revisit it. A null html is an empty payload. Pages without an id are always stored.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha2("html", 256))
    shared = (
        pages.filter(F.octet_length("html") >= least_bytes)
        .groupBy(F.col("digest").alias("same"))
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    refers = F.when(F.col("page_id") != F.col("first_id"), F.col("first_id"))
    known = pages.join(shared, pages["digest"] == shared["same"], "left").select(
        "page_id", "url", "html", "digest", refers.alias("refers_to")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (tuple(row.values()) for batch in batches for row in batch.to_pylist())
        first = next(rows, None)
        if first is None:
            return

        def records() -> Iterator[bytes]:
            for page_id, url, html, digest, refers_to in (row for some in ([first], rows) for row in some):
                yield _record(page_id, url, html.encode(), digest, refers_to)

        uri = f"{folder}/whole-{TaskContext.get().partitionId():06d}.warc.gz"
        write_file(uri, _deflated(records()))
        yield pa.RecordBatch.from_arrays([pa.array([uri])], names=["uri"])

    return known.mapInArrow(write, "uri string")


def normalise_archives(archives: DataFrame) -> DataFrame:
    """Normalise every archive (``uri``) into a new file beside it; returns ``uri, records``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column("uri").to_pylist():
                to = f"{uri.removesuffix('.warc.gz')}-records.warc.gz"
                records, _ = normalise(uri, to)
                yield pa.RecordBatch.from_arrays([pa.array([to]), pa.array([records])], names=["uri", "records"])

    return archives.mapInArrow(run, "uri string, records long")


def read_archives(archives: DataFrame) -> DataFrame:
    """A row per record of the normalised archives (``uri``); sizes and digests are those of the full payload."""
    number = lambda name: int(m[0]) if (m := re.search(r"-?\d+", name or "")) else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in RECORD.split(", ")]
        schema = pa.schema(list(zip(names, [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()])))
        for batch in batches:
            for uri in batch.column("uri").to_pylist():
                rows = []
                for head, payload in read_records(uri):
                    kind, digest = head["WARC-Type"], head["WARC-Payload-Digest"].removeprefix("sha256:")
                    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"{uri}: the payload of {head['WARC-Record-ID']} is damaged")
                    ids = number(head["WARC-Record-ID"]), number(head.get("WARC-Refers-To"))
                    size = int(head["X-Payload-Length"])
                    rows.append((ids[0], head.get("WARC-Target-URI"), kind, ids[1], size, digest, payload))
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)
                        rows = []
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)

    return archives.mapInArrow(run, RECORD)


def archive_pages(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Write pages to archives, normalise them, and return what the archives hold."""
    spark, folder = pages.sparkSession, job_dir(pages.sparkSession, "warc")
    # The names of the files are written, so that nothing that reads them writes them anew.
    write_archives(pages, folder, least_bytes).write.parquet(f"{folder}/whole")
    named = lambda name: spread(spark.read.parquet(f"{folder}/{name}"), "uri")
    normalise_archives(named("whole")).write.parquet(f"{folder}/records")
    return read_archives(named("records"))
