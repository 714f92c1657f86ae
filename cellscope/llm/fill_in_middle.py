"""Rearranging texts for fill-in-the-middle training, over compressed frames that can be entered anywhere.

A text is stored as frames of some thousand units, each compressed by itself and filed with the units and
characters before it. To cut a text somewhere, only the frame that holds the cut is decompressed. All
other frames move to their new place as they are, and readers stream them one after another.

A unit is a word with the white space before it, or the white space that ends a text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructType

from cellscope.llm import text as tx

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
FRAME = StructType().add("unit", LongType()).add("char", LongType()).add("data", BinaryType())


def _units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each unit ends, and the first unit of each text."""
    starts, ends, firsts = tx.words(data, offsets)
    last = np.where(np.diff(firsts) > 0, np.append(ends, 0)[firsts[1:] - 1], offsets[:-1])
    trailing = last < offsets[1:]
    ends = np.insert(ends, firsts[1:][trailing], offsets[1:][trailing])
    return ends, firsts + np.concatenate([[0], np.cumsum(trailing)])


def _chars(data: np.ndarray) -> np.ndarray:
    """How many characters begin before each byte."""
    return np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])


def store_frames(docs: DataFrame, units: int = 4096) -> DataFrame:
    """Replace ``text`` by ``n``, its number of units, and ``frames``, an array of ``(unit, char, data)``.

    ``unit`` and ``char`` count what lies before a frame. A null text counts as empty: no units, no frames. Other
    columns stay, but for those named ``n`` and ``frames``.
    """
    names = [c for c in docs.columns if c not in ("text", "n", "frames")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor().compress
        for batch in batches:
            for row, data, offsets in tx.text_slices(batch.column("text")):
                ends, firsts = _units(data, offsets)
                n = np.diff(firsts)
                count = -(-n // units)
                bounds = np.concatenate([[0], np.cumsum(count)])
                text = np.repeat(np.arange(len(n)), count)
                unit = (np.arange(bounds[-1]) - bounds[text]) * units
                begin = np.where(unit > 0, ends[np.maximum(firsts[text] + unit - 1, 0)], offsets[text])
                end = ends[np.minimum(firsts[text] + unit + units, firsts[text + 1]) - 1]
                before, raw = _chars(data), memoryview(np.ascontiguousarray(data))
                frames = pa.StructArray.from_arrays(
                    [
                        pa.array(unit),
                        pa.array(before[begin] - before[offsets[text]]),
                        pa.array([pack(raw[a:b]) for a, b in zip(begin.tolist(), end.tolist())], pa.binary()),
                    ],
                    names=FRAME.names,
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c).slice(row, len(n)) for c in names]
                    + [pa.array(n), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), frames)],
                    names=[*names, "n", "frames"],
                )

    schema = StructType([docs.schema[c] for c in names]).add("n", LongType()).add("frames", ArrayType(FRAME))
    return docs.mapInArrow(run, schema)


def _cut(frames: list[tuple], cuts: list[int], unpack, pack) -> tuple[list[list[bytes]], list[int]]:
    """The frames before, between and after the cuts, and the characters before each cut."""
    parts, chars, number, taken = [], [], 0, 0  # ``taken`` bytes of frame ``number`` are in earlier parts
    opened, text = -1, b""
    for cut in cuts:
        at = number
        while at + 1 < len(frames) and frames[at + 1][0] <= cut:
            at += 1
        if at != opened:
            opened, text = at, unpack(frames[at][2])
        inside = cut - frames[at][0]
        data = np.frombuffer(text, np.uint8)
        end = int(_units(data, np.array([0, len(data)]))[0][inside - 1]) if inside else 0
        chars.append(frames[at][1] + int(_chars(data[:end])[-1]))
        part = []
        if at > number:
            part.append(pack(unpack(frames[number][2])[taken:]) if taken else frames[number][2])
            part += [f[2] for f in frames[number + 1 : at]]
            taken = 0
        if end > taken:
            part.append(pack(text[taken:end]) if taken or end < len(text) else frames[at][2])
        parts.append(part)
        number, taken = at, end
    if taken < len(text):
        rest = [pack(text[taken:]) if taken else frames[number][2]]
    else:
        rest = []
    parts.append(rest + [f[2] for f in frames[number + 1 :]])
    return parts, chars


def rearrange(stored: DataFrame) -> DataFrame:
    """Move the middle of each text to its end, as ``form`` says.

    Takes what ``store_frames`` gives, with ``form`` and the units ``first_cut`` and ``second_cut`` after which prefix
    and middle end. ``psm`` gives prefix, suffix and middle, each after its mark; ``spm`` gives suffix, prefix and
    middle; any other form, or none, leaves the text as it is. Adds ``prefix_chars`` and ``middle_chars`` (null for
    texts left as they are), and ``output``, the frames of the new text. Texts that hold a mark must be left as they are.
    """
    added = ["prefix_chars", "middle_chars", "output"]
    names = [c for c in stored.columns if c not in ("frames", "first_cut", "second_cut", *added)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack, unpack = zstandard.ZstdCompressor().compress, zstandard.ZstdDecompressor().decompress
        marks = {mark: pack(mark.encode()) for mark in (PREFIX, SUFFIX, MIDDLE)}
        for batch in batches:
            prefix, middle, output = [], [], []
            columns = (batch.column(c).to_pylist() for c in ("form", "first_cut", "second_cut"))
            for frames, form, first, second in zip(batch.column("frames"), *columns):
                frames = [(f["unit"], f["char"], f["data"]) for f in frames.as_py()]
                if form not in (PREFIX_FIRST, SUFFIX_FIRST) or not frames:
                    prefix.append(None)
                    middle.append(None)
                    output.append([f[2] for f in frames])
                    continue
                (a, b, c), (x, y) = _cut(frames, [first, second], unpack, pack)
                prefix.append(x)
                middle.append(y - x)
                a, b, c = [marks[PREFIX], *a], [marks[MIDDLE], *b], [marks[SUFFIX], *c]
                output.append(a + c + b if form == PREFIX_FIRST else c + a + b)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()),
                 pa.array(output, pa.list_(pa.binary()))],
                names=names + added,
            )

    schema = StructType([stored.schema[c] for c in names])
    schema = schema.add("prefix_chars", LongType()).add("middle_chars", LongType()).add("output", ArrayType(BinaryType()))
    return stored.mapInArrow(run, schema)


def restored_order(output: list[bytes], form: str | None, unpack) -> list[bytes]:
    """The frames of the text from which ``rearrange`` made ``output``."""
    if form not in (PREFIX_FIRST, SUFFIX_FIRST):
        return output
    parts: dict[str, list[bytes]] = {}
    for frame in output:
        # Frames tell the size of their text, so only those as short as a mark are opened.
        short = zstandard.frame_content_size(frame) == len(PREFIX)
        mark = unpack(frame).decode(errors="replace") if short else ""
        if mark in (PREFIX, SUFFIX, MIDDLE):
            part = parts[mark] = []
        else:
            part.append(frame)
    return parts[PREFIX] + parts[MIDDLE] + parts[SUFFIX]


def _read(df: DataFrame, added: dict, make) -> DataFrame:
    """Replace ``output`` by what ``make`` yields from the frames and form of each row."""
    names = [c for c in df.columns if c != "output" and c not in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            rows = [make(o.as_py(), f, unpack) for o, f in zip(batch.column("output"), batch.column("form").to_pylist())]
            values = [pa.array([row[i] for row in rows], pa.string()) for i in range(len(added))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *values], names=[*names, *added])

    schema = StructType([df.schema[c] for c in names])
    for name, kind in added.items():
        schema = schema.add(name, kind)
    return df.mapInArrow(run, schema)


def read_texts(rearranged: DataFrame) -> DataFrame:
    """Replace ``output`` by ``text``, the rearranged text as training reads it."""
    return _read(rearranged, {"text": StringType()}, lambda o, _, unpack: [b"".join(map(unpack, o)).decode()])


def digests(rearranged: DataFrame) -> DataFrame:
    """Replace ``output`` by SHA-256 digests: ``output_sha256``, and ``restored_sha256`` of the text put together again.

    Frames are read one at a time, so a long text is never held as a whole.
    """

    def make(output: list[bytes], form: str | None, unpack) -> list[str]:
        sums = []
        for frames in (output, restored_order(output, form, unpack)):
            digest = hashlib.sha256()
            for frame in frames:
                digest.update(unpack(frame))
            sums.append(digest.hexdigest())
        return sums

    return _read(rearranged, {"output_sha256": StringType(), "restored_sha256": StringType()}, make)


def choose_cuts(docs: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """Add ``form``, ``first_cut`` and ``second_cut`` to documents with ``doc_id``, ``n`` and ``marked``.

    All follow from the seed and the id alone. ``rate`` percent of the documents are rearranged, ``suffix_first``
    percent of these with the suffix first. Empty and ``marked`` texts, which hold one of the marks, and those
    without an id stay plain.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    h = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    one, two = h[0] % (F.col("n") + 1), h[1] % (F.col("n") + 1)
    plain = (F.col("n") == 0) | F.col("marked") | (h[2] % 100 >= rate) | F.col("doc_id").isNull()
    form = F.when(plain, PLAIN).when(h[3] % 100 < suffix_first, SUFFIX_FIRST).otherwise(PREFIX_FIRST)
    return docs.withColumns({"form": form, "first_cut": F.least(one, two), "second_cut": F.greatest(one, two)})


def has_mark(text: str = "text"):
    """Whether a text holds one of the marks itself."""
    return F.coalesce(F.col(text).contains(PREFIX) | F.col(text).contains(SUFFIX) | F.col(text).contains(MIDDLE), F.lit(False))
