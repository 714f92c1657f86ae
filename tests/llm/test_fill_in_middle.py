"""Rearranged texts against a plain version that slices whole strings, and the way back."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from cellscope.llm import fill_in_middle as fim

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_version(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    n = len(units)
    digest = sha(f"42:{doc_id}")
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    if h[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def made_up_texts():
    rng = random.Random(2)
    texts = [None, "", " ", "\n\n", "word", " word ", "a <P> b", "<M", "ends with <S", "é 日本 語\t😀 x"]
    for _ in range(300):
        words = ["".join(rng.choice("ab<>PSMé日😀") for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(1, 40))]
        texts.append("".join(rng.choice(["", " ", "\n ", " \t"]) + w for w in words) + rng.choice(["", "  "]))
    return texts + ["long wörd  " * 30_000] * 4


@pytest.mark.parametrize("units", [1, 3, 4096])
def test_against_slices(spark, units):
    texts = made_up_texts()
    # The column n is one that clashes with an added one.
    rows = [(i, t, "x") for i, t in enumerate(texts) if units > 1 or len(t or "") < 1000] + [(3, " again ", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n string").withColumn("marked", fim.has_mark())
    moved = fim.rearrange(fim.choose_cuts(fim.store_frames(docs, units)))
    read = {(r.doc_id, r.text) for r in fim.read_texts(moved).collect()}
    got = fim.digests(moved).collect()
    assert len(got) == len(rows)
    want = []
    for doc_id, text, _ in rows:
        n, form, prefix, middle, output = plain_version(doc_id, text)
        want.append((doc_id, n, form, prefix, middle, sha(output), sha(text or "")))
        assert (doc_id, output) in read
    columns = ("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")
    key = lambda row: tuple(str(v) for v in row)
    assert sorted((tuple(r[c] for c in columns) for r in got), key=key) == sorted(want, key=key)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_no_id_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "some text")], "doc_id long, text string").withColumn("marked", fim.has_mark())
    row = fim.digests(fim.rearrange(fim.choose_cuts(fim.store_frames(docs)))).first()
    assert (row.form, row.output_sha256) == ("plain", sha("some text"))
    assert fim.digests(fim.rearrange(fim.choose_cuts(fim.store_frames(docs.filter(F.lit(False)))))).count() == 0
