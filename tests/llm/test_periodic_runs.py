"""Periodic runs against a plain search through all periods and starts."""

import random
import re

import numpy as np
import pytest

from cellscope.llm import periodic_runs, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words, repeats=4, least=6):
    """Every run by its definition: for each period, the longest stretches that match themselves shifted by it."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            if end > at and length >= max(least, repeats * period):
                found.setdefault((at, length), period)
            at = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_collapse(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts():
    rng = random.Random(5)
    texts = [None, "", " \n\t ", "one", "a a a a a a", "a a a a a", "a b a b a b a b", "x " * 700 + "y", "a b c " * 9]
    for size in (1, 2, 3):  # few different words, so that runs overlap and nest
        texts += [" ".join(rng.choice("abc"[:size]) for _ in range(rng.randint(1, 80))) for _ in range(60)]
    for _ in range(60):
        words = [rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(rng.randint(5, 60))]
        at, period = rng.randrange(len(words)), rng.randint(1, 9)
        words[at:at] = (words * 9)[at : at + period] * rng.randint(2, 7)
        texts.append(rng.choice([" ", "\n", "\t "]).join(words))
    thue_morse = "".join(str(bin(i).count("1") % 2) for i in range(1024))  # never three times in a row
    return texts + [" ".join(thue_morse), " ".join(thue_morse * 5)]


def test_runs_and_what_they_leave(spark):
    texts = made_up_texts()
    rows = [(i, t, "kept", 7) for i, t in enumerate(texts)] + [(1, texts[5], None, 7), (None, "z z z z z z z", None, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, runs int")
    got = periodic_runs.collapse_runs(docs).collect()
    assert len(got) == len(rows)
    for row in got:
        words = WORD.findall(row.text or "")
        want = plain_runs(words)
        assert [tuple(r) for r in row.runs] == want, row.text
        assert (row.n_words, row.collapsed) == (len(words), plain_collapse(words, want))
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


@pytest.mark.parametrize("repeats,least", [(2, 2), (3, 9)])
def test_other_limits(repeats, least):
    rng = random.Random(repeats)
    texts = [[rng.randint(0, 2) for _ in range(rng.randint(0, 60))] for _ in range(150)]
    firsts = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    found = periodic_runs.find(np.array(sum(texts, [])), firsts, repeats, least)
    want = [(i, *run) for i, t in enumerate(texts) for run in plain_runs(t, repeats, least)]
    assert list(zip(*(c.tolist() for c in found))) == want


def test_one_long_text():
    words = np.random.default_rng(3).integers(0, 50_000, 120_000)
    words[20_000:110_000] = np.tile(words[20_000:32_345], 8)[:90_000]
    found = periodic_runs.find(words, np.array([0, len(words)]))
    start, end = 20_000, 110_000
    while words[end] == words[end - 12_345]:
        end += 1
    assert [c.tolist() for c in found] == [[0], [start], [end - start], [12_345]]


def test_report(spark):
    texts = ["q " + "a b " * 5 + "c " * 9, "a a a a a a b b b b b b", "no run here", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in queries.periodic_run_report(docs).collect()}
    assert (got[0].n_runs, got[0].start, got[0].length, got[0].period, got[0].exponent_milli) == (2, 11, 9, 1, 9000)
    assert (got[1].n_runs, got[1].start, got[1].length, got[1].period) == (2, 0, 6, 1)
    assert got[2].start is None and got[3].exponent_milli is None
    import hashlib

    assert got[0].runs_sha256 == hashlib.sha256(b"1,10,2\n11,9,1\n").hexdigest()
    assert got[0].collapsed_sha256 == hashlib.sha256(b"q a b c").hexdigest()
    assert got[3].runs_sha256 == got[3].collapsed_sha256 == got[2].runs_sha256 == hashlib.sha256(b"").hexdigest()
