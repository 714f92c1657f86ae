"""Passage removal against plain scans of all windows."""

import hashlib
import random
import re

import pytest

from cellscope.llm import repeats, substring_dedup, suffix_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DDL = "doc_id long, text string, n_removed string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: random words, shared and overlapping passages, copies, short, empty and very repetitive ones."""
    rng = random.Random(3)
    some = lambda n: [rng.choice("ab cd é xyz the of to in".split()) + rng.choice(["", str(rng.randrange(30))]) for _ in range(n)]
    passage, other = some(60), some(25)
    texts = [" ".join(some(80)) for _ in range(30)]
    texts += [" ".join(some(9) + passage[rng.randrange(20) :] + some(7)) for _ in range(25)]
    texts += ["\n".join(some(3) + other[: rng.randrange(18, 26)] + some(3) + other) + " " for _ in range(25)]
    # One passage wrapped in several ways, between different words.
    texts += [" ".join(some(9)) + gap + gap.join(passage) + gap + " ".join(some(7)) for gap in [" ", "\n", "  ", "\t"] * 3]
    texts += [texts[3]] * 5 + [texts[40] + " x"] * 3 + ["a " * 90, " a" * 70, "b" * 300, "b" * 49, "", "  \n", "one"]
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    return [(i, t, "clash") for i, t in zip(ids, texts)] + [(1000, None, None), (None, texts[0], "no id")]


def expected_words(rows, length):
    seen, out = set(), {}
    for doc, text, _ in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - length + 1):
            window = tuple(words[i : i + length])
            if window in seen:
                gone.update(range(i, i + length))
            seen.add(window)
        out[doc] = (len(words), len(gone), [w for i, w in enumerate(words) if i not in gone])
    return out


@pytest.mark.parametrize("crowd,limit", [(16, 50_000), (1, 2)])
def test_words(spark, rows, monkeypatch, crowd, limit):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    find = repeats.find_repeats
    monkeypatch.setattr(repeats, "find_repeats", lambda *a: find(*a, group_limit=limit))
    got = substring_dedup.remove_repeats(spark.createDataFrame(rows, DDL).repartition(3)).collect()
    want = expected_words(rows, 20)
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_words, r.n_removed, WORD.findall(r.text or "")) for r in got if r.doc_id is not None} == want
    assert [r.text for r in got if r.doc_id is None] == [rows[0][1]]


@pytest.mark.parametrize("text", ["Und " * 90, "a b " * 40 + "c", "one two three four five six seven " * 9, "x " * 19 + "x", "x " * 21])
def test_text_that_repeats_only_itself(spark, text):
    rows = [(5, text, None), (6, "nothing of this kind " + " ".join(map(str, range(40))), None)]
    got = substring_dedup.remove_repeats(spark.createDataFrame(rows, DDL)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, WORD.findall(r.text)) for r in got} == expected_words(rows, 20)


@pytest.mark.parametrize("crowd,limit", [(16, 50_000), (1, 2)])
def test_bytes(spark, rows, monkeypatch, crowd, limit):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    find = repeats.find_repeats
    monkeypatch.setattr(repeats, "find_repeats", lambda *a: find(*a, group_limit=limit))
    got = suffix_dedup.remove_repeated_bytes(spark.createDataFrame(rows, DDL).repartition(3)).collect()
    seen, want = set(), {}
    for doc, text, _ in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        data = (text or "").encode()
        windows = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = {j for i, w in enumerate(windows) if w in seen for j in range(i, i + 50)}
        seen.update(windows)
        spans = sum(1 for i in gone if i - 1 not in gone)
        want[doc] = (len(data), len(gone), spans, bytes(b for i, b in enumerate(data) if i not in gone))
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got if r.doc_id is not None} == want


def test_empty_table(spark):
    none = spark.createDataFrame([], DDL)
    assert substring_dedup.remove_repeats(none).count() == 0
    assert suffix_dedup.remove_repeated_bytes(none).count() == 0
