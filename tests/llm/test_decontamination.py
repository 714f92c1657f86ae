"""Test items planted in made-up documents are found, and only they."""

import random

from cellscope.llm import decontamination


def shingles(text, width=5):
    words = (text or "").lower().split()
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]


def test_finds_items_in_long_and_short_documents(spark):
    rng = random.Random(2)
    some = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    items = {i: some(n) for i, n in enumerate([5, 9, 17, 40, 60, 130, 700, 3])}
    docs = {}
    for i, words in items.items():
        for j, around in enumerate([0, 3, 200, 9000]):
            copy = list(words)
            if j == 2 and len(copy) > 60:
                copy[30] = "changed"
            docs[10 * i + j] = " ".join(some(around) + copy + some(around)).upper()
    docs |= {500 + i: " ".join(some(400)) for i in range(40)} | {900: "", 901: None, 902: " ".join(items[6][:300])}
    want = set()
    for d, text in docs.items():
        own = set(shingles(text))
        for i, words in items.items():
            q = set(shingles(" ".join(words)))
            if q and len(q & own) >= 0.8 * len(q):
                want.add((d, i))
    table = spark.createDataFrame([(d, t, "x") for d, t in docs.items()] + [(None, docs[2], "x")], "doc_id long, text string, part string")
    rows = [(i, " ".join(w)) for i, w in items.items()] + [(50, None), (51, ""), (None, docs[0])]
    got = decontamination.find_items(table, spark.createDataFrame(rows, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want and len(got) == len(want) >= 27


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert decontamination.find_items(docs, items).count() == 0
    assert decontamination.find_items(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0


def test_never_misses_items_of_one_or_two_shingles(spark):
    rng = random.Random(5)
    some = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    items = {i: some(5 + i % 2) for i in range(800)}
    docs = [(i, " ".join(some(i % 4) + words + some(60))) for i, words in items.items()]
    # Half of an item's shingles are too few.
    docs.append((900, " ".join(some(30) + items[1][:5] + some(30))))
    rows = [(i, " ".join(w)) for i, w in items.items()]
    got = decontamination.find_items(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(rows, "item_id long, text string")
    ).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(i, i) for i in range(800)]
