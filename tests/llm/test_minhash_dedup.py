"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import pytest

from cellscope.llm import minhash_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingle_set(text, width):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if 0 < len(words) < width:
        return {tuple(words)}
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


@pytest.mark.parametrize("block", [10_000, 7])
def test_same_groups_as_all_pairs(spark, block):
    """Made-up texts: copies with few or many changed words, exact copies, short and empty texts."""
    rng = random.Random(5)
    word = lambda: rng.choice("thing Some éa of and W".split()) + str(rng.randrange(400))
    texts = ["", None, " \n", "one", "ONE", "one two", "Ünder x", "ünder x"]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([30, 120, 400]))]
        for _ in range(rng.randrange(1, 25)):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 20)):
                copy[rng.randrange(len(copy))] = word()
            texts.append("  ".join(copy))
    ids = rng.sample(range(5000), len(texts))
    sets = {i: shingle_set(t, 3) for i, t in zip(ids, texts)}
    group = {i: i for i in ids}

    def find(x):
        while group[x] != x:
            x = group[x]
        return x

    for x in ids:
        for y in ids:
            both = len(sets[x] & sets[y])
            if x < y and both and 100 * both >= 85 * len(sets[x] | sets[y]):
                a, b = sorted((find(x), find(y)))
                group[b] = a
    docs = spark.createDataFrame([*zip(ids, texts, texts), (None, "one", "x")], "doc_id long, text string, component string")
    got = minhash_dedup.near_duplicates(docs.repartition(3), width=3, percent=85, collections=14, block=block).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), find(i), find(i) == i) for i in ids
    }
    assert len(got) == len(ids)


def test_empty_table(spark):
    assert minhash_dedup.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
