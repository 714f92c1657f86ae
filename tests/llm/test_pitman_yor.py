"""Seating against enumeration, scores against a plain count, and held-out texts against made-up junk."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellscope.llm import pitman_yor as py
from cellscope.llm import text as tx

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def enumerated(customers, base, others, discount, strength):
    """The chance of each number of tables, from the weight of every way to seat the customers one by one."""
    weights = Counter()
    for choice in itertools.product(range(customers), repeat=customers):
        sizes, weight = [], 1.0
        for table in choice:
            if table > len(sizes):
                break
            if table == len(sizes):
                weight *= (strength + discount * (others + len(sizes))) * base
                sizes.append(1)
            else:
                weight *= sizes[table] - discount
                sizes[table] += 1
        else:
            weights[len(sizes)] += weight
    total = sum(weights.values())
    return [weights[t + 1] / total for t in range(customers)]


@pytest.mark.parametrize("base,others", [(0.02, 3), (0.5, 10)])
def test_seating(base, others):
    n, codes = 40_000, tx.mix(np.arange(40_000, dtype=tx.U))
    tables = py.seat(np.full(n, 5), np.full(n, math.log(base)), np.full(n, others), 0.6, 1.0, codes)
    want = enumerated(5, base, others, 0.6, 1.0)
    assert np.allclose(np.bincount(tables, minlength=6)[1:] / n, want, atol=0.01)


def test_many_customers():
    codes = tx.mix(np.arange(2000, dtype=tx.U))
    seat = lambda c: py.seat(np.full(2000, c), np.full(2000, math.log(0.3)), np.full(2000, 50), 0.5, 1.0, codes)
    means = [seat(c).mean() for c in (64, 65, 1000, 10**7)]
    assert all(a < b for a, b in zip(means, means[1:])) and means[1] - means[0] < 0.5
    assert seat(10**7).max() <= 10**7


def test_letters_are_a_distribution():
    words = np.frombuffer(b"abcabcaab", np.uint8)
    triples, firsts = py.triples_of(words, np.array([3, 6, 6, 9]))
    assert len(triples) == 13 and firsts.tolist() == [0, 4, 8, 9]
    letters = py.sample_letters(*np.unique(triples, return_counts=True), seed=0)
    total = np.exp(letters.logs.astype(float)).sum(axis=-1)
    assert (total < 1).all() and (total > 0.5).all()  # the rest belongs to letters that never occur


def made_up_words(rng, n):
    # Two made-up languages of few syllables and some frequent words, so that a word's ending tells which ones may follow.
    syllables = rng.choice([["ka", "to", "mi", "re"], ["sun", "dor", "gel", "bim"]])
    return " ".join("".join(rng.choice(syllables) for _ in range(min(int(rng.expovariate(0.7)) + 1, 9))) for _ in range(n))


def test_scores(spark):
    rng = random.Random(4)
    texts = [None, "", " ", "Kato KATO ß", "x" * 3000] + [made_up_words(rng, rng.randint(5, 120)) for _ in range(200)]
    texts += ["".join(rng.choice("qwxzvjpbd") for _ in range(40)) for _ in range(5)]
    rows = [(i, t, i % 4 != 0 if i < 205 else False, 1) for i, t in enumerate(texts)] + [(7, texts[7], None, 1), (None, "to", True, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean, score int")
    got = py.score(docs.repartition(3)).collect()
    tokens = [([re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(t or "")] + [None], i, learn) for i, t, learn, _ in rows]
    counts = Counter(w for words, _, learn in tokens if learn for w in words)
    total, distinct = sum(counts.values()), len(counts)
    want = sorted(
        (str(i), len(words), sum(counts[w] > 0 for w in words), total,
         round(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words), 6))
        for words, i, _ in tokens
    )
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == want
    assert all(r.score < 0 and math.isfinite(r.score) for r in got)
    new = [r for r in got if r.doc_id is not None and r.doc_id % 4 == 0 and 5 <= r.doc_id < 205]
    assert sum(r.score for r in new) > sum(r.base_score for r in new)
    junk = [r.score / len(texts[r.doc_id]) for r in got if r.doc_id is not None and r.doc_id >= 205]
    assert max(junk) < min(r.score / len(texts[r.doc_id]) for r in new)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string").withColumn("learn", F.lit(False))
    got = {r.doc_id: r for r in py.score(docs).collect()}
    assert got[2].n_tokens == 1 and got[1].train_tokens == 0 and got[1].base_score == 0
    assert math.isclose(got[1].score, 12 * math.log10(1 / 257), rel_tol=1e-4)
    assert py.score(docs.limit(0)).count() == 0
