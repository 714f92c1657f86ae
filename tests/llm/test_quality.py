"""Quality scores and rules on made-up texts."""

import random

from cellscope.llm import quality_classifier, quality_rules


def texts(count, seed):
    rng = random.Random(seed)
    good = lambda: " ".join(rng.choice("river stone under bright morning walks slowly home".split()) + rng.choice(["", "s", "ed"]) for _ in range(60))
    return [(i, good() if i % 3 else good().upper().replace(" ", "$$ "), "en", "a", i) for i in range(count)]


def test_classifier_tells_unseen_texts_apart(spark):
    ddl = "doc_id long, text string, lang string, source string, score long"
    seen, unseen = (spark.createDataFrame(texts(n, n), ddl) for n in (300, 90))
    labels = seen.selectExpr("doc_id", "cast(doc_id % 3 > 0 as int) as label")
    model = quality_classifier.fit(seen, labels)
    scored = quality_classifier.score(unseen.union(spark.createDataFrame([(None, None, None, None, 1), (99, "", "", "", 1)], ddl)), model).collect()
    assert len(scored) == 92 and all(0 <= r.score <= 1 for r in scored)
    assert all((r.score > 0.5) == (r.doc_id % 3 > 0) for r in scored if r.text)


def test_rules_count_and_judge(spark):
    ddl = "doc_id long, text string, lang string, source string, n_words long"
    rows = [r for r in texts(200, 1) if r[0] % 3] + [(1000, "one #two\none #two\n\n é", None, "a", 0), (1001, None, None, None, 0)]
    rows += [(1002, "same words again and again here now ok " * 9, "en", "a", 0), (1003, texts(4, 5)[3][1], "en", "a", 0)]
    got = {r.doc_id: r for r in quality_rules.reject_outliers(spark.createDataFrame(rows, ddl)).collect()}
    assert len(got) == len(rows)
    assert tuple(got[1000])[1:7] == (5, 15, 2, 1, 0, True)
    assert tuple(got[1001])[1:8] == (0, 0, 0, 0, 0, True, False)
    assert got[1002].n_repeat_words == 72 and got[1002].base_failed
    assert not got[1003].base_failed and not got[1003].kept
    assert all(r.kept for i, r in got.items() if i < 1000)


def test_symbols_among_words_are_rejected_but_not_length_or_a_passage_said_twice(spark):
    # All made up: junk has a symbol on every third to sixth word.
    good = [r for r in texts(300, 2) if r[0] % 3]
    words = " ".join(r[1] for r in good).split()
    junk = {2000 + n: [w + "#" * (i % n == 0) for i, w in enumerate(words[:60])] for n in (3, 4, 5, 6)}
    fine = {3000: words[:600], 3001: words[:20], 3002: words[:70] + words[:9]}
    rows = good + [(i, " ".join(w), "en", "a", 0) for i, w in (junk | fine).items()]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words long")
    got = {r.doc_id: r for r in quality_rules.reject_outliers(table).collect()}
    assert not any(r.base_failed for r in got.values())
    assert {i for i, r in got.items() if not r.kept} == set(junk)
