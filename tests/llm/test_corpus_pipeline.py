"""All stages of the corpus pipeline over made-up documents."""

import random

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up prose, copies, a shared passage, a test item of the benchmark, and shouted junk that labels call bad."""
    rng = random.Random(8)
    prose = lambda n: " ".join("".join(rng.choice(["la", "mo", "ri", "ten", "us"]) for _ in range(rng.randint(1, 4))) for _ in range(n))
    texts = {i: prose(rng.randint(60, 200)) + "." for i in range(80)}
    texts |= {i: " ".join(rng.choice(["$$$", "!!!", "BUY", "###", "@@"]) for _ in range(80)) for i in range(80, 120)}
    passage, item = prose(60), prose(30)
    texts |= {200: texts[1], 201: texts[1] + " more", 202: prose(50) + " " + passage, 203: prose(50) + " " + passage + " " + prose(9)}
    texts |= {204: prose(40) + " " + item + " " + prose(40), 205: None, 206: ""}
    rows = [(i, t, "en", 1.5) for i, t in texts.items()]
    base = str(tmp_path_factory.mktemp("corpus"))
    tables = {
        "documents": (rows, "doc_id long, text string, lang string, score double"),
        "labels": ([(i, int(i < 80), 0) for i in range(0, 120, 2)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, item), (2, None)], "item_id long, text string"),
    }
    for name, (data, ddl) in tables.items():
        spark.createDataFrame(data, ddl).write.parquet(f"{base}/{name}.parquet")
    return base


def test_stages(spark, folder):
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), docs.schema)
        assert docs.columns == columns
        kept.append({r.doc_id: r for r in docs.collect()})
    good, distinct, cut, clean = kept
    assert all(i in good for i in range(80)) and not any(i in good for i in range(80, 120))
    assert good[3].score == 1.5
    assert len({1, 200, 201} & distinct.keys()) == 1 and len(distinct) == len(good) - 2
    assert len(cut[203].text.split()) == len(distinct[203].text.split()) - 60 and cut[202].text == distinct[202].text
    assert cut.keys() - clean.keys() == {204}
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {r.doc_id for r in packed} == clean.keys()


def test_run(spark, folder):
    assert corpus_pipeline.run(spark, folder).count() > 70
