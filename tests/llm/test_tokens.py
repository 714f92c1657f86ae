"""Token ids against the plain tokenizer, and the wavelet matrix against the plain sequence."""

import os
import random
import zlib

import numpy as np
import pytest

from cellscope.llm import token_index, tokens

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer")


def odd_texts():
    """Made-up texts full of white space of all kinds, digits, contractions and special marks."""
    rng = random.Random(6)
    bits = ["a", " b", "  ", "\n", "\n\n ", "\t", " ", " 　", " x", "it's", " 123", "é", "ß!", "<|endoftext|>", "\r\n", "中文", "\x1f", "\x85"]
    return [None, "", " ", "x " * 3000] + ["".join(rng.choice(bits) for _ in range(rng.randrange(40))) for _ in range(400)]


@needs_tokenizer
def test_documents_come_back_from_the_files(spark, monkeypatch):
    monkeypatch.setattr(token_index, "SHARD_TOKENS", 500)
    rows = [(i * 7 % 1009, t, "x") for i, t in enumerate(odd_texts())]
    table = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)
    plain, at, want = tokens.Encoder(TOKENIZER).tokenizer, 0, []
    for doc, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        want.append((doc, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    assert sorted(map(tuple, token_index.index_tokens(table, TOKENIZER).collect())) == want
    counted = {r.doc_id: r.n_tokens for r in tokens.count_tokens(table, TOKENIZER).collect()}
    assert counted == {doc: n for doc, _, n, _ in want}
    assert token_index.index_tokens(table.limit(0), TOKENIZER).count() == 0


def test_wavelet_matrix(tmp_path):
    ids = np.random.default_rng(1).integers(0, 300, 1003).astype(np.uint32)
    token_index.write_shard(f"{tmp_path}/x.wvlt", [1, None], np.array([3, 1003]), ids)
    docs, ends, matrix = token_index.read_shard(f"{tmp_path}/x.wvlt")
    assert docs == [1, None] and ends.tolist() == [3, 1003]
    assert (matrix.all() == ids).all() and [matrix.access(i) for i in range(1003)] == ids.tolist()
    for token in [0, 5, 299, 511, 70_000]:
        places = np.flatnonzero(ids == token).tolist()
        assert matrix.rank(token) == len(places) and matrix.rank(token, 400) == sum(p < 400 for p in places)
        assert [matrix.select(token, k) for k in range(len(places))] == places
    assert token_index.WaveletMatrix.of(np.zeros(0, np.uint32)).all().tolist() == []
