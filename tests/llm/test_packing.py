"""Packed sequences hold every token once, within permitted lengths and with little padding."""

import random
from collections import defaultdict

from cellscope.llm import packing


def test_every_token_has_one_place(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice([1, 7, 300, 300, 300, 900, 900, 900, 1500, 1500, 5000, 30_000])) for i in range(3000)]
    rows += [(3000, 0), (3001, None), (3002, 8192), (3003, 2049), (5, 7), (5, 7), (None, 40)]
    docs = spark.createDataFrame(rows, "doc_id long, n_tokens int")
    got = packing.pack(docs, group_size=1000).collect()
    sequences, total = defaultdict(list), defaultdict(int)
    for r in got:
        total[r.doc_id] += r.piece_tokens
        if r.sequence_id is None:
            assert r.piece_tokens == 0
        else:
            sequences[r.sequence_id, r.sequence_length].append((r.position, r.piece_tokens))
    want = defaultdict(int)
    for doc, n in rows:
        want[doc] += n or 0
    assert total == want
    assert len({s for s, _ in sequences}) == len(sequences)
    for (_, length), pieces in sequences.items():
        at = 0
        for position, size in sorted(pieces):
            assert position == at
            at += size
        assert length == min(c for c in (2048, 4096, 8192) if c >= at)
    used = sum(length for _, length in sequences)
    assert used < 1.02 * sum(want.values())


def test_opens_the_cheapest_length():
    import numpy as np

    # Long sequences cost more per token here, so short pieces open short ones.
    sequence, position, lengths = packing.best_fit(np.array([60, 50, 40, 150]), (100, 200), (100.0, 300.0))
    assert sequence.tolist() == [1, 0, 1, 0]
    assert lengths.tolist() == [200, 100]


def test_lengths_are_chosen_by_what_would_fill_them():
    import numpy as np

    costs = packing.training_costs((2048, 4096, 8192))
    # Two pieces of 1300 never share 2048 tokens, but three fill 4096. Pieces of 1024 fill the shortest length.
    _, _, lengths = packing.best_fit(np.array([1300] * 30), (2048, 4096, 8192), costs)
    assert lengths.tolist() == [4096] * 10
    _, _, lengths = packing.best_fit(np.array([1024] * 30), (2048, 4096, 8192), costs)
    assert lengths.tolist() == [2048] * 15
    # A mixture opens all three.
    _, _, lengths = packing.best_fit(np.array([6000] + [1300] * 30 + [1024] * 31), (2048, 4096, 8192), costs)
    assert set(lengths.tolist()) == {2048, 4096, 8192}


def test_fill_takes_the_longest_that_fits():
    import numpy as np

    left = np.bincount([5, 5, 3, 2])
    lengths = (1 << 5) | (1 << 3) | (1 << 2)
    assert [packing.fill(room, lengths, left) for room in (0, 1, 4, 6, 9, 15, 40)] == [0, 0, 3, 5, 8, 15, 15]


def test_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, n_tokens long")).count() == 0
