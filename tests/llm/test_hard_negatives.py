"""Hard negatives against brute force over small vectors made up for the test."""

import numpy as np

from cardwatch.llm import hard_negatives


def by_hand(rows, is_anchor):
    """The expected rows from all products."""
    for anchor, label, vector in rows:
        if not is_anchor(anchor):
            continue
        scored = sorted((-int(np.dot(v, vector)), i, k) for i, k, v in rows if i != anchor and len(v) == len(vector))
        for positive in [s for s in scored if s[2] == label][:5]:
            inside = [s for s in scored if s[2] != label and -30 * positive[0] <= -100 * s[0] <= -90 * positive[0]]
            for rank, negative in enumerate(inside[:10], 1):
                yield anchor, positive[1], rank, negative[1], -positive[0], -negative[0]


def test_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(4, 30))
    rows = [(i, int(k), np.floor(20 * (centres[k] + rng.normal(size=30))).astype(int).tolist()) for i, k in enumerate(rng.integers(0, 4, 400))]
    rows += [(400 + i, i % 2, rows[10][2]) for i in range(40)]  # equal vectors
    rows += [(500 + i, i % 2, [i, 3, -i]) for i in range(12)]  # another length
    odd = [(None, 1, rows[0][2]), (900, None, rows[0][2]), (901, 1, None), (902, 1, []), rows[0], rows[0], (1, -1, [9] * 30)]
    table = spark.createDataFrame(rows + odd, "vec_id int, label int, vector array<long>").selectExpr("*", "'x' as ranges").repartition(3)
    found = hard_negatives.hard_negatives(table, "vec_id % 20 = 0")
    want = set(by_hand(rows, lambda i: i % 20 == 0))
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) > 500 and set(got) == want
    assert hard_negatives.hard_negatives(table.limit(0), "true").isEmpty()


def test_bounds_leave_few_exact_products():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 8)).repeat(8, 1) * 300  # neighbouring components go together
    vectors = np.floor(np.repeat(centres, 100, 0) + rng.normal(size=(2000, 64)) * 10).astype(np.int64)
    ranges = np.array([[[-(1 << 62), 1 << 62]]] * 2000)
    block = hard_negatives.Block(np.arange(2000), np.zeros(2000), vectors, ranges, hard_negatives.segment_summaries(vectors))
    chosen, scores = hard_negatives.wanted_scores(0, block, block, np.arange(2000), np.array([-np.inf]), 10)
    best = np.sort(vectors @ vectors[0])[::-1][:10]
    assert len(chosen) < 400 and (np.sort(scores)[::-1][:10] == best).all()
