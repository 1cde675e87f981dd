"""Hard negatives against a comparison of all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareworth.llm import negatives


def plain_negatives(rows, anchors):
    want = []
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    whole = {i: (label, np.floor(256 * np.asarray(v, np.float32).astype(float)).astype(int).tolist()) for i, v, label in rows}
    for anchor in anchors:
        label, vector = whole[anchor]
        scored = sorted((-score(vector, v), i, other) for i, (other, v) in whole.items() if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            hard = [(i, -s) for s, i, other in scored if other != label and 50 * -p <= 100 * -s <= 95 * -p][:3]
            want += [(anchor, positive, n + 1, i, -p, s) for n, (i, s) in enumerate(hard)]
    return sorted(want)


@pytest.mark.parametrize("size, blocks", [(64, (16_384, 4_096)), (7, (100, 10)), (70, (150, 4))])
def test_negatives_equal_a_plain_comparison(spark, monkeypatch, size, blocks):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", blocks[0])
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", blocks[1])
    make = np.random.default_rng(size)
    vectors = make.normal(size=(500, size)) * make.uniform(0.2, 2, (500, 1)) + make.normal(size=(4, size))[make.integers(0, 4, 500)]
    vectors[100:180] = vectors[100]  # exact copies of different labels
    vectors[200] = 0
    rows = [(i, v.tolist(), int(i % 3)) for i, v in enumerate(vectors)]
    odd = [(1000, None, 1), (1050, [0.5] * size, None), (1100, [float("nan")] * size, 1), (1150, [None] * size, 2),
           (1200, [float("-inf")] * size, 0), (1250, [1.0], 1), (1300, [], 1)]
    table = spark.createDataFrame([(*r, 7) for r in rows + odd], "vec_id long, embedding array<float>, label int, rank int")
    got = negatives.hard_negatives(table, F.col("id") % 50 == 0).collect()
    assert sorted(tuple(r) for r in got) == plain_negatives(rows, range(0, 500, 50))
    assert negatives.hard_negatives(table.limit(0), F.col("id") % 50 == 0).count() == 0


def test_intervals_hold_the_true_products():
    make = np.random.default_rng(1)
    vectors = make.integers(-300, 300, (400, 96)) * make.integers(0, 50, (400, 1))
    codes = negatives.Codes(vectors, negatives.rotation(96))
    for anchor in vectors[:40]:
        estimate, off = codes.intervals(anchor)
        assert (np.abs(vectors @ anchor - estimate) <= off).all()
        assert np.corrcoef(estimate, vectors @ anchor)[0, 1] > 0.7
