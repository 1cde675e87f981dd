"""Exact one-dimensional k-means against brute force over all contiguous splits."""

import itertools

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st

from fareworth.operators.kmeans1d import assign, fit, optimal_partition


def brute_force(x, w, k):
    order = np.argsort(x)
    x, w = np.asarray(x, float)[order], np.asarray(w, float)[order]
    n = len(x)
    k = min(k, n)
    best = np.inf
    for cuts in itertools.combinations(range(1, n), k - 1):
        bounds = (0,) + cuts + (n,)
        sse = 0.0
        for a, b in zip(bounds[:-1], bounds[1:]):
            mean = np.average(x[a:b], weights=w[a:b])
            sse += float(np.sum(w[a:b] * (x[a:b] - mean) ** 2))
        best = min(best, sse)
    return best


@settings(max_examples=150, deadline=None)
@given(st.lists(st.tuples(st.integers(-50, 500), st.integers(1, 9)), min_size=1, max_size=11,
                unique_by=lambda t: t[0]),
       st.integers(1, 5))
def test_dp_reaches_brute_force_optimum(pairs, k):
    x = [p[0] for p in pairs]
    w = [p[1] for p in pairs]
    got = optimal_partition(np.array(x, float), np.array(w, float), k)
    assert got.k == min(k, len(x))
    assert got.uppers[-1] == max(x)
    assert abs(got.sse - brute_force(x, w, k)) <= 1e-6 * (1 + got.sse)


def test_large_input_is_monotone_and_fast():
    rng = np.random.default_rng(0)
    x = np.unique(rng.gamma(2.0, 300.0, 200_000).round(2))
    w = rng.integers(1, 5, x.size).astype(float)
    got = optimal_partition(x, w, 5)
    assert got.uppers == sorted(got.uppers) and len(set(got.uppers)) == 5
    assert got.sse > 0


@pytest.mark.parametrize("bins", [512, 1 << 15])
def test_bins_lead_to_the_exact_split(spark, bins):
    """Skewed values with far outliers, few values, one value and none, against the split of all distinct values."""
    rng = np.random.default_rng(3)
    skewed = np.concatenate([rng.lognormal(5, 1.5, 3000), rng.normal(60, 5, 800), [0.0] * 50, [-40.0, 9e6]]).round(2)
    rows = [(float(v), float((i % 7) ** 2), 3.0, float(i % 3) if i % 2 else None, None) for i, v in enumerate(skewed)]
    df = spark.createDataFrame(rows, "skewed double, few double, one double, holes double, none double").repartition(3)
    got = fit(df, df.columns, 5, bins)
    for at, name in enumerate(df.columns[:4]):
        x, w = np.unique([r[at] for r in rows if r[at] is not None], return_counts=True)
        want = optimal_partition(x, w, 5)
        assert got[name].uppers == want.uppers, name
        assert abs(got[name].sse - want.sse) <= 1e-6 * (1 + want.sse), name
    assert got["none"].uppers == []
    labels = {r["c"] for r in df.select(assign(df["skewed"], got["skewed"].uppers).alias("c")).collect()}
    assert labels == set(range(5))
