"""RFM segments: optimal clusters, score bands and the reports built on them."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fareworth.functions.bands import segment_label
from fareworth.operators import reports
from fareworth.plans import segments


def simple_dp_cost(values, k):
    """Optimal k-means cost of distinct values by the plain O(k n^2) recurrence."""
    vals, counts = np.unique(np.asarray(values, float), return_counts=True)
    n = len(vals)
    k = min(k, n)
    cw = np.concatenate(([0], np.cumsum(counts)))
    cs = np.concatenate(([0], np.cumsum(counts * vals)))
    cq = np.concatenate(([0], np.cumsum(counts * vals * vals)))

    def cost(m, i):
        w = cw[i] - cw[m]
        s = cs[i] - cs[m]
        return cq[i] - cq[m] - s * s / w

    prev = np.array([np.inf] + [cost(0, i) for i in range(1, n + 1)])
    for j in range(2, k + 1):
        cur = np.full(n + 1, np.inf)
        for i in range(j, n + 1):
            cur[i] = min(prev[m] + cost(m, i) for m in range(j - 1, i))
        prev = cur
    return prev[n]


@pytest.fixture(scope="module")
def seg01(spark, sf01):
    return segments.segment_table(spark, sf01).toPandas()


def test_clusters_reach_optimal_cost(seg01):
    for col, cl in (("recency_days", "recency_cluster"), ("purchase_days", "frequency_cluster"),
                    ("revenue", "revenue_cluster")):
        got = sum(((g[col] - g[col].mean()) ** 2).sum() for _, g in seg01.groupby(cl))
        want = simple_dp_cost(seg01[col].to_numpy(float), 5)
        assert got == pytest.approx(want, rel=1e-9, abs=1e-6)


def test_cluster_order_and_ranges(seg01):
    for col, cl, falling in (("recency_days", "recency_cluster", True),
                             ("purchase_days", "frequency_cluster", False),
                             ("revenue", "revenue_cluster", False)):
        stats = seg01.groupby(cl)[col].agg(["mean", "min", "max"]).sort_index()
        means = stats["mean"].to_numpy()
        assert np.all(np.diff(means) < 0) if falling else np.all(np.diff(means) > 0)
        ordered = stats.sort_values("mean")
        assert np.all(ordered["max"].to_numpy()[:-1] < ordered["min"].to_numpy()[1:])
    assert (seg01.score == seg01.recency_cluster + seg01.frequency_cluster + seg01.revenue_cluster).all()


def test_segment_bands(spark):
    df = spark.createDataFrame([(4,), (5,), (8,), (9,), (0,), (12,)], "s int")
    assert [r[0] for r in df.select(segment_label(F.col("s"))).collect()] == [
        "Low-Value", "Mid-Value", "Mid-Value", "High-Value", "Low-Value", "High-Value"]


def test_segment_profile_against_pandas(spark, sf01, seg01):
    got = segments.segment_profile(spark, sf01).toPandas().set_index(["grouping", "grp"])
    for by in ("score", "segment"):
        want = seg01.groupby(seg01[by].astype(str)).agg(
            users=("user_id", "count"), recency_mean=("recency_days", "mean"),
            frequency_max=("purchase_days", "max"), revenue_sum=("revenue", "sum"))
        for grp, row in want.iterrows():
            g = got.loc[(by, grp)]
            assert g.users == row.users and g.frequency_max == row.frequency_max
            assert g.recency_mean == pytest.approx(row.recency_mean)
            assert g.revenue_sum == pytest.approx(row.revenue_sum)


def test_cluster_stats_quantiles(spark, sf01, seg01):
    got = segments.rfm_cluster_stats(spark, sf01).toPandas().set_index(["measure", "cluster"])
    for measure, col, cl in (("recency", "recency_days", "recency_cluster"),
                             ("revenue", "revenue", "revenue_cluster")):
        for c, g in seg01.groupby(cl):
            row = got.loc[(measure, c)]
            vals = g[col].to_numpy(float)
            assert row.n == len(vals)
            for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
                assert row[name] == pytest.approx(np.quantile(vals, q), rel=1e-12)
            if len(vals) > 1:
                assert row["std"] == pytest.approx(np.std(vals, ddof=1))


def test_scatter_points_sum(spark, sf01, seg01):
    pts = segments.rfm_scatter_points(spark, sf01).toPandas()
    kept = seg01[(seg01.recency_days < 365) & (seg01.purchase_days < 125) & (seg01.revenue < 4000)]
    for pair in ("rf", "rm", "fm"):
        assert pts[pts.pair == pair].users.sum() == len(kept)


def test_reports_on_profile(spark, sf001):
    mix = segments.mix_report(spark, sf001).toPandas()
    sums = mix.groupby(["grouping", "grp", "attribute"]).share.sum()
    assert np.allclose(sums.to_numpy(), 1.0)
    cities = segments.city_report(spark, sf001).toPandas()
    assert cities.groupby(["grouping", "grp"]).size().max() <= 20
    age = segments.age_report(spark, sf001).toPandas()
    assert (age.users >= age.n).all()
    churn = segments.churn_report(spark, sf001).toPandas()
    assert ((churn.risk_min >= 0) & (churn.risk_max <= 5)).all()
    comp = segments.competitor_report(spark, sf001).toPandas()
    assert ((comp.competitors_min >= 0) & (comp.competitors_max <= 4)).all()


def test_describe_handles_all_null_group(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", 3.0)], "g string, v double")
    got = {r["g"]: r for r in reports.describe_by(df, ["g"], "v").collect()}
    assert got["a"]["n"] == 0 and got["a"]["mean"] is None and got["a"]["q50"] is None
    assert got["b"]["q50"] == 3.0 and got["b"]["std"] is None


def test_describe_quantiles_of_a_hot_group_spread_over_partitions(spark):
    """One group holds most rows and spans many range partitions; quantiles stay exact."""
    rng = np.random.default_rng(7)
    hot = rng.lognormal(3.0, 1.5, 4000).round(2)
    hot[:300] = 12.5  # a heavily repeated value
    rows = [("hot", float(x)) for x in hot] + [("hot", None)] * 5
    rows += [("small", 1.0), ("small", 4.0), ("single", -2.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        got = {r["g"]: r for r in reports.describe_by(df.repartition(5), ["g"], "v").collect()}
    finally:
        spark.conf.set(key, before)
    for group, values in (("hot", hot), ("small", np.array([1.0, 4.0])),
                          ("single", np.array([-2.0]))):
        row = got[group]
        assert row["n"] == len(values)
        for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            assert row[name] == pytest.approx(np.quantile(values, p), rel=1e-12, abs=1e-12)
        assert row["min"] == values.min() and row["max"] == values.max()


def test_segments_of_no_customers(spark):
    from fareworth.operators.segments import rfm_segments

    empty = spark.createDataFrame([], "user_id long, recency_days int, purchase_days long, revenue decimal(28,2)")
    assert rfm_segments(empty).collect() == []
