"""Lifetime models: summaries against DuckDB, special functions, fits and scoring laws."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareworth.functions.bands import risk_level
from fareworth.functions.special import lgamma, lgamma_np, mean_events
from fareworth.operators import lifetime as lt
from fareworth.operators import transactions as tx_ops
from fareworth.plans import lifetime, reference_sql
from tests.compare import assert_same_rows

# BG/NBD parameters and published-style checkpoints: (x, tx, T) -> P(alive), E[Y(90)].
PINNED = lt.BGNBDModel(r=1.5187, alpha=119.93, a=1.1658, b=11.813, users=0,
                       mean_log_likelihood=0.0, converged=True)
PINNED_POINTS = [
    ((0, 0, 100), 1.000000, 0.594667),
    ((1, 0, 100), 0.687499, 0.669477),
    ((4, 300, 400), 0.796291, 0.732670),
    ((50, 540, 548), 0.965564, 6.296605),
    ((500, 540, 548), 0.509872, 32.033381),
]


@pytest.mark.parametrize("which", ["sf001", "sf01", "odd"])
@pytest.mark.parametrize("job", ["lifetime_summary", "calibration_holdout", "holdout_actuals"])
def test_summaries_match_reference_sql(spark, duck, request, which, job):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(getattr(lifetime, job)(spark, data_dir), duck(data_dir), reference_sql(job))


def test_lgamma_column_and_array(spark):
    xs = [1e-8, 0.01, 0.5, 1.0, 2.5, 7.9, 8.0, 12.25, 400.0, 1e7]
    want = [math.lgamma(x) for x in xs]
    assert np.allclose(lgamma_np(np.array(xs)), want, rtol=1e-12, atol=1e-12)
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(lgamma(F.col("x"))).collect()]
    assert np.allclose(got, want, rtol=1e-12, atol=1e-12)


def fine_mean_events(a, b, s, ratio):
    """The mean over p by very many small steps, from one end of the beta distribution to the other."""
    y = np.linspace(-60 / a - 60, 60 / b + 60, 200_001)
    log_p, log_q = -np.logaddexp(0, -y), -np.logaddexp(0, y)
    p = np.exp(log_p)
    with np.errstate(divide="ignore", invalid="ignore"):
        events = np.where(p > 1e-290, -np.expm1(-s * np.log1p(p * ratio)) / p, s * ratio)
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return float((events * np.exp(a * log_p + b * log_q - log_beta)).sum() * (y[1] - y[0]))


@pytest.mark.parametrize("a", [0.05, 0.9, 1.0, 1.0 + 1e-12, 1.1658, 3.7, 60.0])
def test_mean_events_for_any_horizon(spark, a):
    cases = [(b, s, ratio) for b in (0.4, 12.8, 700.0) for s in (0.3, 1.5, 501.5)
             for ratio in (0.008, 0.7, 8.9, 9.1, 1e4, 1e9)]
    df = spark.createDataFrame(cases, "b double, s double, ratio double")
    got = [r[0] for r in df.select(mean_events(a, F.col("b"), 0.4, F.col("s"), F.col("ratio"))).collect()]
    assert np.allclose(got, [fine_mean_events(a, *c) for c in cases], rtol=1e-8)


def test_pinned_probability_alive_and_expectation(spark):
    df = spark.createDataFrame([p[0] for p in PINNED_POINTS], "x long, tx long, T long")
    out = df.select(
        lt.probability_alive(F.col("x"), F.col("tx"), F.col("T"), PINNED).alias("pa"),
        lt.expected_purchases(F.col("x"), F.col("tx"), F.col("T"), 90, PINNED).alias("e")).collect()
    for row, (_, pa, e) in zip(out, PINNED_POINTS):
        assert row["pa"] == pytest.approx(pa, abs=1e-6)
        assert row["e"] == pytest.approx(e, rel=1e-5)


def simulate_bgnbd(n, r, alpha, a, b, T_max, seed):
    """Made-up customers drawn from the BG/NBD process itself, for parameter recovery."""
    rng = np.random.default_rng(seed)
    lam = rng.gamma(r, 1.0 / alpha, n)
    p = rng.beta(a, b, n)
    T = rng.integers(30, T_max, n).astype(float)
    x = np.zeros(n)
    tx = np.zeros(n)
    for i in range(n):
        t = 0.0
        while True:
            t += rng.exponential(1.0 / lam[i])
            if t > T[i]:
                break
            x[i] += 1
            tx[i] = t
            if rng.random() < p[i]:
                break
    return x, tx, T


def test_fit_recovers_simulated_parameters(spark):
    x, tx, T = simulate_bgnbd(4000, 0.8, 40.0, 0.9, 3.0, 600, seed=1)
    df = spark.createDataFrame([(i, float(a), float(b), float(c)) for i, (a, b, c) in
                                enumerate(zip(x, tx, T))], "user_id long, frequency double, recency double, T double")
    m = lt.fit_bgnbd(df)
    assert m.converged
    data = {"frequency": x, "recency": tx, "T": T}
    at_truth = lt.bgnbd_loglik((0.8, 40.0, 0.9, 3.0), data).mean()
    assert m.mean_log_likelihood >= at_truth - 1e-9
    assert m.r == pytest.approx(0.8, rel=0.25) and m.alpha == pytest.approx(40.0, rel=0.3)
    rng = np.random.default_rng(2)
    theta = np.log([m.r, m.alpha, m.a, m.b])
    for _ in range(50):
        near = lt.bgnbd_loglik(np.exp(theta + rng.normal(0, 1e-3, 4)), data).mean()
        assert near <= m.mean_log_likelihood + 1e-9


def test_gamma_gamma_fit_beats_neighbours(spark):
    rng = np.random.default_rng(3)
    n = 3000
    x = rng.integers(1, 20, n).astype(float)
    nu = rng.gamma(6.0, 1.0 / 20.0, n)
    m = np.array([rng.gamma(2.0 * xi, 1.0 / (nu_i * xi)) for xi, nu_i in zip(x, nu)])
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, m)] + [(2.0, -1.0)],
                               "frequency double, monetary_value double")
    g = lt.fit_gamma_gamma(df)
    assert g.converged and g.rejected == 1 and g.users == n
    data = {"frequency": x, "monetary_value": m}
    theta = np.log([g.p, g.q, g.v])
    for _ in range(50):
        near = lt.gamma_gamma_loglik(np.exp(theta + rng.normal(0, 1e-3, 3)), data).mean()
        assert near <= g.mean_log_likelihood + 1e-9


def test_hand_made_summaries(spark):
    rows = [(1, 7, dt.datetime(2019, 11, 1, 9), "10.00", "P"), (2, 7, dt.datetime(2019, 11, 1, 18), "20.00", "P"),
            (3, 7, dt.datetime(2019, 11, 11, 8), "30.00", "P"), (4, 7, dt.datetime(2019, 11, 21, 8), "50.00", "P"),
            (4, 7, dt.datetime(2019, 11, 21, 8), "50.00", "P")]
    b = spark.createDataFrame(rows, "id long, user_id long, created_at timestamp_ntz, c string, pnr_number string") \
        .withColumn("commission", F.col("c").cast("decimal(18,2)")).drop("c")
    tx = tx_ops.confirmed_bookings_window(b, dt.date(2019, 1, 1), dt.date(2019, 12, 1))
    r = tx_ops.rfm(tx, dt.date(2019, 12, 1)).first()
    assert (r["recency_days"], r["purchase_days"], float(r["revenue"])) == (10, 3, 110.0)
    f = tx_ops.clv_features(b, dt.date(2019, 1, 1), dt.date(2019, 12, 1), 3).first()
    assert (f["frequency"], f["recency"], f["T"]) == (3, 20, 30)
    s = tx_ops.lifetime_summary(tx_ops.lifetime_transactions(b, dt.date(2019, 1, 1)), dt.date(2019, 12, 1)).first()
    assert (s["frequency"], s["recency"], s["T"], s["monetary_value"]) == (2, 20, 30, 40.0)


def test_cutoff_day_counts_on_both_sides(spark):
    rows = [(1, 8, dt.datetime(2019, 5, 1, 12), "5.00"), (2, 8, dt.datetime(2019, 12, 1, 0), "7.00"),
            (3, 8, dt.datetime(2019, 12, 1, 10), "9.00"), (4, 9, dt.datetime(2019, 12, 5, 10), "4.00")]
    b = spark.createDataFrame(rows, "id long, user_id long, created_at timestamp_ntz, c string") \
        .withColumn("commission", F.col("c").cast("decimal(18,2)")).withColumn("pnr_number", F.lit("P")).drop("c")
    f = {r["user_id"]: r for r in tx_ops.clv_features(b, dt.date(2019, 1, 1), dt.date(2019, 12, 1), 3).collect()}
    assert f[8]["target_revenue"] == pytest.approx(16.0) and 9 not in f
    tx = tx_ops.lifetime_transactions(b, dt.date(2019, 1, 1), dt.date(2020, 3, 1))
    act = {r["user_id"]: r for r in tx_ops.holdout_actuals(tx, dt.date(2019, 12, 1)).collect()}
    assert act[8]["actual_purchases"] == 1 and act[8]["actual_revenue"] == pytest.approx(9.0)
    s = tx_ops.lifetime_summary(tx, dt.date(2019, 12, 1)).first()
    assert s["frequency"] == 1


def test_risk_bands(spark):
    df = spark.createDataFrame([(0.51,), (0.5,), (0.4,), (0.3,), (0.2,), (0.1,), (0.05,)], "p double")
    assert [r[0] for r in df.select(risk_level(F.col("p"))).collect()] == [0, 1, 2, 3, 4, 5, 5]


def test_scoring_laws(spark, sf01):
    pa = lifetime.probability_alive(spark, sf01).toPandas()
    assert ((pa.prob_alive > 0) & (pa.prob_alive <= 1)).all()
    assert (pa[pa.frequency == 0].prob_alive == 1).all()
    grid = lifetime.probability_alive_grid(spark, sf01).toPandas()
    for _, g in grid[grid.frequency == 3].groupby("frequency"):
        assert np.all(np.diff(g.sort_values("recency").prob_alive.to_numpy()) >= -1e-12)
    ff = lifetime.frequency_fit(spark, sf01).toPandas()
    assert ff.expected.sum() == pytest.approx(ff.actual.sum(), rel=1e-9)


def test_expected_grows_with_horizon(spark):
    df = spark.createDataFrame([(2, 50, 300), (0, 0, 20), (40, 500, 510)], "x long, tx long, T long")
    cols = [lt.expected_purchases(F.col("x"), F.col("tx"), F.col("T"), t, PINNED).alias(f"e{t}")
            for t in (1, 30, 90, 365)]
    for r in df.select(*cols).collect():
        vals = list(r)
        assert all(v >= 0 for v in vals) and vals == sorted(vals)


def test_cumulative_and_incremental_agree(spark, sf001):
    cum = lifetime.cumulative_transactions(spark, sf001).toPandas().sort_values("day")
    inc = lifetime.incremental_transactions(spark, sf001).toPandas().sort_values("day")
    assert len(cum) == 638 and list(cum.day) == list(range(638))
    assert np.array_equal(np.cumsum(inc.actual.to_numpy()), cum.actual.to_numpy())
    assert np.allclose(np.cumsum(inc.expected.to_numpy()), cum.expected.to_numpy())


def test_backtest_outputs(spark, sf001):
    bt = lifetime.clv_backtest(spark, sf001)
    top = lifetime.top_predicted(bt).toPandas()
    assert set(top.metric) <= {"purchases", "clv"} and top.groupby("metric").size().max() <= 25
    met = lifetime.backtest_metrics_of(bt).toPandas()
    assert set(met.metric) == {"purchases", "clv"}


def test_discounted_value_sums_discounted_monthly_increments(spark):
    g = lt.GammaGammaModel(3.0, 4.0, 20.0, 100, 0, -1.0, True)
    df = spark.createDataFrame([(2, 50, 300, 40.0), (0, 0, 20, 0.0), (40, 500, 510, 12.5)],
                               "x long, tx long, T long, m double")
    args = (F.col("x"), F.col("tx"), F.col("T"), F.col("m"), PINNED, g)
    months = [lt.expected_purchases(F.col("x"), F.col("tx"), F.col("T"), 30 * i, PINNED)
              .alias(f"e{i}") for i in (1, 2, 3)]
    rows = df.select(lt.lifetime_value(*args).alias("plain"),
                     lt.lifetime_value(*args, discount_rate=0.01).alias("disc"),
                     lt.expected_spend(F.col("x"), F.col("m"), g).alias("spend"), *months).collect()
    for r in rows:
        e = [0.0, r["e1"], r["e2"], r["e3"]]
        direct = r["spend"] * sum((e[i] - e[i - 1]) / 1.01 ** i for i in (1, 2, 3))
        assert r["disc"] == pytest.approx(direct, rel=1e-12)
        assert r["plain"] == pytest.approx(r["spend"] * e[3], rel=1e-12)
        assert r["disc"] <= r["plain"]


def test_discounted_lifetime_value_job(spark, sf001):
    out = lifetime.discounted_lifetime_value(spark, sf001).toPandas()
    plain = lifetime.lifetime_value(spark, sf001).toPandas()
    assert len(out) == len(plain) and out.user_id.is_unique
    merged = out.merge(plain, on="user_id", suffixes=("", "_plain"))
    assert np.allclose(merged.clv, merged.clv_plain, rtol=1e-9, equal_nan=True)
    both = merged.dropna(subset=["clv", "discounted_clv"])
    # Refunds can make a customer's expected spend negative: discounting shrinks the size.
    size, plain_size = both.discounted_clv.abs(), both.clv.abs()
    assert (size <= plain_size + 1e-9).all()
    assert (size >= plain_size / 1.01 ** 3 - 1e-9).all()
    assert (np.sign(both.discounted_clv) == np.sign(both.clv)).all()
