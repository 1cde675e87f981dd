"""BG/NBD and Gamma-Gamma lifetime models: fitting and scoring.

Formulas from Fader, Hardie and Lee (2005), "Counting Your Customers the Easy
Way", Marketing Science 24(2), and "RFM and CLV", Journal of Marketing
Research 42(4). Time is in days; x is the repeat frequency, tx the recency
and T the customer's age.

Fits run on weighted distinct summary rows (see ``likelihood``); scoring is
plain column arithmetic, with sums by Spark's ``aggregate``.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareworth import settings
from fareworth.functions.special import lgamma_np, mean_events
from fareworth.operators import likelihood
from fareworth.session import materialize


# ---------------------------------------------------------------- BG/NBD

@dataclass
class BGNBDModel:
    r: float
    alpha: float
    a: float
    b: float
    users: int
    mean_log_likelihood: float
    converged: bool

    def to_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.users, self.r, self.alpha, self.a, self.b, self.mean_log_likelihood,
              self.converged)],
            "users bigint, r double, alpha double, a double, b double, "
            "mean_log_likelihood double, converged boolean")


def bgnbd_loglik(params, data) -> np.ndarray:
    """Per-row BG/NBD log-likelihood of (frequency, recency, T)."""
    r, alpha, a, b = params
    x, tx, T = data["frequency"], data["recency"], data["T"]
    head = (lgamma_np(r + x) - lgamma_np(np.array([r]))[0] + r * np.log(alpha)
            + lgamma_np(np.array([a + b]))[0] + lgamma_np(b + x) - lgamma_np(np.array([b]))[0]
            - lgamma_np(a + b + x))
    alive = -(r + x) * np.log(alpha + T)
    with np.errstate(divide="ignore", invalid="ignore"):
        dropped = np.where(x > 0, np.log(a) - np.log(np.maximum(b + x - 1, 1e-300))
                           - (r + x) * np.log(alpha + tx), -np.inf)
    return head + np.logaddexp(alive, dropped)


def fit_bgnbd(summary: DataFrame, frequency: str = "frequency", recency: str = "recency",
              T: str = "T") -> BGNBDModel:
    """Unpenalised maximum-likelihood r, alpha, a, b of a lifetime summary."""
    rows = materialize(likelihood.weighted_rows(
        summary.select(F.col(frequency).cast("double").alias("frequency"),
                       F.col(recency).cast("double").alias("recency"),
                       F.col(T).cast("double").alias("T")),
        ["frequency", "recency", "T"]))
    stats = rows.agg((F.sum(F.col("w") * F.col("frequency")) / F.sum("w")).alias("x"),
                     (F.sum(F.col("w") * F.col("T")) / F.sum("w")).alias("T")).first()
    mean_x = max(float(stats["x"] or 0.0), 1e-3)
    mean_t = max(float(stats["T"] or 1.0), 1.0)
    theta0 = np.log([1.0, max(mean_t / mean_x, 1e-3), 1.0, 2.0])
    res = likelihood.maximize(rows, bgnbd_loglik, ["frequency", "recency", "T"], theta0)
    rows.unpersist()
    r, alpha, a, b = (float(v) for v in res.params)
    mll = res.log_likelihood / res.weight if res.weight else float("nan")
    return BGNBDModel(r, alpha, a, b, int(round(res.weight)), mll, bool(res.converged))


def _c(v: float) -> Column:
    return F.lit(float(v))


def probability_alive(x: Column, tx: Column, T: Column, m: BGNBDModel) -> Column:
    """P(alive) = 1 / (1 + [x>0] a/(b+x-1) ((alpha+T)/(alpha+tx))^(r+x)), in log space."""
    x = x.cast("double")
    log_odds = (F.log(_c(m.a)) - F.log(_c(m.b) + x - F.lit(1.0))
                + (_c(m.r) + x) * (F.log(_c(m.alpha) + T) - F.log(_c(m.alpha) + tx)))
    return F.when(x > 0, F.lit(1.0) / (F.lit(1.0) + F.exp(log_odds))).otherwise(F.lit(1.0))


def expected_purchases(x: Column, tx: Column, T: Column, t, m: BGNBDModel) -> Column:
    """Expected purchase days in the next t days (the paper's conditional expectation).

    It is the mean over the customer's unknown rate and dropout probability, a
    form that stays finite for every a, also where the paper's divides by a - 1.
    """
    x = x.cast("double")
    t = t if isinstance(t, Column) else F.lit(float(t))
    t = t.cast("double")
    core = mean_events(m.a, _c(m.b) + x, m.b, _c(m.r) + x, t / (_c(m.alpha) + T))
    return F.when(t <= 0, F.lit(0.0)).otherwise(probability_alive(x, tx, T, m) * core)


def expected_new_customer_purchases(t, m: BGNBDModel) -> Column:
    """E[X(t)]: expected purchase days of a customer in their first t days after the first."""
    zero = F.lit(0.0)
    return expected_purchases(zero, zero, zero, t, m)


def repeat_count_probability(n: int, T: Column, m: BGNBDModel) -> Column:
    """P(X(T) = n): probability of exactly n repeat purchase days in T days."""
    Td = T.cast("double")
    alpha = _c(m.alpha)

    def nb(j: int) -> Column:
        if j == 0:
            return F.exp(_c(m.r) * (F.log(alpha) - F.log(alpha + Td)))
        log_coef = float(lgamma_np(np.array([m.r + j, m.r, j + 1.0])) @ np.array([1.0, -1.0, -1.0]))
        log_nb = (_c(log_coef)
                  + _c(m.r) * (F.log(alpha) - F.log(alpha + Td))
                  + F.lit(float(j)) * (F.log(Td) - F.log(alpha + Td)))
        return F.when(Td > 0, F.exp(log_nb)).otherwise(F.lit(0.0))

    def log_beta(p: float, q: float) -> float:
        return float(lgamma_np(np.array([p]))[0] + lgamma_np(np.array([q]))[0]
                     - lgamma_np(np.array([p + q]))[0])

    lb = log_beta(m.a, m.b)
    first = F.lit(float(np.exp(log_beta(m.a, m.b + n) - lb))) * nb(n)
    if n == 0:
        return first
    below = nb(0)
    for j in range(1, n):
        below = below + nb(j)
    second = F.lit(float(np.exp(log_beta(m.a + 1, m.b + n - 1) - lb))) * (F.lit(1.0) - below)
    return first + second


# ---------------------------------------------------------------- Gamma-Gamma

@dataclass
class GammaGammaModel:
    p: float
    q: float
    v: float
    users: int
    rejected: int
    mean_log_likelihood: float
    converged: bool

    def to_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.users, self.rejected, self.p, self.q, self.v, self.mean_log_likelihood,
              self.converged)],
            "users bigint, rejected bigint, p double, q double, v double, "
            "mean_log_likelihood double, converged boolean")


def gamma_gamma_loglik(params, data) -> np.ndarray:
    """Per-row Gamma-Gamma log-likelihood of (frequency, monetary_value)."""
    p, q, v = params
    x, mv = data["frequency"], data["monetary_value"]
    px = p * x
    return (lgamma_np(px + q) - lgamma_np(px) - lgamma_np(np.array([q]))[0] + q * np.log(v)
            + (px - 1) * np.log(mv) + px * np.log(x) - (px + q) * np.log(x * mv + v))


def fit_gamma_gamma(summary: DataFrame, frequency: str = "frequency",
                    monetary_value: str = "monetary_value") -> GammaGammaModel:
    """Maximum-likelihood p, q, v on customers with repeat purchases.

    Rows with a non-positive spend cannot enter the model; they are left out
    and counted as rejected.
    """
    repeat = summary.where(F.col(frequency) > 0).select(
        F.col(frequency).cast("double").alias("frequency"),
        F.col(monetary_value).cast("double").alias("monetary_value"))
    rejected = repeat.where(~(F.col("monetary_value") > 0)).count()
    rows = materialize(likelihood.weighted_rows(
        repeat.where(F.col("monetary_value") > 0), ["frequency", "monetary_value"]))
    stats = rows.agg((F.sum(F.col("w") * F.col("monetary_value")) / F.sum("w")).alias("m")).first()
    mean_m = max(float(stats["m"] or 1.0), 1e-6)
    res = likelihood.maximize(rows, gamma_gamma_loglik, ["frequency", "monetary_value"],
                              np.log([1.0, 2.0, mean_m]))
    rows.unpersist()
    p, q, v = (float(val) for val in res.params)
    mll = res.log_likelihood / res.weight if res.weight else float("nan")
    return GammaGammaModel(p, q, v, int(round(res.weight)), int(rejected), mll, bool(res.converged))


def expected_spend(x: Column, monetary_value: Column, g: GammaGammaModel) -> Column:
    """Shrunken mean spend per purchase day: p (v + x m) / (p x + q - 1); null when q <= 1."""
    if g.q <= 1:
        return F.lit(None).cast("double")
    x = x.cast("double")
    m = F.coalesce(monetary_value.cast("double"), F.lit(0.0))
    return _c(g.p) * (_c(g.v) + x * m) / (_c(g.p) * x + _c(g.q - 1))


def lifetime_value(x: Column, tx: Column, T: Column, monetary_value: Column, m: BGNBDModel,
                   g: GammaGammaModel, months: int = settings.HORIZON_MONTHS,
                   discount_rate: float = 0.0,
                   days_per_month: int = settings.DAYS_PER_MONTH) -> Column:
    """Expected revenue over ``months`` periods of 30 days, discounted per period.

    Without discount the sum of monthly increments telescopes to E(30 months).
    """
    spend = expected_spend(x, monetary_value, g)
    if discount_rate == 0:
        return spend * expected_purchases(x, tx, T, months * days_per_month, m)
    total = F.lit(0.0)
    previous = F.lit(0.0)
    for i in range(1, months + 1):
        current = expected_purchases(x, tx, T, i * days_per_month, m)
        total = total + (current - previous) / F.lit((1 + discount_rate) ** i)
        previous = current
    return spend * total


# ---------------------------------------------------------------- metrics

def regression_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """n, skipped, mse and r2 = 1 - mse / population variance of the label (null if 0)."""
    y = F.col(label).cast("double")
    yhat = F.col(prediction).cast("double")
    both = y.isNotNull() & yhat.isNotNull()
    err = F.when(both, y - yhat)
    out = df.agg(
        F.count_if(both).alias("n"),
        F.count_if(~both).alias("skipped"),
        F.avg(err * err).alias("mse"),
        F.var_pop(F.when(both, y)).alias("var"),
    )
    r2 = F.when((F.col("var") > 0) & (F.col("n") > 0), F.lit(1.0) - F.col("mse") / F.col("var"))
    return out.select(F.col("n").cast("bigint"), F.col("skipped").cast("bigint"), "mse",
                      r2.alias("r2"))
