"""Distributed maximum likelihood for models with a handful of parameters.

The data are a cached DataFrame of weighted distinct rows. Each iteration is
one Spark job: every partition evaluates the summed log-likelihood at a
stencil of parameter points around the current estimate (in log space) and
returns those few sums. The driver turns them into a gradient and Hessian by
central differences and takes a damped Newton (Levenberg-Marquardt) step.
Only parameters and partial sums cross between driver and executors.
"""

from __future__ import annotations

import itertools
import logging
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareworth.session import ship_package

log = logging.getLogger(__name__)

STEP = 5e-4
MAX_ITER = 200
LOG_BOUND = 30.0


@dataclass
class FitResult:
    params: np.ndarray
    log_likelihood: float
    weight: float
    converged: bool
    iterations: int
    gradient_norm: float


def stencil(theta: np.ndarray, h: float = STEP) -> np.ndarray:
    """Centre, +-h on each axis, and the four corners of each pair of axes."""
    d = theta.size
    pts = [theta.copy()]
    for i in range(d):
        for s in (1, -1):
            p = theta.copy()
            p[i] += s * h
            pts.append(p)
    for i, j in itertools.combinations(range(d), 2):
        for si, sj in ((1, 1), (1, -1), (-1, 1), (-1, -1)):
            p = theta.copy()
            p[i] += si * h
            p[j] += sj * h
            pts.append(p)
    return np.array(pts)


def derivatives(values: np.ndarray, d: int, h: float = STEP):
    """Value, gradient and Hessian from the stencil sums."""
    f0 = values[0]
    g = np.zeros(d)
    H = np.zeros((d, d))
    for i in range(d):
        fp, fm = values[1 + 2 * i], values[2 + 2 * i]
        g[i] = (fp - fm) / (2 * h)
        H[i, i] = (fp - 2 * f0 + fm) / (h * h)
    k = 1 + 2 * d
    for i, j in itertools.combinations(range(d), 2):
        fpp, fpm, fmp, fmm = values[k:k + 4]
        H[i, j] = H[j, i] = (fpp - fpm - fmp + fmm) / (4 * h * h)
        k += 4
    return f0, g, H


def _partition_sums(loglik: Callable, columns: list[str], points: np.ndarray):
    def run(batches):
        total = np.zeros(points.shape[0])
        weight = 0.0
        for batch in batches:
            if batch.num_rows == 0:
                continue
            data = {c: batch.column(c).to_numpy(zero_copy_only=False).astype(np.float64)
                    for c in columns}
            w = batch.column("w").to_numpy(zero_copy_only=False).astype(np.float64)
            weight += float(w.sum())
            for k in range(points.shape[0]):
                total[k] += float(np.dot(w, loglik(np.exp(points[k]), data)))
        yield pa.RecordBatch.from_pydict(
            {"values": [total.tolist()], "weight": [weight]},
            schema=pa.schema([("values", pa.list_(pa.float64())), ("weight", pa.float64())]))
    return run


def evaluate(data: DataFrame, loglik: Callable, columns: list[str], points: np.ndarray):
    """Summed weighted log-likelihood at each parameter point (log space); one Spark job."""
    ship_package(data.sparkSession)
    rows = data.select(*columns, "w").mapInArrow(
        _partition_sums(loglik, columns, points), "values array<double>, weight double").collect()
    total = np.zeros(points.shape[0])
    weight = 0.0
    for r in rows:
        total += np.asarray(r["values"], dtype=np.float64)
        weight += r["weight"]
    return total, weight


def maximize(data: DataFrame, loglik: Callable, columns: list[str], theta0: np.ndarray,
             max_iter: int = MAX_ITER, grad_tol: float = 1e-8) -> FitResult:
    """Maximise a weighted log-likelihood over positive parameters (searched in log space).

    Converged means the mean gradient in log space fell below ``grad_tol`` at a
    point whose Hessian is negative definite, with every parameter inside
    exp(+-30).
    """
    theta = np.asarray(theta0, dtype=np.float64)
    d = theta.size
    vals, weight = evaluate(data, loglik, columns, stencil(theta))
    if weight <= 0:
        return FitResult(np.exp(theta), float("nan"), 0.0, False, 0, float("nan"))
    f, g, H = derivatives(vals, d)
    lam = 1e-3
    it = 0
    converged = False
    for it in range(1, max_iter + 1):
        gn = float(np.max(np.abs(g))) / weight
        if gn < grad_tol and np.all(np.linalg.eigvalsh(H) < 0):
            converged = True
            break
        if np.any(np.abs(theta) > LOG_BOUND) or not np.isfinite(f):
            break
        scale = np.maximum(np.abs(np.diag(H)), 1e-12 * weight)
        A = -H + lam * np.diag(scale)
        try:
            np.linalg.cholesky(A)
            delta = np.linalg.solve(A, g)
        except np.linalg.LinAlgError:
            lam *= 10
            continue
        biggest = np.max(np.abs(delta))
        if biggest > 2.0:
            delta *= 2.0 / biggest
        cand = theta + delta
        vals, _ = evaluate(data, loglik, columns, stencil(cand))
        f_new, g_new, H_new = derivatives(vals, d)
        if np.isfinite(f_new) and f_new >= f - 1e-12 * abs(f):
            theta, f, g, H = cand, f_new, g_new, H_new
            lam = max(lam / 10, 1e-12)
        else:
            lam *= 10
            if lam > 1e12:
                break
    if not converged:
        log.warning("maximum likelihood did not converge: params=%s mean loglik=%s",
                    np.exp(theta), f / weight)
    return FitResult(np.exp(theta), float(f), weight, converged, it,
                     float(np.max(np.abs(g))) / weight)


def weighted_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct rows of ``columns`` with their multiplicity as weight ``w``."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).cast("double").alias("w"))
