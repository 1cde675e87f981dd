"""Exact one-dimensional k-means of any number of values.

In one dimension the clusters of an optimal k-means partition are contiguous
ranges of the sorted values, and equal values always share a cluster. Spark
folds the values into bins with their count, sum and squares, and the best cuts
between bins are found by dynamic programming (Wang and Song, "Ckmeans.1d.dp",
The R Journal 3(2), 2011). Each DP layer uses divide and conquer over the
monotone split points, evaluated level by level with NumPy, so a layer costs
O(n log n) for n bins.

Moving a cut from inside a bin to its edge changes the squared error by a
bounded amount. Bins in which, by that bound, no best cut can lie are joined;
the others are divided further, until each of them holds one value. The cuts
are then exact, however many distinct values there are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareworth.session import ship_package

# Bins that one pass over the data makes of each measure.
BINS = 1 << 15
# Rounding error of a squared error, relative to that of all values together.
ROUNDING = 1e-12


@dataclass
class Clustering:
    """Cluster upper bounds (ascending) and their total squared error."""

    uppers: list[float]
    sse: float

    @property
    def k(self) -> int:
        return len(self.uppers)


@dataclass
class Bins:
    """Ascending bins: count, sum and sum of squares about a common centre, smallest and largest value."""

    n: np.ndarray
    total: np.ndarray
    squares: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def columns(self) -> tuple[np.ndarray, ...]:
        return self.n, self.total, self.squares, self.low, self.high

    def joined(self, starts: np.ndarray) -> Bins:
        """Each run of bins from one start to the next as one bin."""
        ends = np.append(starts[1:], len(self.n)) - 1
        sums = (np.add.reduceat(c, starts) for c in (self.n, self.total, self.squares))
        return Bins(*sums, self.low[starts], self.high[ends])

    def replaced(self, drop: np.ndarray, parts: Bins) -> Bins:
        """These bins with the dropped ones replaced by their parts."""
        merged = [np.concatenate((old[~drop], new)) for old, new in zip(self.columns(), parts.columns())]
        order = np.argsort(merged[3], kind="stable")
        return Bins(*(c[order] for c in merged))


def _layer(prev: np.ndarray, cost, j: int, n: int):
    """D_j[i] = min over m in [j-1, i-1] of prev[m] + cost(m, i), for i in j..n."""
    cur = np.full(n + 1, np.inf)
    arg = np.zeros(n + 1, dtype=np.int64)
    lo = np.array([j], dtype=np.int64)
    hi = np.array([n], dtype=np.int64)
    olo = np.array([j - 1], dtype=np.int64)
    ohi = np.array([n - 1], dtype=np.int64)
    while lo.size:
        mid = (lo + hi) // 2
        mhi = np.minimum(ohi, mid - 1)
        counts = mhi - olo + 1
        starts = np.concatenate(([0], np.cumsum(counts)[:-1]))
        total = int(counts.sum())
        seg = np.repeat(np.arange(lo.size), counts)
        m = olo[seg] + (np.arange(total) - starts[seg])
        i = mid[seg]
        val = prev[m] + cost(m, i)
        best = np.minimum.reduceat(val, starts)
        hit = np.flatnonzero(val <= best[seg])
        first = hit[np.concatenate(([True], seg[hit][1:] != seg[hit][:-1]))]
        best_m = m[first]
        cur[mid] = val[first]
        arg[mid] = best_m
        left = lo <= mid - 1
        right = mid + 1 <= hi
        lo, hi, olo, ohi = (
            np.concatenate((lo[left], mid[right] + 1)),
            np.concatenate((mid[left] - 1, hi[right])),
            np.concatenate((olo[left], best_m[right])),
            np.concatenate((best_m[left], ohi[right])),
        )
    return cur, arg


def _layers(bins: Bins, k: int):
    """Least squared error of the first i bins in exactly j clusters, for j = 1..k, and where the last one starts."""
    size = len(bins.n)
    cw, cs, cq = (np.concatenate(([0.0], np.cumsum(c))) for c in (bins.n, bins.total, bins.squares))

    def cost(m, i):
        ss = cs[i] - cs[m]
        return np.maximum((cq[i] - cq[m]) - ss * ss / (cw[i] - cw[m]), 0.0)

    first = np.full(size + 1, np.inf)
    first[1:] = cost(np.zeros(size, dtype=np.int64), np.arange(1, size + 1))
    layers, starts = [first], [np.zeros(size + 1, dtype=np.int64)]
    for j in range(2, min(k, size) + 1):
        layer, start = _layer(layers[-1], cost, j, size)
        layers.append(layer)
        starts.append(start)
    return layers, starts


def best_split(bins: Bins, k: int) -> Clustering:
    """The best clustering whose cuts lie between bins; fewer bins than clusters give one cluster each."""
    layers, starts = _layers(bins, k)
    uppers, i = [], len(bins.n)
    for start in reversed(starts):
        uppers.append(float(bins.high[i - 1]))
        i = int(start[i])
    return Clustering(uppers[::-1], float(layers[-1][-1]))


def optimal_partition(values: np.ndarray, weights: np.ndarray, k: int) -> Clustering:
    """Optimal clustering of distinct values with weights, all in memory."""
    order = np.argsort(values, kind="stable")
    x, w = np.asarray(values, dtype=np.float64)[order], np.asarray(weights, dtype=np.float64)[order]
    d = x - np.average(x, weights=w)
    return best_split(Bins(w, w * d, w * d * d, x, x), k)


def _at_most(bins: Bins, k: int) -> np.ndarray:
    """Row j: least squared error of the first i bins in at most j clusters, for j = 0..k."""
    layers, _ = _layers(bins, k)
    layers += [layers[-1]] * (k - len(layers))
    none = np.full(len(bins.n) + 1, np.inf)
    rows = np.minimum.accumulate(np.stack([none, *layers]), axis=0)
    rows[:, 0] = 0.0
    return rows


def may_hold_cut(bins: Bins, k: int) -> np.ndarray:
    """Which bins may have a cut of the optimal clustering inside or at an edge.

    Take the optimal clustering and move each cut to an edge of its bin, the
    centres staying where they are. For a bin of n values and width w between
    centres d apart this adds at most n w d / 2; if a whole cluster lies in the
    bin, at most 4 n w^2. So a bin is ruled out if the best clustering with the
    cut at one of its edges exceeds the best one known by more than that.
    """
    if k < 2:
        return np.zeros(len(bins.n), dtype=bool)
    before = _at_most(bins, k)
    after = _at_most(Bins(*(c[::-1] for c in bins.columns())), k)[:, ::-1]
    known = before[k, -1] + ROUNDING * bins.squares.sum()
    edges = np.stack([before[j] + after[k - j] for j in range(1, k)])
    excess = np.minimum(edges[:, :-1], edges[:, 1:]) - known
    width = bins.high - bins.low
    fits = np.ones(excess.shape, dtype=bool)
    while True:
        # A centre lies between the lowest place of the cut before it and the highest of the one after.
        lowest = [bins.low[0], *(bins.low[row.argmax()] for row in fits)]
        highest = [*(bins.high[::-1][row[::-1].argmax()] for row in fits), bins.high[-1]]
        apart = np.array([highest[j + 1] - lowest[j] for j in range(k - 1)])
        added = bins.n * width * np.maximum(apart[:, None] / 2, 4 * width)
        most = np.where(fits, added, 0.0).max(axis=1)
        left = fits & (excess <= added + (most.sum() - most)[:, None])
        if (left == fits).all():
            return fits.any(axis=0)
        fits = left


def _divide(rows: DataFrame, ranges: dict[str, tuple[np.ndarray, np.ndarray, int, float]]) -> dict[str, Bins]:
    """Bins of the values inside some ranges, for several columns in one pass.

    ``ranges`` has, for each column, lower and upper ends, the number of parts
    of equal width that each range is cut into, and the centre of the sums.
    """
    ship_package(rows.sparkSession)

    def fold(batches):
        for batch in batches:
            for name, (low, high, parts, centre) in ranges.items():
                v = np.sort(batch.column(name).drop_null().to_numpy(zero_copy_only=False))
                at = np.searchsorted(low, v, side="right") - 1
                inside = (at >= 0) & (v <= high[at])
                v, at = v[inside], at[inside]
                if not len(v):
                    continue
                part = ((v - low[at]) / (high[at] - low[at]) * parts).astype(np.int64)
                ids, starts = np.unique(at * parts + np.minimum(part, parts - 1), return_index=True)
                d = v - centre
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(ids)), pa.array(ids), pa.array(np.diff(np.append(starts, len(v))).astype(float)),
                     pa.array(np.add.reduceat(d, starts)), pa.array(np.add.reduceat(d * d, starts)),
                     pa.array(v[starts]), pa.array(v[np.append(starts[1:], len(v)) - 1])],
                    names=["name", "bin", "n", "total", "squares", "low", "high"])

    found = (rows.select(*ranges)
             .mapInArrow(fold, "name string, bin long, n double, total double, squares double, low double, high double")
             .groupBy("name", "bin").agg(F.sum("n").alias("n"), F.sum("total").alias("total"),
                                         F.sum("squares").alias("squares"), F.min("low").alias("low"),
                                         F.max("high").alias("high")).toPandas())
    return {name: Bins(*(part[c].to_numpy() for c in ("n", "total", "squares", "low", "high")))
            for name, part in found.groupby("name")}


def fit(rows: DataFrame, columns: list[str], k: int, bins: int = BINS) -> dict[str, Clustering]:
    """Optimal k-means clustering of each of some double columns, nulls left out.

    A column without values has no clusters; one with fewer than k distinct
    values has a cluster for each. Every pass reads ``rows`` once, so they
    should be materialized.
    """
    whole = rows.agg(*(F.struct(F.count(c).alias("n"), F.avg(c).alias("mean"), F.var_pop(c).alias("var"),
                                F.min(c).alias("low"), F.max(c).alias("high")).alias(c) for c in columns)).first()
    centre = {c: whole[c]["mean"] for c in columns if whole[c]["n"]}
    state = {c: Bins(*(np.array([float(x)]) for x in (
        whole[c]["n"], 0.0, whole[c]["n"] * whole[c]["var"], whole[c]["low"], whole[c]["high"]))) for c in centre}
    pending = dict.fromkeys(centre)
    while pending:
        ranges, chosen = {}, {}
        for c in pending:
            open_ = may_hold_cut(state[c], k)
            # Neighbours that hold no cut become one bin.
            starts = np.flatnonzero(open_ | np.append(True, open_[:-1]))
            state[c], open_ = state[c].joined(starts), open_[starts]
            width = state[c].high - state[c].low
            split = np.flatnonzero(open_ & (width > 0))
            # The widest and fullest first: they blur the bound for all others.
            split = np.sort(split[np.argsort(-(state[c].n * width)[split], kind="stable")][:max(1, bins // 8)])
            if len(split):
                chosen[c] = np.isin(np.arange(len(width)), split)
                ranges[c] = (state[c].low[split], state[c].high[split], max(2, bins // len(split)), centre[c])
        for c, parts in (_divide(rows, ranges) if ranges else {}).items():
            state[c] = state[c].replaced(chosen[c], parts)
        pending = ranges
    return {c: best_split(state[c], k) if c in state else Clustering([], 0.0) for c in columns}


def assign(value: Column, uppers: list[float]) -> Column:
    """Cluster index 0..k-1 of a value from the ascending cluster upper bounds."""
    if not uppers:
        return F.lit(None).cast("int")
    expr = None
    for idx, upper in enumerate(uppers[:-1]):
        cond = value <= F.lit(float(upper))
        expr = F.when(cond, F.lit(idx)) if expr is None else expr.when(cond, F.lit(idx))
    last = F.lit(len(uppers) - 1)
    return (expr.otherwise(last) if expr is not None else last).cast("int")
