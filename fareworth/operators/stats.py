"""Grouped descriptive statistics with exact quantiles.

Quantiles use linear interpolation between order statistics at position
p * (n - 1), counted from 0. They are computed from (group, value, count)
rows, and no task ever holds a whole group: the rows are range-partitioned
by (group, value), each partition takes a running count of its own rows,
and a small table of per-partition totals gives every partition the count
of the group's rows in earlier partitions. A group holding most of the data
is thus spread over many contiguous value ranges. The count and moments come
from ordinary hash aggregates with a map-side partial step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareworth.session import materialize

QUARTILES = (("q25", 0.25), ("q50", 0.5), ("q75", 0.75))


def cumulative_counts(counts: DataFrame, by: list[str], value: str = "v",
                      count: str = "c") -> DataFrame:
    """Each (group, value) row with ``cum``, the group's count up to and including the
    value, and ``total``, the group's count.

    Exact prefix sums without a window over a whole group: range partitioning
    keeps each group's values in contiguous partitions, in value order.
    """
    ranged = materialize(counts.repartitionByRange(*by, value)
                         .withColumn("part", F.spark_partition_id()))
    local = Window.partitionBy("part", *by).orderBy(value).rowsBetween(
        Window.unboundedPreceding, 0)
    running = ranged.withColumn("local_cum", F.sum(count).over(local))
    parts = ranged.groupBy(*by, "part").agg(F.sum(count).alias("part_total"))
    earlier = Window.partitionBy(*by).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        *by, "part",
        F.coalesce(F.sum("part_total").over(earlier), F.lit(0)).alias("offset"),
        F.sum("part_total").over(Window.partitionBy(*by)).alias("total"))
    joined = running.join(offsets, [*by, "part"], "inner")
    return joined.select(*by, value, count, (F.col("local_cum") + F.col("offset")).alias("cum"),
                         "total")


def describe_by(df: DataFrame, by: list[str], value: str) -> DataFrame:
    """n, mean, std (sample), min, q25, q50, q75, max of non-null ``value`` per group.

    Groups whose values are all null appear with n = 0 and null statistics.
    """
    v = F.col(value).cast("double")
    moments = df.groupBy(*by).agg(
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )
    counts = (df.where(v.isNotNull()).groupBy(*by, v.alias("v"))
              .agg(F.count(F.lit(1)).alias("c")))
    ranked = cumulative_counts(counts, by)
    aggs = []
    for name, p in QUARTILES:
        pos = F.lit(p) * (F.col("total") - 1)
        aggs += [
            F.min(F.when(F.col("cum") > F.floor(pos), F.col("v"))).alias(f"{name}_lo"),
            F.min(F.when(F.col("cum") > F.ceil(pos), F.col("v"))).alias(f"{name}_hi"),
            F.first(pos - F.floor(pos)).alias(f"{name}_frac"),
        ]
    quant = ranked.groupBy(*by).agg(*aggs)
    q_cols = [
        (F.col(f"{name}_lo") + F.col(f"{name}_frac") * (F.col(f"{name}_hi") - F.col(f"{name}_lo")))
        .alias(name)
        for name, _ in QUARTILES
    ]
    out = moments.join(quant.select(*by, *q_cols), by, "left")
    return out.select(*by, F.col("n").cast("bigint"), "mean", "std", "min",
                      *[name for name, _ in QUARTILES], "max")
