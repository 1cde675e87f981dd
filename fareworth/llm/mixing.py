"""Mixing sources to target weights by Poisson replication.

Every source gets a mean repetition rate, its target share of the mixture
divided by its present share. Each document is then repeated a random number
of times that follows the Poisson distribution of that mean: a hash of the
document gives a number between 0 and 1, at which the distribution is inverted.
Copies are shuffled globally by a second hash. All of it is SQL expressions;
only the per-source totals are joined.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareworth.llm.common import written

# Exponent applied to source sizes when no weights are given: 1 keeps the
# present mixture, 0 gives every source the same weight.
TEMPERATURE = 0.7


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None,
                     temperature: float = TEMPERATURE, epochs: float = 1.0) -> DataFrame:
    """Mean repetition rate of each source: columns mix_source, mix_rate.

    Sizes count characters. ``epochs`` is the size of the mixture in multiples
    of the corpus. With ``weights``, sources that are not listed get rate 0.
    """
    sizes = written(docs.groupBy(F.col("source").alias("mix_source"))
                    .agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).cast("double").alias("chars")),
                    "source-sizes")
    if weights is None:
        weight = F.when(F.col("chars") > 0, F.pow("chars", F.lit(float(temperature)))).otherwise(0.0)
    else:
        pairs = [F.lit(x) for k, v in weights.items() for x in (k, float(v))]
        weight = F.coalesce(F.create_map(*pairs)[F.coalesce("mix_source", F.lit(""))], F.lit(0.0)) \
            if pairs else F.lit(0.0)
        weight = F.when(F.col("chars") > 0, weight).otherwise(0.0)
    sizes = sizes.withColumn("weight", weight)
    chars, total = sizes.agg(F.sum("chars"), F.sum("weight")).first()
    if not total:
        return sizes.select("mix_source", F.lit(0.0).alias("mix_rate"))
    rate = F.when(F.col("weight") > 0, F.col("weight") / total * (chars * epochs) / F.col("chars"))
    return sizes.select("mix_source", F.coalesce(rate, F.lit(0.0)).alias("mix_rate"))


def poisson_steps(rate: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, 2, ... as an array, up to a negligible rest."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    empty = F.struct((-rate).alias("log_p"), F.array(F.exp(-rate)).alias("steps"))

    def add(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.log(rate) - F.log(k.cast("double"))
        return F.struct(log_p.alias("log_p"), F.concat(
            state["steps"], F.array(F.element_at(state["steps"], -1) + F.exp(log_p))).alias("steps"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), empty, add, lambda s: s["steps"]))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None,
                temperature: float = TEMPERATURE, epochs: float = 1.0, seed: int = 0) -> DataFrame:
    """Repeat and shuffle documents so that sources reach their target weights.

    Returns the columns of ``docs`` (source and text are needed) and ``copy``,
    the number of the repetition from 0; an input column of that name is
    replaced. Rows of equal id and text are repeated equally often. A null
    source is a source of its own, a null text has no characters. An empty
    table, or one without any text, gives an empty mixture.
    """
    rates = written(repetition_rates(docs, weights, temperature, epochs)
                    .select("mix_source", poisson_steps(F.col("mix_rate")).alias("steps")), "mixing-rates")
    columns = [c for c in docs.columns if c != "copy"]
    identity = [F.col(c) for c in ("doc_id", "text") if c in columns]
    rows = docs.select(F.struct(*columns).alias("doc"), F.xxhash64(F.lit(seed), *identity).alias("mark"))
    rows = rows.join(rates, F.col("doc.source").eqNullSafe(F.col("mix_source")))
    # 53 hash bits make a number strictly between 0 and 1.
    unit = (F.shiftrightunsigned("mark", 11).cast("double") + 0.5) / math.pow(2, 53)
    times = F.size(F.filter("steps", lambda step: step < unit))
    copies = (rows.where(F.col("steps").isNotNull()).withColumn("times", times).where("times > 0")
              .select("doc", "mark", F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("copy")))
    order = F.xxhash64(F.lit(seed + 1), "mark", "copy")
    return (copies.withColumn("order", order).repartition("order")
            .sortWithinPartitions(F.xxhash64(F.lit(seed + 2), "order"))
            .select("doc.*", "copy"))
