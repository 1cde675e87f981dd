"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareworth.llm.common import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: node, component.

    ``links`` has columns a and b (long). In turn, all neighbours of a node are
    linked to the smallest of them: first the larger ones, then the smaller
    ones. Links end as stars around the smallest nodes after few rounds.
    """
    def stars(edges: DataFrame, seen: DataFrame) -> DataFrame:
        least = seen.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        return edges.join(least, "u")

    edges = written(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                    .distinct(), "components")
    before = None
    while True:
        both = edges.union(edges.select("v", "u")).toDF("u", "v")
        large = stars(both, both).where("v > u and v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = stars(large, large)
        edges = written(small.select("v", "m").union(small.select("u", "m")).toDF("u", "v").where("u != v").distinct(),
                        "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(edges.select("v", "v").distinct()))
