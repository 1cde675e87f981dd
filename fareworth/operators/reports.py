"""Segment reports: statistics of customer attributes per RFM score and value segment.

Every report has two groupings in one result: ``grouping = 'score'`` with
``grp`` the score as text, and ``grouping = 'segment'`` with ``grp`` the
segment label. Each user row is expanded to its two groups inside one
projection, so both groupings come from a single aggregation pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareworth.operators.stats import describe_by

GROUP_COLS = ["grouping", "grp"]


def score_and_segment_groups(df: DataFrame) -> DataFrame:
    """Each row twice: once under its score, once under its segment."""
    groups = F.array(
        F.struct(F.lit("score").alias("grouping"), F.col("score").cast("string").alias("grp")),
        F.struct(F.lit("segment").alias("grouping"), F.col("segment").alias("grp")),
    )
    return df.select("*", F.inline(groups))


def segment_profile(segments: DataFrame) -> DataFrame:
    """Users and recency, frequency and revenue statistics per score and per segment."""
    g = score_and_segment_groups(segments)
    return g.groupBy(*GROUP_COLS).agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("recency_days").alias("recency_mean"),
        F.min("recency_days").cast("bigint").alias("recency_min"),
        F.max("recency_days").cast("bigint").alias("recency_max"),
        F.avg("purchase_days").alias("frequency_mean"),
        F.min("purchase_days").cast("bigint").alias("frequency_min"),
        F.max("purchase_days").cast("bigint").alias("frequency_max"),
        F.avg("revenue").alias("revenue_mean"),
        F.min("revenue").cast("double").alias("revenue_min"),
        F.max("revenue").cast("double").alias("revenue_max"),
        F.sum("revenue").cast("double").alias("revenue_sum"),
    )


def rfm_cluster_stats(segments: DataFrame) -> DataFrame:
    """Distribution of each RFM measure within each of its clusters."""
    stacked = segments.select(F.inline(F.array(
        F.struct(F.lit("recency").alias("measure"), F.col("recency_cluster").alias("cluster"),
                 F.col("recency_days").cast("double").alias("value")),
        F.struct(F.lit("frequency").alias("measure"), F.col("frequency_cluster").alias("cluster"),
                 F.col("purchase_days").cast("double").alias("value")),
        F.struct(F.lit("revenue").alias("measure"), F.col("revenue_cluster").alias("cluster"),
                 F.col("revenue").cast("double").alias("value")),
    )))
    return describe_by(stacked, ["measure", "cluster"], "value")


def rfm_scatter_points(segments: DataFrame, max_recency: int = 365, max_frequency: int = 125,
                       max_revenue: float = 4000.0) -> DataFrame:
    """Point counts of the recency-frequency, recency-revenue and frequency-revenue views."""
    kept = segments.where((F.col("recency_days") < max_recency)
                          & (F.col("purchase_days") < max_frequency)
                          & (F.col("revenue") < max_revenue))
    r = F.col("recency_days").cast("double")
    f = F.col("purchase_days").cast("double")
    m = F.col("revenue").cast("double")
    pairs = F.array(
        F.struct(F.lit("rf").alias("pair"), r.alias("x"), f.alias("y")),
        F.struct(F.lit("rm").alias("pair"), r.alias("x"), m.alias("y")),
        F.struct(F.lit("fm").alias("pair"), f.alias("x"), m.alias("y")),
    )
    points = kept.select("segment", F.inline(pairs))
    return (points.groupBy("pair", "segment", "x", "y").agg(F.count(F.lit(1)).alias("users"))
            .select("pair", "segment", "x", "y", "users"))


def churn_report(segments: DataFrame, churn: DataFrame) -> DataFrame:
    """prob_alive and risk statistics per score and segment of churn-scored customers."""
    joined = score_and_segment_groups(
        segments.select("user_id", "score", "segment").join(
            churn.select("user_id", "prob_alive", "risk"), "user_id", "inner"))
    return joined.groupBy(*GROUP_COLS).agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("prob_alive").alias("prob_alive_mean"),
        F.min("prob_alive").alias("prob_alive_min"),
        F.max("prob_alive").alias("prob_alive_max"),
        F.avg("risk").alias("risk_mean"),
        F.min("risk").cast("int").alias("risk_min"),
        F.max("risk").cast("int").alias("risk_max"),
    )


def competitor_report(segments: DataFrame, apps: DataFrame) -> DataFrame:
    """Number of installed competitor apps per score and segment."""
    joined = score_and_segment_groups(
        segments.select("user_id", "score", "segment").join(
            apps.select("user_id", "competitors"), "user_id", "inner"))
    return joined.groupBy(*GROUP_COLS).agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("competitors").alias("competitors_mean"),
        F.min("competitors").cast("int").alias("competitors_min"),
        F.max("competitors").cast("int").alias("competitors_max"),
    )


def _profiled(segments: DataFrame, profile: DataFrame) -> DataFrame:
    return score_and_segment_groups(
        segments.select("user_id", "score", "segment").join(profile, "user_id", "inner"))


def age_report(segments: DataFrame, profile: DataFrame) -> DataFrame:
    """Age distribution of profiled customers per score and segment."""
    g = _profiled(segments, profile.select("user_id", "age"))
    users = g.groupBy(*GROUP_COLS).agg(F.count(F.lit(1)).alias("users"))
    stats = describe_by(g, GROUP_COLS, "age")
    return users.join(stats, GROUP_COLS, "inner").select(
        *GROUP_COLS, "users", "n", "mean", "std", "min", "q25", "q50", "q75", "max")


MIX_ATTRIBUTES = ("gender", "travel_class", "quota")


def mix_report(segments: DataFrame, profile: DataFrame) -> DataFrame:
    """Shares of each gender, travel class and quota among a group's users with a value."""
    g = _profiled(segments, profile.select("user_id", *MIX_ATTRIBUTES))
    stacked = g.select(*GROUP_COLS, F.inline(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value"))
        for a in MIX_ATTRIBUTES
    ]))).where(F.col("value").isNotNull())
    counts = stacked.groupBy(*GROUP_COLS, "attribute", "value").agg(F.count(F.lit(1)).alias("users"))
    total = F.sum("users").over(Window.partitionBy(*GROUP_COLS, "attribute"))
    return counts.select(*GROUP_COLS, "attribute", "value", "users",
                         (F.col("users") / total).alias("share"))


def city_report(segments: DataFrame, profile: DataFrame, k: int = 20) -> DataFrame:
    """The k home cities with most profiled customers per score and segment."""
    g = _profiled(segments, profile.select("user_id", "city")).where(F.col("city").isNotNull())
    counts = g.groupBy(*GROUP_COLS, "city").agg(F.count(F.lit(1)).alias("users"))
    w = Window.partitionBy(*GROUP_COLS).orderBy(F.desc("users"), F.asc("city"))
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(*GROUP_COLS, "city", "users",
                                                   F.col("rank").cast("int"))
