"""RFM scores and value segments from exact one-dimensional 5-means clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareworth import settings
from fareworth.functions.bands import segment_label
from fareworth.operators import kmeans1d
from fareworth.session import materialize

# RFM column, cluster column, whether a larger mean gets a lower rank
MEASURES = (
    ("recency_days", "recency_cluster", True),
    ("purchase_days", "frequency_cluster", False),
    ("revenue", "revenue_cluster", False),
)


def rfm_segments(rfm_df: DataFrame, k: int = settings.RFM_CLUSTERS) -> DataFrame:
    """Cluster ranks 0 to k-1 of each RFM measure, their sum as score, and a value segment.

    Recency ranks run from the largest mean (0) to the smallest; frequency and
    revenue from the smallest mean (0) to the largest. Because clusters are
    contiguous value ranges, ranking by mean is ranking by range.
    """
    base = materialize(rfm_df.select(
        "user_id", "recency_days", "purchase_days",
        F.col("revenue").cast("double").alias("revenue")))
    values = base.select(*(F.col(col).cast("double").alias(col) for col, _, _ in MEASURES))
    fits = kmeans1d.fit(values, values.columns, k)
    cols = []
    for col, out, descending in MEASURES:
        fit = fits[col]
        idx = kmeans1d.assign(F.col(col).cast("double"), fit.uppers)
        rank = (F.lit(fit.k - 1) - idx) if descending else idx
        cols.append(rank.cast("int").alias(out))
    scored = base.select("user_id", "recency_days", "purchase_days", "revenue", *cols)
    score = F.col("recency_cluster") + F.col("frequency_cluster") + F.col("revenue_cluster")
    return scored.withColumn("score", score.cast("int")).withColumn("segment", segment_label(F.col("score")))
