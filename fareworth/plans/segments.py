"""Segmentation jobs: RFM scores and segments, and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareworth import settings
from fareworth.operators import reports, segments
from fareworth.operators import transactions as tx_ops
from fareworth.sources.outputs import replace_table
from fareworth.sources.tables import Tables
from fareworth.session import materialize


def segment_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM segments with the default window, materialized for reuse by several reports."""
    tx = tx_ops.confirmed_bookings_window(Tables(spark, data_dir).bookings)
    return materialize(segments.rfm_segments(tx_ops.rfm(tx, settings.REPORT_END)))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores 0-12 from 5-means clusters of recency, frequency and revenue, and value segments.

    The segment table is also written, keyed by user_id, for downstream use.
    """
    table = segment_table(spark, data_dir)
    replace_table(table, "rfm_segments")
    return table


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and RFM statistics of each score and each segment."""
    return reports.segment_profile(segment_table(spark, data_dir))


def rfm_cluster_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of each RFM measure within each of its clusters."""
    return reports.rfm_cluster_stats(segment_table(spark, data_dir))


def rfm_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point counts of the pairwise RFM scatter views by segment, for ordinary customers."""
    return reports.rfm_scatter_points(segment_table(spark, data_dir))


def _profile(spark: SparkSession, data_dir: str) -> DataFrame:
    from fareworth.plans.profiles import build_user_profile
    return build_user_profile(spark, data_dir)


def age_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age distribution of profiled customers per RFM score and value segment."""
    return reports.age_report(segment_table(spark, data_dir), _profile(spark, data_dir))


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender, travel class and quota shares per RFM score and value segment."""
    return reports.mix_report(segment_table(spark, data_dir), _profile(spark, data_dir))


def city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty home cities with most profiled customers per score and segment."""
    return reports.city_report(segment_table(spark, data_dir), _profile(spark, data_dir))


def churn_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """prob_alive and risk statistics per RFM score and value segment."""
    from fareworth.plans.lifetime import churn_table
    return reports.churn_report(segment_table(spark, data_dir), churn_table(spark, data_dir))


def competitor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Installed competitor apps per RFM score and value segment."""
    from fareworth.plans.apps import app_flags
    return reports.competitor_report(segment_table(spark, data_dir), app_flags(spark, data_dir))
