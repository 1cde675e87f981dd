"""Jobs over the transaction log: the clean log, RFM and the CLV features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareworth import settings
from fareworth.operators import transactions as tx_ops
from fareworth.session import materialize
from fareworth.sources.outputs import replace_table
from fareworth.sources.tables import Tables


def confirmed_bookings_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed bookings of the reporting window, one row per booking, with purchase day."""
    return tx_ops.confirmed_bookings_window(Tables(spark, data_dir).bookings)


def rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since last purchase, purchase days and revenue per customer in the reporting window."""
    tx = tx_ops.confirmed_bookings_window(Tables(spark, data_dir).bookings)
    return tx_ops.rfm(tx, settings.REPORT_END)


def clv_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six features before the training cutoff and the next 90 days' revenue as target.

    The table is also written, keyed by user_id, for the regression jobs.
    """
    table = materialize(tx_ops.clv_features(Tables(spark, data_dir).bookings))
    replace_table(table, "clv_features")
    return table
