"""App-audit jobs: competitor-app flags and booking conversion by app."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareworth.operators import apps as app_ops
from fareworth.sources.outputs import replace_table
from fareworth.sources.tables import Tables
from fareworth.session import materialize


def app_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return app_ops.competitor_apps(t.user_devices, t.device_apps)


def competitor_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user with a device: ever-installed flags of the competitor apps and their count.

    The flag table is also written, keyed by user_id, for the segment reports.
    """
    table = materialize(app_flags(spark, data_dir))
    replace_table(table, "competitor_apps")
    return table


def booking_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each booking attempt of app-profiled users, converted or not, with the user's flags.

    The flags are computed first: a join of plain shuffles is one whose heavy accounts Spark can split.
    """
    return app_ops.booking_conversion(Tables(spark, data_dir).bookings, materialize(app_flags(spark, data_dir)))


def competitor_app_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether users with a competitor app convert fewer attempts than others, and how sure that is."""
    return app_ops.app_effect(Tables(spark, data_dir).bookings, app_flags(spark, data_dir))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each app-profiled user who tried to book, active if any attempt was confirmed."""
    return app_ops.user_activity(Tables(spark, data_dir).bookings, app_flags(spark, data_dir))


def conversion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converted and unconverted attempts overall, by competitor count and per app."""
    return app_ops.conversion_report(Tables(spark, data_dir).bookings, app_flags(spark, data_dir))


def activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active and inactive users overall, by competitor count and per app."""
    return app_ops.activity_report(Tables(spark, data_dir).bookings, app_flags(spark, data_dir))
