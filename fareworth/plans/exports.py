"""Ingest and export jobs: raw bookings in, per-customer tables out and back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareworth.plans.apps import app_flags
from fareworth.plans.lifetime import churn_table
from fareworth.plans.profiles import build_user_profile
from fareworth.operators import transactions as tx_ops
from fareworth.sources.files import batched_export, read_and_check, write_customer_table
from fareworth.sources.ingest import ingest_bookings as ingest
from fareworth.sources.outputs import latest_version, output_folder, replace_output
from fareworth.sources.tables import CUSTOMER_TABLES, Tables, table_path
from fareworth.session import materialize, shared_path


def ingest_bookings(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Booking rows read with the declared schema, one per id; rows without a user quarantined.

    The quarantined rows are written with their reason to a new folder. The counts of rows
    read, repeated and quarantined are added to a folder beside them.
    """
    result = ingest(spark, table_path(data_dir, "bookings"))
    target = quarantine_dir or shared_path(spark, "bookings_quarantine")
    result.quarantine.write.parquet(target)
    counts = spark.createDataFrame([(result.read, result.repeated, result.quarantined)],
                                   "read bigint, repeated bigint, quarantined bigint")
    counts.write.mode("append").parquet(f"{target.rstrip('/')}_counts")
    return result.rows


def customer_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The per-customer churn, app-flag and feature tables."""
    return {
        "churn_risk": churn_table(spark, data_dir),
        "competitor_apps": app_flags(spark, data_dir),
        "clv_features": tx_ops.clv_features(Tables(spark, data_dir).bookings),
    }


def export_customer_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the churn, app-flag and feature tables as headed CSV; rows written per table.

    Each has its own folder under ``out_dir``, where it replaces the table of
    an earlier run (see ``sources.outputs``).
    """
    base = out_dir or output_folder(spark, "customer_tables")
    rows = []
    for name, df in customer_tables(spark, data_dir).items():
        table = materialize(df)
        rows.append((name, replace_output(spark, f"{base}/{name}", lambda path: write_customer_table(table, path))))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")


def reload_customer_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the customer tables, read them back with their schemas and count unparsable rows."""
    base = out_dir or output_folder(spark, "customer_tables")
    written = {r["table_name"]: r["rows_written"]
               for r in export_customer_tables(spark, data_dir, base).collect()}
    rows = []
    for name, schema in CUSTOMER_TABLES.items():
        _, check = read_and_check(spark, latest_version(spark, f"{base}/{name}"), schema)
        rows.append((name, check.rows, check.bad_rows, written[name]))
    return spark.createDataFrame(
        rows, "table_name string, rows_read bigint, bad_rows bigint, rows_written bigint"
    ).select("table_name", "rows_read", "bad_rows")


def profile_batch_export(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         batches: int = 4, resume: bool = False) -> DataFrame:
    """Write the account-holder profile in batches, in place of an earlier one; rows per batch.

    A new version starts with an empty headed table, then each batch of
    accounts is added in its own sub-folder. With ``resume``, a version that was
    left incomplete is continued, and batches that are there aren't repeated.
    """
    profile = materialize(build_user_profile(spark, data_dir))
    parts = replace_output(spark, out_dir or output_folder(spark, "user_profile"),
                           lambda path: batched_export(profile, path, "user_id", batches, resume), resume)
    return spark.createDataFrame(parts, "batch int, rows_written bigint")
