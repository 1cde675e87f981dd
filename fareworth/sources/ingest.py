"""Ingest of raw booking rows: declared schema, repeated deliveries, quarantine."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareworth.sources.tables import BOOKINGS

NO_USER = "no_user"


@dataclass
class Ingested:
    """Clean booking rows, quarantined rows with a reason, and the row counts."""

    rows: DataFrame
    quarantine: DataFrame
    read: int
    repeated: int
    quarantined: int


def ingest_bookings(spark: SparkSession, path: str) -> Ingested:
    """Read bookings with the declared schema and keep one row per id.

    A row without a user cannot be a customer transaction and goes to
    quarantine with reason 'no_user'. Everything else is returned unchanged
    (nulls, refunds, padded text), with ``confirmed`` = has a ticket number.
    """
    raw = spark.read.schema(BOOKINGS).parquet(path)
    counts = raw.agg(
        F.count(F.lit(1)).alias("read"),
        F.count_distinct("id").alias("ids"),
        F.count_distinct(F.when(F.col("user_id").isNull(), F.col("id"))).alias("no_user"),
    ).first()
    once = raw.dropDuplicates(["id"])
    rows = once.where(F.col("user_id").isNotNull()).withColumn(
        "confirmed", F.col("pnr_number").isNotNull())
    quarantine = once.where(F.col("user_id").isNull()).withColumn("reason", F.lit(NO_USER))
    return Ingested(rows, quarantine, int(counts["read"]), int(counts["read"] - counts["ids"]),
                    int(counts["no_user"]))
