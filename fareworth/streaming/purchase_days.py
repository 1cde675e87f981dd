"""Purchase days and daily revenue of every customer, kept up to date while bookings arrive.

The stream remembers the id of every booking it has seen, in a state store on
disk, so a repeated delivery counts once however late it comes. Each batch of
new bookings is added up per customer and day and written beside the earlier
ones; a table tells which part belongs to which batch. A batch that is run
again after a failure replaces nothing and counts once.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareworth.functions.dates import purchase_date
from fareworth.operators.transactions import is_confirmed
from fareworth.sources.tables import BOOKINGS

PARTS = "batch long, part string"
DAYS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("purchase_date", T.DateType()),
    T.StructField("bookings", T.LongType()),
    T.StructField("revenue", T.DecimalType(28, 2)),
])
_STORE = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def booking_stream(spark: SparkSession, path: str, files_per_batch: int = 1000) -> DataFrame:
    """Booking files as they arrive in a folder; a path of a single file is one that has arrived."""
    # Spark takes a plain path for a folder. A pattern that only matches this path may be a file, too.
    pattern = f"{path.rstrip('/')[:-1]}[{path.rstrip('/')[-1]}]"
    return spark.readStream.schema(BOOKINGS).option("maxFilesPerTrigger", files_per_batch).parquet(pattern)


def add_new_bookings(bookings: DataFrame, folder: str) -> None:
    """Process all bookings that have arrived since the last call, then stop.

    ``folder`` holds the table and the progress of the stream, and must be the
    same each time. Bookings without ticket number or customer don't count.
    """
    def add(batch: DataFrame, number: int) -> None:
        part = f"batch-{number}-{uuid.uuid4().hex[:12]}"
        (batch.groupBy("user_id", "purchase_date")
         .agg(F.count(F.lit(1)).alias("bookings"), F.coalesce(F.sum("commission"), F.lit(0)).cast("decimal(28,2)").alias("revenue"))
         .write.parquet(f"{folder}/{part}"))
        batch.sparkSession.createDataFrame([(number, part)], PARTS).coalesce(1).write.mode("append").parquet(f"{folder}/parts")

    spark = bookings.sparkSession
    new = (bookings.where(is_confirmed() & F.col("user_id").isNotNull()).dropDuplicates(["id"])
           .select("user_id", purchase_date(F.col("created_at")).alias("purchase_date"), "commission"))
    before = spark.conf.get(_STORE)
    spark.conf.set(_STORE, _ON_DISK)
    try:
        query = (new.writeStream.foreachBatch(add).option("checkpointLocation", f"{folder}/progress")
                 .trigger(availableNow=True).start())
    finally:
        spark.conf.set(_STORE, before)
    query.awaitTermination()


def purchase_days(spark: SparkSession, folder: str) -> DataFrame:
    """The table as of the last complete batch: user_id, purchase_date, bookings and revenue."""
    try:
        parts = spark.read.schema(PARTS).parquet(f"{folder}/parts").groupBy("batch").agg(F.min("part").alias("part")).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], DAYS)
    days = spark.read.schema(DAYS).parquet(*(f"{folder}/{r['part']}" for r in parts))
    return days.groupBy("user_id", "purchase_date").agg(
        F.sum("bookings").alias("bookings"), F.sum("revenue").cast("decimal(28,2)").alias("revenue"))
