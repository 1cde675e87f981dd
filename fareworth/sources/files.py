"""Customer tables as headed comma-separated text, and batched appends.

Outputs go to folders given by the caller; a job removes nothing it did not
create in the same run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"


def write_customer_table(df: DataFrame, path: str, key: str = "user_id") -> int:
    """Write a per-customer table as CSV with a header line to a new folder.

    Rows are range-partitioned by the key, so each file holds a sorted slice
    of customers. Returns the number of rows written.
    """
    df = df.repartitionByRange(key) if key in df.columns else df
    written = Observation()
    (df.observe(written, F.count(F.lit(1)).alias("rows")).write.option("header", True)
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path))
    return int(written.get["rows"])


def read_customer_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV customer table with a declared schema (no inference)."""
    return (spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path))


@dataclass
class ReadCheck:
    rows: int
    bad_rows: int


def read_and_check(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, ReadCheck]:
    """Read a customer table and count rows that do not parse under the schema."""
    with_bad = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
    raw = (spark.read.schema(with_bad).option("header", True).option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", CORRUPT)
           .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path)).cache()
    counts = raw.agg(F.count(F.lit(1)).alias("rows"),
                     F.count(F.col(CORRUPT)).alias("bad")).first()
    good = raw.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
    return good, ReadCheck(int(counts["rows"]), int(counts["bad"]))


def _any_file(spark: SparkSession, pattern: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.globStatus(hpath))


def batched_export(df: DataFrame, path: str, key: str = "user_id", batches: int = 4,
                   resume: bool = False) -> list[tuple[int, int]]:
    """Write a table to a folder in batches of keys, restartable without repeated rows.

    The folder starts with an empty headed table, then batch i (keys whose hash
    falls in bucket i) is added as ``batch=i``. With ``resume``, batches already committed are skipped and the others written. Nothing is
    ever replaced: a batch that stopped while its files were being committed
    is an error, and its sub-folder has to be removed by hand. ``df`` should
    be materialized, as each batch reads it once. Returns (batch, rows) pairs.
    """
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(batches)).cast("int")
    opts = {"header": True, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    if not (resume and _any_file(df.sparkSession, f"{path.rstrip('/')}/_SUCCESS")):
        df.limit(0).write.options(**opts).csv(path)
    sizes = {r["b"]: r["n"] for r in df.groupBy(bucket.alias("b")).count()
             .withColumnRenamed("count", "n").collect()}
    out = []
    for b in range(batches):
        target = f"{path.rstrip('/')}/batch={b}"
        if not (resume and _any_file(df.sparkSession, f"{target}/_SUCCESS")):
            if _any_file(df.sparkSession, f"{target}/part-*"):
                raise FileExistsError(f"{target} holds an incomplete batch; remove it to resume")
            # An attempt that committed nothing may have left its empty folder.
            df.where(bucket == b).write.mode("append").options(**opts).csv(target)
        out.append((b, int(sizes.get(b, 0))))
    return out
