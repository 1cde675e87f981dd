"""Outputs under fixed names, replaced without deleting anything.

An output is a folder with one sub-folder for each version, and a small table
that tells which versions are started and which are complete. Readers take the
latest complete one, so they never see half an output, and a run that fails
leaves the earlier version in force. Old versions stay until you remove them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareworth.session import checkpoint_dir
from fareworth.sources.files import write_customer_table

LOG = "version long, part string, complete boolean"


def output_folder(spark: SparkSession, name: str) -> str:
    """The folder of a named output; the same in every session with the same settings."""
    base = (spark.conf.get("fareworth.output.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
            or checkpoint_dir(spark))
    if not base:
        raise RuntimeError("no shared folder: set spark.checkpoint.dir or fareworth.output.dir")
    return f"{base.rstrip('/')}/fareworth-outputs/{name}"


def _versions(spark: SparkSession, folder: str) -> list:
    """(version, part, complete) of all versions, latest first."""
    try:
        log = spark.read.schema(LOG).parquet(f"{folder}/versions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return (log.groupBy("version", "part").agg(F.bool_or("complete").alias("complete"))
            .orderBy(F.desc("version"), F.desc("part")).collect())


def _note(spark: SparkSession, folder: str, version: int, part: str, complete: bool) -> None:
    spark.createDataFrame([(version, part, complete)], LOG).coalesce(1).write.mode("append").parquet(f"{folder}/versions")


def latest_version(spark: SparkSession, folder: str) -> str | None:
    """Path of the latest complete version of an output, None if there is none."""
    return next((f"{folder}/{v['part']}" for v in _versions(spark, folder) if v["complete"]), None)


def replace_output(spark: SparkSession, folder: str, write: Callable[[str], Any], resume: bool = False) -> Any:
    """Call ``write`` with the path of a new version, which counts once it returns; returns its result.

    With ``resume``, the latest version is continued if it was left incomplete.
    """
    versions = _versions(spark, folder)
    if resume and versions and not versions[0]["complete"]:
        version, part = versions[0]["version"], versions[0]["part"]
    else:
        version, part = (versions[0]["version"] if versions else 0) + 1, f"v-{uuid.uuid4().hex[:12]}"
        _note(spark, folder, version, part, False)
    result = write(f"{folder}/{part}")
    _note(spark, folder, version, part, True)
    return result


def replace_table(df: DataFrame, name: str, key: str = "user_id") -> int:
    """Write a per-customer table under its name, in place of the earlier one; returns its number of rows."""
    spark = df.sparkSession
    return replace_output(spark, output_folder(spark, name), lambda path: write_customer_table(df, path, key))
