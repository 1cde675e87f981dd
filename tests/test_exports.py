"""Ingest, CSV export and reload, and the restartable batched profile export."""

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from fareworth.plans import exports, reference_sql
from fareworth.sources.files import batched_export, read_customer_table
from fareworth.sources.ingest import ingest_bookings
from fareworth.sources.outputs import latest_version, replace_output
from fareworth.sources.tables import CUSTOMER_TABLES, table_path
from tests.compare import assert_same_rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ingest_matches_reference(spark, duck, request, which):
    data_dir = request.getfixturevalue(which)
    got = exports.ingest_bookings(spark, data_dir, tempfile.mkdtemp(prefix="quarantine-") + "/rows")
    assert_same_rows(got, duck(data_dir), reference_sql("ingest_bookings"))


def test_ingest_counts(spark, odd, duck):
    res = ingest_bookings(spark, table_path(odd, "bookings"))
    read, ids, no_user = duck(odd).sql(
        "SELECT count(*), count(DISTINCT id), count(DISTINCT id) FILTER (WHERE user_id IS NULL) "
        "FROM bookings").fetchall()[0]
    assert (res.read, res.repeated, res.quarantined) == (read, read - ids, no_user)
    assert res.quarantine.where(F.col("reason") != "no_user").count() == 0


def test_export_and_reload_round_trip(spark, sf001):
    base = tempfile.mkdtemp(prefix="export-")
    written = {r["table_name"]: r["rows_written"]
               for r in exports.export_customer_tables(spark, sf001, base).collect()}
    tables = exports.customer_tables(spark, sf001)
    for name, schema in CUSTOMER_TABLES.items():
        path = latest_version(spark, f"{base}/{name}")
        back = read_customer_table(spark, path, schema)
        orig = tables[name]
        assert written[name] == orig.count() == back.count()
        assert back.exceptAll(orig.select(*schema.fieldNames())).count() == 0
        with open([os.path.join(path, f) for f in os.listdir(path) if f.startswith("part-")][0]) as fh:
            assert fh.readline().strip().split(",") == schema.fieldNames()
    # A second run replaces the tables of the first.
    reloaded = exports.reload_customer_tables(spark, sf001, base)
    for r in reloaded.collect():
        assert r["bad_rows"] == 0 and r["rows_read"] == written[r["table_name"]]


def test_batched_export_is_restartable(spark):
    df = spark.range(100).select(F.col("id").alias("user_id"), (F.col("id") * 2).alias("v")).cache()
    path = os.path.join(tempfile.mkdtemp(prefix="batches-"), "out")
    first = batched_export(df, path, "user_id", 3)
    again = batched_export(df, path, "user_id", 3, resume=True)
    assert sum(n for _, n in first) == 100 and first == again
    back = spark.read.option("header", True).csv(path)
    assert back.count() == 100 and back.select("user_id").distinct().count() == 100
    with pytest.raises(AnalysisException):
        batched_export(df, path, "user_id", 3)


def test_batched_export_resumes_after_an_interruption(spark):
    df = spark.range(100).select(F.col("id").alias("user_id")).cache()
    path = os.path.join(tempfile.mkdtemp(prefix="batches-"), "out")
    df.limit(0).write.option("header", True).csv(path)
    os.makedirs(f"{path}/batch=1/_temporary")  # as left by an attempt that committed nothing
    batched_export(df, path, "user_id", 3, resume=True)
    assert spark.read.option("header", True).csv(path).count() == 100


def test_an_output_is_replaced_only_when_the_new_one_is_complete(spark):
    folder = tempfile.mkdtemp(prefix="named-") + "/table"
    assert latest_version(spark, folder) is None
    for n in (3, 5):
        assert replace_output(spark, folder, lambda path: spark.range(n).write.parquet(path) or n) == n
        assert spark.read.parquet(latest_version(spark, folder)).count() == n

    def fails(path):
        spark.range(9).write.parquet(path)
        raise OSError("made up for the test")

    with pytest.raises(OSError):
        replace_output(spark, folder, fails)
    assert spark.read.parquet(latest_version(spark, folder)).count() == 5
    # The version that was left incomplete can be continued.
    assert replace_output(spark, folder, lambda path: spark.read.parquet(path).count(), resume=True) == 9
    assert spark.read.parquet(latest_version(spark, folder)).count() == 9


def test_profile_export_replaces_and_resumes(spark, sf001):
    base = tempfile.mkdtemp(prefix="profiles-") + "/out"
    runs = [exports.profile_batch_export(spark, sf001, base, resume=r).collect() for r in (False, False, True)]
    assert runs[0] == runs[1] == runs[2]
    back = spark.read.option("header", True).csv(latest_version(spark, base))
    assert back.count() == sum(r["rows_written"] for r in runs[0])
    assert back.select("user_id").distinct().count() == back.count()
