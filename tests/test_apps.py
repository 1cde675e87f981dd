"""App flags and conversion reports against their DuckDB references, plus hand-made cases."""

import pytest
from pyspark.sql import functions as F

from fareworth.operators import apps as app_ops
from fareworth.plans import apps
from tests.compare import assert_same_rows

JOBS = ["competitor_apps", "booking_conversion", "user_activity", "conversion_report",
        "activity_report"]


def test_report_laws(spark, sf01):
    rep = apps.conversion_report(spark, sf01).toPandas()
    total = rep[rep.cut == "all"][["converted", "unconverted"]].sum()
    by_count = rep[rep.cut == "competitors"][["converted", "unconverted"]].sum()
    assert (total == by_count).all()


def test_hand_made_apps(spark):
    devices = spark.createDataFrame(
        [(1, 10), (1, 11), (2, 12), (None, 13), (3, 14), (3, 14)], "user_id long, device_id long")
    pkgs = spark.createDataFrame(
        [(10, "com.ticketfox.lite"), (11, "com.ticketfox.lite"), (11, "com.ticketfox.lite"),
         (13, "org.railmate.pro"), (14, None), (99, "in.trainspy.app"), (12, "COM.TICKETFOX.LITE")],
        "device_id long, package_name string")
    got = {r["user_id"]: r for r in app_ops.competitor_apps(devices, pkgs).collect()}
    assert set(got) == {1, 2, 3}
    assert got[1]["ticketfox"] and got[1]["competitors"] == 1
    assert got[2]["competitors"] == 0 and got[3]["competitors"] == 0


def test_activity_cases(spark):
    apps_df = spark.createDataFrame([(1, True, False, False, False, 1), (2, False, False, False, False, 0),
                                     (3, False, False, False, False, 0)],
                                    "user_id long, ticketfox boolean, railmate boolean, trainspy boolean, "
                                    "berthbuddy boolean, competitors int")
    bookings = spark.createDataFrame([(1, 1, None), (2, 1, "P1"), (3, 2, None), (3, 2, None)],
                                     "id long, user_id long, pnr_number string")
    act = {r["user_id"]: r for r in app_ops.user_activity(bookings, apps_df).collect()}
    assert act[1]["active"] and act[1]["attempts"] == 2
    assert not act[2]["active"] and act[2]["attempts"] == 1
    assert 3 not in act
    rep = {(r["cut"], r["level"]): (r["active"], r["inactive"])
           for r in app_ops.activity_report(bookings, apps_df).collect()}
    assert rep[("all", "all")] == (1, 1) and rep[("app", "ticketfox")] == (1, 0)
    assert ("app", "railmate") not in rep
