"""Cohorts, moves between segments, returns by risk, effects of apps, forecasts and live purchase days."""

import datetime as dt
import math
import os
import random
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fareworth.operators import apps as app_ops
from fareworth.operators import outcomes as ops
from fareworth.operators import transactions as tx_ops
from fareworth.plans import apps, lifetime, outcomes, reference_sql
from fareworth.sources.tables import BOOKINGS, table_path
from fareworth.streaming import purchase_days as live
from tests.compare import assert_same_rows


@pytest.mark.parametrize("which", ["sf001", "sf01", "odd"])
@pytest.mark.parametrize("job, module", [("cohort_retention", outcomes), ("competitor_app_effect", apps)])
def test_jobs_match_reference_sql(spark, duck, request, which, job, module):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(getattr(module, job)(spark, data_dir), duck(data_dir), reference_sql(job))


def test_months_without_purchases_have_rows(spark):
    day = dt.date
    tx = spark.createDataFrame([(1, day(2019, 11, 30), "5"), (1, day(2020, 2, 1), "-2"), (1, day(2020, 2, 1), None),
                                (2, day(2019, 11, 2), None), (3, day(2020, 3, 15), "1")], "user_id long, purchase_date date, r string")
    got = ops.cohort_retention(tx.withColumn("revenue", F.col("r").cast("decimal(18,2)")), day(2020, 3, 15)).orderBy("cohort", "months_since")
    assert [(r["months_since"], r["customers"], r["active"], r["retention"], r["bookings"], float(r["revenue"])) for r in got.collect()] == [
        (0, 2, 2, 1.0, 2, 5.0), (1, 2, 0, 0.0, 0, 0.0), (2, 2, 0, 0.0, 0, 0.0), (3, 2, 1, 0.5, 2, -2.0), (4, 2, 0, 0.0, 0, 0.0),
        (0, 1, 1, 1.0, 1, 1.0)]
    assert ops.cohort_retention(tx.withColumn("revenue", F.lit(0)).limit(0), day(2020, 3, 15)).count() == 0


def test_effect_of_an_app_on_made_up_users(spark):
    # Users 1 to 3 have app x: 3 of 4, 0 of 1 and 1 of 1 attempts converted. User 4 hasn't: 1 of 2.
    tried = {1: (4, 3), 2: (1, 0), 3: (1, 1), 4: (2, 1)}
    rows = [(10 * u + i, u, "P" if i < c else None) for u, (n, c) in tried.items() for i in range(n)]
    bookings = spark.createDataFrame(rows + rows[:2] + [(99, None, "P")], "id long, user_id long, pnr_number string")
    flags = spark.createDataFrame([(u, u < 4, False) for u in tried], "user_id long, x boolean, y boolean")
    got = {r["app"]: r for r in app_ops.app_effect(bookings, flags, {"x": "", "y": ""}).collect()}
    x, y = got["x"], got["y"]
    assert (x["attempts_with"], x["attempts_without"], x["rate_without"]) == (6, 2, 0.5)
    assert x["rate_with"] == pytest.approx(4 / 6) and x["difference"] == pytest.approx(1 / 6)
    assert x["std_error"] is None and x["low"] is None  # one user without the app
    assert (y["attempts_with"], y["rate_with"], y["difference"]) == (0, None, None)
    more = app_ops.app_effect(bookings, flags.withColumn("x", F.col("user_id") < 3), {"x": ""}).first()
    one, two = 3 / 5, 2 / 3
    variance = 2 * ((3 - one * 4) ** 2 + one ** 2) / 25 + 2 * ((1 - two) ** 2 + (1 - two * 2) ** 2) / 9
    assert more["std_error"] == pytest.approx(math.sqrt(variance))
    assert more["high"] - more["low"] == pytest.approx(2 * 1.96 * math.sqrt(variance))


def test_moves_add_up_to_both_tables(spark, sf01):
    bookings = spark.read.parquet(table_path(sf01, "bookings"))
    buyers = [tx_ops.confirmed_bookings_window(bookings, outcomes.START, end).select("user_id").distinct().count()
              for end in (outcomes.CUTOFF, outcomes.END)]
    moves = outcomes.segment_migration(spark, sf01).toPandas()
    assert moves.users.sum() == buyers[1] and moves[moves.from_segment != "New"].users.sum() == buyers[0]
    assert moves.groupby("from_segment").share.sum().tolist() == pytest.approx([1.0] * moves.from_segment.nunique())
    assert not moves.duplicated(["from_segment", "to_segment"]).any()


def test_returns_are_counted_whatever_the_fit(spark, sf01, duck):
    got = outcomes.churn_backtest(spark, sf01).toPandas().sort_values("risk")
    (users, returned, revenue), = duck(sf01).sql("""
        WITH b AS (SELECT DISTINCT ON (id) * FROM bookings WHERE pnr_number IS NOT NULL AND user_id IS NOT NULL),
             u AS (SELECT DISTINCT user_id FROM b WHERE created_at >= '2018-06-01' AND created_at < '2019-12-01'),
             later AS (SELECT user_id, coalesce(sum(commission), 0) AS s FROM b
                       WHERE created_at >= '2019-12-01' AND created_at < '2020-02-29' GROUP BY user_id)
        SELECT count(*), count(s), sum(s) FROM u LEFT JOIN later USING (user_id)""").fetchall()
    assert (got.users.sum(), got.returned.sum()) == (users, returned)
    assert got.revenue.sum() == pytest.approx(float(revenue))
    assert got.prob_alive_mean.is_monotonic_decreasing


def test_forecast_beats_the_mean_and_sees_no_later_booking(spark, sf01, duck):
    got = outcomes.forecast_customer_value(spark, sf01).toPandas().set_index("user_id")
    real = duck(sf01).sql("""
        SELECT user_id, sum(commission)::DOUBLE AS s FROM (SELECT DISTINCT ON (id) * FROM bookings
        WHERE pnr_number IS NOT NULL AND user_id IS NOT NULL AND created_at >= '2020-03-16' AND created_at < '2020-06-14')
        GROUP BY user_id""").df().set_index("user_id").s.reindex(got.index).fillna(0)
    mean = tx_ops.clv_features(spark.read.parquet(table_path(sf01, "bookings"))).agg(F.avg("target_revenue")).first()[0]
    assert got.predicted_revenue.notna().all() and got.index.is_unique
    assert ((got.predicted_revenue - real) ** 2).mean() < ((mean - real) ** 2).mean()
    assert got["T"].max() <= 548


def test_lift_equals_plain_ranks(spark):
    pick = random.Random(9)
    rows = [(i, pick.randrange(4), pick.choice([0.0, 5.0, 7.5]), pick.choice([None, 1.0, 2.0, pick.random()]),
             float(pick.randrange(6))) for i in range(47)]
    df = spark.createDataFrame(rows, "user_id long, frequency long, monetary_value double, predicted_clv double, actual_clv double")
    got = ops.value_lift(df.repartition(7)).orderBy("tenth").collect()
    total = sum(r[4] for r in rows)

    def shares(value):
        ranked = sorted(rows, key=lambda r: (value(r) is None, -(value(r) or 0), r[0]))
        groups = [math.ceil(10 * (i + 1) / len(rows)) for i in range(len(rows))]
        return [sum(r[4] for r, g in zip(ranked, groups) if g <= tenth) / total for tenth in range(1, 11)]

    assert [r["tenth"] for r in got] == list(range(1, 11)) and sum(r["users"] for r in got) == 47
    for column, value in (("model_share", lambda r: r[3]), ("history_share", lambda r: r[1] * r[2]), ("ideal_share", lambda r: r[4])):
        assert [r[column] for r in got] == pytest.approx(shares(value)), column
    assert ops.value_lift(df.limit(0)).count() == 0


def plain_days(rows):
    days = defaultdict(lambda: [0, 0.0])
    for _, user, at, commission, pnr in {r[0]: r for r in rows}.values():
        if user is not None and pnr is not None:
            days[user, at.date()][0] += 1
            days[user, at.date()][1] += float(commission or 0)
    return {k: (n, pytest.approx(s)) for k, (n, s) in days.items()}


def test_late_and_repeated_bookings_count_once(spark):
    pick = random.Random(6)
    rows = [(i, pick.choice([1, 2, 3, None]), dt.datetime(2019, 1, 1) + dt.timedelta(hours=pick.randrange(200)),
             pick.choice([None, "0.00", "3.50", "-1.25"]), pick.choice(["P", "P", None])) for i in range(200)]
    arriving, folder = tempfile.mkdtemp(prefix="arriving-"), os.path.join(tempfile.mkdtemp(prefix="live-"), "days")
    seen = []
    # Every file repeats rows of earlier ones.
    for start in (0, 70, 140):
        part = rows[start:start + 70] + rows[:start:3]
        seen += part
        df = spark.createDataFrame(part, "id long, user_id long, created_at timestamp_ntz, commission string, pnr_number string")
        df = df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in BOOKINGS])
        df.coalesce(1).write.mode("append").parquet(arriving)
        live.add_new_bookings(live.booking_stream(spark, arriving), folder)
        got = live.purchase_days(spark, folder).collect()
        assert {(r["user_id"], r["purchase_date"]): (r["bookings"], float(r["revenue"])) for r in got} == plain_days(seen)
    # A batch whose result was written, but not noted by the stream, runs again.
    again = spark.read.parquet(f"{folder}/parts").where("batch = 1")
    again.write.mode("append").parquet(f"{folder}/parts")
    assert live.purchase_days(spark, folder).agg(F.sum("bookings")).first()[0] == sum(r["bookings"] for r in got)
    assert live.purchase_days(spark, folder + "-unused").count() == 0


def test_live_table_equals_the_whole_log(spark, sf001):
    got = outcomes.live_purchase_days(spark, sf001)
    log = tx_ops.daily_totals(tx_ops.lifetime_transactions(spark.read.parquet(table_path(sf001, "bookings")), None, replace_zero=False))
    want = log.select("user_id", "purchase_date", "bookings", F.coalesce("total", F.lit(0)).cast("decimal(28,2)"))
    want = sorted(map(tuple, want.collect()))
    assert sorted(map(tuple, got.collect())) == want
    assert outcomes.live_purchase_days(spark, sf001).count() == len(want)


def test_a_heavy_account_is_split_in_the_conversion_join(spark, sf01):
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
             "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in small}
    for k, v in small.items():
        spark.conf.set(k, v)
    try:
        df = apps.booking_conversion(spark, sf01)
        df.collect()
        assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_bookings_without_commission_are_no_actual_purchases(spark):
    at = dt.datetime
    rows = [(1, 7, at(2019, 11, 1), "1.00"), (2, 7, at(2019, 12, 5), None), (3, 7, at(2019, 12, 6), "2.00"), (4, 8, at(2019, 12, 6), "2.00")]
    b = spark.createDataFrame(rows, "id long, user_id long, created_at timestamp_ntz, c string") \
        .withColumn("commission", F.col("c").cast("decimal(18,2)")).withColumn("pnr_number", F.lit("P"))
    got = tx_ops.backtest_summary(tx_ops.lifetime_transactions(b), dt.date(2019, 12, 1)).collect()
    assert [(r["user_id"], r["actual_purchases"], r["actual_days"], r["actual_revenue"]) for r in got] == [(7, 1, 2, 2.0)]


def test_lifetime_jobs_without_bookings(spark):
    folder = tempfile.mkdtemp(prefix="no-bookings-")
    spark.createDataFrame([], BOOKINGS).write.parquet(table_path(folder, "bookings"))
    assert lifetime.cumulative_transactions(spark, folder).agg(F.count("*"), F.sum("actual")).first()[:] == (638, 0)
    assert lifetime.incremental_transactions(spark, folder).count() == 638
    assert [(r["level"], r["actual"], r["expected"]) for r in lifetime.frequency_fit(spark, folder).orderBy("level").collect()] == [
        (str(n), 0, 0.0) for n in range(7)] + [("7+", 0, 0.0)]
    assert lifetime.expected_purchases_grid(spark, folder).first()["expected"] is not None
    assert lifetime.churn_risk(spark, folder).count() == 0 and lifetime.clv_backtest(spark, folder).count() == 0
