"""Lifetime-model jobs: summaries, BG/NBD and Gamma-Gamma fits, churn, CLV and diagnostics.

Defaults: transactions from 2018-06-01, training cutoff 2019-12-01 and a
horizon of three 30-day months. Exact-zero commissions become 0.01 for the
models (spend must be positive); the churn job uses the reporting window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareworth import settings
from fareworth.functions.bands import risk_level
from fareworth.functions.dates import date_lit, days_between, horizon_end
from fareworth.operators import lifetime as lt
from fareworth.operators import transactions as tx_ops
from fareworth.operators.split import is_train
from fareworth.sources.outputs import replace_table
from fareworth.sources.tables import Tables
from fareworth.session import materialize

CUTOFF = settings.TRAIN_CUTOFF
HORIZON_DAYS = settings.HORIZON_MONTHS * settings.DAYS_PER_MONTH


def model_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed bookings from the start to the end of the horizon, zeros replaced."""
    return tx_ops.lifetime_transactions(Tables(spark, data_dir).bookings, settings.REPORT_START,
                                        horizon_end(CUTOFF))


def default_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime summary of all customers with the cutoff as observation end; later days aren't read."""
    tx = tx_ops.lifetime_transactions(Tables(spark, data_dir).bookings, settings.REPORT_START,
                                      CUTOFF + dt.timedelta(days=1))
    return tx_ops.lifetime_summary(tx, CUTOFF)


def lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat purchase days, recency, age and mean repeat-day spend per customer."""
    return default_summary(spark, data_dir)


def calibration_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime summary up to the cutoff beside each customer's next 90 days."""
    return tx_ops.calibration_holdout(model_transactions(spark, data_dir), CUTOFF)


def holdout_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual priced bookings, purchase days and revenue after the cutoff per customer."""
    return tx_ops.holdout_actuals(model_transactions(spark, data_dir), CUTOFF)


def _fitted(spark: SparkSession, data_dir: str):
    summary = materialize(default_summary(spark, data_dir))
    return summary, lt.fit_bgnbd(summary)


def fit_bgnbd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-likelihood BG/NBD parameters of all customers' repeat purchase days."""
    _, model = _fitted(spark, data_dir)
    return model.to_df(spark)


def fit_gamma_gamma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-likelihood Gamma-Gamma parameters of repeat customers' spend."""
    summary = materialize(default_summary(spark, data_dir))
    return lt.fit_gamma_gamma(summary).to_df(spark)


def probability_alive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each customer is still active (no frequency offset)."""
    summary, m = _fitted(spark, data_dir)
    return summary.select("user_id", "frequency", "recency", "T", lt.probability_alive(
        F.col("frequency"), F.col("recency"), F.col("T"), m).alias("prob_alive"))


def expected_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected purchase days of each customer in the next 90 days."""
    summary, m = _fitted(spark, data_dir)
    return summary.select("user_id", lt.expected_purchases(
        F.col("frequency"), F.col("recency"), F.col("T"), HORIZON_DAYS, m).alias("expected"))


def expected_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrunken mean spend per purchase day of each customer."""
    summary = materialize(default_summary(spark, data_dir))
    g = lt.fit_gamma_gamma(summary)
    return summary.select("user_id", lt.expected_spend(
        F.col("frequency"), F.col("monetary_value"), g).alias("expected_spend"))


def lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected revenue of each customer over the next three 30-day months, undiscounted."""
    summary, m = _fitted(spark, data_dir)
    g = lt.fit_gamma_gamma(summary)
    return summary.select("user_id", lt.lifetime_value(
        F.col("frequency"), F.col("recency"), F.col("T"), F.col("monetary_value"), m, g
    ).alias("clv"))


MONTHLY_DISCOUNT = 0.01


def discounted_lifetime_value(spark: SparkSession, data_dir: str,
                              monthly_discount: float = MONTHLY_DISCOUNT) -> DataFrame:
    """Lifetime value over the next three 30-day months, each month's expected revenue
    discounted by ``monthly_discount`` per month, beside the undiscounted value."""
    summary, m = _fitted(spark, data_dir)
    g = lt.fit_gamma_gamma(summary)
    args = (F.col("frequency"), F.col("recency"), F.col("T"), F.col("monetary_value"), m, g)
    return summary.select("user_id", lt.lifetime_value(*args).alias("clv"),
                          lt.lifetime_value(*args, discount_rate=monthly_discount)
                          .alias("discounted_clv"))


# ---------------------------------------------------------------- churn

def churn_table(spark: SparkSession, data_dir: str, end: dt.date = settings.REPORT_END) -> DataFrame:
    """Churn probability per customer of the reporting window up to ``end``, with a six-band risk level.

    T runs to the latest purchase day of any customer. The model is fitted on
    repeat frequency, but customers are scored with frequency + 1 (the number
    of purchase days), so one-time buyers can also be at risk.
    """
    tx = tx_ops.lifetime_transactions(Tables(spark, data_dir).bookings, settings.REPORT_START,
                                      end, replace_zero=False)
    spans = materialize(tx_ops.purchase_spans(tx))
    last_day = spans.select(F.max("last_day")).scalar()
    summary = materialize(spans.select(
        "user_id", (F.col("days") - 1).cast("bigint").alias("frequency"),
        days_between(F.col("last_day"), F.col("first_day")).alias("recency"), days_between(last_day, F.col("first_day")).alias("T")))
    m = lt.fit_bgnbd(summary)
    scored = summary.select(
        "user_id", (F.col("frequency") + 1).cast("bigint").alias("frequency"), "recency", "T")
    pa = lt.probability_alive(F.col("frequency"), F.col("recency"), F.col("T"), m)
    return scored.withColumn("prob_alive", pa).withColumn("risk", risk_level(F.col("prob_alive")))


def churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn table, also written keyed by user_id for the segment reports."""
    table = materialize(churn_table(spark, data_dir))
    replace_table(table, "churn_risk")
    return table


# ---------------------------------------------------------------- backtest

def clv_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit both models on 80% of customers; predicted and actual 90-day purchases and value on the rest.

    The errors over all test customers and the 25 customers with the highest
    predictions are written beside it, as ``backtest_metrics`` and
    ``top_predicted_customers``.
    """
    table = backtest_table(spark, data_dir)
    replace_table(backtest_metrics_of(table), "backtest_metrics", "metric")
    replace_table(top_predicted(table), "top_predicted_customers", "rank")
    return table


def backtest_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted and actual 90-day purchases and value of each test customer."""
    summary = materialize(tx_ops.backtest_summary(model_transactions(spark, data_dir), CUTOFF)
                          .withColumn("is_train", is_train(F.col("user_id"))))
    train, test = summary.where(F.col("is_train")), summary.where(~F.col("is_train"))
    m = lt.fit_bgnbd(train)
    g = lt.fit_gamma_gamma(train)
    x, rec, T, mv = F.col("frequency"), F.col("recency"), F.col("T"), F.col("monetary_value")
    return materialize(test.select(
        "user_id", "frequency", "recency", "T", "monetary_value",
        lt.expected_purchases(x, rec, T, HORIZON_DAYS, m).alias("predicted_purchases"),
        lt.lifetime_value(x, rec, T, mv, m, g).alias("predicted_clv"),
        "actual_purchases", F.col("actual_revenue").alias("actual_clv")))


def _backtest_long(backtest: DataFrame) -> DataFrame:
    return backtest.select("user_id", F.inline(F.array(
        F.struct(F.lit("purchases").alias("metric"), F.col("predicted_purchases").alias("predicted"),
                 F.col("actual_purchases").cast("double").alias("actual")),
        F.struct(F.lit("clv").alias("metric"), F.col("predicted_clv").alias("predicted"),
                 F.col("actual_clv").alias("actual")),
    )))


def top_predicted(backtest: DataFrame, k: int = 25) -> DataFrame:
    """The k test customers with the highest predicted purchases and the k with highest value."""
    w = Window.partitionBy("metric").orderBy(F.desc("predicted"), F.asc("user_id"))
    ranked = _backtest_long(backtest).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "metric", F.col("rank").cast("int"), "user_id", "predicted", "actual")


def backtest_metrics_of(backtest: DataFrame) -> DataFrame:
    """MSE and R2 of purchase and value predictions over test customers."""
    long = _backtest_long(backtest)
    err = F.col("actual") - F.col("predicted")
    out = long.groupBy("metric").agg(F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"),
                                     F.var_pop("actual").alias("var"))
    return out.select("metric", F.col("n").cast("bigint"), "mse",
                      F.when(F.col("var") > 0, F.lit(1.0) - F.col("mse") / F.col("var")).alias("r2"))


def top_predicted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 25 test customers by predicted purchases and by predicted value, beside actuals."""
    return top_predicted(backtest_table(spark, data_dir))


def backtest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error and R-squared of the lifetime models on test customers."""
    return backtest_metrics_of(backtest_table(spark, data_dir))


# ---------------------------------------------------------------- diagnostics

def holdout_curve(spark: SparkSession, data_dir: str, max_frequency: int = 6) -> DataFrame:
    """Mean actual and predicted holdout purchase days per low calibration frequency."""
    cal = materialize(calibration_holdout(spark, data_dir))
    m = lt.fit_bgnbd(cal, "frequency_cal", "recency_cal", "T_cal")
    pred = lt.expected_purchases(F.col("frequency_cal"), F.col("recency_cal"), F.col("T_cal"),
                                 F.col("duration_holdout"), m)
    return (cal.where(F.col("frequency_cal") <= max_frequency)
            .groupBy("frequency_cal")
            .agg(F.count(F.lit(1)).alias("users"),
                 F.avg(F.col("frequency_holdout").cast("double")).alias("actual"),
                 F.avg(pred).alias("predicted")))


def cumulative_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and expected cumulative repeat purchase days, day by day over history and horizon.

    Customers are grouped into cohorts by their first purchase day; the
    expected curve is the sum over cohorts of cohort size times E[X(d - birth)].
    Each customer's purchase days form a set bounded by the calendar, so one
    aggregate per customer and one per day fold the data to a table with a row
    per calendar day; that table and the day spine are fixed by the dates, not
    the data, which bounds what is broadcast.
    """
    tx = model_transactions(spark, data_dir)
    _, m = _fitted(spark, data_dir)
    start = settings.REPORT_START
    n_days = (horizon_end(CUTOFF) - start).days
    day = days_between(F.col("purchase_date"), date_lit(start)).cast("int")
    sets = tx.groupBy("user_id").agg(F.array_sort(F.collect_set(day)).alias("ds"))
    days = sets.select(F.posexplode("ds").alias("pos", "d"))
    # Position 0 is a customer's first purchase day (their cohort); later days are repeats.
    per_day = days.groupBy("d").agg(F.count_if(F.col("pos") > 0).alias("n"),
                                    F.count_if(F.col("pos") == 0).alias("size"))
    spine = spark.range(n_days).select(F.col("id").cast("int").alias("day"))
    curve = spine.select(F.col("day").alias("t"),
                         lt.expected_new_customer_purchases(F.col("day"), m).alias("ex"))
    pairs = spine.join(F.broadcast(per_day), F.col("d") <= F.col("day"))
    pairs = pairs.join(F.broadcast(curve), F.col("t") == F.col("day") - F.col("d"))
    totals = pairs.groupBy("day").agg(F.sum("n").alias("actual"),
                                      F.sum(F.col("size") * F.col("ex")).alias("expected"))
    return (spine.join(totals, "day", "left")
            .select("day", F.coalesce(F.col("actual"), F.lit(0)).cast("bigint").alias("actual"),
                    F.coalesce(F.col("expected"), F.lit(0.0)).alias("expected")))


def incremental_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily actual and expected repeat purchase days: differences of the cumulative curve."""
    cum = cumulative_transactions(spark, data_dir)
    w = Window.orderBy("day")
    return cum.select(
        "day",
        (F.col("actual") - F.coalesce(F.lag("actual").over(w), F.lit(0))).cast("bigint").alias("actual"),
        (F.col("expected") - F.coalesce(F.lag("expected").over(w), F.lit(0.0))).alias("expected"))


def frequency_fit(spark: SparkSession, data_dir: str, top: int = 7) -> DataFrame:
    """Actual and expected customers per repeat count 0 to 6 and 7+, from the analytic distribution."""
    summary, m = _fitted(spark, data_dir)
    by_t = summary.groupBy("T").agg(F.count(F.lit(1)).alias("users"))
    probs = [lt.repeat_count_probability(n, F.col("T"), m) for n in range(top)]
    rest = F.lit(1.0) - sum(probs[1:], probs[0])
    levels = [F.struct(F.lit(str(n)).alias("level"), p.alias("p")) for n, p in enumerate(probs)]
    levels.append(F.struct(F.lit(f"{top}+").alias("level"), rest.alias("p")))
    expected = (by_t.select("users", F.inline(F.array(*levels)))
                .groupBy("level").agg(F.sum(F.col("users") * F.col("p")).alias("expected")))
    level = F.when(F.col("frequency") >= top, F.lit(f"{top}+")).otherwise(
        F.col("frequency").cast("string"))
    actual = summary.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("actual"))
    every = spark.range(top + 1).select(F.when(F.col("id") < top, F.col("id").cast("string")).otherwise(f"{top}+").alias("level"))
    return (every.join(expected, "level", "left").join(actual, "level", "left")
            .select("level", F.coalesce(F.col("actual"), F.lit(0)).cast("bigint").alias("actual"),
                    F.coalesce(F.col("expected"), F.lit(0.0)).alias("expected")))


def _grid(spark: SparkSession, data_dir: str):
    summary, m = _fitted(spark, data_dir)
    top = summary.agg(F.max("frequency").alias("f"), F.max("T").alias("T")).first()
    max_f, t_max = int(top["f"] or 0), int(top["T"] or 0)
    width = t_max + 1
    cells = spark.range((max_f + 1) * width).select(
        (F.col("id") / width).cast("bigint").alias("frequency"),
        (F.col("id") % width).cast("bigint").alias("recency"))
    return cells, m, t_max


def expected_purchases_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day expected purchase days over frequency and recency at the largest customer age."""
    cells, m, t_max = _grid(spark, data_dir)
    return cells.select("frequency", "recency", lt.expected_purchases(
        F.col("frequency"), F.col("recency"), F.lit(float(t_max)), 1, m).alias("expected"))


def probability_alive_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability alive over frequency and recency at the largest customer age."""
    cells, m, t_max = _grid(spark, data_dir)
    return cells.select("frequency", "recency", lt.probability_alive(
        F.col("frequency"), F.col("recency"), F.lit(float(t_max)), m).alias("prob_alive"))
