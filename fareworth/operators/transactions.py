"""Transaction logs and the per-customer summaries built from them.

Three summaries must stay distinct (they use "recency" and "frequency" in
different senses):

* RFM: recency = days from the last purchase day to the end; frequency = purchase days.
* CLV features: recency = first to last purchase day; frequency = purchase days.
* Lifetime summary: recency = first to last purchase day; frequency = repeat days (n - 1).

All aggregate per (user, day) first and per user second. Both are hash
aggregates with a map-side partial step, so a single account holding a large
share of all bookings is folded to one row per day before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareworth import settings
from fareworth.functions.dates import (
    date_lit, days_between, horizon_end, in_window, ntz, purchase_date,
)

ZERO_REVENUE_REPLACEMENT = "0.01"


def attempts(bookings: DataFrame) -> DataFrame:
    """Booking attempts usable as transactions: a user id, one row per booking id.

    Rows sharing an id are repeated deliveries of the same booking.
    """
    return bookings.where(F.col("user_id").isNotNull()).dropDuplicates(["id"])


def is_confirmed(pnr: Column | None = None) -> Column:
    """A booking is confirmed when it has a ticket number (blank or padded ones count)."""
    return (F.col("pnr_number") if pnr is None else pnr).isNotNull()


def confirmed_transactions(bookings: DataFrame, start=None, end=None) -> DataFrame:
    """Confirmed bookings with ``start <= created_at < end``, one row per id.

    Filters run before the de-duplication shuffle: copies of a booking are
    identical, so filtering first gives the same rows and shuffles fewer.
    """
    kept = bookings.where(
        is_confirmed() & F.col("user_id").isNotNull() & in_window(F.col("created_at"), start, end))
    return kept.dropDuplicates(["id"])


def replace_zero_revenue(amount: Column, value: str = ZERO_REVENUE_REPLACEMENT) -> Column:
    """Exact zeros become a small positive amount; negatives and nulls stay."""
    return F.when(amount == 0, F.lit(value).cast("decimal(18,2)")).otherwise(amount)


def confirmed_bookings_window(bookings: DataFrame, start=settings.REPORT_START,
                              end=settings.REPORT_END) -> DataFrame:
    """Clean transaction log of the reporting window with its purchase day."""
    tx = confirmed_transactions(bookings, start, end)
    return tx.select(
        "id", "user_id", "created_at",
        F.col("commission").alias("revenue"),
        purchase_date(F.col("created_at")).alias("purchase_date"),
    )


def daily_totals(tx: DataFrame, amount: str = "revenue") -> DataFrame:
    """One row per (user, purchase day): the day's amount total and booking count.

    ``total`` is null when every amount of the day is null.
    """
    return tx.groupBy("user_id", "purchase_date").agg(
        F.sum(amount).alias("total"),
        F.count(F.lit(1)).alias("bookings"),
        F.count(amount).alias("priced"),
    )


def rfm(tx: DataFrame, end=settings.REPORT_END) -> DataFrame:
    """Recency, frequency and revenue per customer of a transaction log.

    ``tx`` has user_id, purchase_date and revenue (see confirmed_bookings_window).
    recency_days counts from the last purchase day to ``end``.
    """
    per_day = daily_totals(tx)
    out = per_day.groupBy("user_id").agg(
        F.max("purchase_date").alias("last_day"),
        F.count(F.lit(1)).alias("purchase_days"),
        F.sum("total").alias("revenue"),
    )
    return out.select(
        "user_id",
        days_between(date_lit(end), F.col("last_day")).alias("recency_days"),
        F.col("purchase_days").cast("bigint"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
    )


def clv_features(bookings: DataFrame, start=settings.REPORT_START,
                 cutoff=settings.TRAIN_CUTOFF, months: int = settings.HORIZON_MONTHS) -> DataFrame:
    """Six per-customer features before the cutoff and the following revenue as target.

    History is purchase days before ``cutoff``; the target period runs from the
    cutoff for ``months`` steps of 30 days. Users first seen in the target
    period are left out. ``time_between`` divides by purchase days and
    ``avg_basket_value`` is per purchase day, as the regression jobs expect.
    """
    end = horizon_end(cutoff, months)
    tx = confirmed_transactions(bookings, start, end).select(
        "user_id", purchase_date(F.col("created_at")).alias("purchase_date"),
        F.col("commission").alias("revenue"))
    per_day = daily_totals(tx)
    hist = F.col("purchase_date") < date_lit(cutoff)
    out = per_day.groupBy("user_id").agg(
        F.min(F.when(hist, F.col("purchase_date"))).alias("first_day"),
        F.max(F.when(hist, F.col("purchase_date"))).alias("last_day"),
        F.count(F.when(hist, F.lit(1))).alias("frequency"),
        F.sum(F.when(hist, F.col("total"))).alias("revenue"),
        F.sum(F.when(~hist, F.col("total"))).alias("target"),
    ).where(F.col("frequency") > 0)
    recency = days_between(F.col("last_day"), F.col("first_day"))
    revenue = F.coalesce(F.col("revenue").cast("double"), F.lit(0.0))
    return out.select(
        "user_id",
        F.col("frequency").cast("bigint").alias("frequency"),
        recency.alias("recency"),
        days_between(date_lit(cutoff), F.col("first_day")).alias("T"),
        (recency.cast("double") / F.col("frequency")).alias("time_between"),
        revenue.alias("revenue"),
        (revenue / F.col("frequency")).alias("avg_basket_value"),
        F.coalesce(F.col("target").cast("double"), F.lit(0.0)).alias("target_revenue"),
    )


def lifetime_transactions(bookings: DataFrame, start=settings.REPORT_START,
                          end=None, replace_zero: bool = True) -> DataFrame:
    """Confirmed bookings as (user_id, created_at, purchase_date, revenue) for the lifetime models.

    Exact-zero commissions become 0.01 so that spend per purchase is positive.
    """
    tx = confirmed_transactions(bookings, start, end)
    amount = replace_zero_revenue(F.col("commission")) if replace_zero else F.col("commission")
    return tx.select("user_id", "created_at",
                     purchase_date(F.col("created_at")).alias("purchase_date"),
                     amount.alias("revenue"))


def lifetime_summary(tx: DataFrame, observation_end, with_money: bool = True) -> DataFrame:
    """Repeat purchase days, recency, age and mean repeat-day spend per customer.

    Uses purchase days up to and including ``observation_end``. frequency is
    the number of purchase days after the first; recency runs from the first
    to the last purchase day and T from the first day to ``observation_end``;
    monetary_value is the mean day total over the days after the first (a day
    of only null amounts totals 0), and 0 without repeats.
    """
    kept = tx.where(F.col("purchase_date") <= date_lit(observation_end))
    per_day = daily_totals(kept).withColumn("total", F.coalesce(F.col("total"), F.lit(0)))
    agg = per_day.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("purchase_date").alias("first_day"),
        F.max("purchase_date").alias("last_day"),
        F.sum("total").alias("all_total"),
        F.min_by("total", "purchase_date").alias("first_total"),
    )
    cols = [
        "user_id",
        (F.col("n") - 1).cast("bigint").alias("frequency"),
        days_between(F.col("last_day"), F.col("first_day")).alias("recency"),
        days_between(date_lit(observation_end), F.col("first_day")).alias("T"),
    ]
    if with_money:
        repeat_total = (F.col("all_total") - F.col("first_total")).cast("double")
        cols.append(F.when(F.col("n") > 1, repeat_total / (F.col("n") - 1))
                    .otherwise(F.lit(0.0)).alias("monetary_value"))
    return agg.select(*cols)


def backtest_summary(tx: DataFrame, cutoff) -> DataFrame:
    """Lifetime summary up to the cutoff day beside what each customer really bought after it, in one pass.

    Customers have a purchase day on or before ``cutoff``. The actuals are
    priced bookings (those with a commission), purchase days and revenue after
    the cutoff's midnight, so bookings later on the cutoff day count on both sides.
    """
    after = F.col("created_at") > ntz(cutoff)
    per_day = tx.groupBy("user_id", "purchase_date").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("total"), F.bool_or(after).alias("after"),
        F.count(F.when(after, F.col("revenue"))).alias("priced"), F.sum(F.when(after, F.col("revenue"))).alias("later"))
    known = F.col("purchase_date") <= date_lit(cutoff)
    day, total = F.when(known, F.col("purchase_date")), F.when(known, F.col("total"))
    agg = per_day.groupBy("user_id").agg(
        F.count_if(known).alias("n"), F.min(day).alias("first_day"), F.max(day).alias("last_day"),
        F.sum(total).alias("all_total"), F.min_by(total, day).alias("first_total"),
        F.sum("priced").alias("priced"), F.count_if("after").alias("days"), F.sum("later").alias("later"),
    ).where(F.col("n") > 0)
    repeat_total = (F.col("all_total") - F.col("first_total")).cast("double")
    return agg.select(
        "user_id", (F.col("n") - 1).cast("bigint").alias("frequency"),
        days_between(F.col("last_day"), F.col("first_day")).alias("recency"),
        days_between(date_lit(cutoff), F.col("first_day")).alias("T"),
        F.when(F.col("n") > 1, repeat_total / (F.col("n") - 1)).otherwise(F.lit(0.0)).alias("monetary_value"),
        F.col("priced").cast("bigint").alias("actual_purchases"), F.col("days").cast("bigint").alias("actual_days"),
        F.coalesce(F.col("later").cast("double"), F.lit(0.0)).alias("actual_revenue"))


def holdout_actuals(tx: DataFrame, cutoff) -> DataFrame:
    """Each calibration customer's priced bookings, purchase days and revenue after the cutoff."""
    return backtest_summary(tx, cutoff).select("user_id", "actual_purchases", "actual_days", "actual_revenue")


def purchase_spans(tx: DataFrame) -> DataFrame:
    """Number of purchase days, first and last one of each customer."""
    return tx.select("user_id", "purchase_date").distinct().groupBy("user_id").agg(
        F.count(F.lit(1)).alias("days"), F.min("purchase_date").alias("first_day"), F.max("purchase_date").alias("last_day"))


def calibration_holdout(tx: DataFrame, cutoff) -> DataFrame:
    """Lifetime summary up to the cutoff beside each customer's holdout purchases and spend.

    Calibration rows have ``created_at <= cutoff`` (its midnight), holdout rows
    come after, so the cutoff day can hold rows of both sides. One aggregate
    per (user, day, side) and one per user give both parts in a single pass
    over the log; only customers with a calibration purchase are kept.
    duration_holdout runs from the cutoff to the last holdout purchase day of
    all customers.
    """
    cal = F.col("created_at") <= ntz(cutoff)
    per_day = tx.groupBy("user_id", "purchase_date", cal.alias("cal")).agg(
        F.sum("revenue").alias("total"), F.count("revenue").alias("priced"))
    is_cal, is_hold = F.col("cal"), ~F.col("cal")
    cal_day = F.when(is_cal, F.col("purchase_date"))
    cal_total = F.when(is_cal, F.coalesce(F.col("total"), F.lit(0)))
    agg = per_day.groupBy("user_id").agg(
        F.count_if(is_cal).alias("n"),
        F.min(cal_day).alias("first_day"),
        F.max(cal_day).alias("last_day"),
        F.sum(cal_total).alias("all_total"),
        F.min_by(cal_total, cal_day).alias("first_total"),
        F.count_if(is_hold).alias("frequency_holdout"),
        F.try_divide(F.sum(F.when(is_hold, F.col("total"))).cast("double"),
                     F.sum(F.when(is_hold, F.col("priced")))).alias("monetary_value_holdout"),
    ).where(F.col("n") > 0)
    last_day = tx.where(~cal).select(F.max("purchase_date")).scalar()
    repeat_total = (F.col("all_total") - F.col("first_total")).cast("double")
    return agg.select(
        "user_id",
        (F.col("n") - 1).cast("bigint").alias("frequency_cal"),
        days_between(F.col("last_day"), F.col("first_day")).alias("recency_cal"),
        days_between(date_lit(cutoff), F.col("first_day")).alias("T_cal"),
        F.when(F.col("n") > 1, repeat_total / (F.col("n") - 1)).otherwise(F.lit(0.0))
        .alias("monetary_value_cal"),
        F.col("frequency_holdout").cast("bigint").alias("frequency_holdout"),
        F.coalesce(F.col("monetary_value_holdout"), F.lit(0.0)).alias("monetary_value_holdout"),
        days_between(last_day, date_lit(cutoff)).alias("duration_holdout"),
    )
