"""What became of customers: retention by cohort, moves between segments, returns by churn risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareworth.functions.dates import as_date, date_lit
from fareworth.session import materialize


def cohort_retention(tx: DataFrame, last_day) -> DataFrame:
    """Customers still buying, and their revenue, in each month after their first purchase.

    ``tx`` has user_id, purchase_date and revenue. A cohort holds the customers
    of one month of first purchase; it has a row for every month up to that of
    ``last_day``, also where nobody bought.
    """
    month = F.trunc("purchase_date", "month")
    months = tx.groupBy("user_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("bookings"), F.sum("revenue").alias("revenue"))
    # A customer has at most one row for each calendar month.
    customers = months.groupBy("user_id").agg(
        F.min("month").alias("cohort"), F.collect_list(F.struct("month", "bookings", "revenue")).alias("months"))
    seen = customers.select("cohort", F.inline("months")).groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("active"), F.sum("bookings").alias("bookings"), F.sum("revenue").alias("revenue"))
    every = customers.groupBy("cohort").agg(F.count(F.lit(1)).alias("customers")).select("cohort", "customers", F.explode(
        F.sequence("cohort", date_lit(as_date(last_day).replace(day=1)), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return every.join(seen, ["cohort", "month"], "left").select(
        "cohort", F.months_between("month", "cohort").cast("int").alias("months_since"), "customers",
        F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
        (F.coalesce("active", F.lit(0)) / F.col("customers")).alias("retention"),
        F.coalesce("bookings", F.lit(0)).cast("bigint").alias("bookings"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue"))


def spend_between(tx: DataFrame) -> DataFrame:
    """Total revenue of each customer of a transaction log."""
    return tx.groupBy("user_id").agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue"))


def segment_migration(before: DataFrame, after: DataFrame, spend: DataFrame) -> DataFrame:
    """Customers by their earlier and later segment, with the revenue they brought.

    ``before`` and ``after`` have user_id and segment, ``spend`` user_id and
    revenue. Customers that are only in ``after`` come from the segment 'New'.
    """
    moves = (after.select("user_id", F.col("segment").alias("to_segment"))
             .join(before.select("user_id", F.col("segment").alias("from_segment")), "user_id", "left")
             .join(spend, "user_id", "left")
             .groupBy(F.coalesce("from_segment", F.lit("New")).alias("from_segment"), "to_segment")
             .agg(F.count(F.lit(1)).alias("users"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue")))
    totals = moves.groupBy("from_segment").agg(F.sum("users").alias("all_users"))
    return moves.join(totals, "from_segment").select(
        "from_segment", "to_segment", "users", (F.col("users") / F.col("all_users")).alias("share"), "revenue")


def returns_by_risk(churn: DataFrame, spend: DataFrame) -> DataFrame:
    """For each risk level, how many customers bought again, and for how much.

    ``churn`` has user_id, prob_alive and risk; ``spend`` user_id and revenue of
    those who came back.
    """
    back = spend.select("user_id", "revenue", F.lit(True).alias("back"))
    return churn.join(back, "user_id", "left").groupBy("risk").agg(
        F.count(F.lit(1)).alias("users"), F.avg("prob_alive").alias("prob_alive_mean"), F.count_if("back").alias("returned"),
        (F.count_if("back") / F.count(F.lit(1))).alias("return_rate"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))


def tenths(customers: DataFrame, by: str) -> DataFrame:
    """Customers in ten groups of equal size by a column, the largest values in group 1: adds ``tenth``.

    Nulls come last, equal values by user_id. Rows are dealt out by value, so
    that no task sorts them all; a row's rank is its place in its part plus
    the size of the parts before.
    """
    order = [F.desc_nulls_last(by), F.asc("user_id")]
    parts = materialize(customers.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    sizes = parts.groupBy("part").agg(F.count(F.lit(1)).alias("size"))
    before = sizes.select("part", F.coalesce(F.sum("size").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.sum("size").over(Window.partitionBy()).alias("all"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(*order)) + F.col("before")
    return parts.join(before, "part").withColumn("tenth", F.ceil(10 * place / F.col("all")).cast("int")).drop("part", "before", "all")


def value_lift(backtest: DataFrame) -> DataFrame:
    """Revenue found by choosing customers by predicted value, by past repeat spend, and with hindsight.

    ``backtest`` has one row per customer (see ``plans.lifetime.backtest_table``).
    Shares count all groups up to a row's own; they are null without revenue.
    """
    customers = materialize(backtest.select("user_id", "predicted_clv", "actual_clv",
                                            (F.col("frequency") * F.col("monetary_value")).alias("past")))
    to_here = Window.orderBy("tenth")
    total = F.sum("actual").over(Window.partitionBy())

    def found(by: str, share: str) -> DataFrame:
        groups = tenths(customers, by).groupBy("tenth").agg(
            F.count(F.lit(1)).alias("users"), F.coalesce(F.sum("predicted_clv"), F.lit(0.0)).alias("predicted"),
            F.sum("actual_clv").alias("actual"))
        return groups.withColumn(share, F.when(total > 0, F.sum("actual").over(to_here) / total))

    return (found("predicted_clv", "model_share")
            .join(found("past", "history_share").select("tenth", "history_share"), "tenth")
            .join(found("actual_clv", "ideal_share").select("tenth", "ideal_share"), "tenth"))
