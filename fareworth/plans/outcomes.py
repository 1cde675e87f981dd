"""Jobs that look at what became of customers, and forecast what they will bring."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareworth import settings
from fareworth.functions.dates import horizon_end
from fareworth.operators import outcomes, regression, segments
from fareworth.operators import transactions as tx_ops
from fareworth.plans.lifetime import backtest_table, churn_table
from fareworth.plans.regression import save_model
from fareworth.session import materialize
from fareworth.sources.outputs import output_folder
from fareworth.sources.tables import Tables, table_path
from fareworth.streaming import purchase_days as live

START, CUTOFF, END = settings.REPORT_START, settings.TRAIN_CUTOFF, settings.REPORT_END


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers still buying, and their revenue, in each month after their first purchase."""
    return outcomes.cohort_retention(tx_ops.confirmed_bookings_window(Tables(spark, data_dir).bookings), END - dt.timedelta(days=1))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How customers moved between value segments from the training cutoff to the reporting end.

    Both tables have clusters of their own, as of their date.
    """
    bookings = Tables(spark, data_dir).bookings
    before, after = (materialize(segments.rfm_segments(tx_ops.rfm(tx_ops.confirmed_bookings_window(bookings, START, end), end)))
                     for end in (CUTOFF, END))
    spend = outcomes.spend_between(tx_ops.confirmed_bookings_window(bookings, CUTOFF, END))
    return outcomes.segment_migration(before, after, spend)


def churn_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each churn-risk level, rated at the training cutoff, bought again in the next 90 days."""
    later = tx_ops.confirmed_bookings_window(Tables(spark, data_dir).bookings, CUTOFF, horizon_end(CUTOFF))
    return outcomes.returns_by_risk(materialize(churn_table(spark, data_dir, CUTOFF)), outcomes.spend_between(later))


def clv_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the test customers with the highest predicted value are those who then spend most."""
    return outcomes.value_lift(backtest_table(spark, data_dir))


def forecast_customer_value(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Forecast every current customer's revenue of the 90 days after the reporting end.

    Boosted trees learn from all customers at the training cutoff. They are saved,
    loaded and applied to the same features of an equally long history before
    the reporting end; no later booking is read.
    """
    bookings = Tables(spark, data_dir).bookings
    past = materialize(regression.assemble_features(tx_ops.clv_features(bookings)))
    model = regression.boosted_trees().fit(regression.with_vector(past))
    path = save_model(spark, "forecast_model", lambda path: model.write().save(path), model_dir)
    now = tx_ops.clv_features(bookings, END - (CUTOFF - START), END, months=0)
    scored = GBTRegressionModel.load(path).transform(regression.with_vector(
        now.withColumn("features", F.array(*[F.col(c).cast("double") for c in regression.FEATURES]))))
    return scored.select(*[c for c in now.columns if c != regression.LABEL], F.col("prediction").alias("predicted_revenue"))


def live_purchase_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings and revenue per customer and purchase day, from all booking files that have arrived.

    The table has a fixed name for each data folder. Another call adds only what
    came since the last one.
    """
    path = table_path(data_dir, "bookings")
    folder = output_folder(spark, f"purchase_days-{hashlib.sha256(path.encode()).hexdigest()[:12]}")
    live.add_new_bookings(live.booking_stream(spark, path), folder)
    return live.purchase_days(spark, folder)
