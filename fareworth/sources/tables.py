"""Declared schemas of the booking-app tables and a reader that enforces them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BOOKINGS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("commission", T.DecimalType(18, 2)),
    T.StructField("pnr_number", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("dest", T.StringType()),
    T.StructField("travel_class", T.StringType()),
    T.StructField("quota", T.StringType()),
])

PASSENGERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("food_choice", T.StringType()),
    T.StructField("berth_choice", T.StringType()),
    T.StructField("opted_berth", T.IntegerType()),
    T.StructField("opted_ss_concession", T.IntegerType()),
    T.StructField("bedroll_choice", T.IntegerType()),
])

USERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("dob", T.StringType()),
    T.StructField("gender", T.StringType()),
])

CITIES = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
])

STATIONS = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("city_id", T.IntegerType()),
])

USER_DEVICES = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("device_id", T.LongType()),
])

DEVICE_APPS = T.StructType([
    T.StructField("device_id", T.LongType()),
    T.StructField("package_name", T.StringType()),
])

SCHEMAS = {
    "bookings": BOOKINGS,
    "passengers": PASSENGERS,
    "users": USERS,
    "cities": CITIES,
    "stations": STATIONS,
    "user_devices": USER_DEVICES,
    "device_apps": DEVICE_APPS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table from ``<base_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, d).bookings``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)


# Per-customer tables exported as headed text for downstream jobs.
CHURN_RISK = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("frequency", T.LongType()),
    T.StructField("recency", T.LongType()),
    T.StructField("T", T.LongType()),
    T.StructField("prob_alive", T.DoubleType()),
    T.StructField("risk", T.IntegerType()),
])

COMPETITOR_APPS = T.StructType(
    [T.StructField("user_id", T.LongType())]
    + [T.StructField(n, T.BooleanType()) for n in ("ticketfox", "railmate", "trainspy", "berthbuddy")]
    + [T.StructField("competitors", T.IntegerType())])

CLV_FEATURES = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("frequency", T.LongType()),
    T.StructField("recency", T.LongType()),
    T.StructField("T", T.LongType()),
    T.StructField("time_between", T.DoubleType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("avg_basket_value", T.DoubleType()),
    T.StructField("target_revenue", T.DoubleType()),
])

CUSTOMER_TABLES = {
    "churn_risk": CHURN_RISK,
    "competitor_apps": COMPETITOR_APPS,
    "clv_features": CLV_FEATURES,
}
