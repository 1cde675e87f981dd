"""Profile jobs: account holders, their demographics, preferences and home city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareworth import settings
from fareworth.operators import profiles as prof
from fareworth.sources.tables import Tables


def dedup_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved passengers of paying accounts, one row per distinct record, latest save kept."""
    t = Tables(spark, data_dir)
    return prof.dedup_passengers(t.passengers, t.bookings, settings.REPORT_END)


def account_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's parsed birth date and whole age at the reporting end."""
    return prof.account_ages(Tables(spark, data_dir).users, settings.REPORT_END)


def preferred_class_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each booker's most frequent travel class and quota."""
    return prof.preferred_class_quota(Tables(spark, data_dir).bookings)


def modal_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """All tied most frequent origin and destination stations of each booker."""
    return prof.modal_stations(Tables(spark, data_dir).bookings)


def station_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station code to city name."""
    t = Tables(spark, data_dir)
    return prof.station_cities(t.stations, t.cities)


def home_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each booker's home city, when their modal origins and destinations share exactly one."""
    t = Tables(spark, data_dir)
    return prof.home_city(t.bookings, t.stations, t.cities)


def candidate_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger records left after the age and gender tests, with the count per account."""
    t = Tables(spark, data_dir)
    dedup = prof.dedup_passengers(t.passengers, t.bookings, settings.REPORT_END)
    return prof.candidate_passengers(dedup, t.users, settings.REPORT_END)


def name_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate passengers with the similarity of their name to the account name."""
    return prof.name_similarity(candidate_passengers(spark, data_dir))


def best_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, the ten best name matches scoring at least 60."""
    return prof.best_name_matches(candidate_passengers(spark, data_dir))


def resolve_account_holder(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most one saved passenger per paying account: its holder."""
    return prof.resolve_account_holder(candidate_passengers(spark, data_dir))


def build_user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demographic and preference profile per paying account."""
    t = Tables(spark, data_dir)
    holders = prof.resolve_account_holder(candidate_passengers(spark, data_dir))
    return prof.user_profile(holders, prof.preferred_class_quota(t.bookings),
                             prof.home_city(t.bookings, t.stations, t.cities))
