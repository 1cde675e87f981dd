"""Account-holder resolution and the demographic profile of paying accounts.

An account saves many passengers (family, friends, the same person saved
again). The holder is picked by tests applied in a fixed order:

1. passengers saved before the end date, of accounts with a confirmed booking;
2. one row per distinct passenger record, keeping the latest save;
3. if the account's birth date is known: drop entries whose age is 3 or more
   years above the account's age at the save, and take the account's age;
4. if the account's gender is known: keep entries of that gender;
5. only if several remain and the account has a name: keep the 10 best name
   matches scoring at least 60;
6. the latest remaining entry by update time, then creation time, then name
   score, then the other columns (a total order, so the pick is repeatable).

Every per-account step is an aggregate with a map-side partial step or a
join to per-account counts, never a window over the account alone, so an
account holding a large share of all passengers is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareworth import settings
from fareworth.functions.dates import (
    date_lit, fractional_days, ntz, parse_iso_date, years_between_days,
)
from fareworth.functions.names import name_score
from fareworth.operators.transactions import attempts, confirmed_transactions
from fareworth.session import materialize

RECORD_KEY = ["user_id", "name", "age", "gender", "food_choice", "berth_choice", "opted_berth",
              "opted_ss_concession", "bedroll_choice"]
PASSENGER_COLS = ["user_id", "created_at", "updated_at", "name", "age", "gender", "food_choice",
                  "berth_choice", "opted_berth", "opted_ss_concession", "bedroll_choice"]
PREFERENCE_COLS = ["food_choice", "berth_choice", "opted_berth", "opted_ss_concession",
                   "bedroll_choice"]
AGE_TOLERANCE = 3
NAME_CUTOFF = 60
NAME_LIMIT = 10


def paying_users(bookings: DataFrame) -> DataFrame:
    """Accounts with at least one confirmed booking of any time."""
    return (bookings.where(F.col("pnr_number").isNotNull() & F.col("user_id").isNotNull())
            .select("user_id").distinct())


def dedup_passengers(passengers: DataFrame, bookings: DataFrame,
                     end=settings.REPORT_END) -> DataFrame:
    """Saved passengers of paying accounts, one row per distinct record, latest save kept.

    A record is the nine non-time columns, nulls equal to nulls. The latest
    save has the greatest update time, a missing update time counting as the
    latest, then the greatest creation time.
    """
    latest = F.max(F.struct(F.col("updated_at").isNull().alias("open"),
                            F.col("updated_at").alias("updated_at"),
                            F.col("created_at").alias("created_at"))).alias("latest")
    records = passengers.where(F.col("created_at") < ntz(end)).groupBy(*RECORD_KEY).agg(latest)
    # Both sides are shuffled for the join alone, so Spark can split a hot account.
    out = records.join(materialize(paying_users(bookings)), "user_id", "left_semi")
    return out.select("user_id", F.col("latest.created_at").alias("created_at"),
                      F.col("latest.updated_at").alias("updated_at"), *RECORD_KEY[1:])


def account_ages(users: DataFrame, end=settings.REPORT_END) -> DataFrame:
    """Each account's birth date (strict YYYY-MM-DD, else null) and whole age at ``end``."""
    dob = parse_iso_date(F.col("dob"))
    return users.select(F.col("id").alias("user_id"), dob.alias("dob"),
                        whole_age(dob, end).alias("age"))


def whole_age(dob: Column, end=settings.REPORT_END) -> Column:
    """Whole years from a birth date to ``end``, floored."""
    return F.floor(years_between_days(F.datediff(date_lit(end), dob))).cast("int")


def candidate_passengers(dedup: DataFrame, users: DataFrame, end=settings.REPORT_END) -> DataFrame:
    """Records that may be the account holder after the age and gender tests, with counts.

    With a known birth date an entry is dropped when its age minus the
    account's fractional age at the entry's update time is 3 or more (a
    missing entered age passes, a missing update time fails), and kept
    entries take the account's age. With a known account gender only entries
    of exactly that gender stay. ``candidates`` counts what is left per account.
    """
    dob = parse_iso_date(F.col("dob"))
    accounts = users.select(F.col("id").alias("user_id"), F.col("name").alias("account_name"),
                            F.col("gender").alias("account_gender"), dob.alias("account_dob"),
                            whole_age(dob, end).alias("account_age"))
    joined = materialize(dedup).join(accounts, "user_id", "left")
    age_at_save = years_between_days(
        fractional_days(F.col("updated_at"), F.col("account_dob").cast("timestamp_ntz")))
    known_age = F.col("account_age").isNotNull()
    age_ok = (~known_age) | (F.col("updated_at").isNotNull() & (
        F.col("age").isNull() | ((F.col("age") - age_at_save) < F.lit(AGE_TOLERANCE))))
    gender_ok = F.col("account_gender").isNull() | (F.col("gender") == F.col("account_gender"))
    kept = joined.where(age_ok).where(F.coalesce(gender_ok, F.lit(False)))
    kept = kept.withColumn("age", F.when(known_age, F.col("account_age")).otherwise(F.col("age")))
    kept = materialize(kept)
    counts = materialize(kept.groupBy("user_id").agg(F.count(F.lit(1)).alias("candidates")))
    return kept.join(counts, "user_id", "inner").select(*PASSENGER_COLS, "account_name",
                                                        "candidates")


def name_similarity(candidates: DataFrame) -> DataFrame:
    """Candidate rows with the 0-100 similarity of the passenger name to the account name."""
    return candidates.withColumn("name_score", name_score(F.col("name"), F.col("account_name")))


def _match_order():
    return [F.desc("name_score"), F.desc_nulls_last("updated_at"), F.desc_nulls_last("created_at"),
            *[F.asc_nulls_first(c) for c in ("name", "age", "gender", *PREFERENCE_COLS)]]


def best_name_matches(candidates: DataFrame, cutoff: int = NAME_CUTOFF,
                      limit: int = NAME_LIMIT) -> DataFrame:
    """Per account, the ``limit`` candidates with the best name score of at least ``cutoff``.

    The rank filter becomes a per-partition group limit before the shuffle, so
    each account sends at most ``limit`` rows per partition.
    """
    scored = name_similarity(candidates).where(F.col("name_score") >= cutoff)
    w = Window.partitionBy("user_id").orderBy(*_match_order())
    ranked = scored.withColumn("match_rank", F.row_number().over(w))
    return ranked.where(F.col("match_rank") <= limit)


def resolve_account_holder(candidates: DataFrame, cutoff: int = NAME_CUTOFF,
                           limit: int = NAME_LIMIT) -> DataFrame:
    """At most one passenger row per account: the resolved account holder.

    Only accounts with several candidates and a name go through name
    matching; a sole candidate is kept as it is, and an account whose
    candidates all score below the cutoff has no holder.
    """
    # Both branches read the candidates; cut them once instead of recomputing each branch.
    candidates = materialize(candidates)
    needs_match = (F.col("candidates") > 1) & F.col("account_name").isNotNull()
    direct = candidates.where(~needs_match).withColumn("name_score", F.lit(None).cast("int"))
    matched = best_name_matches(candidates.where(needs_match), cutoff, limit).drop("match_rank")
    pool = direct.unionByName(matched)
    order = ["updated_at", "created_at", "name_score", "name", "age", "gender", *PREFERENCE_COLS]
    pick = F.max(F.struct(*[F.col(c).alias(c) for c in order])).alias("pick")
    chosen = pool.groupBy("user_id").agg(pick)
    return chosen.select("user_id", *[F.col(f"pick.{c}").alias(c) for c in
                                      ("created_at", "updated_at", "name", "age", "gender",
                                       *PREFERENCE_COLS, "name_score")])


def preferred_class_quota(bookings: DataFrame) -> DataFrame:
    """Each booker's most frequent travel class and quota; the smallest value wins a tie."""
    tx = confirmed_transactions(bookings)
    return tx.groupBy("user_id").agg(F.mode("travel_class", True).alias("travel_class"),
                                     F.mode("quota", True).alias("quota"))


def modal_stations(bookings: DataFrame) -> DataFrame:
    """All tied most frequent origin and destination codes of each booker, with their counts.

    Counting first folds a user's bookings to one row per distinct code, so
    the window that finds the top count sees codes, not bookings.
    """
    tx = confirmed_transactions(bookings)
    sides = tx.select("user_id", F.inline(F.array(
        F.struct(F.lit("origin").alias("side"), F.col("origin").alias("code")),
        F.struct(F.lit("dest").alias("side"), F.col("dest").alias("code")))))
    counts = (sides.where(F.col("code").isNotNull()).groupBy("user_id", "side", "code")
              .agg(F.count(F.lit(1)).alias("bookings")))
    top = F.max("bookings").over(Window.partitionBy("user_id", "side"))
    return (counts.withColumn("top", top).where(F.col("bookings") == F.col("top"))
            .select("user_id", "side", "code", "bookings"))


def station_cities(stations: DataFrame, cities: DataFrame) -> DataFrame:
    """Station code to city name; stations with a null or unknown city are absent."""
    return stations.join(cities, stations["city_id"] == cities["id"], "inner").select(
        stations["code"], stations["city_id"], cities["name"].alias("city"))


def home_city(bookings: DataFrame, stations: DataFrame, cities: DataFrame) -> DataFrame:
    """The one known city shared by a booker's modal origins and modal destinations, else null.

    Codes map exactly to city names; an unmapped code is an unknown member of
    a side's set, so a common set holding only an unknown, or more than one
    member, gives null.
    """
    lookup = station_cities(stations, cities).select("code", "city")
    modes = modal_stations(bookings).join(lookup, "code", "left").select("user_id", "side", "city")
    # A city is common when it is seen on both sides; grouping treats unknown (null) cities
    # as one member, as a set intersection would.
    common = (modes.groupBy("user_id", "city")
              .agg(F.min("side").alias("first_side"), F.max("side").alias("last_side"))
              .where(F.col("first_side") != F.col("last_side")))
    per_user = common.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("members"), F.count("city").alias("known"),
        F.max("city").alias("city"))
    resolved = per_user.select(
        "user_id", F.when((F.col("members") == 1) & (F.col("known") == 1), F.col("city"))
        .alias("city"))
    return paying_users(bookings).join(resolved, "user_id", "left").select("user_id", "city")


def user_profile(holders: DataFrame, preferences: DataFrame, cities_of_users: DataFrame) -> DataFrame:
    """Eleven-column profile: holder demographics, preferred class and quota, home city."""
    out = (holders.select("user_id", "age", "gender", *PREFERENCE_COLS)
           .join(preferences, "user_id", "left").join(cities_of_users, "user_id", "left"))
    return out.select("user_id", "age", "gender", "city", "travel_class", "quota",
                      *PREFERENCE_COLS)


__all__ = [
    "attempts", "account_ages", "best_name_matches", "candidate_passengers", "dedup_passengers",
    "home_city", "modal_stations", "name_similarity", "paying_users", "preferred_class_quota",
    "resolve_account_holder", "station_cities", "user_profile",
]
