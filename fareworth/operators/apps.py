"""Competitor-app flags per user and their relation to booking conversion.

The flags are computed from one scan of the app table restricted to the
audited packages (the ``isin`` filter reaches the Parquet scan), folded to one
row per device before joining devices to users. The reports pre-aggregate
bookings per user before joining them to the flags, so no booking row is
shuffled to a join and a heavy account is one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareworth import settings
from fareworth.operators.transactions import attempts, is_confirmed


def competitor_apps(user_devices: DataFrame, device_apps: DataFrame,
                    packages: dict[str, str] | None = None) -> DataFrame:
    """One row per user with a device: whether each audited app was ever installed, and how many.

    Package names match exactly. A device shared by several users counts for
    each of them; repeated rows change nothing.
    """
    packages = packages or settings.COMPETITOR_PACKAGES
    names = list(packages)
    device_flags = (device_apps.where(F.col("package_name").isin(list(packages.values())))
                    .groupBy("device_id")
                    .agg(*[F.bool_or(F.col("package_name") == F.lit(pkg)).alias(name)
                           for name, pkg in packages.items()]))
    devices = (user_devices.where(F.col("user_id").isNotNull())
               .select("user_id", "device_id").distinct())
    per_user = (devices.join(device_flags, "device_id", "left")
                .groupBy("user_id")
                .agg(*[F.coalesce(F.bool_or(name), F.lit(False)).alias(name) for name in names]))
    count = sum((F.col(name).cast("int") for name in names), F.lit(0))
    return per_user.select("user_id", *names, count.cast("int").alias("competitors"))


def booking_conversion(bookings: DataFrame, apps: DataFrame) -> DataFrame:
    """Each booking attempt of app-profiled users, marked converted when it has a ticket number."""
    tried = attempts(bookings).select("id", "user_id", is_confirmed().alias("converted"))
    return tried.join(apps, "user_id", "inner").select(
        "id", "user_id", "converted", *[c for c in apps.columns if c != "user_id"])


def attempts_per_user(bookings: DataFrame) -> DataFrame:
    """Per user: booking attempts, confirmed attempts, and whether any was confirmed."""
    return attempts(bookings).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(is_confirmed()).alias("converted"),
    )


def user_activity(bookings: DataFrame, apps: DataFrame) -> DataFrame:
    """Each app-profiled user who tried to book, active if any attempt was confirmed."""
    per_user = attempts_per_user(bookings)
    return per_user.join(apps, "user_id", "inner").select(
        "user_id", F.col("attempts").cast("bigint"), (F.col("converted") > 0).alias("active"),
        *[c for c in apps.columns if c != "user_id"])


def _cuts(names: list[str]) -> F.Column:
    """(cut, level) pairs of a user: all, their competitor count, and each app they have."""
    pairs = [F.struct(F.lit("all").alias("cut"), F.lit("all").alias("level")),
             F.struct(F.lit("competitors").alias("cut"),
                      F.col("competitors").cast("string").alias("level"))]
    pairs += [F.struct(F.lit("app").alias("cut"),
                       F.when(F.col(n), F.lit(n)).alias("level")) for n in names]
    return F.inline(F.array(*pairs))


def conversion_report(bookings: DataFrame, apps: DataFrame,
                      packages: dict[str, str] | None = None) -> DataFrame:
    """Converted and unconverted attempts overall, by competitor count and per app."""
    names = list(packages or settings.COMPETITOR_PACKAGES)
    per_user = attempts_per_user(bookings).join(apps, "user_id", "inner")
    cut = per_user.select("attempts", "converted", _cuts(names)).where(F.col("level").isNotNull())
    out = cut.groupBy("cut", "level").agg(
        F.sum("converted").alias("converted"),
        F.sum(F.col("attempts") - F.col("converted")).alias("unconverted"))
    return out.select("cut", "level", F.col("converted").cast("bigint"),
                      F.col("unconverted").cast("bigint"))


def activity_report(bookings: DataFrame, apps: DataFrame,
                    packages: dict[str, str] | None = None) -> DataFrame:
    """Active and inactive users overall, by competitor count and per app."""
    names = list(packages or settings.COMPETITOR_PACKAGES)
    per_user = user_activity(bookings, apps)
    cut = per_user.select("active", _cuts(names)).where(F.col("level").isNotNull())
    out = cut.groupBy("cut", "level").agg(F.count_if(F.col("active")).alias("active"),
                                          F.count_if(~F.col("active")).alias("inactive"))
    return out.select("cut", "level", F.col("active").cast("bigint"),
                      F.col("inactive").cast("bigint"))


def app_effect(bookings: DataFrame, apps: DataFrame, packages: dict[str, str] | None = None) -> DataFrame:
    """Conversion rate of users with and without each app, their difference and its uncertainty.

    Attempts of one user depend on each other, so the standard error comes from
    the spread between users, not between attempts. With rate r and n attempts,
    c of them converted, by each of m users, a group's variance is
    m / (m - 1) * sum((c - r n)^2) / sum(n)^2; it takes two users at least.
    """
    names = list(packages or settings.COMPETITOR_PACKAGES)
    tried = attempts_per_user(bookings).join(apps, "user_id", "inner").select(
        F.col("attempts").cast("double").alias("n"), F.col("converted").cast("double").alias("c"),
        F.inline(F.array(*[F.struct(F.lit(n).alias("app"), F.col(n).alias("has")) for n in names])))
    groups = tried.groupBy("app", "has").agg(
        F.count(F.lit(1)).alias("m"), F.sum("n").alias("attempts"), (F.sum("c") / F.sum("n")).alias("rate"),
        F.sum(F.col("c") * F.col("c")).alias("cc"), F.sum(F.col("c") * F.col("n")).alias("cn"),
        F.sum(F.col("n") * F.col("n")).alias("nn"))
    rate = F.col("rate")
    spread = F.greatest(F.col("cc") - 2 * rate * F.col("cn") + rate * rate * F.col("nn"), F.lit(0.0))
    groups = groups.withColumn("variance", F.when(F.col("m") > 1, F.col("m") / (F.col("m") - 1) * spread / F.pow("attempts", F.lit(2))))

    def of(has: bool, value: str) -> F.Column:
        return F.max(F.when(F.col("has") == has, F.col(value)))

    every = bookings.sparkSession.createDataFrame([(n,) for n in names], "app string")
    out = (every.join(groups, "app", "left").groupBy("app")
           .agg(*[F.coalesce(of(has, "attempts"), F.lit(0)).cast("bigint").alias(f"attempts_{side}")
                  for side, has in (("with", True), ("without", False))],
                of(True, "rate").alias("rate_with"), of(False, "rate").alias("rate_without"),
                F.sqrt(of(True, "variance") + of(False, "variance")).alias("std_error"))
           .withColumn("difference", F.col("rate_with") - F.col("rate_without")))
    return out.select("app", "attempts_with", "attempts_without", "rate_with", "rate_without", "difference", "std_error",
                      (F.col("difference") - 1.96 * F.col("std_error")).alias("low"),
                      (F.col("difference") + 1.96 * F.col("std_error")).alias("high"))
