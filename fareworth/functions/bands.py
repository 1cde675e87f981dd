"""Banding of numbers into labelled ranges with inclusive upper bounds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareworth import settings


def band_upper_inclusive(value: Column, bounds, default) -> Column:
    """First label whose bound the value does not exceed, scanning bounds in order.

    ``bounds`` is a list of ``(upper_bound, label)``; values above every bound
    get ``default``. Unlike ``Bucketizer`` the upper bound belongs to the band.
    """
    expr = None
    for bound, label in bounds:
        expr = F.when(value <= F.lit(bound), F.lit(label)) if expr is None else expr.when(
            value <= F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def segment_label(score: Column) -> Column:
    """Low-Value for scores 0-4, Mid-Value for 5-8, High-Value for 9-12."""
    return band_upper_inclusive(score, settings.SEGMENT_BOUNDS, "High-Value")


def risk_level(prob_alive: Column) -> Column:
    """Churn risk 0 (prob_alive above 0.5) to 5 (at or below 0.1)."""
    expr = F.lit(0)
    # The tightest bound wins, so apply them from the loosest to the tightest.
    for bound, level in settings.RISK_BOUNDS:
        expr = F.when(prob_alive <= F.lit(bound), F.lit(level)).otherwise(expr)
    return expr.cast("int")
