"""Failure rates by age, and what they say about units already sold.

All functions work on the claims triangle: one row per cohort (the units of a
category sold in one month) and month in service that the cohort has reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopstock.functions.stats import safe_ratio


def failure_rates(triangle: DataFrame) -> DataFrame:
    """``category, rates``: the share of units that fail at each age in months, starting at age 0.

    Each age counts only the cohorts that have reached it.  An array holds one
    number per month, so it stays small however many units were sold.
    """
    ages = triangle.groupBy("category", "months_in_service").agg(
        safe_ratio(F.sum("claims"), F.sum("units")).alias("rate")
    )
    by_age = F.array_sort(F.collect_list(F.struct("months_in_service", "rate")))
    return ages.groupBy("category").agg(by_age["rate"].alias("rates"))


def expected_failures(units: Column, rates: Column, first_age: Column, ages: Column) -> Column:
    """Failures among ``units`` at ``ages`` ages from ``first_age`` on; ages without a known rate add none."""
    total = F.aggregate(F.slice(rates, first_age + 1, ages), F.lit(0.0), lambda total, rate: total + rate)
    return units * total


def outstanding_claims(triangle: DataFrame, repairs: DataFrame) -> DataFrame:
    """Claims still to come from each cohort and their cost, from the failure rates of older cohorts.

    ``repairs`` has ``repair_rate`` and ``mean_repair_cost`` per category; the
    cost is null where either is.
    """
    cohorts = triangle.groupBy("category", "sold_month").agg(
        F.first("units").alias("units"), F.sum("claims").alias("claims"), F.max("months_in_service").alias("age")
    )
    expected = expected_failures(F.col("units"), F.col("rates"), F.col("age") + 1, F.size("rates"))
    return (
        cohorts.join(failure_rates(triangle), "category")
        .join(repairs, "category", "left")
        .select("category", "sold_month", "units", "claims", expected.alias("expected_claims"), "repair_rate", "mean_repair_cost")
        .withColumn("expected_cost", F.col("expected_claims") * F.col("repair_rate") * F.col("mean_repair_cost"))
        .drop("repair_rate", "mean_repair_cost")
    )


def suspect_batches(batches: DataFrame, triangle: DataFrame, min_claims: int = 3, min_excess: float = 3.0) -> DataFrame:
    """Compare the claims of each batch with what its category's failure rates predict for its age.

    ``batches`` has ``sku, category, sold_month, age, units, claims``.  The
    excess is in standard deviations of a Poisson count; it is null where no
    claim is expected, and such a batch is never suspect.
    """
    expected = expected_failures(F.col("units"), F.col("rates"), F.lit(0), F.col("age") + 1)
    excess = (F.col("claims") - F.col("expected_claims")) / F.sqrt(F.nullif("expected_claims", F.lit(0.0)))
    return (
        batches.join(failure_rates(triangle), "category", "left")
        .withColumn("expected_claims", F.coalesce(expected, F.lit(0.0)))
        .withColumn("excess", excess)
        .select(
            "sku",
            "sold_month",
            "units",
            "claims",
            "expected_claims",
            "excess",
            F.coalesce((F.col("claims") >= min_claims) & (F.col("excess") > min_excess), F.lit(False)).alias("suspect"),
        )
    )
