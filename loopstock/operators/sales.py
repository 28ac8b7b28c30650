"""Monthly unit sales: closing gaps in the reports and checking them against the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def restored_units(monthly: DataFrame, products: DataFrame) -> DataFrame:
    """Each SKU and month once, with missing units restored where the catalogue's total gives them.

    The months of a SKU add up to its ``units_sold``, so the units of a single
    unreported month are what the others leave.  Several gaps, or nothing left,
    stay null and are rejected as ``missing_units``; SKUs that the catalogue
    lacks are rejected as ``unknown_sku``.
    """
    once = monthly.select("sku", "sold_month", "units").distinct()
    reported = once.groupBy("sku").agg(
        F.count_if(F.col("units").isNull()).alias("gaps"), F.coalesce(F.sum("units"), F.lit(0)).alias("reported")
    )
    left_over = products.select("sku", "units_sold").join(reported, "sku").select(
        "sku", F.when(F.col("gaps") == 1, F.col("units_sold") - F.col("reported")).alias("left_over"), F.lit(True).alias("known")
    )
    restored = F.col("units").isNull() & F.coalesce(F.col("left_over") > 0, F.lit(False))
    units = F.when(restored, F.col("left_over")).otherwise(F.col("units"))
    reason = F.when(F.col("known").isNull(), "unknown_sku").when(units.isNull(), "missing_units")
    return once.join(left_over, "sku", "left").select(
        "sku", "sold_month", units.alias("units"), restored.alias("restored"), reason.alias("reject_reason")
    )


def reconciliation(silver: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: units sold by the catalogue, by the monthly reports, and the difference."""
    by_sku = silver.groupBy("sku").agg(F.sum("units").alias("monthly_units"))
    monthly = F.coalesce("monthly_units", F.lit(0))
    return products.select("sku", "units_sold").join(by_sku, "sku", "left").select(
        "sku", "units_sold", monthly.alias("monthly_units"), (F.col("units_sold") - monthly).alias("difference")
    )
