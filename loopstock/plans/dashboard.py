"""The reporting model behind the dashboards: a monthly fact table per product and its dimensions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopstock.functions.stats import count_where
from loopstock.plans import layers
from loopstock.plans.inputs import Inputs
from loopstock.session import run_folder
from loopstock.sources import catalog

#: The product that holds whatever names no product of the catalogue.
UNKNOWN = "UNKNOWN"

MEASURES = ["units_sold", "claims", "repaired", "listings"]


def monthly_facts(i: Inputs) -> DataFrame:
    """Units sold, valid claims, repaired claims and listings first seen, per month and SKU.

    Each source is reduced to one row per month and SKU before they are added
    up, so no source multiplies another.
    """
    known = i.products.select("sku", F.col("sku").alias("known"))
    sales = i.table("monthly_unit_sales").distinct().groupBy("sku", F.trunc("sold_month", "month").alias("month")).agg(
        F.sum("units").alias("units_sold")
    )
    claims = i.valid_claims.groupBy("sku", F.trunc("claimed_on", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("claims"), count_where(F.col("repaired")).alias("repaired")
    )
    first_seen = i.valid.filter(F.col("scraped_at").isNotNull()).groupBy("listing_key").agg(F.min("scraped_at").alias("first_seen"))
    listings = (
        first_seen.join(i.matches.select("listing_key", F.when(~F.col("ambiguous"), F.col("sku")).alias("sku")), "listing_key")
        .groupBy("sku", F.trunc(F.to_date("first_seen"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("listings"))
    )
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [sales, claims, listings])
    return (
        together.join(known, "sku", "left")
        .groupBy("month", F.coalesce("known", F.lit(UNKNOWN)).alias("sku"))
        .agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in MEASURES])
    )


def build_dashboard_model(spark: SparkSession, tables_dir: str, format: str = "parquet") -> DataFrame:
    """Write ``gold.fact_product_month``, ``gold.dim_product`` and ``gold.dim_month``; return the fact table.

    The product dimension has one more member, UNKNOWN.  The calendar has every
    month from the first to the last fact.  Fails when a fact names a key that
    its dimension does not have.
    """
    i = Inputs(spark, tables_dir)
    root = run_folder(spark, "dashboard")
    facts = layers.write_table(monthly_facts(i), "gold.fact_product_month", root, format)
    unknown = spark.createDataFrame([(UNKNOWN,)], "sku string")
    products = layers.write_table(
        i.products.unionByName(unknown, allowMissingColumns=True), "gold.dim_product", root, format
    )
    span = facts.agg(F.min("month").alias("first"), F.max("month").alias("last")).filter("first IS NOT NULL")
    months = span.select(F.explode(F.expr("sequence(first, last, INTERVAL 1 MONTH)")).alias("month"))
    calendar = layers.write_table(
        months.select("month", F.year("month").alias("year"), F.quarter("month").alias("quarter")), "gold.dim_month", root, format
    )
    for dimension, key in ((products, "sku"), (calendar, "month")):
        lost = facts.join(dimension, key, "left_anti").count()
        if lost:
            raise RuntimeError(f"{lost} facts name a {key} that its dimension lacks")
    return catalog.read_table(spark, "gold.fact_product_month")
