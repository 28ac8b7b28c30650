"""Gold jobs: per-SKU summaries, resale value, lifecycles, refurbishment,
circularity scores and the dashboard roll-up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loopstock.operators import lifecycle, passports, trend
from loopstock.plans import layers
from loopstock.plans.inputs import Inputs
from loopstock.session import materialize, run_folder


def join_bom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components, BOM cost and reusable cost per catalogue SKU."""
    return Inputs(spark, tables_dir).bom_summary


def join_warranty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid claims, claim rate, repair rate and mean repair cost per catalogue SKU."""
    return Inputs(spark, tables_dir).warranty


def resale_value(spark: SparkSession, tables_dir: str, currency: str = "USD") -> DataFrame:
    """Median asking price and retention per SKU and condition grade."""
    return Inputs(spark, tables_dir).resale(currency)


def component_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure rate, median days to failure and repair rate per component."""
    i = Inputs(spark, tables_dir)
    return lifecycle.component_lifecycle(i.components, i.products, i.bom, i.claims)


def refurbishment_opportunities(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` refurbishment margins per category."""
    i = Inputs(spark, tables_dir)
    return lifecycle.refurbishment_opportunities(i.resale(), i.warranty, i.products, k)


def circularity_score_products(
    spark: SparkSession, tables_dir: str, currency: str = "USD", weights: dict[str, float] | None = None
) -> DataFrame:
    """Circularity score and its terms per catalogue SKU.

    ``weights`` may set the weight of ``resale``, ``reuse`` and ``refurbishment``; each is 1 by default.
    """
    return Inputs(spark, tables_dir).product_scores(currency, weights)


def circularity_score_components(
    spark: SparkSession, tables_dir: str, currency: str = "USD", weights: dict[str, float] | None = None
) -> DataFrame:
    """Circularity score and its terms per component, with the same ``weights`` as for products."""
    i = Inputs(spark, tables_dir)
    return lifecycle.circularity_score_components(
        i.components, i.products, i.bom, i.claims, i.product_scores(currency, weights), weights
    )


def circularity_trend(
    spark: SparkSession, tables_dir: str, currency: str = "USD", weights: dict[str, float] | None = None
) -> DataFrame:
    """Mean circularity score of each category's launched products, as it stood at the end of every month."""
    i = Inputs(spark, tables_dir)
    return trend.circularity_trend(i.valid, i.products, i.bom_summary, i.valid_claims, currency, weights)


def material_recovery_potential(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kilograms of material in the units sold per category and component kind: all, reusable, hazardous, and to dispose of.

    Hazardous components that are not reusable need disposal.
    """
    i = Inputs(spark, tables_dir)
    rows = (
        lifecycle.distinct_bom(i.bom)
        .join(i.products.select("sku", "category", "units_sold"), "sku")
        .join(i.components.select("component_id", "kind", "weight_g", "hazardous"), "component_id")
    )
    kg = F.col("units_sold") * F.col("quantity") * F.col("weight_g") / 1000
    reusable, hazardous = F.coalesce("reusable", F.lit(False)), F.col("hazardous")

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, kg)), F.lit(0.0))

    return rows.groupBy("category", "kind").agg(
        total(F.lit(True)).alias("total_kg"),
        total(reusable).alias("reusable_kg"),
        total(hazardous).alias("hazardous_kg"),
        total(hazardous & ~reusable).alias("disposal_kg"),
    )


def build_product_passports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one JSON passport per product with its parts, warranty record and resale value; return the documents' rows."""
    i = Inputs(spark, tables_dir)
    rows = materialize(
        passports.product_passports(i.products, i.components, i.bom, i.resale(), i.warranty, i.product_scores()), "passports"
    )
    documents = run_folder(spark, "passport-documents")
    passports.write_documents(rows, documents)
    return passports.read_documents(spark, documents, rows.schema)


def lifecycle_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard table by category, brand and SKU with subtotals."""
    i = Inputs(spark, tables_dir)
    return lifecycle.lifecycle_rollup(i.product_scores(), i.products)


def brand_circularity_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brands ranked by the mean circularity score of their products."""
    i = Inputs(spark, tables_dir)
    return lifecycle.brand_circularity_ranking(i.product_scores(), i.products)


def build_gold_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every Gold table from Silver listings and their matches; return product scores."""
    i = Inputs(spark, tables_dir)
    root = run_folder(spark, "gold")
    silver = layers.build_silver(spark, i.raw_listings, root).silver
    matches = layers.build_matches(spark, silver, i.products, root)
    gold = layers.build_gold(
        spark, silver, matches, i.products, i.components, i.bom, i.claims, root, with_rollup=False
    )
    return gold["gold.circularity_products"]
