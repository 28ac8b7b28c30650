"""One document per product that gathers its parts, warranty record and resale value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loopstock.operators.lifecycle import distinct_bom

PARTS = "array<struct<component_id: string, kind: string, quantity: int, weight_g: double, hazardous: boolean, reusable: boolean>>"
OFFERS = "array<struct<condition_grade: string, listings: bigint, median_price: decimal(13,3)>>"


def product_passports(
    products: DataFrame, components: DataFrame, bom: DataFrame, resale: DataFrame, warranty: DataFrame, scores: DataFrame
) -> DataFrame:
    """One row per product with its components and resale offers as arrays, which are empty where it has none.

    ``resale``, ``warranty`` and ``scores`` are the Gold summaries per SKU.
    Components that the parts table lacks keep their row without kind and weight.
    """
    parts = (
        distinct_bom(bom, products)
        .join(components.select("component_id", "kind", "weight_g", "hazardous"), "component_id", "left")
        .groupBy("sku")
        .agg(F.array_sort(F.collect_list(F.struct("component_id", "kind", "quantity", "weight_g", "hazardous", "reusable"))).alias("components"))
    )
    # A median of prices in cents has at most three decimals.
    offers = resale.groupBy("sku").agg(
        F.array_sort(
            F.collect_list(F.struct("condition_grade", "listings", F.col("median_price").cast("decimal(13,3)").alias("median_price")))
        ).alias("resale")
    )
    weights = F.filter(
        F.transform("components", lambda part: part["quantity"] * part["weight_g"]), lambda weight: weight.isNotNull()
    )
    return (
        products.select("sku", "brand", "model", "category")
        .join(parts, "sku", "left")
        .join(offers, "sku", "left")
        .join(warranty.select("sku", "claims", "repair_rate"), "sku", "left")
        .join(scores.select("sku", "circularity_score"), "sku", "left")
        .select(
            "sku",
            "brand",
            "model",
            "category",
            F.coalesce("components", F.array()).cast(PARTS).alias("components"),
            F.when(F.size(weights) > 0, F.aggregate(weights, F.lit(0.0), lambda total, weight: total + weight)).alias("total_weight_g"),
            F.coalesce("resale", F.array()).cast(OFFERS).alias("resale"),
            "claims",
            "repair_rate",
            "circularity_score",
        )
    )


def write_documents(passports: DataFrame, path: str) -> None:
    """Write one JSON document per line and product; fields without a value are kept as null."""
    passports.write.option("ignoreNullFields", "false").json(path)


def read_documents(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The documents under ``path`` as rows of ``schema``."""
    return spark.read.schema(schema).json(path)
