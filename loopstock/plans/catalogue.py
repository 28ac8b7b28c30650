"""Jobs that match listings to the catalogue and summarise the matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopstock.operators import graphs, matching, similarity
from loopstock.plans import layers
from loopstock.plans.inputs import Inputs
from loopstock.session import run_folder
from loopstock.sources import catalog


def extract_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate product codes in every Silver title, one row per match."""
    return matching.extract_skus(Inputs(spark, tables_dir).silver)


def tag_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue brand each Silver title names, or null."""
    i = Inputs(spark, tables_dir)
    return matching.tag_brand(i.silver_table, i.products)


def match_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing and SKU pairs where a title code equals the SKU's normal form."""
    i = Inputs(spark, tables_dir)
    cat = matching.catalogue_dimension(i.products)
    return matching.match_exact(matching.extract_skus(i.silver), cat)


def match_fuzzy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing and SKU pairs where a title code is one edit from the SKU's normal form."""
    i = Inputs(spark, tables_dir)
    cat = matching.catalogue_dimension(i.products)
    return matching.match_fuzzy(matching.extract_skus(i.silver), cat)


def match_titles(spark: SparkSession, tables_dir: str, min_score: float = 0.75) -> DataFrame:
    """Listing and SKU pairs by tagged brand and shared model tokens."""
    i = Inputs(spark, tables_dir)
    cat = matching.catalogue_dimension(i.products)
    brands = matching.brand_hits(i.silver_table, i.products)
    return matching.match_titles(i.silver_table, cat, brands, min_score=min_score)


def resolve_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One SKU, method, score and ambiguity flag per Silver listing."""
    return Inputs(spark, tables_dir).matches


def match_listings_to_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write ``silver.matches`` for the Silver listings built from the raw rows; return it."""
    i = Inputs(spark, tables_dir)
    root = run_folder(spark, "matches")
    silver = layers.build_silver(spark, i.raw_listings, root).silver
    return layers.build_matches(spark, silver, i.products, root)


def match_method_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings, ambiguous listings and mean score per search term and match method."""
    i = Inputs(spark, tables_dir)
    rows = i.silver_table.select("listing_key", "search_category").join(i.matches, "listing_key")
    return rows.groupBy("search_category", F.coalesce("method", F.lit("none")).alias("method")).agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(F.col("ambiguous")).cast("bigint").alias("ambiguous"),
        F.avg("score").alias("mean_score"),
    )


def load_catalogue_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write Silver products with the normalised SKU and tokens matching needs; return them.

    Fails when two SKUs share a normal form, since matching could not tell
    them apart.
    """
    i = Inputs(spark, tables_dir)
    dim = matching.catalogue_dimension(i.products)
    clash = dim.groupBy("sku_norm").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).limit(1)
    if clash.count() > 0:
        raise ValueError(f"SKUs share a normal form: {clash.first()['sku_norm']}")
    root = run_folder(spark, "catalogue")
    catalog.ensure_namespace(spark, "silver", f"{root}/silver.db")
    catalog.overwrite_table(dim, "silver.products", f"{root}/silver/products")
    return catalog.read_table(spark, "silver.products")


def sku_sibling_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Families of catalogue SKUs whose normal forms are linked by one-edit steps."""
    return graphs.sku_sibling_groups(Inputs(spark, tables_dir).products)


def unmatched_code_groups(spark: SparkSession, tables_dir: str, min_code_length: int = 5) -> DataFrame:
    """Unmatched Silver listings grouped by shared product codes, with each group's top code."""
    i = Inputs(spark, tables_dir)
    unmatched = i.matches.filter(F.col("sku").isNull()).select("listing_key")
    codes = (
        matching.extract_skus(i.silver_table.join(unmatched, "listing_key", "left_semi"))
        .filter(F.length("code") >= min_code_length)
        .select("listing_key", "code")
    )
    return graphs.code_groups(codes)


def near_duplicate_listings(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    """Listings by different sellers whose titles are near copies, grouped."""
    return similarity.near_duplicate_listings(Inputs(spark, tables_dir).silver_table, threshold)


def title_topic_clusters(spark: SparkSession, tables_dir: str, k: int = 12) -> DataFrame:
    """Unmatched Silver titles clustered by wording, each cluster named by its top tokens."""
    i = Inputs(spark, tables_dir)
    unmatched = i.matches.filter(F.col("sku").isNull()).select("listing_key")
    return similarity.title_topic_clusters(i.silver_table.join(unmatched, "listing_key", "left_semi"), k=k)
