"""Gold circularity scores that follow each delivery of listings and claims.

The scores stand on tables kept under one root folder: Silver listings, claims
kept once, and the catalogue match of every title seen.  A delivery is merged
into them, and only the products that it touches are scored again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopstock.functions import text
from loopstock.operators import cleaning, lifecycle, matching
from loopstock.plans import layers, merge
from loopstock.session import cache_for_reuse, materialize

SCORES = "gold.current_scores"


def _append_new(rows: DataFrame, path: str, key: str) -> DataFrame:
    """Add the rows whose ``key`` the table at ``path`` lacks; return the table."""
    spark = rows.sparkSession
    held = merge.read_state(spark, path)
    new = rows.dropDuplicates([key])
    (new if held is None else new.join(held.select(key), key, "left_anti")).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def touched_products(delivered: DataFrame, silver: DataFrame | None, titles: DataFrame, claims: DataFrame) -> DataFrame:
    """SKUs whose score may change: those that delivered listings name now or named before, and those of the claims."""
    named = delivered.select("product_title")
    if silver is not None:
        named = named.unionByName(silver.join(delivered.select("listing_key"), "listing_key", "left_semi").select("product_title"))
    return named.join(titles, "product_title").select("sku").unionByName(claims.select("sku")).dropna().distinct()


def apply_delivery(
    spark: SparkSession,
    listings: DataFrame,
    claims: DataFrame,
    delivery: str,
    products: DataFrame,
    bom: DataFrame,
    root: str,
    currency: str = "USD",
    weights: dict[str, float] | None = None,
) -> DataFrame:
    """Merge raw ``listings`` and ``claims`` into the tables under ``root`` and bring ``gold.current_scores`` up to date.

    Returns that table: the scores of :func:`lifecycle.circularity_score_products`
    and ``updated_at``, the time at which a row last changed.  The first
    delivery scores every product.  ``delivery`` names the delivery; applying
    it again, also after it stopped half-way, changes nothing more.
    """
    valid = cleaning.prepare_listings(listings).filter(F.col("reject_reason").isNull())
    delivered = cache_for_reuse(
        valid.select(text.listing_key(F.col("listing_url")).alias("listing_key"), "product_title").distinct()
    )
    seen = merge.read_state(spark, f"{root}/titles")
    unseen = delivered if seen is None else delivered.join(seen, "product_title", "left_anti")
    titles = _append_new(matching.resolve_titles(unseen, products), f"{root}/titles", "product_title")
    certain = titles.filter(F.col("sku").isNotNull() & ~F.col("ambiguous")).select("product_title", "sku")

    # Written before the merge replaces the rows that tell which products the listings named before.
    before = merge.read_state(spark, f"{root}/silver")
    touched_path = f"{root}/touched/delivery={delivery}"
    touched_products(delivered, before, certain, claims).write.mode("append").parquet(touched_path)
    merge.merge_batch(spark, listings, delivery, f"{root}/silver", f"{root}/rejects")
    all_claims = _append_new(claims, f"{root}/claims", "claim_id")

    current = merge.read_state(spark, layers.table_location(root, SCORES))
    due = products
    if current is not None:
        touched = spark.read.parquet(touched_path).select("sku")
        unscored = products.select("sku").join(current, "sku", "left_anti")
        due = products.join(touched.unionByName(unscored), "sku", "left_semi")
    priced = (
        merge.read_silver(spark, f"{root}/silver").filter(F.col("currency") == currency)
        .join(certain.join(due.select("sku"), "sku", "left_semi"), "product_title")
    )
    scores = lifecycle.circularity_score(due, priced, bom, all_claims.join(due.select("sku"), "sku", "left_semi"), weights)
    stamped = scores.withColumn("updated_at", F.current_timestamp())
    if current is not None:
        changed = stamped.join(current, [stamped[c].eqNullSafe(current[c]) for c in scores.columns], "left_anti")
        changed = cache_for_reuse(changed)
        stamped = changed.unionByName(current.join(changed.select("sku"), "sku", "left_anti"))
    updated = layers.write_table(materialize(stamped, "scores"), SCORES, root)
    delivered.unpersist()
    return updated
