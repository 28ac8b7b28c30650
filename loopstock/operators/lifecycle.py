"""Gold metrics: BOM and warranty summaries, resale value, component
lifecycles, refurbishment margins and the circularity score.

Listings, BOM rows and claims are each many per SKU, so every input is
aggregated to one row per SKU (or component) before it is joined; joins are
never allowed to multiply sums.  Aggregations combine map-side, so a hot SKU
or component is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopstock.functions.stats import count_where, exact_median, safe_ratio
from loopstock.operators.matching import rank_within
from loopstock.schemas import MONEY_SUM

RESALE_GRADES = ["open_box", "refurbished", "used"]

DEFAULT_WEIGHTS = {"resale": 1.0, "reuse": 1.0, "refurbishment": 1.0}


def distinct_bom(bom: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """BOM rows with identical repeats collapsed, optionally only catalogue SKUs."""
    rows = bom.select("sku", "component_id", "quantity", "unit_cost", "reusable").distinct()
    if products is not None:
        rows = rows.join(products.select("sku"), "sku", "left_semi")
    return rows


def valid_claims(claims: DataFrame) -> DataFrame:
    """Each claim once, with a claim date on or after the sale date.

    Re-sent rows are identical, so filtering before the de-duplication is
    safe and shrinks the shuffle.
    """
    return claims.filter(
        F.col("claimed_on").isNotNull() & (F.col("claimed_on") >= F.col("sold_on"))
    ).dropDuplicates(["claim_id"])


def join_bom(products: DataFrame, bom: DataFrame) -> DataFrame:
    """Per catalogue SKU: distinct components, BOM cost and reusable cost (DECIMAL(22,2))."""
    line_cost = F.col("quantity") * F.col("unit_cost")
    per_sku = distinct_bom(bom, products).groupBy("sku").agg(
        F.count_distinct("component_id").alias("component_count"),
        F.sum(line_cost).alias("bom_cost"),
        F.sum(F.when(F.col("reusable") == F.lit(True), line_cost)).alias("reusable_raw"),
    )
    joined = products.select("sku").join(per_sku, "sku", "left")
    return joined.select(
        "sku",
        F.coalesce("component_count", F.lit(0)).cast("bigint").alias("component_count"),
        F.col("bom_cost").cast(MONEY_SUM).alias("bom_cost"),
        F.when(F.col("bom_cost").isNotNull(), F.coalesce("reusable_raw", F.lit(0)))
        .cast(MONEY_SUM)
        .alias("reusable_cost"),
    )


def join_warranty(products: DataFrame, claims: DataFrame) -> DataFrame:
    """Per catalogue SKU: valid claims, claim rate, repair rate and mean repair cost."""
    per_sku = valid_claims(claims).groupBy("sku").agg(
        F.count(F.lit(1)).alias("claims"),
        count_where(F.col("repaired")).alias("repaired"),
        F.avg(F.when(F.col("repaired"), F.col("repair_cost"))).alias("mean_repair_cost"),
    )
    joined = products.select("sku", "units_sold").join(per_sku, "sku", "left")
    claims_col = F.coalesce("claims", F.lit(0)).cast("bigint")
    return joined.select(
        "sku",
        claims_col.alias("claims"),
        safe_ratio(claims_col, F.col("units_sold")).alias("claim_rate"),
        safe_ratio(F.col("repaired"), claims_col).alias("repair_rate"),
        F.col("mean_repair_cost").cast("double").alias("mean_repair_cost"),
    )


def priced_matches(silver: DataFrame, matches: DataFrame, currency: str | None = "USD") -> DataFrame:
    """Silver listings with an unambiguous SKU, in one currency (no conversion).

    ``currency=None`` keeps every currency.
    """
    good = matches.filter(F.col("sku").isNotNull() & ~F.col("ambiguous")).select("listing_key", "sku")
    rows = silver.join(good, "listing_key")
    if currency is not None:
        rows = rows.filter(F.col("currency") == F.lit(currency))
    return rows


def resale_value(priced: DataFrame, products: DataFrame) -> DataFrame:
    """Median asking price and retention against list price per SKU and grade."""
    per = priced.groupBy("sku", "condition_grade").agg(
        F.count(F.lit(1)).alias("listings"),
        exact_median(F.col("price_amount")).alias("median_price"),
    )
    return per.join(products.select("sku", "list_price"), "sku", "left").select(
        "sku",
        "condition_grade",
        "listings",
        "median_price",
        "list_price",
        safe_ratio(F.col("median_price"), F.col("list_price")).alias("retention"),
    )


def component_lifecycle(
    components: DataFrame, products: DataFrame, bom: DataFrame, claims: DataFrame
) -> DataFrame:
    """Per component: claims, units exposed, failure rate, median days to failure, repair rate."""
    exposure = (
        distinct_bom(bom, products)
        .join(products.select("sku", "units_sold"), "sku")
        .groupBy("component_id")
        .agg(F.sum(F.col("units_sold") * F.col("quantity")).alias("units_exposed"))
    )
    failures = (
        valid_claims(claims)
        .filter(F.col("component_id").isNotNull())
        .groupBy("component_id")
        .agg(
            F.count(F.lit(1)).alias("claims"),
            count_where(F.col("repaired")).alias("repaired"),
            exact_median(F.datediff("claimed_on", "sold_on")).alias("median_days_to_failure"),
        )
    )
    joined = (
        components.select("component_id", "kind")
        .join(failures, "component_id", "left")
        .join(exposure, "component_id", "left")
    )
    claims_col = F.coalesce("claims", F.lit(0)).cast("bigint")
    exposed = F.coalesce("units_exposed", F.lit(0)).cast("bigint")
    return joined.select(
        "component_id",
        "kind",
        claims_col.alias("claims"),
        exposed.alias("units_exposed"),
        safe_ratio(claims_col, exposed).alias("failure_rate"),
        "median_days_to_failure",
        safe_ratio(F.col("repaired"), claims_col).alias("repair_rate"),
    )


def refurbishment_opportunities(
    resale: DataFrame, warranty: DataFrame, products: DataFrame, k: int = 10
) -> DataFrame:
    """Top ``k`` SKUs per category by refurbishment margin.

    margin = refurbished median - the lower of the used and for_parts medians
    - mean repair cost; rows with a missing term or a margin at most 0 drop.
    """
    medians = resale.groupBy("sku").agg(
        F.max(F.when(F.col("condition_grade") == "refurbished", F.col("median_price"))).alias(
            "refurbished_median"
        ),
        F.min(
            F.when(F.col("condition_grade").isin("used", "for_parts"), F.col("median_price"))
        ).alias("buy_median"),
    )
    rows = (
        medians.join(warranty.select("sku", "mean_repair_cost"), "sku")
        .join(products.select("sku", "category"), "sku")
        .withColumn(
            "margin",
            F.col("refurbished_median") - F.col("buy_median") - F.col("mean_repair_cost"),
        )
        .filter(F.col("margin").isNotNull() & (F.col("margin") > 0))
    )
    ranked = rank_within(rows, ["category"], [F.col("margin").desc(), F.col("sku").asc()], k)
    return ranked.select(
        "category",
        "rank",
        "sku",
        F.col("refurbished_median").cast("double"),
        F.col("buy_median").cast("double"),
        F.col("mean_repair_cost").cast("double"),
        F.col("margin").cast("double"),
    )


def weighted_score(terms: dict[str, F.Column], weights: dict[str, float]) -> tuple[F.Column, F.Column]:
    """100 x weighted mean of the non-null terms, and the number of terms used."""
    num = F.lit(0.0)
    den = F.lit(0.0)
    used = F.lit(0)
    for name, term in terms.items():
        w = float(weights.get(name, 1.0))
        num = num + F.when(term.isNotNull(), term * F.lit(w)).otherwise(F.lit(0.0))
        den = den + F.when(term.isNotNull(), F.lit(w)).otherwise(F.lit(0.0))
        used = used + F.when(term.isNotNull(), F.lit(1)).otherwise(F.lit(0))
    score = F.when(den > 0, F.lit(100.0) * num / F.nullif(den, F.lit(0.0)))
    return score, used.cast("int")


def circularity_score_products(
    products: DataFrame,
    priced: DataFrame,
    bom_summary: DataFrame,
    warranty: DataFrame,
    weights: dict[str, float] | None = None,
) -> DataFrame:
    """A 0-100 circularity score per catalogue SKU from resale, reuse and refurbishment terms.

    resale: median price of the SKU's open-box, refurbished and used listings
    over list price, capped at 1; reuse: reusable cost over BOM cost;
    refurbishment: repair rate.  A missing term drops out and the weights are
    renormalised; the score is null when no term is present.
    """
    weights = {**DEFAULT_WEIGHTS, **(weights or {})}
    listing_stats = priced.groupBy("sku").agg(
        F.count(F.lit(1)).alias("listing_count"),
        exact_median(
            F.when(F.col("condition_grade").isin(*RESALE_GRADES), F.col("price_amount"))
        ).alias("resale_median"),
    )
    joined = (
        products.select("sku", "list_price")
        .join(listing_stats, "sku", "left")
        .join(bom_summary.select("sku", "bom_cost", "reusable_cost"), "sku", "left")
        .join(warranty.select("sku", "claims", "repair_rate"), "sku", "left")
    )
    ratio = safe_ratio(F.col("resale_median"), F.col("list_price"))
    resale = F.when(ratio.isNotNull(), F.least(ratio, F.lit(1.0)))
    reuse = safe_ratio(F.col("reusable_cost"), F.col("bom_cost"))
    refurb = F.col("repair_rate").cast("double")
    score, used = weighted_score({"resale": resale, "reuse": reuse, "refurbishment": refurb}, weights)
    return joined.select(
        "sku",
        resale.alias("resale_term"),
        reuse.alias("reuse_term"),
        refurb.alias("refurbishment_term"),
        used.alias("terms_used"),
        score.alias("circularity_score"),
        F.coalesce("listing_count", F.lit(0)).cast("bigint").alias("listing_count"),
        F.coalesce("claims", F.lit(0)).cast("bigint").alias("claim_count"),
    )


def circularity_score_components(
    components: DataFrame,
    products: DataFrame,
    bom: DataFrame,
    claims: DataFrame,
    product_scores: DataFrame,
    weights: dict[str, float] | None = None,
) -> DataFrame:
    """A 0-100 circularity score per component.

    resale: mean resale term of the catalogue SKUs that use it; reuse: its
    reusable BOM cost over its costed BOM cost; refurbishment: repaired valid
    claims naming it over its valid claims.
    """
    weights = {**DEFAULT_WEIGHTS, **(weights or {})}
    rows = distinct_bom(bom, products)
    line_cost = F.col("quantity") * F.col("unit_cost")
    bom_stats = rows.join(product_scores.select("sku", "resale_term"), "sku", "left").groupBy(
        "component_id"
    ).agg(
        F.count_distinct("sku").alias("sku_count"),
        F.avg("resale_term").alias("resale_term"),
        F.sum(F.when(F.col("reusable") == F.lit(True), line_cost)).alias("reusable_cost"),
        F.sum(line_cost).alias("costed"),
    )
    claim_stats = (
        valid_claims(claims)
        .filter(F.col("component_id").isNotNull())
        .groupBy("component_id")
        .agg(F.count(F.lit(1)).alias("claim_count"), count_where(F.col("repaired")).alias("repaired"))
    )
    joined = (
        components.select("component_id")
        .join(bom_stats, "component_id", "left")
        .join(claim_stats, "component_id", "left")
    )
    resale = F.col("resale_term").cast("double")
    reuse = F.when(
        F.col("costed").isNotNull() & (F.col("costed") != 0),
        F.coalesce(F.col("reusable_cost"), F.lit(0)).cast("double") / F.col("costed").cast("double"),
    )
    claims_col = F.coalesce("claim_count", F.lit(0)).cast("bigint")
    refurb = safe_ratio(F.col("repaired"), claims_col)
    score, used = weighted_score({"resale": resale, "reuse": reuse, "refurbishment": refurb}, weights)
    return joined.select(
        "component_id",
        resale.alias("resale_term"),
        reuse.alias("reuse_term"),
        refurb.alias("refurbishment_term"),
        used.alias("terms_used"),
        score.alias("circularity_score"),
        F.coalesce("sku_count", F.lit(0)).cast("bigint").alias("sku_count"),
        claims_col.alias("claim_count"),
    )


def lifecycle_rollup(scores: DataFrame, products: DataFrame) -> DataFrame:
    """Products, listings, claims and mean score by category, brand and SKU with subtotals.

    ``level`` is the grouping id: 0 per SKU, 1 per category and brand, 3 per
    category, 7 for the grand total, so a subtotal is never confused with a
    null key.
    """
    rows = scores.join(products.select("sku", "category", "brand"), "sku")
    return rows.rollup("category", "brand", "sku").agg(
        F.grouping_id().cast("int").alias("level"),
        F.count(F.lit(1)).alias("products"),
        F.sum("listing_count").cast("bigint").alias("listings"),
        F.sum("claim_count").cast("bigint").alias("claims"),
        F.avg("circularity_score").alias("mean_score"),
    ).select("category", "brand", "sku", "level", "products", "listings", "claims", "mean_score")


def brand_circularity_ranking(scores: DataFrame, products: DataFrame) -> DataFrame:
    """Brands ranked by the mean circularity score of their products (nulls last, then brand)."""
    per_brand = (
        products.select("sku", "brand")
        .join(scores.select("sku", "circularity_score"), "sku", "left")
        .groupBy("brand")
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.count("circularity_score").alias("scored_products"),
            F.avg("circularity_score").alias("mean_score"),
        )
    )
    from pyspark.sql import Window

    w = Window.orderBy(F.col("mean_score").desc_nulls_last(), F.col("brand").asc())
    return per_brand.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "brand",
        F.col("products").cast("bigint"),
        F.col("scored_products").cast("bigint"),
        "mean_score",
    )


def market_summary(listings: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Listings, distinct sellers and min, median, mean and max asking price per group.

    Groups by ``by`` (search term and condition grade by default) and always
    by currency, since prices are never converted.
    """
    keys = list(by or ["search_category", "condition_grade"]) + ["currency"]
    return listings.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("seller").cast("bigint").alias("sellers"),
        F.min("price_amount").alias("min_price"),
        exact_median(F.col("price_amount")).alias("median_price"),
        F.avg("price_amount").cast("double").alias("mean_price"),
        F.max("price_amount").alias("max_price"),
    )


def circularity_score(
    products: DataFrame,
    priced: DataFrame,
    bom: DataFrame,
    claims: DataFrame,
    weights: dict[str, float] | None = None,
    level: str = "product",
    components: DataFrame | None = None,
) -> DataFrame:
    """The circularity score per product (``level="product"``) or per component."""
    scores = circularity_score_products(
        products, priced, join_bom(products, bom), join_warranty(products, claims), weights
    )
    if level == "product":
        return scores
    if level == "component":
        if components is None:
            raise ValueError("component scores need the components table")
        return circularity_score_components(components, products, bom, claims, scores, weights)
    raise ValueError(f"unknown level {level!r}; use 'product' or 'component'")
