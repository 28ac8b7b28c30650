"""The circularity score as it stood at the end of each month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loopstock.functions.stats import count_where, safe_ratio
from loopstock.operators import cleaning, matching
from loopstock.operators.lifecycle import DEFAULT_WEIGHTS, RESALE_GRADES, weighted_score

WEIGHTED_MEDIAN = "percentile(price_amount, 0.5, n)"


def month_of(day: Column) -> Column:
    return F.trunc(day, "month")


def monthly_states(valid: DataFrame) -> DataFrame:
    """For each listing and month with a scrape, the row that was newest at the month's end, and when the next one replaced it.

    ``valid`` holds valid rows with ``listing_key`` and a scrape time.  The row
    stands from ``month`` until the month before ``until``; null means that it
    still stands.
    """
    order = cleaning.latest_order_key(valid.columns)
    newest = valid.groupBy("listing_key", month_of(F.to_date("scraped_at")).alias("month")).agg(
        F.min_by(F.struct("product_title", "price_amount", "currency", "condition_grade"), order).alias("row")
    )
    following = F.lead("month").over(Window.partitionBy("listing_key").orderBy("month"))
    return newest.select("listing_key", "month", following.alias("until"), "row.*")


def circularity_trend(
    valid: DataFrame,
    products: DataFrame,
    bom_summary: DataFrame,
    claims: DataFrame,
    currency: str = "USD",
    weights: dict[str, float] | None = None,
) -> DataFrame:
    """Products, scored products and mean score per month and category, from what had happened by the month's end.

    ``valid`` holds valid listing rows, ``bom_summary`` one row per SKU and
    ``claims`` valid claims.  Months are those with a scrape.  Each state of a
    listing counts in every month in which it was the newest, so all months
    come from one pass; equal prices of a product are added up before they are
    laid out over the months.
    """
    spark = products.sparkSession
    dated = valid.filter(F.col("scraped_at").isNotNull())
    months: list[dt.date] = sorted(r[0] for r in dated.select(month_of(F.to_date("scraped_at"))).distinct().collect())
    if not months:
        return spark.createDataFrame([], "month date, category string, products bigint, scored_products bigint, mean_score double")
    calendar = F.array(*map(F.lit, months))

    states = monthly_states(dated)
    named = matching.resolve_titles(states, products).filter(F.col("sku").isNotNull() & ~F.col("ambiguous"))
    resale = (
        states.filter((F.col("currency") == currency) & F.col("condition_grade").isin(*RESALE_GRADES))
        .join(named.select("product_title", "sku"), "product_title")
        .groupBy("sku", "price_amount", "month", "until")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    standing = F.filter(calendar, lambda m: (m >= F.col("month")) & (F.col("until").isNull() | (m < F.col("until"))))
    prices = (
        resale.select("sku", "price_amount", "n", F.explode(standing).alias("month"))
        .groupBy("sku", "month")
        .agg(F.expr(WEIGHTED_MEDIAN).alias("resale_median"))
    )

    per_month = claims.groupBy("sku", month_of(F.col("claimed_on")).alias("claim_month")).agg(
        F.count(F.lit(1)).alias("claims"), count_where(F.col("repaired")).alias("repaired")
    )
    repairs = (
        per_month.select("sku", "claims", "repaired", F.explode(F.filter(calendar, lambda m: m >= F.col("claim_month"))).alias("month"))
        .groupBy("sku", "month")
        .agg(F.sum("claims").alias("claims"), F.sum("repaired").alias("repaired"))
    )

    launched = products.select(
        "sku", "category", "list_price", F.explode(F.filter(calendar, lambda m: F.last_day(m) >= F.col("launched_on"))).alias("month")
    )
    ratio = safe_ratio(F.col("resale_median"), F.col("list_price"))
    terms = {
        "resale": F.when(ratio.isNotNull(), F.least(ratio, F.lit(1.0))),
        "reuse": safe_ratio(F.col("reusable_cost"), F.col("bom_cost")),
        "refurbishment": safe_ratio(F.col("repaired"), F.col("claims")),
    }
    score, _ = weighted_score(terms, {**DEFAULT_WEIGHTS, **(weights or {})})
    return (
        launched.join(prices, ["sku", "month"], "left")
        .join(repairs, ["sku", "month"], "left")
        .join(bom_summary.select("sku", "bom_cost", "reusable_cost"), "sku", "left")
        .select("month", "category", score.alias("score"))
        .groupBy("month", "category")
        .agg(F.count(F.lit(1)).alias("products"), F.count("score").alias("scored_products"), F.avg("score").alias("mean_score"))
    )
