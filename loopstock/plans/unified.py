"""One Silver market table from everything that was scraped: crawler feed, API responses and marketplace pages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopstock.functions.time import utc_text
from loopstock.operators import cleaning, matching
from loopstock.plans import layers
from loopstock.plans.inputs import Inputs
from loopstock.schemas import RAW_LISTING_FIELDS
from loopstock.session import run_folder
from loopstock.sources import pages, responses

SEARCH, PAGES = "search", "pages"


def market_rows(i: Inputs) -> DataFrame:
    """Raw listing rows of all sources in one shape, with the ``market`` that they come from.

    The feed and the API responses show the same market, so a listing in both
    is one listing.  On pages the listing's id takes the place of its URL.
    """
    shown = pages.extract_html_listings(i.table("listing_pages"))
    sources = [
        (SEARCH, i.raw_listings),
        (SEARCH, responses.flatten_responses(i.table("search_responses"))),
        (PAGES, shown.withColumns({"search_category": F.lit(None).cast("string"), "listing_url": F.col("listing_id"), "scraped_at": utc_text(F.col("fetched_at"))})),
    ]
    return reduce(DataFrame.unionByName, [rows.select(F.lit(market).alias("market"), *RAW_LISTING_FIELDS) for market, rows in sources])


def unify_market_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write ``silver.market`` and ``silver.market_rejects``; return the market table.

    It has each valid listing of a market once, as last scraped, with the
    catalogue SKU that its title names.
    """
    i = Inputs(spark, tables_dir)
    root = run_folder(spark, "market")
    validated = cleaning.prepare_listings(market_rows(i), keep=["market"])
    valid = F.col("reject_reason").isNull()
    layers.write_table(validated.filter(~valid), "silver.market_rejects", root)
    # Parsed pages and responses are read again from this table, not parsed again, by the two steps that follow.
    newest = layers.write_table(cleaning.latest_listings(validated.filter(valid), ("market",)), "silver.market_unmatched", root)
    found = newest.join(matching.resolve_titles(newest, i.products), "product_title", "left").select(
        "market",
        "listing_key",
        "product_title",
        "price_amount",
        "currency",
        "condition_grade",
        "seller",
        "location",
        "scraped_at",
        "sku",
        F.coalesce("ambiguous", F.lit(False)).alias("ambiguous"),
    )
    return layers.write_table(found, "silver.market", root)
