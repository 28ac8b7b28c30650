"""Stored search API responses to flat raw listings.

The crawler's per-response parsing is re-aimed at a table of stored bodies:
every body is parsed once into a variant, from which only the declared fields
are read, ``explode`` yields one row per returned item, and a projection picks
the listing fields.  All of it is one narrow stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loopstock.functions.text import form_encode
from loopstock.functions.time import utc_text
from loopstock.schemas import SEARCH_ITEM

DEFAULT_SEARCH_URL = "https://api.resale.example/buy/browse/v1/item_summary/search"


def search_requests(terms: DataFrame, base_url: str = DEFAULT_SEARCH_URL, limit: int = 50) -> DataFrame:
    """One request per search term row: URL with the form-encoded term and page size.

    Nothing is sent; the term is encoded as stored (not trimmed, case kept).
    """
    url = F.concat(
        F.lit(base_url + "?q="),
        form_encode(F.col("search_category")),
        F.lit(f"&limit={int(limit)}"),
    )
    return terms.select("search_category", "marketplace_id", url.alias("request_url"))


def _read_fields(value: Column, fields: T.StructType, path: str = "$") -> Column:
    """The declared text fields of a variant; a missing field or one inside an off-type value is null."""
    return F.struct(
        *[
            (
                _read_fields(value, f.dataType, f"{path}.{f.name}")
                if isinstance(f.dataType, T.StructType)
                else F.try_variant_get(value, f"{path}.{f.name}", "string")
            ).alias(f.name)
            for f in fields
        ]
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Decode each body; adds ``parsed`` (struct) and ``parseable`` (body is a JSON object).

    A body that is not JSON, is truncated, goes on after its end, or is JSON
    but not an object is not parseable.  A value of an unexpected type costs
    only its own field: ``itemSummaries`` is null unless it is an array, and
    its elements are null unless objects.  Variants take no object that repeats
    a key, so such a body is read by its schema; the last value of a key counts.
    """
    # The parser stops at the end of the first value; a mark behind the body shows that nothing else followed.
    end = "end of body"
    whole = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(f', "{end}"]')))
    is_object = F.ltrim(F.col("body"), F.lit(" \t\r\n")).startswith("{")
    items = F.transform(
        F.try_variant_get("_whole", "$[0].itemSummaries", "array<variant>"),
        lambda item: F.when(
            F.try_variant_get(item, "$", "map<string,variant>").isNotNull(), _read_fields(item, SEARCH_ITEM)
        ),
    )
    ended = F.try_variant_get("_whole", "$[1]", "string").eqNullSafe(F.lit(end))
    repeats_key = F.col("_whole").isNull() & (F.json_array_length(F.concat(F.lit("["), F.col("body"), F.lit(f', "{end}"]'))) == 2)
    by_schema = F.from_json("body", T.StructType([T.StructField("itemSummaries", T.ArrayType(SEARCH_ITEM))]))
    found = F.when(repeats_key, by_schema["itemSummaries"]).otherwise(items)
    return (
        responses.withColumn("_whole", whole)
        .withColumns(
            {
                "parsed": F.struct(found.alias("itemSummaries")),
                "parseable": F.coalesce(is_object & (ended | repeats_key), F.lit(False)),
            }
        )
        .drop("_whole")
    )


def explode_items(parsed: DataFrame) -> DataFrame:
    """One row per non-null element of ``itemSummaries`` of a parseable body.

    A missing, null or empty array gives no rows; a null element is skipped
    and later elements are kept.  Response columns are carried along.
    """
    keep = [c for c in parsed.columns if c not in ("parsed", "parseable", "body")]
    return (
        parsed.filter(F.col("parseable"))
        .select(*keep, F.explode("parsed.itemSummaries").alias("item"))
        .filter(F.col("item").isNotNull())
    )


def project_listings(items: DataFrame) -> DataFrame:
    """Pick and rename the listing fields of each item; a missing key gives null."""
    keep = [c for c in items.columns if c != "item"]
    return items.select(
        *keep,
        F.col("item.title").alias("product_title"),
        F.col("item.price.value").alias("price"),
        F.col("item.price.currency").alias("currency"),
        F.col("item.condition").alias("condition"),
        F.col("item.seller.username").alias("seller"),
        F.col("item.itemLocation.city").alias("location"),
        F.col("item.itemWebUrl").alias("listing_url"),
    )


def tag_search_category(items: DataFrame, term_col: str = "search_category") -> DataFrame:
    """Label each item with the search term of the request that returned it."""
    return items.withColumn("search_category", F.col(term_col))


def stamp_scraped_at(df: DataFrame, at: F.Column | None = None) -> DataFrame:
    """Add ``scraped_at`` as ``yyyy-MM-dd HH:mm:ss`` UTC text.

    Pass the response's fetch time so replays repeat; the default is the
    query's current time.
    """
    ts = at if at is not None else F.current_timestamp()
    return df.withColumn("scraped_at", utc_text(ts))


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Raw listing rows of every parseable stored response, one per returned item.

    ``search_category`` is the request's term, ``scraped_at`` the fetch time in
    UTC.  Nothing is trimmed, cast or deduplicated.
    """
    items = tag_search_category(explode_items(parse_responses(responses)))
    flat = project_listings(items)
    flat = stamp_scraped_at(flat, F.col("fetched_at"))
    return flat.select(
        "response_id",
        "search_category",
        "product_title",
        "price",
        "currency",
        "condition",
        "seller",
        "location",
        "listing_url",
        "scraped_at",
    )


def quarantined_responses(responses: DataFrame) -> DataFrame:
    """Responses whose body is not a JSON object: ``response_id``, ``http_status``, ``body``."""
    return (
        parse_responses(responses)
        .filter(~F.col("parseable"))
        .select("response_id", "search_category", "http_status", "fetched_at", "body")
    )


def response_items(responses: DataFrame) -> DataFrame:
    """Every item of parseable bodies with its seller feedback and ids (for seller profiles)."""
    items = explode_items(parse_responses(responses))
    return items.select(
        "response_id",
        "search_category",
        "fetched_at",
        F.col("item.itemId").alias("item_id"),
        F.col("item.itemWebUrl").alias("listing_url"),
        F.col("item.seller.username").alias("seller"),
        F.col("item.seller.feedbackPercentage").alias("feedback_percentage"),
        F.col("item.seller.feedbackScore").alias("feedback_score"),
    )
