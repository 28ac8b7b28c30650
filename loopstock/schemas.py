"""Schemas of the inputs and layer tables.

Field order matters where a feed is written or read positionally (CSV), so
every list here is in the order rows are emitted by the crawler or the page
extractor.
"""

from pyspark.sql import types as T

# Flat listing emitted by the search crawler, all text as scraped.
RAW_LISTING_FIELDS = [
    "search_category",
    "product_title",
    "price",
    "currency",
    "condition",
    "seller",
    "location",
    "listing_url",
    "scraped_at",
]

RAW_LISTING = T.StructType([T.StructField(n, T.StringType(), True) for n in RAW_LISTING_FIELDS])

CORRUPT_COLUMN = "_corrupt_record"

# Raw listing feed as read from JSON: the nine fields plus the corrupt-record slot.
RAW_LISTING_FEED = T.StructType(
    RAW_LISTING.fields + [T.StructField(CORRUPT_COLUMN, T.StringType(), True)]
)

# Listing extracted from a marketplace page (one element per field).
PAGE_LISTING_FIELDS = [
    "listing_id",
    "product_title",
    "brand",
    "model",
    "category",
    "condition",
    "price",
    "currency",
    "seller",
    "location",
    "description",
]

# Union of crawler and page listing fields, in the shared listing shape.
CONFORMED_LISTING_FIELDS = [
    "origin",
    "listing_id",
    "search_category",
    "product_title",
    "brand",
    "model",
    "category",
    "condition",
    "price",
    "currency",
    "seller",
    "location",
    "description",
    "listing_url",
    "scraped_at",
]

# The parts of a search API response body that the flattener reads.
SEARCH_ITEM = T.StructType(
    [
        T.StructField("itemId", T.StringType(), True),
        T.StructField("title", T.StringType(), True),
        T.StructField(
            "price",
            T.StructType(
                [
                    T.StructField("value", T.StringType(), True),
                    T.StructField("currency", T.StringType(), True),
                ]
            ),
            True,
        ),
        T.StructField("condition", T.StringType(), True),
        T.StructField(
            "seller",
            T.StructType(
                [
                    T.StructField("username", T.StringType(), True),
                    T.StructField("feedbackPercentage", T.StringType(), True),
                    T.StructField("feedbackScore", T.StringType(), True),
                ]
            ),
            True,
        ),
        T.StructField("itemLocation", T.StructType([T.StructField("city", T.StringType(), True)]), True),
        T.StructField("itemWebUrl", T.StringType(), True),
    ]
)

WARRANTY_CLAIM = T.StructType(
    [
        T.StructField("claim_id", T.LongType(), True),
        T.StructField("sku", T.StringType(), True),
        T.StructField("component_id", T.StringType(), True),
        T.StructField("serial_no", T.StringType(), True),
        T.StructField("sold_on", T.DateType(), True),
        T.StructField("claimed_on", T.DateType(), True),
        T.StructField("repair_cost", T.DecimalType(12, 2), True),
        T.StructField("repaired", T.BooleanType(), True),
        T.StructField("filed_at", T.TimestampType(), True),
    ]
)

MONEY = T.DecimalType(12, 2)
MONEY_SUM = T.DecimalType(22, 2)
