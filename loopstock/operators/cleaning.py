"""Bronze to Silver: clean, grade, validate and deduplicate listings.

The order is fixed: :func:`clean_listings`, :func:`grade_condition`,
:func:`validate_listings`, then :func:`latest_listings` on the valid rows.
All steps are narrow except the last, which is one aggregation keyed by
``listing_key`` with map-side combining, so a listing scraped many times is
reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopstock.functions import text
from loopstock.functions.time import ntz_epoch_seconds
from loopstock.schemas import CORRUPT_COLUMN, RAW_LISTING_FIELDS

CLEAN_COLUMNS = [
    "search_category",
    "product_title",
    "price",
    "price_amount",
    "currency",
    "condition",
    "seller",
    "location",
    "listing_url",
    "scraped_at",
]

GRADED_COLUMNS = [
    "search_category",
    "product_title",
    "price",
    "price_amount",
    "currency",
    "condition",
    "condition_grade",
    "seller",
    "location",
    "listing_url",
    "scraped_at",
]

VALIDATED_COLUMNS = GRADED_COLUMNS + ["reject_reason"]

SILVER_COLUMNS = [
    "listing_key",
    "search_category",
    "product_title",
    "price_amount",
    "currency",
    "condition",
    "condition_grade",
    "seller",
    "location",
    "listing_url",
    "scraped_at",
]

REJECT_REASONS = ["corrupt", "missing_url", "missing_title", "bad_price", "missing_currency"]


def clean_listings(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Normalise raw listing text and type price and scrape time, keeping every row.

    Every text column loses leading and trailing space, tab, CR and LF, and an
    empty result becomes null; currency is also upper-cased.  ``price`` keeps
    the trimmed text, ``price_amount`` is its parsed amount, and ``scraped_at``
    becomes TIMESTAMP_NTZ when it is a valid ``yyyy-MM-dd HH:mm:ss`` text.
    Extra columns named in ``keep`` (and ``_corrupt_record`` when present) are
    carried through unchanged.
    """
    c = {n: text.clean_text(F.col(n)) for n in RAW_LISTING_FIELDS}
    extra = list(keep or [])
    if CORRUPT_COLUMN in raw.columns and CORRUPT_COLUMN not in extra:
        extra.append(CORRUPT_COLUMN)
    return raw.select(
        c["search_category"].alias("search_category"),
        c["product_title"].alias("product_title"),
        c["price"].alias("price"),
        text.parse_price(c["price"]).alias("price_amount"),
        F.upper(c["currency"]).alias("currency"),
        c["condition"].alias("condition"),
        c["seller"].alias("seller"),
        c["location"].alias("location"),
        c["listing_url"].alias("listing_url"),
        text.parse_scrape_time(c["scraped_at"]).alias("scraped_at"),
        *[F.col(n) for n in extra],
    )


def grade_condition(cleaned: DataFrame) -> DataFrame:
    """Add ``condition_grade`` (new, open_box, refurbished, used, for_parts, unknown)."""
    extra = [n for n in cleaned.columns if n not in CLEAN_COLUMNS]
    return cleaned.select(
        *[F.col(n) for n in CLEAN_COLUMNS[:6]],
        text.condition_grade(F.col("condition")).alias("condition_grade"),
        *[F.col(n) for n in CLEAN_COLUMNS[6:]],
        *[F.col(n) for n in extra],
    )


def reject_reason() -> F.Column:
    """The first validation rule a graded row breaks, or null."""
    return (
        F.when(F.col(CORRUPT_COLUMN).isNotNull(), F.lit("corrupt"))
        .when(F.col("listing_url").isNull(), F.lit("missing_url"))
        .when(F.col("product_title").isNull(), F.lit("missing_title"))
        .when(F.col("price_amount").isNull() | (F.col("price_amount") <= 0), F.lit("bad_price"))
        .when(F.col("currency").isNull(), F.lit("missing_currency"))
    )


def validate_listings(graded: DataFrame) -> DataFrame:
    """Add ``reject_reason``; rows where it is null may enter Silver.

    ``corrupt`` applies only to feed input, which carries ``_corrupt_record``.
    A null scrape time or an unknown grade does not reject a row.
    """
    df = graded
    if CORRUPT_COLUMN not in df.columns:
        df = df.withColumn(CORRUPT_COLUMN, F.lit(None).cast("string"))
    extra = [n for n in graded.columns if n not in GRADED_COLUMNS and n != CORRUPT_COLUMN]
    return df.select(
        *[F.col(n) for n in GRADED_COLUMNS], reject_reason().alias("reject_reason"), *extra
    )


def prepare_listings(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Clean, grade and validate raw rows in one narrow projection."""
    return validate_listings(grade_condition(clean_listings(raw, keep)))


# Columns compared after scraped_at and listing_url, in column order.
TIE_BREAK_COLUMNS = [
    "search_category",
    "product_title",
    "price",
    "price_amount",
    "currency",
    "condition",
    "condition_grade",
    "seller",
    "location",
]


def latest_order_key(columns: list[str]) -> F.Column:
    """Sort key of the newest-scrape rule: smaller means preferred.

    Latest ``scraped_at`` first (null counts as oldest), then the smallest
    ``listing_url``, then the smallest remaining columns in column order
    (nulls smallest), so identical repeats collapse to one row.  The time is
    negated as whole seconds since the epoch taken from its date and clock
    fields, so no time zone is involved.
    """
    ts = F.col("scraped_at")
    rest = [n for n in TIE_BREAK_COLUMNS if n in columns]
    return F.struct(
        ts.isNull().alias("k0"),
        (-ntz_epoch_seconds(ts)).alias("k1"),
        F.col("listing_url").alias("k2"),
        *[F.col(n).alias(f"k{i + 3}") for i, n in enumerate(rest)],
    )


def latest_listings(valid: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``listing_key``: the newest scrape among valid rows.

    Equal keys in different values of the columns ``within`` stay apart.
    ``valid`` holds validated rows with a null ``reject_reason``.  The choice is
    a ``min_by`` over :func:`latest_order_key`, an aggregate that Spark combines
    on the map side before shuffling by ``listing_key``.
    """
    keyed = valid.withColumn("listing_key", text.listing_key(F.col("listing_url")))
    payload = F.struct(*[F.col(n) for n in SILVER_COLUMNS[1:]])
    best = keyed.groupBy(*within, "listing_key").agg(
        F.min_by(payload, latest_order_key(keyed.columns)).alias("row")
    )
    return best.select(*within, "listing_key", *[F.col(f"row.{n}").alias(n) for n in SILVER_COLUMNS[1:]])


def silver_listings(raw: DataFrame) -> DataFrame:
    """Raw rows to Silver listings: clean, grade, validate, keep the newest scrape."""
    validated = prepare_listings(raw)
    return latest_listings(validated.filter(F.col("reject_reason").isNull()))


def tokenize_titles(silver: DataFrame) -> DataFrame:
    """``title_norm`` and its distinct tokens in first-appearance order, per listing."""
    title = F.col("product_title")
    return silver.select(
        "listing_key",
        F.coalesce(text.normalise_title(title), F.lit("")).alias("title_norm"),
        F.coalesce(text.distinct_tokens(title), F.array().cast("array<string>")).alias("tokens"),
    )
