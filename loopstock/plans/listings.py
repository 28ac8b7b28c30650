"""Jobs over raw and Silver listings: cleaning steps, Silver build, data
quality and duplicate reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopstock.functions import text
from loopstock.operators import cleaning
from loopstock.plans import layers
from loopstock.plans.inputs import Inputs
from loopstock.schemas import RAW_LISTING_FIELDS
from loopstock.session import run_folder


def clean_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw listing row with trimmed text, upper-case currency, typed price and scrape time."""
    return cleaning.clean_listings(Inputs(spark, tables_dir).raw_listings)


def grade_condition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows with their condition grade."""
    return cleaning.grade_condition(cleaning.clean_listings(Inputs(spark, tables_dir).raw_listings))


def validate_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Graded rows with the first reject reason that applies, or null."""
    return Inputs(spark, tables_dir).validated


def latest_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest valid scrape of each listing (the Silver rows)."""
    return Inputs(spark, tables_dir).silver


def tokenize_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised title and distinct tokens of every Silver listing."""
    return cleaning.tokenize_titles(Inputs(spark, tables_dir).silver)


def build_silver_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write ``silver.listings`` and ``silver.rejects`` from the raw rows; return Silver.

    Raw listings are Bronze row for row.  The job checks that Silver,
    rejected and superseded rows sum to the Bronze rows.
    """
    report = layers.build_silver(spark, Inputs(spark, tables_dir).raw_listings, run_folder(spark, "silver"))
    if not report.balanced:
        raise RuntimeError(
            f"Silver {report.silver_rows} + rejected {report.rejected_rows} + superseded "
            f"{report.superseded_rows} != Bronze {report.bronze_rows}"
        )
    return report.silver


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per search term and validation outcome (``valid`` when nothing rejects the row)."""
    v = Inputs(spark, tables_dir).validated
    return v.groupBy(
        "search_category", F.coalesce("reject_reason", F.lit("valid")).alias("outcome")
    ).agg(F.count(F.lit(1)).alias("rows"))


def currency_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and positively priced rows per search term and cleaned currency (null is a group)."""
    c = cleaning.clean_listings(Inputs(spark, tables_dir).raw_listings)
    return c.groupBy("search_category", "currency").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("price_amount") > 0).cast("bigint").alias("priced_rows"),
    )


def bronze_listing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings per exact search term in Bronze, which holds the raw rows one for one."""
    raw = Inputs(spark, tables_dir).raw_listings
    return raw.groupBy("search_category").agg(F.count(F.lit(1)).alias("listings"))


def data_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw column: rows, nulls, blanks, distinct values and longest value.

    The nine columns are unpivoted into (column, value) pairs and counted per
    distinct pair first, so a frequent value is combined map-side; the second
    aggregation then sees one row per distinct value.
    """
    raw = Inputs(spark, tables_dir).raw_listings
    pairs = raw.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(n).alias("column_name"), F.col(n).cast("string").alias("value"))
                    for n in RAW_LISTING_FIELDS
                ]
            )
        ).alias("p")
    ).select("p.column_name", "p.value")
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    order = {n: i for i, n in enumerate(RAW_LISTING_FIELDS)}
    prof = per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("total_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("null_count"),
        F.sum(F.when(text.is_blank(F.col("value")), F.col("n")).otherwise(0)).cast("bigint").alias("blank_count"),
        F.count("value").cast("bigint").alias("distinct_count"),
        F.max(F.length("value")).cast("int").alias("max_length"),
    )
    pos = F.create_map(*[x for n, i in order.items() for x in (F.lit(n), F.lit(i))])
    return prof.select(
        "column_name", "total_rows", "null_count", "blank_count", "distinct_count", "max_length"
    ).orderBy(pos[F.col("column_name")])


def listing_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listing: scrapes, verbatim repeats, distinct terms and prices, first and last scrape.

    Rows are counted per distinct raw row first, combined map-side, so
    verbatim repeats collapse before the shuffle and that shuffle spreads by
    the whole row; the per-listing aggregate then sees one row per distinct
    scrape.
    """
    raw = Inputs(spark, tables_dir).raw_listings
    raw_cols = [F.col(n).alias(f"raw_{n}") for n in RAW_LISTING_FIELDS]
    cleaned = cleaning.clean_listings(raw.select("*", *raw_cols), keep=[f"raw_{n}" for n in RAW_LISTING_FIELDS])
    keyed = cleaned.filter(F.col("listing_url").isNotNull()).withColumn(
        "listing_key", text.listing_key(F.col("listing_url"))
    )
    per_row = keyed.groupBy(
        "listing_key", *[f"raw_{n}" for n in RAW_LISTING_FIELDS]
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.first("search_category").alias("search_category"),
        F.first("price_amount").alias("price_amount"),
        F.first("scraped_at").alias("scraped_at"),
    )
    return per_row.groupBy("listing_key").agg(
        F.sum("n").cast("bigint").alias("rows"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("exact_repeats"),
        F.count_distinct("search_category").cast("bigint").alias("distinct_terms"),
        F.count_distinct("price_amount").cast("bigint").alias("distinct_prices"),
        F.min("scraped_at").alias("first_scraped"),
        F.max("scraped_at").alias("last_scraped"),
    )


def preview_listings(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` Bronze rows by scrape text descending, then URL and the other columns.

    Planned as a per-task top-n and a merge; only ``n`` rows are then ranked.
    """
    from pyspark.sql import Window

    raw = Inputs(spark, tables_dir).raw_listings
    order = [F.col("scraped_at").desc_nulls_last(), F.col("listing_url").asc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in RAW_LISTING_FIELDS if c not in ("scraped_at", "listing_url")
    ]
    top = raw.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *RAW_LISTING_FIELDS)
