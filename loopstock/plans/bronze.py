"""Bronze jobs: search requests, response flattening, page extraction and feed loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopstock.plans import layers
from loopstock.plans.inputs import Inputs
from loopstock.schemas import CONFORMED_LISTING_FIELDS, RAW_LISTING_FIELDS
from loopstock.session import run_folder
from loopstock.sources import catalog, feeds, pages, responses


def search_requests(
    spark: SparkSession,
    tables_dir: str,
    base_url: str = responses.DEFAULT_SEARCH_URL,
    limit: int = 50,
) -> DataFrame:
    """The search API request of every configured term and marketplace; nothing is sent."""
    return responses.search_requests(Inputs(spark, tables_dir).table("search_terms"), base_url, limit)


def flatten_search_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten stored responses into raw listing rows and write them as a JSON Lines feed.

    Unparseable bodies go to a quarantine table with their id and status.
    The feed is read back and must hold exactly the flattened rows; the
    returned frame reads the written feed.
    """
    stored = Inputs(spark, tables_dir).table("search_responses")
    root = run_folder(spark, "responses")
    flat = responses.flatten_responses(stored)
    catalog.ensure_namespace(spark, "bronze", f"{root}/bronze.db")
    catalog.overwrite_table(
        responses.quarantined_responses(stored), "bronze.response_quarantine", f"{root}/bronze/response_quarantine"
    )
    feed_path = f"{root}/feed"
    feeds.write_json_feed(flat, feed_path)
    schema = flat.schema
    back = feeds.read_json_feed(spark, feed_path, multiline=False, schema=schema)
    if back.exceptAll(flat).limit(1).count() or flat.exceptAll(back).limit(1).count():
        raise RuntimeError("the JSON Lines feed does not read back to the flattened rows")
    return back


def ingest_marketplace_pages(spark: SparkSession, tables_dir: str, source: str = "mock_marketplace") -> DataFrame:
    """Extract listings from stored pages into ``bronze.marketplace_listings``; return the table."""
    stored = Inputs(spark, tables_dir).table("listing_pages")
    rows = pages.tag_lineage(pages.extract_html_listings(stored), source)
    root = run_folder(spark, "pages")
    report = catalog.load_snapshot(rows, "bronze.marketplace_listings", f"{root}/bronze/marketplace_listings")
    if not report.consistent:
        raise RuntimeError(f"marketplace load counted {report.rows_before} rows before and {report.rows_after} after")
    return report.table


def ingest_csv_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write raw listings as a CSV feed, read it back with an explicit schema and load Bronze CSV."""
    raw = Inputs(spark, tables_dir).raw_listings.select(*RAW_LISTING_FIELDS)
    root = run_folder(spark, "csv")
    feed_path = f"{root}/feed"
    feeds.write_csv_feed(raw, feed_path)
    back = feeds.read_csv_feed(spark, feed_path)
    catalog.ensure_namespace(spark, "bronze", f"{root}/bronze.db")
    catalog.overwrite_table(back, "bronze.csv_listings", f"{root}/bronze/csv_listings")
    return catalog.read_table(spark, "bronze.csv_listings")


def conform_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawler rows and page-extracted listings in one shape (union of fields, by name)."""
    i = Inputs(spark, tables_dir)
    crawler = i.raw_listings.select(*RAW_LISTING_FIELDS).withColumn("origin", F.lit("crawler"))
    extracted = pages.extract_html_listings(i.table("listing_pages")).drop("page_id", "fetched_at")
    return conform(crawler, extracted.withColumn("origin", F.lit("pages")))


def conform(*frames: DataFrame) -> DataFrame:
    """Union frames by column name into the shared listing shape; absent fields are null."""
    out = None
    for df in frames:
        shaped = df.select(
            *[
                (F.col(c) if c in df.columns else F.lit(None)).cast("string").alias(c)
                for c in CONFORMED_LISTING_FIELDS
            ]
        )
        out = shaped if out is None else out.unionByName(shaped)
    return out


def ingest_bronze_listings(
    spark: SparkSession, feed_path: str, source: str = "marketplace_api", multiline: bool = True
) -> DataFrame:
    """Load a raw listing JSON feed into ``bronze.listings`` and verify the count; return the table."""
    report = layers.ingest_bronze(spark, feed_path, run_folder(spark, "bronze"), source, multiline)
    if not report.consistent:
        raise RuntimeError(f"Bronze load counted {report.rows_before} rows before and {report.rows_after} after")
    return report.table


def infer_feed_schema(spark: SparkSession, feed_path: str, multiline: bool = True) -> DataFrame:
    """The schema of a raw listing JSON feed, inferred over all records."""
    return feeds.infer_feed_schema(spark, feed_path, multiline)
