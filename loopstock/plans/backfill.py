"""Daily crawl feeds in a Bronze table where a day that is delivered again replaces only itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopstock.functions import text
from loopstock.schemas import RAW_LISTING, RAW_LISTING_FIELDS
from loopstock.sources import catalog
from loopstock.sources.pages import tag_lineage


def read_feeds(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the JSON Lines feeds anywhere under ``path``, with the ``crawl_date`` of its scrape time."""
    feed = spark.read.schema(RAW_LISTING).option("recursiveFileLookup", "true").json(path)
    crawled = F.to_date(text.parse_scrape_time(text.clean_text(F.col("scraped_at"))))
    return feed.select(*RAW_LISTING_FIELDS, crawled.alias("crawl_date"))


def load_days(
    spark: SparkSession,
    path: str,
    name: str,
    location: str,
    source: str = "marketplace_api",
    format: str = "parquet",
    ingested_at=None,
) -> None:
    """Load the feeds under ``path`` into Bronze table ``name``, replacing the days that they hold.

    Other days keep their rows and their ``ingested_at``, which is one value
    for each load.  Records without a scrape time are a day of their own.
    ``name`` may have one, two or three parts.
    """
    catalog.ensure_namespace_beside(spark, name, location)
    catalog.replace_partitions(tag_lineage(read_feeds(spark, path), source, ingested_at), name, location, "crawl_date", format)


def report_days(spark: SparkSession, path: str, name: str, report: str, location: str, format: str = "parquet") -> catalog.LoadReport:
    """Write table ``report`` with the records of each day in the feeds and in table ``name``, both counted now."""
    table = catalog.read_table(spark, name)
    delivered = read_feeds(spark, path).groupBy("crawl_date").agg(F.count(F.lit(1)).alias("feed_rows"))
    stored = table.groupBy(F.col("crawl_date").alias("day")).agg(F.count(F.lit(1)).alias("table_rows"))
    both = delivered.join(stored, F.col("crawl_date").eqNullSafe(F.col("day")), "full").select(
        F.coalesce("crawl_date", "day").alias("crawl_date"), *[F.coalesce(n, F.lit(0)).alias(n) for n in ("feed_rows", "table_rows")]
    )
    catalog.ensure_namespace_beside(spark, report, location)
    catalog.overwrite_table(both, report, location, format)
    days = catalog.read_table(spark, report)
    sums = days.agg(F.sum("feed_rows"), F.sum("table_rows")).first()
    newest = catalog.preview(table, 10, [F.col("scraped_at").desc_nulls_last(), "listing_url"])
    return catalog.LoadReport(days, sums[0] or 0, sums[1] or 0, newest)
