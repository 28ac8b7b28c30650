"""Structured Streaming jobs over feed files arriving in a folder.

Every job reads its folder with an explicit schema and keeps a checkpoint, so
a stop at any point followed by a restart neither loses nor repeats a row:

* append-only results use the file sink, whose commit log makes each file
  of output visible exactly once;
* results that change over time (counts, latest rows, matches) are written
  by ``foreachBatch`` into a folder per micro-batch id.  A micro-batch that is
  replayed after a failure overwrites its own folder; readers either take
  each key from the newest batch that wrote it (:func:`read_batch_log`) or
  add up per-batch partial results (:func:`read_hourly_counts`).

``trigger_once=True`` runs with ``availableNow``: everything that has arrived
is processed in bounded micro-batches and the query stops; otherwise it runs
continuously every ``interval``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loopstock.functions import text
from loopstock.operators import cleaning, matching
from loopstock.schemas import RAW_LISTING, WARRANTY_CLAIM


def _trigger(writer, trigger_once: bool, interval: str):
    if trigger_once:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval)


def read_listing_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw listing JSON Lines files arriving in ``source_dir``, read with the crawler schema."""
    reader = spark.readStream.schema(RAW_LISTING).option("mode", "PERMISSIVE")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.json(source_dir)


def batch_log_writer(path: str, extra=None):
    """A ``foreachBatch`` function writing each micro-batch to ``path/batch_id=<id>``.

    ``extra(batch_df, batch_id)`` may transform the batch first.  Overwriting
    the batch's own folder makes a replayed batch idempotent.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        out = extra(batch, batch_id) if extra else batch
        out.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def read_batch_log(spark: SparkSession, path: str, keys: list[str] | None) -> DataFrame:
    """Rows of a batch log; with ``keys``, each key's row from the newest batch that wrote it."""
    rows = spark.read.parquet(path)
    if not keys:
        return rows.drop("batch_id")
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return rows.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r", "batch_id")


def start_bronze_ingest(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint_path: str,
    source: str = "marketplace_api",
    trigger_once: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append each new feed file's records to a Bronze table, exactly once.

    ``ingested_at`` is the time of the micro-batch that added the row.
    """
    rows = read_listing_stream(spark, source_dir, max_files_per_trigger).select(
        *RAW_LISTING.fieldNames(),
        F.lit(source).alias("source"),
        F.current_timestamp().alias("ingested_at"),
    )
    writer = (
        rows.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    return _trigger(writer, trigger_once, interval).start()


def start_claims_ingest(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint_path: str,
    trigger_once: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append warranty claims to Silver, keeping each claim id once however late it is re-sent.

    De-duplication state holds one entry per claim id and lives in the
    checkpoint, so a re-sent claim is recognised across restarts.  No
    watermark is set: a claim is never dropped for arriving late.
    """
    reader = spark.readStream.schema(WARRANTY_CLAIM)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    claims = reader.parquet(source_dir).dropDuplicates(["claim_id"])
    writer = (
        claims.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    return _trigger(writer, trigger_once, interval).start()


def start_hourly_listing_counts(
    spark: SparkSession,
    source_dir: str,
    log_path: str,
    checkpoint_path: str,
    trigger_once: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Hourly scrape counts per search term, maintained as scrapes stream in.

    Event time is the cleaned ``scraped_at``; rows without it are left out.
    Each micro-batch counts its own rows per one-hour window and term and
    writes those partial counts under its batch id; :func:`read_hourly_counts`
    adds the partials up.  No window is ever closed, so a scrape that arrives
    however late is still counted, and no state grows in the stream itself.
    """
    cleaned = cleaning.clean_listings(read_listing_stream(spark, source_dir, max_files_per_trigger))
    timed = cleaned.filter(F.col("scraped_at").isNotNull()).select("search_category", "scraped_at")

    def partial_counts(batch: DataFrame, batch_id: int) -> DataFrame:
        # Built from its parts: truncation would pass through the session's time zone.
        start = F.expr(
            "make_timestamp_ntz(year(scraped_at), month(scraped_at), day(scraped_at), hour(scraped_at), 0, 0)"
        )
        return batch.groupBy(start.alias("window_start"), "search_category").agg(
            F.count(F.lit(1)).alias("scrapes")
        )

    writer = timed.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(
        batch_log_writer(log_path, partial_counts)
    )
    return _trigger(writer, trigger_once, interval).start()


def read_hourly_counts(spark: SparkSession, log_path: str) -> DataFrame:
    """Current hourly counts: the partial counts of every micro-batch added up."""
    return (
        spark.read.parquet(log_path)
        .groupBy("window_start", "search_category")
        .agg(F.sum("scrapes").cast("bigint").alias("scrapes"))
        .select(
            "window_start",
            (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
            "search_category",
            "scrapes",
        )
    )


def start_latest_prices(
    spark: SparkSession,
    source_dir: str,
    log_path: str,
    checkpoint_path: str,
    trigger_once: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep each listing's current price: the valid row first in the newest-scrape order.

    State holds one row per listing key; a late, older scrape loses the
    comparison and changes nothing.
    """
    valid = cleaning.prepare_listings(read_listing_stream(spark, source_dir, max_files_per_trigger)).filter(
        F.col("reject_reason").isNull()
    )
    keyed = valid.withColumn("listing_key", text.listing_key(F.col("listing_url")))
    payload = F.struct("price_amount", "currency", "condition_grade", "scraped_at")
    best = keyed.groupBy("listing_key").agg(
        F.min_by(payload, cleaning.latest_order_key(keyed.columns)).alias("row")
    )
    current = best.select(
        "listing_key",
        F.col("row.price_amount").alias("price_amount"),
        F.col("row.currency").alias("currency"),
        F.col("row.condition_grade").alias("condition_grade"),
        F.col("row.scraped_at").alias("scraped_at"),
    )
    writer = (
        current.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(batch_log_writer(log_path))
    )
    return _trigger(writer, trigger_once, interval).start()


def start_match_new_listings(
    spark: SparkSession,
    source_dir: str,
    products: DataFrame,
    log_path: str,
    checkpoint_path: str,
    trigger_once: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Match each valid streamed row to the catalogue by its own title.

    Each micro-batch numbers its rows and runs the batch matcher with the
    row number as key, so repeated rows are matched and kept separately.
    """
    valid = cleaning.prepare_listings(read_listing_stream(spark, source_dir, max_files_per_trigger)).filter(
        F.col("reject_reason").isNull()
    )

    def match_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        rows = batch.withColumn("row_id", F.monotonically_increasing_id()).withColumn(
            "listing_key", text.listing_key(F.col("listing_url"))
        )
        decided = matching.resolve_matches(rows, products, key="row_id", keep_candidates=False)
        return rows.select("row_id", "listing_key", "listing_url", "scraped_at").join(decided, "row_id").drop("row_id")

    writer = valid.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(
        batch_log_writer(log_path, match_batch)
    )
    return _trigger(writer, trigger_once, interval).start()
