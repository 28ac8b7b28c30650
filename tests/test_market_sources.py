"""The unified market table, daily feeds and response parsing, each against its parts."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from loopstock.plans import backfill, unified
from loopstock.plans.inputs import Inputs
from loopstock.schemas import RAW_LISTING_FIELDS
from loopstock.sources import catalog, responses
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_market_table_has_every_listing_once(spark, folder):
    folder = os.path.join(data_root(), folder)
    i, market = Inputs(spark, folder), unified.unify_market_sources(spark, folder).persist()
    assert market.select("market", "listing_key").distinct().count() == market.count()
    assert {r[0] for r in market.select("market").distinct().collect()} == {"search", "pages"}
    rejected, rows = spark.table("silver.market_rejects"), unified.market_rows(i).persist()
    assert rejected.filter("reject_reason IS NULL OR market IS NULL").count() == 0
    keys = rows.select("market", F.regexp_extract(F.btrim("listing_url", F.lit(" \t\r\n")), r"^[^?#]*", 0).alias("listing_key")).distinct()
    assert market.join(keys, ["market", "listing_key"], "left_anti").count() == 0
    # Listings that only the feed has are exactly those of the listing jobs.
    elsewhere = rows.subtract(i.raw_listings.select(F.lit("search").alias("market"), *RAW_LISTING_FIELDS)).select(
        F.regexp_extract("listing_url", r"^[^?#]*", 0).alias("listing_key")
    )
    columns = ["listing_key", "product_title", "price_amount", "scraped_at", "sku", "ambiguous"]
    alone = i.silver.join(i.matches.select("listing_key", "sku", "ambiguous"), "listing_key").join(elsewhere, "listing_key", "left_anti").select(columns)
    found = market.filter("market = 'search'").join(elsewhere, "listing_key", "left_anti").select(columns)
    assert alone.count() and alone.exceptAll(found).count() == found.exceptAll(alone).count() == 0


@pytest.mark.parametrize("name", ["daily_feed", "daily.feed", "spark_catalog.daily_three.feed"])
def test_a_day_delivered_again_replaces_only_itself(spark, tmp_path, name):
    def deliver(folder: str, rows: list[tuple[str, str | None]]) -> str:
        os.makedirs(tmp_path / "feeds" / folder, exist_ok=True)
        with open(tmp_path / "feeds" / folder / "feed.json", "w", encoding="utf-8") as file:
            file.writelines(json.dumps(dict.fromkeys(RAW_LISTING_FIELDS) | {"listing_url": url, "scraped_at": at}) + "\n" for url, at in rows)
        return str(tmp_path / "feeds" / folder)

    deliver("a", [("u1", "2025-01-01 10:00:00"), ("u1", "2025-01-01 10:00:00"), ("u2", " 2025-01-01 11:00:00 ")])
    deliver("b", [("u3", "2025-01-02 10:00:00")])
    deliver("c", [("u4", None), ("u5", "soon")])
    feeds, table = str(tmp_path / "feeds"), str(tmp_path / "lake" / "bronze" / "feed")
    first, second = dt.datetime(2025, 2, 1), dt.datetime(2025, 2, 2)
    backfill.load_days(spark, feeds, name, table, ingested_at=first)
    backfill.load_days(spark, deliver("a", [("u6", "2025-01-01 12:00:00")]), name, table, ingested_at=second)
    rows = {(r.listing_url, r.crawl_date and r.crawl_date.day, r.ingested_at) for r in catalog.read_table(spark, name).collect()}
    assert rows == {("u6", 1, second), ("u3", 2, first), ("u4", None, first), ("u5", None, first)}
    backfill.load_days(spark, deliver("c", [("u7", None)]), name, table, ingested_at=second)
    report = backfill.report_days(spark, feeds, name, "daily_feed_report", str(tmp_path / "lake" / "bronze" / "report"))
    assert {tuple(r) for r in report.table.collect()} == {(dt.date(2025, 1, 1), 1, 1), (dt.date(2025, 1, 2), 1, 1), (None, 1, 1)}
    assert report.consistent and report.preview.count() == 3
    for made in (name, "daily_feed_report"):
        spark.sql(f"DROP TABLE {made}")


def test_bodies_with_repeated_keys_are_read(spark):
    item = '{"title": "a", "title": "b", "price": {"value": 5, "currency": "USD"}, "itemWebUrl": "u"}'
    bodies = {
        f'{{"total": 1, "total": 2, "itemSummaries": [{item}, null, {{}}]}}': [("b", "5", "u"), (None, None, None)],
        f'{{"itemSummaries": [], "itemSummaries": [{item}]}}': [("b", "5", "u")],
        f'{{"a": 1, "a": 2, "itemSummaries": [{item}]': None,
        '{"a": 1, "a": 2} {}': None,
        '[{"a": 1, "a": 2}]': None,
    }
    stored = spark.createDataFrame([(n, "t", 200, dt.datetime(2025, 1, 1), b) for n, b in enumerate(bodies)], "response_id bigint, search_category string, http_status int, fetched_at timestamp, body string")
    rows = [(r.response_id, r.product_title, r.price, r.listing_url) for r in responses.flatten_responses(stored).collect()]
    assert rows == [(n, *found) for n, expected in enumerate(bodies.values()) for found in expected or []]
    assert {r[0] for r in responses.quarantined_responses(stored).select("response_id").collect()} == {2, 3, 4}
