"""Behaviour outside the usual tables: many brands, zero weights, quiet categories."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa

from loopstock.operators import lifecycle, models, reliability
from loopstock.session import materialize
from loopstock.sources import pages, responses


def test_tree_bins_follow_the_categories(spark):
    rows = spark.createDataFrame([(f"b{i}", "x") for i in range(500)], "brand string, category string")
    assert models._bins(rows, ["brand", "category"]) > 500


def test_zero_weights_give_no_score(spark):
    from pyspark.sql import functions as F

    score, _ = lifecycle.weighted_score({"a": F.lit(0.5)}, {"a": 0.0})
    assert spark.range(1).select(score.alias("s")).first()["s"] is None


def test_quiet_category_runs_to_the_last_month(spark):
    products = spark.createDataFrame([("A", "phone"), ("B", "tablet")], "sku string, category string")
    day = dt.date
    rows = [
        (1, "A", "c", "s1", day(2024, 1, 1), day(2025, 1, 5), None, False, dt.datetime(2025, 1, 6)),
        (2, "B", "c", "s2", day(2024, 1, 1), day(2025, 3, 5), None, False, dt.datetime(2025, 3, 6)),
        (3, "B", "c", "s3", day(2024, 1, 1), day(2025, 1, 5), None, False, dt.datetime(2025, 1, 6)),
    ]
    schema = (
        "claim_id bigint, sku string, component_id string, serial_no string, sold_on date, claimed_on date, "
        "repair_cost decimal(12,2), repaired boolean, filed_at timestamp"
    )
    months = reliability.monthly_claims(spark.createDataFrame(rows, schema), products).collect()
    assert {r["month"]: r["claims"] for r in months if r["category"] == "phone"} == {
        day(2025, 1, 1): 1,
        day(2025, 2, 1): 0,
        day(2025, 3, 1): 0,
    }


def test_off_type_values_cost_only_their_field(spark):
    # Made-up response bodies, some deliberately malformed.
    bodies = [
        '{"itemSummaries":[{"title":"a","price":"12"},{"title":"b","price":{"value":12.50}}, null, 5]}',
        '{"itemSummaries":"none","total":0}',
        ' {"itemSummaries":[{"title":"c","seller":[1]}]} ',
        '{"itemSummaries":[{"title":"d"}]} trailing',
        '{"itemSummaries":[{"title":"e"}]},{}',
        '[{"itemSummaries":[{"title":"f"}]}]',
        '{"itemSummaries":[{"title":"g"}',
        "",
        None,
    ]
    rows = [(i, "t", 200, dt.datetime(2025, 1, 1), body) for i, body in enumerate(bodies)]
    table = spark.createDataFrame(
        rows, "response_id bigint, search_category string, http_status int, fetched_at timestamp, body string"
    )
    flat = responses.flatten_responses(table).collect()
    assert sorted((r["response_id"], r["product_title"], r["price"], r["seller"]) for r in flat) == [
        (0, "a", None, None),
        (0, "b", "12.5", None),
        (2, "c", None, None),
    ]
    assert sorted(r["response_id"] for r in responses.quarantined_responses(table).collect()) == [3, 4, 5, 6, 7, 8]


def test_listings_inside_listings_and_implied_ends():
    # Made-up markup without the end tags that HTML lets authors leave out.
    html = """<div class=listing><p class="price">12<p class="seller">bob
      <ul><li class="brand">Zen<li class="model">Q1</ul>
      <div class="listing"><table><tr><td class="price">7<td class="seller">eve</table></div></div>
      <div class="listing"><span class="price">9</span></div>"""
    found = pages.parse_listing_page(html, fields=["price", "seller", "brand", "model"])
    assert found == [
        {"price": "12", "seller": "bob", "brand": "Zen", "model": "Q1"},
        {"price": "7", "seller": "eve"},
        {"price": "9"},
    ]


def test_python_steps_get_few_megabytes_at_once(spark):
    from pyspark.sql import functions as F

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"bytes": [batch.nbytes]})

    rows = spark.range(0, 30, numPartitions=1).select(F.repeat(F.lit("x"), 1_000_000).alias("text"))
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    found = [r["bytes"] for r in materialize(rows.mapInArrow(sizes, "bytes bigint"), "batch-sizes").collect()]
    assert sum(found) > 30_000_000 and max(found) < 8_000_000
    assert spark.conf.get(name) == before


def test_models_work_their_examples_out_once(spark):
    rows = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            rows.add(batch.num_rows)
            yield batch

    day = dt.datetime(2025, 6, 1)
    products = spark.createDataFrame(
        [(f"S{n}", f"b{n % 3}", "phone", f"m{n}", 100.0 + n, 5, dt.date(2024, 1, 1)) for n in range(30)],
        "sku string, brand string, category string, model string, list_price double, units_sold bigint, launched_on date",
    )
    listings = [(f"l{n}", f"S{n % 30}", 40.0 + n % 50, ["new", "used", "unknown"][n % 3], day) for n in range(90)]
    priced = spark.createDataFrame(listings, "listing_key string, sku string, price_amount double, condition_grade string, scraped_at timestamp_ntz")
    valid = priced.select("listing_key", "price_amount", "scraped_at")
    seen = valid.mapInArrow(counted, valid.schema)
    assert models.infer_missing_condition(priced, seen, products, trees=2, depth=2).count() == 90
    assert rows.value == 90
    assert models.resale_price_model(priced.mapInArrow(counted, priced.schema), products, max_iter=1).count() == 90
    assert rows.value == 180
