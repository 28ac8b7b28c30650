"""Edge cases of single operators on small rows built here.

All listing, response and page rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import decimal
import json

from pyspark.sql import functions as F

from loopstock.functions import text
from loopstock.operators import cleaning, lifecycle, matching
from loopstock.schemas import RAW_LISTING, RAW_LISTING_FIELDS
from loopstock.sources import feeds, pages, responses


def _raw(spark, rows):
    full = [tuple(r.get(f) for f in RAW_LISTING_FIELDS) for r in rows]
    return spark.createDataFrame(full, RAW_LISTING)


def test_price_parsing(spark):
    cases = {
        "$1,299.00": decimal.Decimal("1299.00"),
        "N/A": None,
        "-5": decimal.Decimal("-5.00"),
        "1.299,00": None,
        "96,02": None,
        " 84.86 ": decimal.Decimal("84.86"),
        "158": decimal.Decimal("158.00"),
        "£12.5": decimal.Decimal("12.50"),
        "12.345": None,
        "1,29": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "p string")
    got = {r["p"]: r["a"] for r in df.select("p", text.parse_price(text.clean_text(F.col("p"))).alias("a")).collect()}
    assert got == cases


def test_scrape_time_is_strict(spark):
    df = spark.createDataFrame(
        [("2025-03-01 10:00:00",), ("2025-03-01T10:00:00Z",), ("2025-02-30 10:00:00",), (" 2025-03-01 10:00:00\n",)],
        "s string",
    )
    got = [r["t"] for r in df.select(text.parse_scrape_time(text.clean_text(F.col("s"))).alias("t")).collect()]
    assert got == [dt.datetime(2025, 3, 1, 10), None, None, dt.datetime(2025, 3, 1, 10)]


def test_condition_grades(spark):
    cases = {
        "Like New": "used",
        "Renewed": "refurbished",
        "For parts or not working": "for_parts",
        None: "unknown",
        "Open Box - never used": "open_box",
        "N/A": "unknown",
        "NEW": "new",
        "Brand New": "new",
        "unused": "unknown",
        "Used – Fair": "used",
    }
    df = spark.createDataFrame([(k,) for k in cases], "c string")
    got = {r["c"]: r["g"] for r in df.select("c", text.condition_grade(F.col("c")).alias("g")).collect()}
    assert got == cases


def test_clean_and_validate(spark):
    raw = _raw(
        spark,
        [
            {"search_category": " Phones ", "product_title": "  ", "price": "10", "currency": " usd",
             "listing_url": "u1"},
            {"search_category": "Phones", "product_title": "T", "price": "0", "currency": "USD", "listing_url": "u2"},
            {"search_category": "Phones", "product_title": "T", "price": "5", "currency": None, "listing_url": "u3"},
            {"search_category": "Phones", "product_title": "T", "price": "5", "currency": "eur", "listing_url": None},
            {"search_category": "Phones", "product_title": "T", "price": "5", "currency": "eur", "listing_url": "u5"},
        ],
    )
    rows = cleaning.prepare_listings(raw).orderBy("listing_url").collect()
    by_url = {r["listing_url"]: r for r in rows}
    assert by_url["u1"]["product_title"] is None and by_url["u1"]["currency"] == "USD"
    assert by_url["u1"]["search_category"] == "Phones"
    assert by_url["u1"]["reject_reason"] == "missing_title"
    assert by_url["u2"]["reject_reason"] == "bad_price"
    assert by_url["u3"]["reject_reason"] == "missing_currency"
    assert by_url[None]["reject_reason"] == "missing_url"
    assert by_url["u5"]["reject_reason"] is None


def test_latest_listing_rules(spark):
    base = {"search_category": "T", "product_title": "X", "currency": "USD", "condition": "Used"}
    raw = _raw(
        spark,
        [
            {**base, "price": "10", "listing_url": "https://m/itm/1?trk=1", "scraped_at": "2025-01-01 00:00:00"},
            {**base, "price": "9", "listing_url": "https://m/itm/1?trk=2#x", "scraped_at": "2025-01-02 00:00:00"},
            {**base, "price": "8", "listing_url": "https://m/itm/1?trk=3", "scraped_at": None},
            {**base, "price": "7", "listing_url": "https://m/itm/2", "scraped_at": None},
            {**base, "price": "7", "listing_url": "https://m/itm/2", "scraped_at": None},
        ],
    )
    silver = {r["listing_key"]: r for r in cleaning.silver_listings(raw).collect()}
    assert set(silver) == {"https://m/itm/1", "https://m/itm/2"}
    assert silver["https://m/itm/1"]["price_amount"] == decimal.Decimal("9.00")
    assert silver["https://m/itm/2"]["price_amount"] == decimal.Decimal("7.00")


def test_tokens_keep_accents_and_drop_symbols(spark):
    df = spark.createDataFrame([("k", "Lumière  NOVA-29 lumière ✓!!"), ("e", "!!! ")], "listing_key string, product_title string")
    got = {r["listing_key"]: (r["title_norm"], r["tokens"]) for r in cleaning.tokenize_titles(df).collect()}
    assert got["k"] == ("lumière nova 29 lumière", ["lumière", "nova", "29"])
    assert got["e"] == ("", [])


def test_extract_skus_examples(spark):
    df = spark.createDataFrame(
        [("a", "Sony WH-1000XM4"), ("b", "Galaxy S21 SM-G991B 128GB"), ("c", "Latitude 5420"), ("d", "AB-12C AB-12C")],
        "listing_key string, product_title string",
    )
    got = sorted((r["listing_key"], r["pos"], r["code"]) for r in matching.extract_skus(df).collect())
    assert got == [("a", 1, "WH1000XM4"), ("b", 1, "SMG991B"), ("d", 1, "AB12C"), ("d", 2, "AB12C")]


def _products(spark, rows):
    return spark.createDataFrame(
        [(s, b, m, "phone", decimal.Decimal("100.00"), 10, dt.date(2020, 1, 1)) for s, b, m in rows],
        "sku string, brand string, model string, category string, list_price decimal(12,2), units_sold bigint, "
        "launched_on date",
    )


def test_tag_brand_prefers_earliest_then_longest(spark):
    products = _products(spark, [("AA-1", "Sable & Finch", "M 1"), ("AA-2", "Sable", "M 2"), ("AA-3", "Finch", "M 3")])
    df = spark.createDataFrame(
        [("1", "SABLE & FINCH folio"), ("2", "finch then sable"), ("3", "nothing here"), ("4", None)],
        "listing_key string, product_title string",
    )
    got = {r["listing_key"]: r["brand"] for r in matching.tag_brand(df, products).collect()}
    assert got == {"1": "Sable & Finch", "2": "Finch", "3": None, "4": None}


def test_title_match_needs_every_digit_token(spark):
    products = _products(spark, [("AP-13", "Apple", "iPhone 13")])
    df = spark.createDataFrame(
        [("a", "Apple iPhone 12 64GB"), ("b", "Apple iPhone 13 blue")], "listing_key string, product_title string"
    )
    cat = matching.catalogue_dimension(products)
    hits = matching.match_titles(df, cat, matching.brand_hits(df, products))
    assert [(r["listing_key"], r["sku"], r["score"]) for r in hits.collect()] == [("b", "AP-13", 1.0)]


def test_title_match_without_digits_uses_prefix_blocking(spark):
    products = _products(spark, [("ZZ-1", "Zentro", "Reed Pro Max Lite")])
    df = spark.createDataFrame(
        [("a", "Zentro lite max pro reed"), ("b", "Zentro lite max pro"), ("c", "Zentro lite max")],
        "listing_key string, product_title string",
    )
    cat = matching.catalogue_dimension(products)
    got = {(r["listing_key"], r["score"]) for r in matching.match_titles(df, cat, matching.brand_hits(df, products)).collect()}
    assert got == {("a", 1.0), ("b", 0.75)}


def test_fuzzy_match_ambiguity_takes_lowest_sku(spark):
    products = _products(spark, [("AB-12345A", "Acme", "X 1"), ("AB-12345B", "Acme", "X 2")])
    df = spark.createDataFrame([("l", "Acme X AB-12345C")], "listing_key string, product_title string")
    resolved = matching.resolve_matches(df, products).collect()
    assert len(resolved) == 1
    r = resolved[0]
    assert (r["sku"], r["method"], r["ambiguous"]) == ("AB-12345A", "fuzzy", True)
    assert abs(r["score"] - (1 - 1 / 8)) < 1e-12


def test_exact_beats_fuzzy_and_unmatched_rows_stay(spark):
    products = _products(spark, [("AB-12345A", "Acme", "X 1"), ("AB-12345B", "Acme", "X 2")])
    df = spark.createDataFrame(
        [("l", "Acme AB-12345A"), ("m", "junk title")], "listing_key string, product_title string"
    )
    got = {r["listing_key"]: (r["sku"], r["method"], r["ambiguous"]) for r in matching.resolve_matches(df, products).collect()}
    assert got == {"l": ("AB-12345A", "exact", False), "m": (None, None, False)}


def test_fuzzy_equals_brute_force_on_random_codes(spark):
    import random

    rnd = random.Random(3)
    alphabet = "AB12"
    skus = sorted({"".join(rnd.choice(alphabet) for _ in range(rnd.randint(5, 7))) for _ in range(60)})
    codes = sorted({"".join(rnd.choice(alphabet) for _ in range(rnd.randint(4, 8))) for _ in range(80)})

    def lev(a, b):
        prev = list(range(len(b) + 1))
        for i, ca in enumerate(a, 1):
            cur = [i]
            for j, cb in enumerate(b, 1):
                cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
            prev = cur
        return prev[-1]

    expected = {
        (c, s) for c in codes for s in skus if len(c) >= 5 and lev(c, s) == 1
    }
    cat = spark.createDataFrame([(s, s) for s in skus], "sku string, sku_norm string")
    code_df = spark.createDataFrame([(c, 1, c) for c in codes], "listing_key string, pos int, code string")
    got = {(r["listing_key"], r["sku"]) for r in matching.match_fuzzy(code_df, cat).collect()}
    assert got == expected


def test_score_is_null_without_terms(spark):
    products = _products(spark, [("ZZ-1", "Zentro", "Reed 1")]).withColumn("list_price", F.lit(None).cast("decimal(12,2)"))
    empty_bom = spark.createDataFrame([], "sku string, component_id string, quantity int, unit_cost decimal(12,2), reusable boolean")
    empty_claims = spark.createDataFrame(
        [], "claim_id bigint, sku string, component_id string, serial_no string, sold_on date, claimed_on date, "
        "repair_cost decimal(12,2), repaired boolean, filed_at timestamp"
    )
    priced = spark.createDataFrame([], "sku string, condition_grade string, price_amount decimal(12,2)")
    scores = lifecycle.circularity_score_products(
        products, priced, lifecycle.join_bom(products, empty_bom), lifecycle.join_warranty(products, empty_claims)
    ).collect()
    assert len(scores) == 1
    assert scores[0]["circularity_score"] is None and scores[0]["terms_used"] == 0


def test_search_request_encoding(spark):
    terms = spark.createDataFrame([("a b*~&é", "MKT_US")], "search_category string, marketplace_id string")
    url = responses.search_requests(terms, "https://x.example/s", 50).first()["request_url"]
    assert url == "https://x.example/s?q=a+b%2A~%26%C3%A9&limit=50"


def test_flatten_response_edge_cases(spark):
    bodies = [
        (1, "oops"),
        (2, "{}"),
        (3, '{"itemSummaries": []}'),
        (4, '{"itemSummaries": null}'),
        (5, '{"itemSummaries": [null, {}, {"title": "t", "price": null}, {"price": {"value": 12.50, "currency": "USD"}}]}'),
        (6, '{"itemSummaries": [{"title": "x"'),
    ]
    df = spark.createDataFrame(
        [(i, "term", dt.datetime(2025, 1, 2, 3, 4, 5), 200, b) for i, b in bodies],
        "response_id bigint, search_category string, fetched_at timestamp, http_status int, body string",
    )
    flat = responses.flatten_responses(df).collect()
    assert [r["response_id"] for r in flat] == [5, 5, 5]
    got = sorted(((r["product_title"], r["price"]) for r in flat), key=repr)
    assert got == sorted([(None, None), ("t", None), (None, "12.5")], key=repr)
    assert {r["scraped_at"] for r in flat} == {"2025-01-02 03:04:05"}
    quarantined = {r["response_id"] for r in responses.quarantined_responses(df).collect()}
    assert quarantined == {1, 6}


def test_page_extraction(spark):
    html = (
        "<html><head><script>var t='<div class=\"listing\"><p class=\"price\">$0</p></p></div>';</script></head>"
        "<body><!-- <div class=\"listing\"><span class=\"listing_id\">OLD</span></div> -->"
        "<div class=\"listing\"><span class=\"listing_id\">ML1</span><span class=\"price sale\"> 12.00 </span>"
        "<p class=\"description\">Tom &amp; Jerry <b>b&#232;st</b><br>ok</p></div>"
        "<div class=\"listing\"><span class=\"listing_id\">ML2</span></div></body></html>"
    )
    df = spark.createDataFrame([(1, "u", dt.datetime(2025, 1, 1), html), (2, "v", dt.datetime(2025, 1, 1), "<p>none</p>")],
                               "page_id bigint, url string, fetched_at timestamp, html string")
    rows = sorted(pages.extract_html_listings(df).collect(), key=lambda r: r["listing_id"])
    assert [r["listing_id"] for r in rows] == ["ML1", "ML2"]
    assert rows[0]["price"] == "12.00"
    assert rows[0]["description"] == "Tom & Jerry bèstok"
    assert rows[1]["price"] is None


def _products(spark, rows):
    full = [(sku, brand, model, "phone", decimal.Decimal("10.00"), 1, dt.date(2024, 1, 1)) for sku, brand, model in rows]
    return spark.createDataFrame(full, "sku string, brand string, model string, category string, list_price decimal(12,2), units_sold bigint, launched_on date")


def test_products_of_one_model_are_compared_once(spark):
    products = _products(spark, [(f"ZT-2LFM{i:02}", "Zentro", "Echo 25 Lite") for i in range(50)] + [("ZT-9AAAAA", "Zentro", "Echo 25")])
    models = matching.distinct_models(matching.catalogue_dimension(products)).collect()
    assert sorted((r["sku"], r["skus"]) for r in models) == [("ZT-2LFM00", 50), ("ZT-9AAAAA", 1)]
    listings = spark.createDataFrame([("a", "Zentro lite echo 25"), ("b", "Zentro Echo 25")], "listing_key string, product_title string")
    got = {r["listing_key"]: (r["sku"], r["method"], r["ambiguous"]) for r in matching.resolve_matches(listings, products).collect()}
    assert got == {"a": ("ZT-2LFM00", "title", True), "b": ("ZT-9AAAAA", "title", False)}


def test_title_blocks_need_a_number_and_a_word(spark):
    names = ["25", "Echo 25", "One Two Three 4", "Red Blue Green Pink", "1 2 3 Go"]
    products = _products(spark, [(f"S-{i}", "Zentro", name) for i, name in enumerate(names)])
    blocks = matching._title_blocks(matching.catalogue_dimension(products), 0.75).collect()
    keys = {}
    for r in blocks:
        keys.setdefault(r["sku"], []).append((r["digit_key"], r["block_key"]))
    assert keys == {
        "S-0": [("25", "")],
        "S-1": [("25", "echo")],
        "S-2": [("4", "one"), ("4", "three")],
        "S-3": [("", "blue"), ("", "green")],
        "S-4": [("1", "")],
    }


def test_pages_reach_the_parser_in_small_batches(spark):
    df = spark.createDataFrame([(1, dt.datetime(2026, 1, 1), "<p>made up</p>")], "page_id bigint, fetched_at timestamp, html string")
    plan = pages.extract_html_listings(df)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "MapInPandas" not in plan


def test_csv_feed_round_trip(spark):
    tmp = _scratch(spark, "csv")
    rows = [
        {"search_category": "a", "product_title": '15" a,\nb', "price": "", "currency": None, "condition": " x "},
        {"search_category": "a", "product_title": '15" a,\nb', "price": "", "currency": None, "condition": " x "},
        {"search_category": "é", "seller": "\\N", "location": '"q"'},
    ]
    df = _raw(spark, rows)
    feeds.write_csv_feed(df.repartition(2), tmp)
    back = feeds.read_csv_feed(spark, tmp)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_json_feed_round_trip_keeps_nulls(spark):
    tmp = _scratch(spark, "json")
    df = _raw(spark, [{"search_category": "a", "product_title": "Ünïcode ✓"}, {"search_category": "b"}])
    feeds.write_json_feed(df, tmp)
    text_lines = spark.read.text(tmp).collect()
    assert all('"price":null' in r["value"] for r in text_lines)
    back = feeds.read_json_feed(spark, tmp, multiline=False).drop("_corrupt_record")
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_empty_and_truncated_json_arrays(spark):
    root = _scratch(spark, "arrays")
    import os

    os.makedirs(root, exist_ok=True)
    with open(f"{root}/empty.json", "w", encoding="utf-8") as fh:
        fh.write("[]")
    assert feeds.read_json_feed(spark, f"{root}/empty.json").count() == 0
    with open(f"{root}/cut.json", "w", encoding="utf-8") as fh:
        fh.write('[{"search_category": "a"}, {"search_cat')
    rows = feeds.read_json_feed(spark, f"{root}/cut.json").collect()
    assert len(rows) == 1 and rows[0]["_corrupt_record"] is not None and rows[0]["search_category"] is None


def test_large_json_arrays_are_read_by_several_tasks(spark):
    root = _scratch(spark, "split")
    # Titles made up to hold what separates records.
    titles = ['a },{ "b": [1]', "\\", '\\"},', "é ✓\n]", "", None] * 40
    records = [{"search_category": f"c{i}", "product_title": t} for i, t in enumerate(titles)]
    with open(f"{root}/feed.json", "w", encoding="utf-8") as fh:
        fh.write("[" + ",\n".join(json.dumps(r) for r in records) + "]")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        back = feeds.read_json_feed(spark, f"{root}/feed.json")
        tasks = back.select(F.spark_partition_id()).distinct().count()
        rows = back.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert tasks > 1
    assert sorted((r["search_category"], r["product_title"] or "", r["_corrupt_record"]) for r in rows) == sorted(
        (r["search_category"], r["product_title"] or "", None) for r in records
    )


def test_json_arrays_of_any_layout(spark):
    root = _scratch(spark, "layouts")
    layouts = {
        "one_line": '[{"price": "1"}, {"price": "2"}]',
        "pretty": '[\n  {\n    "price": "3"\n  },\n  {\n    "price": "4"\n  }\n]\n',
        "nested": '[{"price": {"value": 5}},\n{"price": 6.50}]',
        "single": '{"price": "7"}',
    }
    for name, body in layouts.items():
        with open(f"{root}/{name}.json", "w", encoding="utf-8") as fh:
            fh.write(body)
    rows = feeds.read_json_feed(spark, root).collect()
    assert sorted(r["price"] for r in rows) == ["1", "2", "3", "4", "6.50", "7", '{"value": 5}']
    assert all(r["_corrupt_record"] is None for r in rows)


def _scratch(spark, name):
    import tempfile

    root = spark.conf.get("spark.checkpoint.dir")
    import os

    os.makedirs(root, exist_ok=True)
    return tempfile.mkdtemp(prefix=f"{name}-", dir=root)
