"""Product passports hold what the tables say about each product, and survive the round trip through JSON."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from loopstock.operators import ranking
from loopstock.plans import gold
from tests.conftest import data_root


def by_code_point(rows, key):
    return sorted(rows, key=lambda r: r[key].encode())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_passports_equal_their_sources(spark, folder):
    folder = os.path.join(data_root(), folder)

    def table(name):
        return [r.asDict() for r in spark.read.parquet(f"{folder}/{name}.parquet").distinct().collect()]

    components = {c["component_id"]: c for c in table("components")}
    products, bom = table("products"), table("bom")
    resale = [r.asDict() for r in gold.resale_value(spark, folder).collect()]
    warranty = {r.sku: r for r in gold.join_warranty(spark, folder).collect()}
    scores = {r.sku: r.circularity_score for r in gold.circularity_score_products(spark, folder).collect()}
    got = {r.sku: r for r in gold.build_product_passports(spark, folder).collect()}
    assert set(got) == {p["sku"] for p in products} and len(got) == len(products)
    for product in products:
        sku, passport = product["sku"], got[product["sku"]]
        assert (passport.brand, passport.model, passport.category) == (product["brand"], product["model"], product["category"])
        parts = []
        for row in by_code_point([b for b in bom if b["sku"] == sku], "component_id"):
            part = components.get(row["component_id"], {})
            parts.append((row["component_id"], part.get("kind"), row["quantity"], part.get("weight_g"), part.get("hazardous"), row["reusable"]))
        assert [tuple(part) for part in passport.components] == parts
        weights = [quantity * weight for _, _, quantity, weight, _, _ in parts if quantity is not None and weight is not None]
        assert passport.total_weight_g == (pytest.approx(sum(weights)) if weights else None)
        offers = by_code_point([r for r in resale if r["sku"] == sku], "condition_grade")
        assert [(o.condition_grade, o.listings, float(o.median_price)) for o in passport.resale] == [
            (o["condition_grade"], o["listings"], round(o["median_price"], 3)) for o in offers
        ]
        assert (passport.claims, passport.repair_rate) == (warranty[sku].claims, warranty[sku].repair_rate)
        assert passport.circularity_score == pytest.approx(scores[sku])


def test_ranks_and_running_totals_over_many_tasks(spark):
    rows = [(n, (n * 7919) % 1000, 0.25 * (n % 5)) for n in range(5000)]
    table = spark.createDataFrame(rows, "id int, score int, cost double").repartition(16)
    got = ranking.rank_all(table, [F.col("score").desc(), F.col("id").asc()], running="cost", total="spent").orderBy("rank").collect()
    spent, expected = 0.0, []
    for rank, (n, score, cost) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])), 1):
        spent += cost
        expected.append((n, score, cost, rank, spent))
    assert [tuple(r) for r in got] == expected
    assert ranking.rank_all(table.limit(0), [F.col("id").asc()], running="cost", total="spent").count() == 0
