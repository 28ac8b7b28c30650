"""Scores that follow deliveries equal scores computed anew, and change only where a delivery matters."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from loopstock.plans import gold, refresh
from loopstock.session import materialize, run_folder
from tests.conftest import assert_same_rows, data_root, rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_scores_follow_deliveries(spark, folder):
    folder = os.path.join(data_root(), folder)
    products, bom, listings, claims = (
        spark.read.parquet(f"{folder}/{name}.parquet") for name in ("products", "bom", "raw_listings", "warranty_claims")
    )
    late = F.coalesce(F.col("scraped_at") >= "2026-06-20", F.lit(False))
    filed_late = F.coalesce(F.col("filed_at") >= "2026-08-01", F.lit(False))
    root = run_folder(spark, "refresh-test")

    def apply(rows, filed, name):
        table = refresh.apply_delivery(spark, rows, filed, name, products, bom, root)
        return {r.sku: r for r in materialize(table, "state").collect()}

    first = apply(listings.filter(~late), claims.filter(~filed_late), "first")
    second = apply(listings.filter(late), claims.filter(filed_late), "second")
    kept = [sku for sku in first if first[sku].updated_at == second[sku].updated_at]
    assert 0 < len(kept) < len(first)
    assert all(first[sku] == second[sku] for sku in kept)
    assert all(first[sku][:-1] != second[sku][:-1] for sku in set(first) - set(kept))
    assert apply(listings.filter(late), claims.filter(filed_late), "second") == second
    assert apply(listings.limit(0), claims.limit(0), "empty") == second

    anew = gold.circularity_score_products(spark, folder)
    followed = spark.table(refresh.SCORES)
    assert_same_rows(rows_of_spark(followed, anew.columns), rows_of_spark(anew, anew.columns), anew.columns)
