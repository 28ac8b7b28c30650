"""The monthly circularity trend equals scores computed anew from what each month knew."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from loopstock.operators import cleaning, lifecycle, matching
from loopstock.plans import gold
from loopstock.plans.inputs import Inputs
from tests.conftest import assert_same_rows, data_root, rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trend_equals_scores_of_each_month(spark, folder):
    folder = os.path.join(data_root(), folder)
    got = gold.circularity_trend(spark, folder).persist()
    months = [r[0] for r in got.select("month").distinct().orderBy("month").collect()]
    i = Inputs(spark, folder)
    scraped = i.valid.filter(F.col("scraped_at").isNotNull())
    assert len(months) == scraped.select(F.trunc(F.to_date("scraped_at"), "month")).distinct().count()
    for month in (months[0], months[len(months) // 2], months[-1]):
        end = F.last_day(F.lit(month))
        products = i.products.filter(F.col("launched_on") <= end)
        silver = cleaning.latest_listings(scraped.filter(F.to_date("scraped_at") <= end)).persist()
        priced = lifecycle.priced_matches(silver, matching.resolve_matches(silver, i.products))
        claims = i.claims.filter(F.col("claimed_on") <= end)
        scores = lifecycle.circularity_score(products, priced, i.bom, claims).join(products.select("sku", "category"), "sku")
        expected = scores.groupBy(F.lit(month).alias("month"), "category").agg(
            F.count(F.lit(1)).alias("products"), F.count("circularity_score").alias("scored_products"), F.avg("circularity_score").alias("mean_score")
        )
        assert_same_rows(rows_of_spark(got.filter(F.col("month") == month), got.columns), rows_of_spark(expected, got.columns), got.columns)
