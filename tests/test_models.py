"""The learned models beat their simple baselines on held-out SKUs."""

from __future__ import annotations

from pyspark.sql import functions as F

from loopstock.operators import models
from loopstock.plans import models as jobs
from loopstock.plans.inputs import Inputs


def test_resale_model_beats_grade_median_baseline(spark, sf_dir):
    i = Inputs(spark, sf_dir)
    predictions = models.resale_price_model(i.priced(), i.products).cache()
    assert predictions.filter(F.col("predicted_price") <= 0).count() == 0
    assert predictions.select("sku", "split").distinct().groupBy("sku").count().filter("count > 1").count() == 0
    r = models.evaluate_resale(predictions, i.priced(), i.products).first()
    assert r["test_rows"] > 0
    assert r["model_mape"] < r["baseline_mape"]


def test_claim_rate_model_beats_category_mean(spark, sf_dir):
    i = Inputs(spark, sf_dir)
    predictions = models.claim_rate_model(i.products, i.bom, i.components, i.warranty).cache()
    assert predictions.filter(F.col("predicted_rate") < 0).count() == 0
    r = models.evaluate_claim_rate(predictions, i.products).first()
    assert r["test_rows"] > 0
    assert r["model_mae"] < r["baseline_mae"]


def test_inferred_condition_beats_the_commonest_grade(spark, sf_dir):
    rows = jobs.infer_missing_condition(spark, sf_dir).toPandas()
    train, test = rows[rows.split == "train"], rows[rows.split == "test"]
    assert rows.listing_key.is_unique and not set(train.sku) & set(test.sku)
    assert set(rows.predicted_grade) <= set(models.KNOWN_GRADES)
    assert ((rows.split == "predict") == (rows.condition_grade == "unknown")).all()
    right = (test.condition_grade == test.predicted_grade).mean()
    commonest = (test.condition_grade == train.condition_grade.mode()[0]).mean()
    assert right > commonest + 0.05, (right, commonest)
