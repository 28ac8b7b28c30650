"""Model jobs: resale price and warranty claim rate predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loopstock.operators import models
from loopstock.plans.inputs import Inputs


def resale_price_model(spark: SparkSession, tables_dir: str, currency: str = "USD") -> DataFrame:
    """Predicted asking price of every priced match, with its train/test split."""
    i = Inputs(spark, tables_dir)
    return models.resale_price_model(i.priced(currency), i.products)


def claim_rate_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted warranty claim rate of every sold catalogue SKU, with its train/test split."""
    i = Inputs(spark, tables_dir)
    return models.claim_rate_model(i.products, i.bom, i.components, i.warranty)


def infer_missing_condition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The condition grade that each priced match most likely has, for valuing listings that do not state one."""
    i = Inputs(spark, tables_dir)
    return models.infer_missing_condition(i.priced(), i.valid, i.products)
