"""Reliability jobs: component survival curves and the claims forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loopstock.operators import reliability
from loopstock.plans.inputs import Inputs


def component_survival_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of units whose component still works, by age quarter, corrected for censoring."""
    i = Inputs(spark, tables_dir)
    return reliability.component_survival_curve(i.components, i.products, i.bom, i.claims)


def claims_forecast(spark: SparkSession, tables_dir: str, horizon: int = 12) -> DataFrame:
    """Monthly warranty claims per category for the coming ``horizon`` months, with a band."""
    i = Inputs(spark, tables_dir)
    return reliability.claims_forecast(i.claims, i.products, horizon)
