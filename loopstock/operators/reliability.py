"""Reliability analytics: component survival with censoring, and a monthly
claims forecast per category.

Both reduce the claim table to small per-group series with ordinary Spark
aggregations first (per component and age, per category and month) and
finish with window functions and regression aggregates on those series, so
nothing leaves the executors and no group is collected whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loopstock.operators.lifecycle import distinct_bom, valid_claims

QUARTER_DAYS = 91


def component_survival_curve(
    components: DataFrame, products: DataFrame, bom: DataFrame, claims: DataFrame
) -> DataFrame:
    """Kaplan-Meier style survival of each component by age quarter, corrected for censoring.

    Units in the field are ``units_sold * quantity`` per catalogue SKU using
    the component.  Sale dates of units that never failed are unknown, so each
    SKU's sales are taken as spread evenly from its launch to the last sale
    date seen in the claims; a unit is observed up to the last claim date.
    The units still under observation at age ``a`` (not censored) are the
    share sold at least ``a`` before that date.  Each quarter's hazard is
    failures / units at risk (observed units minus earlier failures), and
    survival is the running product of ``1 - hazard``.
    """
    vc = valid_claims(claims).join(products.select("sku"), "sku", "left_semi")
    # Two dates for the whole table: a one-row aggregate.
    bounds = vc.agg(F.max("sold_on").alias("sales_end"), F.max("claimed_on").alias("as_of")).first()
    if bounds["as_of"] is None:
        return components.limit(0).select(
            "component_id",
            "kind",
            F.lit(0).alias("age_quarter"),
            F.lit(0.0).alias("at_risk"),
            F.lit(0).cast("bigint").alias("failures"),
            F.lit(0.0).alias("hazard"),
            F.lit(1.0).alias("survival"),
        )
    exposure = (
        distinct_bom(bom, products)
        .join(products.select("sku", "units_sold", "launched_on"), "sku")
        .withColumn("sales_end", F.lit(bounds["sales_end"]))
        .withColumn("as_of", F.lit(bounds["as_of"]))
        .select(
            "component_id",
            (F.col("units_sold") * F.col("quantity")).cast("double").alias("units"),
            F.datediff("as_of", "launched_on").alias("t_launch"),
            F.greatest(F.datediff("sales_end", "launched_on"), F.lit(0)).alias("span"),
            F.datediff("as_of", "sales_end").alias("t_end"),
        )
        .filter(F.col("t_launch") >= 0)
    )
    # Age quarters a unit of this SKU can have reached by the observation date.
    ages = exposure.withColumn(
        "age_quarter", F.explode(F.sequence(F.lit(0), F.floor(F.col("t_launch") / QUARTER_DAYS).cast("int")))
    )
    age_days = F.col("age_quarter") * QUARTER_DAYS
    observed_share = F.when(
        F.col("span") == 0, F.when(F.col("t_launch") >= age_days, F.lit(1.0)).otherwise(F.lit(0.0))
    ).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), (F.col("t_launch") - age_days) / F.col("span")))
    )
    observed = ages.groupBy("component_id", "age_quarter").agg(
        F.sum(F.col("units") * observed_share).alias("observed_units")
    )
    failures = (
        vc.filter(F.col("component_id").isNotNull())
        .groupBy(
            "component_id",
            F.floor(F.datediff("claimed_on", "sold_on") / QUARTER_DAYS).cast("int").alias("age_quarter"),
        )
        .agg(F.count(F.lit(1)).alias("failures"))
    )
    series = observed.join(failures, ["component_id", "age_quarter"], "left").fillna(0, subset=["failures"])
    before = Window.partitionBy("component_id").orderBy("age_quarter").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("component_id").orderBy("age_quarter").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = F.col("observed_units") - F.coalesce(F.sum("failures").over(before), F.lit(0))
    with_risk = series.withColumn("at_risk", at_risk).withColumn(
        "hazard", F.when(F.col("at_risk") > 0, F.least(F.lit(1.0), F.col("failures") / F.col("at_risk")))
    )
    log_keep = F.when(F.col("hazard") < 1, F.log1p(-F.col("hazard"))).otherwise(F.lit(-1e9))
    curve = with_risk.withColumn("survival", F.exp(F.sum(F.coalesce(log_keep, F.lit(0.0))).over(upto)))
    return curve.join(components.select("component_id", "kind"), "component_id", "left").select(
        "component_id",
        "kind",
        "age_quarter",
        "at_risk",
        F.col("failures").cast("bigint").alias("failures"),
        "hazard",
        "survival",
    )


def monthly_claims(claims: DataFrame, products: DataFrame) -> DataFrame:
    """Valid claims per category and claim month, with zero-claim months filled in."""
    vc = valid_claims(claims).join(products.select("sku", "category"), "sku")
    counts = vc.groupBy("category", F.trunc("claimed_on", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("claims")
    )
    # Every category runs to the last month of any, so a quiet one counts as quiet rather than unknown.
    last = F.lit(counts.agg(F.max("month")).first()[0]).cast("date")
    first = counts.groupBy("category").agg(F.min("month").alias("first"))
    spine = first.select("category", F.explode(F.sequence("first", last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return spine.join(counts, ["category", "month"], "left").fillna(0, subset=["claims"])


def claims_forecast(
    claims: DataFrame, products: DataFrame, horizon: int = 12, trend_months: int = 24
) -> DataFrame:
    """Monthly claims per category for the ``horizon`` months after the last complete month.

    The last observed month may be partial and is left out of the fit.  Per
    category, ln(1 + claims) is fitted against time over the last
    ``trend_months`` complete months (``regr_slope``/``regr_intercept``), and
    a month-of-year factor (mean of that month over the category mean, from
    all complete months) carries seasonality.  The band is the fit's residual
    spread in log space, widened with the horizon.
    """
    series = monthly_claims(claims, products)
    # The last observed month, a one-row aggregate; it may be partial.
    last_month = series.agg(F.max("month").alias("m")).first()["m"]
    complete = series.filter(F.col("month") < F.lit(last_month))
    t = F.months_between("month", F.lit("2000-01-01").cast("date")).cast("int")
    complete = complete.withColumn("t", t).withColumn("y", F.log1p("claims"))
    recent = complete.withColumn(
        "rank_back", F.row_number().over(Window.partitionBy("category").orderBy(F.col("month").desc()))
    ).filter(F.col("rank_back") <= trend_months)
    fit = recent.groupBy("category").agg(
        F.regr_slope("y", "t").alias("slope"),
        F.regr_intercept("y", "t").alias("intercept"),
        F.avg("y").alias("mean_y"),
        F.max("t").alias("t_last"),
        F.count(F.lit(1)).alias("n"),
    )
    resid = (
        recent.join(fit, "category")
        .withColumn("r", F.col("y") - (F.coalesce("intercept", "mean_y") + F.coalesce("slope", F.lit(0.0)) * F.col("t")))
        .groupBy("category")
        .agg(F.coalesce(F.stddev_samp("r"), F.lit(0.0)).alias("sigma"))
    )
    seasonal = (
        complete.withColumn("moy", F.month("month"))
        .withColumn("cat_mean", F.avg("claims").over(Window.partitionBy("category")))
        .groupBy("category", "moy")
        .agg(F.avg(F.when(F.col("cat_mean") > 0, F.col("claims") / F.col("cat_mean"))).alias("factor"))
    )
    steps = fit.join(resid, "category").select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    )
    ahead = steps.withColumn("t_future", F.col("t_last") + F.col("step")).withColumn(
        "month", F.add_months(F.lit("2000-01-01").cast("date"), F.col("t_future"))
    )
    level = F.coalesce("intercept", "mean_y") + F.coalesce("slope", F.lit(0.0)) * F.col("t_future")
    width = F.lit(1.96) * F.col("sigma") * F.sqrt(F.lit(1.0) + F.col("step") / F.lit(float(trend_months)))
    factor = F.coalesce("factor", F.lit(1.0))
    out = ahead.withColumn("moy", F.month("month")).join(seasonal, ["category", "moy"], "left")
    return out.select(
        "category",
        "month",
        (F.greatest(F.expm1(level), F.lit(0.0)) * factor).alias("forecast_claims"),
        (F.greatest(F.expm1(level - width), F.lit(0.0)) * factor).alias("lower"),
        (F.greatest(F.expm1(level + width), F.lit(0.0)) * factor).alias("upper"),
    )
