"""Warranty claim jobs: validation into Silver, delays, failure curves, repeat
failures, repair costs, monthly trends, unit sales, claims by age, reserves and defective batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loopstock.functions.stats import count_where, nearest_rank
from loopstock.functions.time import utc_wall_clock
from loopstock.operators import cohorts, sales
from loopstock.plans import layers
from loopstock.plans.inputs import Inputs
from loopstock.schemas import MONEY_SUM
from loopstock.session import cache_for_reuse, run_folder
from loopstock.sources import catalog


def _claims_with_category(i: Inputs) -> DataFrame:
    return i.valid_claims.join(i.products.select("sku", "category"), "sku")


def claim_delay_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid claims per category with nearest-rank median and 90th percentile days to claim."""
    rows = _claims_with_category(Inputs(spark, tables_dir)).withColumn(
        "days", F.datediff("claimed_on", "sold_on")
    )
    return rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("claims"),
        nearest_rank("days", 0.5).cast("int").alias("p50_days"),
        nearest_rank("days", 0.9).cast("int").alias("p90_days"),
        F.avg("days").alias("mean_days"),
    )


def component_failure_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims per component kind and quarter (91 days) of product age, with cumulative shares."""
    i = Inputs(spark, tables_dir)
    rows = i.valid_claims.join(i.components.select("component_id", "kind"), "component_id")
    per = rows.groupBy(
        "kind", F.floor(F.datediff("claimed_on", "sold_on") / 91).cast("int").alias("age_quarter")
    ).agg(F.count(F.lit(1)).alias("claims"))
    by_kind = Window.partitionBy("kind")
    upto = by_kind.orderBy("age_quarter").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("claims").over(by_kind)
    return per.select(
        "kind",
        "age_quarter",
        "claims",
        (F.col("claims") / total).alias("share"),
        (F.sum("claims").over(upto) / total).alias("cumulative_share"),
    )


def repeat_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units (serial and SKU) with two or more valid claims, and the span between them."""
    rows = Inputs(spark, tables_dir).valid_claims
    per = rows.groupBy("serial_no", "sku").agg(
        F.count(F.lit(1)).alias("claims"),
        F.count_distinct("component_id").cast("bigint").alias("distinct_components"),
        F.min("claimed_on").alias("first_claimed_on"),
        F.max("claimed_on").alias("last_claimed_on"),
    )
    return per.filter(F.col("claims") >= 2).withColumn(
        "days_between", F.datediff("last_claimed_on", "first_claimed_on").cast("int")
    )


def repair_cost_by_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims, repairs and repair spending per component kind (``undiagnosed`` for no component)."""
    i = Inputs(spark, tables_dir)
    claims = i.valid_claims
    known = claims.join(i.components.select("component_id", "kind"), "component_id")
    undiagnosed = claims.filter(F.col("component_id").isNull()).withColumn("kind", F.lit("undiagnosed"))
    rows = known.select("kind", "repaired", "repair_cost").unionByName(
        undiagnosed.select("kind", "repaired", "repair_cost")
    )
    costed = F.col("repaired") & F.col("repair_cost").isNotNull()
    per = rows.groupBy("kind").agg(
        F.count(F.lit(1)).alias("claims"),
        count_where(F.col("repaired")).alias("repaired"),
        count_where(costed).alias("costed"),
        F.sum(F.when(costed, F.col("repair_cost"))).cast(MONEY_SUM).alias("total_cost"),
        F.max(F.when(costed, F.col("repair_cost"))).alias("max_cost"),
    )
    return per.select(
        "kind",
        "claims",
        "repaired",
        "costed",
        "total_cost",
        F.when(F.col("costed") > 0, F.col("total_cost").cast("double") / F.col("costed")).alias("mean_cost"),
        "max_cost",
    )


def monthly_claim_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims, repairs and repair cost per category and month of the claim date."""
    rows = _claims_with_category(Inputs(spark, tables_dir))
    return rows.groupBy("category", F.trunc("claimed_on", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("claims"),
        count_where(F.col("repaired")).alias("repaired"),
        F.coalesce(F.sum(F.when(F.col("repaired"), F.col("repair_cost"))), F.lit(0))
        .cast(MONEY_SUM)
        .alias("repair_cost"),
    )


CLAIM_REJECT_REASONS = ["unknown_sku", "missing_claim_date", "claim_before_sale"]


def validated_claims(claims: DataFrame, products: DataFrame, late_after_days: int = 30) -> DataFrame:
    """One row per claim id with ``reject_reason`` and ``filed_late``.

    ``filed_late`` is true when the filing date (in UTC, whatever the
    session time zone) is more than ``late_after_days`` after the claim date.
    """
    once = claims.dropDuplicates(["claim_id"])
    known = products.select("sku").distinct().withColumn("_known", F.lit(True))
    rows = once.join(known, "sku", "left")
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_sku"))
        .when(F.col("claimed_on").isNull(), F.lit("missing_claim_date"))
        .when(F.col("claimed_on") < F.col("sold_on"), F.lit("claim_before_sale"))
    )
    filed_date = F.to_date(utc_wall_clock(F.col("filed_at")))
    late = F.when(
        F.col("claimed_on").isNotNull(), F.datediff(filed_date, F.col("claimed_on")) > late_after_days
    )
    return rows.select(
        "claim_id",
        "sku",
        "component_id",
        "serial_no",
        "sold_on",
        "claimed_on",
        "repair_cost",
        "repaired",
        "filed_at",
        reason.alias("reject_reason"),
        late.alias("filed_late"),
    )


def validate_warranty_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write Silver claims and the claims quarantine; return every claim with its outcome."""
    i = Inputs(spark, tables_dir)
    rows = validated_claims(i.claims, i.products)
    root = run_folder(spark, "claims")
    catalog.ensure_namespace(spark, "silver", f"{root}/silver.db")
    catalog.overwrite_table(rows.filter(F.col("reject_reason").isNull()), "silver.claims", f"{root}/silver/claims")
    catalog.overwrite_table(
        rows.filter(F.col("reject_reason").isNotNull()), "silver.claims_quarantine", f"{root}/silver/claims_quarantine"
    )
    good = catalog.read_table(spark, "silver.claims")
    bad = catalog.read_table(spark, "silver.claims_quarantine")
    return good.unionByName(bad)


def validated_bom(bom: DataFrame, products: DataFrame, components: DataFrame) -> DataFrame:
    """Distinct BOM rows with the first reject reason that applies, or null."""
    rows = (
        bom.distinct()
        .join(products.select("sku").distinct().withColumn("_sku", F.lit(True)), "sku", "left")
        .join(
            components.select("component_id").distinct().withColumn("_cmp", F.lit(True)),
            "component_id",
            "left",
        )
    )
    reason = (
        F.when(F.col("_sku").isNull(), F.lit("unknown_sku"))
        .when(F.col("_cmp").isNull(), F.lit("unknown_component"))
        .when(F.col("quantity") <= 0, F.lit("bad_quantity"))
        .when(F.col("unit_cost").isNull(), F.lit("missing_cost"))
    )
    return rows.select("sku", "component_id", "quantity", "unit_cost", "reusable", reason.alias("reject_reason"))


def validate_bom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write Silver BOM and the BOM quarantine; return every distinct row with its outcome."""
    i = Inputs(spark, tables_dir)
    rows = validated_bom(i.bom, i.products, i.components)
    root = run_folder(spark, "bom")
    catalog.ensure_namespace(spark, "silver", f"{root}/silver.db")
    catalog.overwrite_table(rows.filter(F.col("reject_reason").isNull()), "silver.bom", f"{root}/silver/bom")
    catalog.overwrite_table(
        rows.filter(F.col("reject_reason").isNotNull()), "silver.bom_quarantine", f"{root}/silver/bom_quarantine"
    )
    return catalog.read_table(spark, "silver.bom").unionByName(catalog.read_table(spark, "silver.bom_quarantine"))


def months_in_service(until: str) -> Column:
    """Calendar months from ``sold_month`` to the month in column ``until``."""
    return F.months_between(until, "sold_month").cast("int")


def _units_sold(i: Inputs, key: str) -> DataFrame:
    """Reported units per ``key`` (a column of the products) and month, without months that sold none."""
    return (
        i.table("monthly_unit_sales").distinct()
        .join(i.products.select("sku", "category"), "sku")
        .groupBy(key, F.trunc("sold_month", "month").alias("sold_month"))
        .agg(F.sum("units").alias("units"))
        .filter(F.col("units") > 0)
    )


def _failures(i: Inputs) -> DataFrame:
    """Valid claims of catalogue products with the months of sale and claim."""
    return _claims_with_category(i).select(
        "sku", "category", F.trunc("sold_on", "month").alias("sold_month"), F.trunc("claimed_on", "month").alias("claim_month")
    )


def _last_month(failures: DataFrame) -> Column:
    """The month of the latest claim, as a constant."""
    return F.lit(failures.agg(F.max("claim_month")).first()[0]).cast("date")


def warranty_claims_triangle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each month's sold units that had failed after each month in service, per product category.

    Every cohort has a row for each age that it has reached by the latest
    claim, also without claims; later ages are left out.
    """
    i = Inputs(spark, tables_dir)
    claims = _failures(i)
    return _triangle(i, claims, _last_month(claims))


def _triangle(i: Inputs, claims: DataFrame, last_month: Column) -> DataFrame:
    failed = claims.groupBy("category", "sold_month", months_in_service("claim_month").alias("months_in_service")).agg(
        F.count(F.lit(1)).alias("claims")
    )
    ages = F.explode(F.sequence(F.lit(0), months_in_service("last_month"))).alias("months_in_service")
    grid = (
        _units_sold(i, "category").withColumn("last_month", last_month)
        .filter(F.col("last_month") >= F.col("sold_month"))
        .select("category", "sold_month", "units", ages)
    )
    so_far = Window.partitionBy("category", "sold_month").orderBy("months_in_service")
    counted = grid.join(failed, ["category", "sold_month", "months_in_service"], "left").fillna(0, ["claims"])
    cumulative = counted.withColumn("cumulative_claims", F.sum("claims").over(so_far))
    return cumulative.select(
        "category",
        "sold_month",
        "months_in_service",
        "units",
        "claims",
        "cumulative_claims",
        (F.col("cumulative_claims") / F.col("units")).alias("cumulative_rate"),
    )


def warranty_reserve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write ``gold.warranty_reserve``: claims still to come per category and month of sale, and their repair cost."""
    i = Inputs(spark, tables_dir)
    repaired = F.count_if("repaired") / F.count(F.lit(1))
    repairs = _claims_with_category(i).groupBy("category").agg(
        repaired.alias("repair_rate"),
        F.avg(F.when(F.col("repaired"), F.col("repair_cost"))).cast("double").alias("mean_repair_cost"),
    )
    claims = _failures(i)
    triangle = cache_for_reuse(_triangle(i, claims, _last_month(claims)))
    reserve = cohorts.outstanding_claims(triangle, repairs)
    return layers.write_table(reserve, "gold.warranty_reserve", run_folder(spark, "reserve"))


def flag_defective_batches(
    spark: SparkSession, tables_dir: str, min_claims: int = 3, min_excess: float = 3.0
) -> DataFrame:
    """Units of one product sold in one month that fail far more often than their category and age explain."""
    i = Inputs(spark, tables_dir)
    claims = _failures(i)
    last_month = _last_month(claims)
    failed = claims.groupBy("sku", "sold_month").agg(F.count(F.lit(1)).alias("claims"))
    batches = (
        _units_sold(i, "sku").withColumn("last_month", last_month)
        .filter(F.col("last_month") >= F.col("sold_month"))
        .withColumn("age", months_in_service("last_month"))
        .join(failed, ["sku", "sold_month"], "left")
        .fillna(0, ["claims"])
        .join(i.products.select("sku", "category"), "sku")
    )
    return cohorts.suspect_batches(batches, _triangle(i, claims, last_month), min_claims, min_excess)


def load_unit_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write Silver unit sales, their quarantine and a reconciliation with the catalogue; return every row with its outcome."""
    i = Inputs(spark, tables_dir)
    root = run_folder(spark, "unit-sales")
    rows = sales.restored_units(i.table("monthly_unit_sales"), i.products)
    good = layers.write_table(rows.filter(F.col("reject_reason").isNull()), "silver.unit_sales", root)
    bad = layers.write_table(rows.filter(F.col("reject_reason").isNotNull()), "silver.unit_sales_quarantine", root)
    layers.write_table(sales.reconciliation(good, i.products), "silver.unit_sales_reconciliation", root)
    return good.unionByName(bad)
