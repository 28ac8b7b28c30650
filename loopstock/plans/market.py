"""Market jobs over Silver listings and their matches: prices, sellers,
locations, depreciation, outliers and parts supply."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopstock.functions.stats import count_where, exact_median, safe_ratio
from loopstock.operators import asof, coverage, lifecycle, reuse
from loopstock.operators.matching import rank_within
from loopstock.plans.inputs import Inputs
from loopstock.schemas import MONEY_SUM


def market_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Asking-price statistics and seller counts per search term, grade and currency."""
    return lifecycle.market_summary(Inputs(spark, tables_dir).silver)


def approx_distinct_sellers(spark: SparkSession, tables_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct sellers per search term and grade, with exact row counts.

    A HyperLogLog sketch per group (mergeable, fixed size); ``lg_config_k=14``
    gives a relative standard error near 0.8%, and small groups stay in the
    sketch's exact list mode.
    """
    s = Inputs(spark, tables_dir).silver
    return s.groupBy("search_category", "condition_grade").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("seller", lg_config_k)).cast("bigint").alias("approx_sellers"),
        F.count(F.lit(1)).alias("exact_rows"),
    )


def approx_price_quantiles(
    spark: SparkSession, tables_dir: str, currency: str = "USD", accuracy: int = 10000
) -> DataFrame:
    """Approximate quartiles of asking price per category and grade.

    ``percentile_approx`` keeps a bounded summary per group; its rank error is
    at most ``1 / accuracy`` of the group size.
    """
    i = Inputs(spark, tables_dir)
    rows = i.priced(currency).join(i.products.select("sku", "category"), "sku")
    q = F.percentile_approx("price_amount", [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy("category", "condition_grade").agg(
        F.count(F.lit(1)).alias("listings"), q.alias("q")
    ).select(
        "category",
        "condition_grade",
        "listings",
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"),
    )


def sample_listings_by_category(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 17
) -> DataFrame:
    """A reproducible Bernoulli sample of Silver listings, stratified by search term.

    Each listing is kept when a seeded hash of its key falls below
    ``fraction``, so the same seed gives the same sample however the data is
    partitioned, and every term is sampled at the same rate.
    """
    s = Inputs(spark, tables_dir).silver
    u = (F.xxhash64(F.col("listing_key"), F.lit(int(seed))).bitwiseAND(F.lit((1 << 53) - 1))).cast(
        "double"
    ) / F.lit(float(1 << 53))
    return s.filter(u < F.lit(float(fraction))).select(
        "listing_key",
        "search_category",
        "product_title",
        "price_amount",
        "currency",
        "condition_grade",
        "seller",
        "listing_url",
        "scraped_at",
    )


def seller_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per seller: listings, search terms, matched SKUs, share for parts and USD prices."""
    i = Inputs(spark, tables_dir)
    rows = i.silver_table.filter(F.col("seller").isNotNull()).join(i.matches, "listing_key", "left")
    usd = F.col("currency") == F.lit("USD")
    return rows.groupBy("seller").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("search_category").cast("bigint").alias("terms"),
        F.count_distinct(F.when(~F.col("ambiguous"), F.col("sku"))).cast("bigint").alias("matched_skus"),
        (count_where(F.col("condition_grade") == "for_parts") / F.count(F.lit(1))).alias("for_parts_share"),
        count_where(usd).alias("usd_listings"),
        exact_median(F.when(usd, F.col("price_amount"))).alias("median_usd_price"),
    )


def location_supply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver listings and distinct sellers per lower-cased city and grade."""
    s = Inputs(spark, tables_dir).silver.filter(F.col("location").isNotNull())
    return s.groupBy(F.lower("location").alias("city"), "condition_grade").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("seller").cast("bigint").alias("sellers"),
    )


def _matched_with_category(i: Inputs) -> DataFrame:
    good = i.matches.filter(F.col("sku").isNotNull() & ~F.col("ambiguous")).select("listing_key", "sku")
    return i.silver_table.join(good, "listing_key").join(i.products.select("sku", "category"), "sku")


def condition_mix_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each condition grade among matched listings per product category."""
    i = Inputs(spark, tables_dir)
    from pyspark.sql import Window

    per = _matched_with_category(i).groupBy("category", "condition_grade").agg(
        F.count(F.lit(1)).alias("listings")
    )
    total = F.sum("listings").over(Window.partitionBy("category"))
    return per.select("category", "condition_grade", "listings", (F.col("listings") / total).alias("share"))


def top_sellers_per_category(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` sellers with most matched listings in each category, with their share."""
    i = Inputs(spark, tables_dir)
    per = (
        _matched_with_category(i)
        .filter(F.col("seller").isNotNull())
        .groupBy("category", "seller")
        .agg(F.count(F.lit(1)).alias("listings"))
    )
    # Totals come from their own small aggregate, so only the top k of each task are shuffled for the ranking.
    totals = per.groupBy("category").agg(F.sum("listings").alias("total"))
    ranked = rank_within(per, ["category"], [F.col("listings").desc(), F.col("seller").asc()], k)
    return ranked.join(totals, "category").select(
        "category", "rank", "seller", "listings", (F.col("listings") / F.col("total")).alias("share")
    )


def price_outliers(spark: SparkSession, tables_dir: str, currency: str = "USD", min_listings: int = 5) -> DataFrame:
    """Priced matches far from their SKU's median by a robust (MAD-based) z-score above 3.5."""
    i = Inputs(spark, tables_dir)
    priced = i.priced(currency).select("listing_key", "sku", "price_amount")
    centre = priced.groupBy("sku").agg(
        F.count(F.lit(1)).alias("n"), exact_median(F.col("price_amount")).alias("median_price")
    ).filter(F.col("n") >= min_listings)
    dev = priced.join(centre, "sku").withColumn(
        "abs_dev", F.abs(F.col("price_amount").cast("double") - F.col("median_price"))
    )
    mad = dev.groupBy("sku").agg(exact_median(F.col("abs_dev")).alias("mad"))
    scored = dev.join(mad, "sku").filter(F.col("mad") > 0).withColumn(
        "robust_z", (F.col("price_amount").cast("double") - F.col("median_price")) / (F.lit(1.4826) * F.col("mad"))
    )
    return scored.filter(F.abs("robust_z") > 3.5).select(
        "listing_key", "sku", "price_amount", "median_price", "mad", "robust_z"
    )


def _age_points(i: Inputs, grades: list[str], currency: str = "USD") -> DataFrame:
    rows = i.priced(currency).filter(
        F.col("scraped_at").isNotNull() & F.col("condition_grade").isin(*grades)
    )
    return rows.join(
        i.products.select("sku", "category", "list_price", "launched_on").filter(F.col("list_price").isNotNull()),
        "sku",
    ).withColumn("age_days", F.datediff(F.to_date("scraped_at"), F.col("launched_on")))


def depreciation_by_age(spark: SparkSession, tables_dir: str, currency: str = "USD") -> DataFrame:
    """Median price over list price per category and whole years since launch."""
    i = Inputs(spark, tables_dir)
    pts = _age_points(i, ["open_box", "refurbished", "used"], currency).filter(F.col("age_days") >= 0)
    return pts.groupBy(
        "category", F.floor(F.col("age_days") / 365).cast("int").alias("age_years")
    ).agg(
        F.count(F.lit(1)).alias("listings"),
        exact_median(F.col("price_amount").cast("double") / F.col("list_price").cast("double")).alias(
            "median_retention"
        ),
    )


def depreciation_rate_fit(spark: SparkSession, tables_dir: str, currency: str = "USD") -> DataFrame:
    """Least-squares fit of ln(price / list price) against age in years, per category.

    ``regr_slope`` and ``regr_intercept`` are ordinary aggregates, so the fit
    is one distributed pass with partial aggregation.
    """
    i = Inputs(spark, tables_dir)
    pts = _age_points(i, ["used"], currency).filter(F.col("age_days") >= 0).select(
        "category",
        (F.col("age_days") / F.lit(365.25)).alias("x"),
        F.log(F.col("price_amount").cast("double") / F.col("list_price").cast("double")).alias("y"),
    )
    fit = pts.groupBy("category").agg(
        F.count(F.lit(1)).alias("points"),
        F.var_pop("x").alias("vx"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
    )
    return fit.filter((F.col("points") >= 2) & (F.col("vx") > 0)).select(
        "category", "points", "slope", "intercept", F.exp("slope").alias("annual_retention")
    )


def parts_harvest_value(spark: SparkSession, tables_dir: str, currency: str = "USD") -> DataFrame:
    """Per for-parts listing: the reusable component value against its asking price."""
    i = Inputs(spark, tables_dir)
    rows = i.priced(currency).filter(F.col("condition_grade") == "for_parts")
    bom = i.bom_summary.filter(F.col("reusable_cost").isNotNull()).select("sku", "reusable_cost")
    return rows.join(bom, "sku").select(
        "listing_key",
        "sku",
        "price_amount",
        "reusable_cost",
        (F.col("reusable_cost") - F.col("price_amount")).cast("decimal(23,2)").alias("harvest_margin"),
    )


def harvestable_component_supply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reusable component units that for-parts listings could yield, per component.

    Listings are counted per SKU before meeting the BOM, so the join emits one
    row per SKU and component rather than one per listing and component.
    """
    return _harvestable_supply(Inputs(spark, tables_dir))


def _harvestable_supply(i: Inputs) -> DataFrame:
    parts = lifecycle.priced_matches(i.silver_table, i.matches, None).filter(F.col("condition_grade") == "for_parts")
    per_sku = parts.groupBy("sku").agg(F.count(F.lit(1)).alias("listings"))
    reusable = lifecycle.distinct_bom(i.bom).filter(F.col("reusable") == F.lit(True))
    joined = per_sku.join(reusable, "sku")
    per_component = joined.groupBy("component_id").agg(
        F.sum("listings").cast("bigint").alias("for_parts_listings"),
        F.count_distinct("sku").cast("bigint").alias("skus"),
        F.sum(F.col("listings") * F.col("quantity")).cast("bigint").alias("harvestable_units"),
    )
    return per_component.join(i.components.select("component_id", "kind"), "component_id", "left").select(
        "component_id", "kind", "for_parts_listings", "skus", "harvestable_units"
    )


def seller_feedback_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest marketplace feedback per seller, from stored search responses."""
    from loopstock.sources.responses import response_items

    items = response_items(Inputs(spark, tables_dir).table("search_responses")).filter(
        F.col("seller").isNotNull()
    )
    per_response = items.groupBy("seller", "fetched_at", "response_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.col("feedback_percentage").try_cast("double")).alias("pct"),
        F.max(F.col("feedback_score").try_cast("bigint")).alias("score"),
    )
    latest = per_response.groupBy("seller").agg(
        F.sum("n").cast("bigint").alias("items"),
        F.max_by(F.struct("pct", "score"), F.struct("fetched_at", "response_id")).alias("latest"),
    )
    distinct_items = items.groupBy("seller").agg(F.count_distinct("item_id").cast("bigint").alias("distinct_items"))
    return latest.join(distinct_items, "seller").select(
        "seller",
        "items",
        "distinct_items",
        F.col("latest.pct").alias("feedback_pct"),
        F.col("latest.score").alias("feedback_score"),
    )


def search_term_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawl health per search term: responses, failures, empty results, items and URLs."""
    from loopstock.sources.responses import parse_responses

    parsed = parse_responses(Inputs(spark, tables_dir).table("search_responses"))
    items = F.filter(F.col("parsed.itemSummaries"), lambda x: x.isNotNull())
    per = parsed.select(
        "search_category",
        "http_status",
        "parseable",
        F.when(F.col("parseable"), F.coalesce(F.size(items), F.lit(0))).otherwise(0).alias("n_items"),
        F.when(F.col("parseable"), F.col("parsed.itemSummaries")).alias("arr"),
    )
    summary = per.groupBy("search_category").agg(
        F.count(F.lit(1)).alias("responses"),
        count_where(F.col("http_status") == 200).alias("ok"),
        count_where(~F.col("parseable")).alias("unparseable"),
        count_where(F.col("parseable") & (F.col("n_items") == 0)).alias("empty"),
        F.sum("n_items").cast("bigint").alias("items"),
    )
    urls = (
        per.select("search_category", F.explode("arr").alias("item"))
        .select("search_category", F.col("item.itemWebUrl").alias("url"))
        .filter(F.col("url").isNotNull())
        .groupBy("search_category")
        .agg(F.count_distinct("url").cast("bigint").alias("distinct_urls"))
    )
    return summary.join(urls, "search_category", "left").select(
        "search_category",
        "responses",
        "ok",
        "unparseable",
        "empty",
        "items",
        F.coalesce("distinct_urls", F.lit(0)).cast("bigint").alias("distinct_urls"),
    )


def resale_price_index(spark: SparkSession, tables_dir: str, currency: str = "USD") -> DataFrame:
    """Monthly median value retention (asking price / list price) per category and grade.

    A price index for valuation dashboards: how second-hand prices of each
    product category move month by month, per condition grade.
    """
    i = Inputs(spark, tables_dir)
    rows = i.priced(currency).filter(F.col("scraped_at").isNotNull()).join(
        i.products.select("sku", "category", "list_price").filter(F.col("list_price") > 0), "sku"
    )
    return rows.groupBy(
        "category", "condition_grade", F.trunc(F.to_date("scraped_at"), "month").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("sku").cast("bigint").alias("skus"),
        exact_median(F.col("price_amount").cast("double") / F.col("list_price").cast("double")).alias(
            "median_retention"
        ),
    )


def parts_supply_coverage(spark: SparkSession, tables_dir: str, months: int = 12) -> DataFrame:
    """Whether parts harvested from broken units could cover repair demand, per component.

    Supply: reusable units offered by Silver listings graded for_parts with an
    unambiguous SKU (as in harvestable_component_supply).  Demand: repaired
    valid claims naming the component in the last ``months`` months of claim
    dates.  coverage = supply / demand, null without demand.
    """
    i = Inputs(spark, tables_dir)
    supply = _harvestable_supply(i).select("component_id", "harvestable_units")
    claims = i.valid_claims.filter(F.col("repaired") & F.col("component_id").isNotNull())
    # The newest claim date, a one-row aggregate, sets the demand window.
    last = claims.agg(F.max("claimed_on").alias("d")).first()["d"]
    demand = (
        claims.filter(F.col("claimed_on") > F.add_months(F.lit(last), -months)) if last else claims.limit(0)
    ).groupBy("component_id").agg(F.count(F.lit(1)).alias("repair_demand"))
    return (
        i.components.select("component_id", "kind")
        .join(supply, "component_id", "left")
        .join(demand, "component_id", "left")
        .select(
            "component_id",
            "kind",
            F.coalesce("harvestable_units", F.lit(0)).cast("bigint").alias("harvestable_units"),
            F.coalesce("repair_demand", F.lit(0)).cast("bigint").alias("repair_demand"),
            safe_ratio(F.coalesce("harvestable_units", F.lit(0)), F.col("repair_demand")).alias("coverage"),
        )
    )


def currency_converted_resale_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median asking price in US dollars and retention per SKU and grade, over listings in every currency.

    A price is converted at the currency's last positive rate on or before the
    day of its scrape; listings without such a rate are left out.
    """
    i = Inputs(spark, tables_dir)
    rates = i.table("fx_rates").filter(F.col("usd_per_unit") > 0)
    dated = i.priced(None).select(
        "sku", "condition_grade", "price_amount", "currency", F.to_date("scraped_at").alias("scraped_on")
    )
    rated = asof.latest_on_or_before(dated, rates, "currency", "scraped_on", "rate_date", "usd_per_unit")
    in_usd = F.col("currency") == "USD"
    rate = F.when(in_usd, F.lit(1.0)).otherwise(F.col("usd_per_unit").cast("double"))
    converted = rated.withColumn("price_usd", F.col("price_amount").cast("double") * rate)
    per = converted.filter(F.col("price_usd").isNotNull()).groupBy("sku", "condition_grade").agg(
        F.count(F.lit(1)).alias("listings"),
        count_where(~in_usd).alias("foreign_listings"),
        exact_median(F.col("price_usd")).alias("median_price_usd"),
    )
    return per.join(i.products.select("sku", "list_price"), "sku", "left").select(
        "sku",
        "condition_grade",
        "listings",
        "foreign_listings",
        "median_price_usd",
        "list_price",
        safe_ratio(F.col("median_price_usd"), F.col("list_price")).alias("retention"),
    )


def rank_search_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search terms in the order in which each adds the most listings that no earlier term found."""
    found = Inputs(spark, tables_dir).valid.select("search_category", "listing_key")
    return coverage.rank_by_coverage(found, "search_category", "listing_key").withColumnsRenamed(
        {"items": "listings", "new_items": "new_listings"}
    )


def component_reuse_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every open warranty claim, a broken unit of another product on sale that can give the failed component.

    As many claims as possible are served, and no component serves two.
    """
    i = Inputs(spark, tables_dir)
    claims = i.valid_claims.filter(~F.col("repaired") & F.col("component_id").isNotNull())
    broken = lifecycle.priced_matches(i.silver_table, i.matches, None).filter(F.col("condition_grade") == "for_parts")
    parts = lifecycle.distinct_bom(i.bom).filter(F.col("reusable"))
    return reuse.match_reusable_components(
        claims.select("claim_id", "sku", "component_id"), broken.select("listing_key", "sku"), parts
    )
