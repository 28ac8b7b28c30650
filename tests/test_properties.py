"""Laws the jobs must keep on the sf0.01 tables and on the odd-rows copy."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from loopstock.operators import cleaning, matching
from loopstock.plans import catalogue, gold, layers, listings, market
from loopstock.plans.inputs import Inputs
from loopstock.session import run_folder


@pytest.fixture(scope="module")
def odd_dir():
    from tests.conftest import data_root

    return os.path.join(data_root(), "odd")


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_silver_rejected_superseded_sum_to_bronze(spark, sf_dir, odd_dir, which):
    folder = sf_dir if which == "sf" else odd_dir
    raw = spark.read.parquet(f"{folder}/raw_listings.parquet")
    report = layers.build_silver(spark, raw, run_folder(spark, "silver-law"))
    assert report.balanced
    assert report.bronze_rows == raw.count()
    valid = cleaning.prepare_listings(raw).filter(F.col("reject_reason").isNull()).count()
    assert report.silver_rows + report.superseded_rows == valid
    assert report.silver.select("listing_key").distinct().count() == report.silver_rows


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_resolve_keeps_one_row_per_listing(spark, sf_dir, odd_dir, which):
    folder = sf_dir if which == "sf" else odd_dir
    i = Inputs(spark, folder)
    m = i.matches
    assert m.count() == i.silver_table.count() == m.select("listing_key").distinct().count()
    assert m.filter(F.col("sku").isNull() & (F.col("method").isNotNull() | F.col("ambiguous"))).count() == 0


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_scores_within_bounds(spark, sf_dir, odd_dir, which):
    folder = sf_dir if which == "sf" else odd_dir
    s = gold.circularity_score_products(spark, folder)
    assert s.count() == spark.read.parquet(f"{folder}/products.parquet").count()
    bad = s.filter(
        (F.col("circularity_score") < 0)
        | (F.col("circularity_score") > 100)
        | (F.col("circularity_score").isNull() != (F.col("terms_used") == 0))
    )
    assert bad.count() == 0


def test_repartitioning_changes_nothing(spark, sf_dir):
    raw = spark.read.parquet(f"{sf_dir}/raw_listings.parquet")
    a = cleaning.silver_listings(raw)
    b = cleaning.silver_listings(raw.repartition(7, "seller"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_counts_sum_to_input(spark, sf_dir):
    n = spark.read.parquet(f"{sf_dir}/raw_listings.parquet").count()
    assert listings.bronze_listing_counts(spark, sf_dir).agg(F.sum("listings")).first()[0] == n
    assert listings.reject_reason_counts(spark, sf_dir).agg(F.sum("rows")).first()[0] == n


def test_approximate_sellers_within_tolerance(spark, sf_dir):
    approx = market.approx_distinct_sellers(spark, sf_dir)
    exact = Inputs(spark, sf_dir).silver.groupBy("search_category", "condition_grade").agg(
        F.count_distinct("seller").alias("exact")
    )
    rows = approx.join(exact, ["search_category", "condition_grade"]).collect()
    for r in rows:
        if r["exact"] <= 100:
            assert r["approx_sellers"] == r["exact"]
        else:
            assert abs(r["approx_sellers"] - r["exact"]) <= 0.05 * r["exact"]


def test_sample_is_reproducible_and_within_bounds(spark, sf_dir):
    a = market.sample_listings_by_category(spark, sf_dir, fraction=0.1, seed=3)
    b = market.sample_listings_by_category(spark, sf_dir, fraction=0.1, seed=3)
    assert a.exceptAll(b).count() == 0
    silver = Inputs(spark, sf_dir).silver
    per_term = silver.groupBy("search_category").agg(F.count(F.lit(1)).alias("n"))
    got = a.groupBy("search_category").agg(F.count(F.lit(1)).alias("k"))
    for r in per_term.join(got, "search_category", "left").collect():
        k = r["k"] or 0
        n = r["n"]
        assert abs(k - 0.1 * n) <= 4 * (n * 0.1 * 0.9) ** 0.5 + 1


def test_sibling_groups_match_brute_force(spark, sf_dir):
    import itertools

    groups = {r["sku"]: (r["group_id"], r["group_size"]) for r in catalogue.sku_sibling_groups(spark, sf_dir).collect()}
    skus = [r["sku"] for r in spark.read.parquet(f"{sf_dir}/products.parquet").select("sku").collect()]
    norm = {s: s.upper().replace("-", "") for s in skus}

    def one_edit(a, b):
        if a == b or abs(len(a) - len(b)) > 1:
            return False
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long_ = (a, b) if len(a) < len(b) else (b, a)
        return any(long_[:i] + long_[i + 1:] == short for i in range(len(long_)))

    parent = {s: s for s in skus}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in itertools.combinations(skus, 2):
        if one_edit(norm[a], norm[b]):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for s in skus:
        members.setdefault(find(s), []).append(s)
    assert groups == {s: (min(members[find(s)]), len(members[find(s)])) for s in skus}


def test_code_groups_connect_through_shared_codes(spark):
    from loopstock.operators import graphs

    codes = spark.createDataFrame(
        [("a", "X11111"), ("b", "X11111"), ("b", "Y22222"), ("c", "Y22222"), ("d", "Z33333"), ("c", "Y22222"),
         ("a", "Y22222")],
        "listing_key string, code string",
    )
    got = {r["listing_key"]: (r["group_id"], r["group_size"], r["top_code"]) for r in graphs.code_groups(codes).collect()}
    assert got == {
        "a": ("a", 3, "Y22222"),
        "b": ("a", 3, "Y22222"),
        "c": ("a", 3, "Y22222"),
        "d": ("d", 1, "Z33333"),
    }


def test_near_duplicates_group_copies_across_sellers(spark):
    from loopstock.operators import similarity

    # Made-up adverts: two sellers copy one title with different case and punctuation.
    silver = spark.createDataFrame(
        [
            ("1", "s1", "Zentro Echo 25 Lite ZT-2LFM2D"),
            ("2", "s2", "ZENTRO echo 25 lite (zt-2lfm2d)!!"),
            ("3", "s3", "completely different words here"),
            ("4", "s1", "Zentro Echo 25 Lite ZT-2LFM2D"),
        ],
        "listing_key string, seller string, product_title string",
    )
    got = {r["listing_key"]: r["group_id"] for r in similarity.near_duplicate_listings(silver).collect()}
    assert got == {"1": "1", "2": "1", "4": "1"}


def test_matching_plans_have_no_cartesian_join(spark, sf_dir):
    i = Inputs(spark, sf_dir)
    plan = matching.resolve_matches(i.silver_table, i.products)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_approx_quartiles_within_rank_tolerance(spark, sf_dir):
    i = Inputs(spark, sf_dir)
    q = market.approx_price_quantiles(spark, sf_dir).collect()
    rows = i.priced().join(i.products.select("sku", "category"), "sku").select(
        "category", "condition_grade", "price_amount"
    ).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r["category"], r["condition_grade"]), []).append(r["price_amount"])
    assert len(q) == len(groups)
    for r in q:
        values = sorted(groups[(r["category"], r["condition_grade"])])
        n = len(values)
        assert r["listings"] == n
        tol = max(1, 0.01 * n)
        for p, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - tol <= p * n <= hi + tol


def test_survival_curves_fall_within_unit_interval(spark, sf_dir):
    from pyspark.sql import Window

    from loopstock.plans import reliability

    curve = reliability.component_survival_curve(spark, sf_dir)
    w = Window.partitionBy("component_id").orderBy("age_quarter")
    checked = curve.withColumn("prev", F.lag("survival").over(w))
    assert checked.filter((F.col("survival") < 0) | (F.col("survival") > 1)).count() == 0
    assert checked.filter(F.col("prev").isNotNull() & (F.col("survival") > F.col("prev") + 1e-12)).count() == 0


def test_forecast_is_non_negative_with_a_band(spark, sf_dir):
    from loopstock.plans import reliability

    fc = reliability.claims_forecast(spark, sf_dir)
    categories = spark.read.parquet(f"{sf_dir}/products.parquet").select("category").distinct().count()
    assert fc.count() == 12 * categories
    assert fc.filter(
        (F.col("forecast_claims") < 0) | (F.col("lower") > F.col("forecast_claims")) | (F.col("upper") < F.col("forecast_claims"))
    ).count() == 0


def test_parts_coverage_agrees_with_harvestable_supply(spark, sf_dir):
    supply = {
        r["component_id"]: r["harvestable_units"] for r in market.harvestable_component_supply(spark, sf_dir).collect()
    }
    rows = market.parts_supply_coverage(spark, sf_dir).collect()
    assert len(rows) == spark.read.parquet(f"{sf_dir}/components.parquet").count()
    for r in rows:
        assert r["harvestable_units"] == supply.get(r["component_id"], 0)
        if r["repair_demand"] == 0:
            assert r["coverage"] is None
        else:
            assert abs(r["coverage"] - r["harvestable_units"] / r["repair_demand"]) < 1e-12


def test_page_listing_counts_match_markup(spark, sf_dir, duck):
    from loopstock.sources import pages

    got = {
        r["page_id"]: r["n"]
        for r in pages.extract_html_listings(spark.read.parquet(f"{sf_dir}/listing_pages.parquet"))
        .groupBy("page_id")
        .count()
        .withColumnRenamed("count", "n")
        .collect()
    }
    sql = r"""
    SELECT page_id, len(regexp_extract_all(
             regexp_replace(html, '(?s)<script.*?</script>|<style.*?</style>|<!--.*?-->', '', 'g'),
             'class="(?:[^"]*\s)?listing(?:\s[^"]*)?"')) AS n
    FROM listing_pages"""
    expected = {pid: n for pid, n in duck.execute(sql).fetchall() if n > 0}
    assert got == expected
