"""Reference SQL of the queries whose result SQL can state, for DuckDB.

Each statement reads the input tables registered as views under their own
names (``raw_listings``, ``products``, ...).  They restate the definitions
directly and by brute force where the Spark jobs use blocking (fuzzy codes,
brand phrases, title tokens), so a blocking bug cannot hide.  Tests run both
engines over the same tables and compare the rows.

The shared steps are common table expressions, composed per query.
"""

from __future__ import annotations

from loopstock.functions.text import PRICE_PATTERN, SCRAPE_TIME_PATTERN, SKU_CODE_PATTERN

_WS = "' ' || chr(9) || chr(13) || chr(10)"


def _clean(col: str) -> str:
    return f"nullif(trim({col}, {_WS}), '')"


def _norm(col: str) -> str:
    return f"trim(regexp_replace(lower({col}), '[^\\p{{L}}\\p{{N}}]+', ' ', 'g'), ' ')"


def _seq(col: str) -> str:
    return f"list_filter(string_split({_norm(col)}, ' '), lambda x: x <> '')"


def _distinct(list_expr: str) -> str:
    return f"list_filter({list_expr}, lambda x, i: list_position({list_expr}, x) = i)"


CLEANED = f"""
cleaned AS (
  SELECT {_clean('search_category')} AS search_category,
         {_clean('product_title')} AS product_title,
         {_clean('price')} AS price,
         CASE WHEN regexp_full_match({_clean('price')}, '{PRICE_PATTERN[1:-1]}')
              THEN TRY_CAST(replace(regexp_extract({_clean('price')}, '{PRICE_PATTERN}', 1), ',', '') AS DECIMAL(12,2))
         END AS price_amount,
         upper({_clean('currency')}) AS currency,
         {_clean('condition')} AS condition,
         {_clean('seller')} AS seller,
         {_clean('location')} AS location,
         {_clean('listing_url')} AS listing_url,
         CASE WHEN regexp_full_match({_clean('scraped_at')}, '{SCRAPE_TIME_PATTERN[1:-1]}')
              THEN TRY_STRPTIME({_clean('scraped_at')}, '%Y-%m-%d %H:%M:%S')
         END AS scraped_at
  FROM raw_listings
)"""

GRADED = """
graded AS (
  SELECT search_category, product_title, price, price_amount, currency, condition,
         CASE WHEN condition IS NULL THEN 'unknown'
              WHEN contains(lower(condition), 'parts') OR contains(lower(condition), 'not working') THEN 'for_parts'
              WHEN contains(lower(condition), 'refurb') OR contains(lower(condition), 'renewed') THEN 'refurbished'
              WHEN contains(lower(condition), 'open box') THEN 'open_box'
              WHEN regexp_matches(lower(condition), '\\bused\\b') OR contains(lower(condition), 'pre-owned')
                   OR contains(lower(condition), 'like new') THEN 'used'
              WHEN regexp_matches(lower(condition), '\\bnew\\b') THEN 'new'
              ELSE 'unknown' END AS condition_grade,
         seller, location, listing_url, scraped_at
  FROM cleaned
)"""

VALIDATED = """
validated AS (
  SELECT *,
         CASE WHEN listing_url IS NULL THEN 'missing_url'
              WHEN product_title IS NULL THEN 'missing_title'
              WHEN price_amount IS NULL OR price_amount <= 0 THEN 'bad_price'
              WHEN currency IS NULL THEN 'missing_currency'
         END AS reject_reason
  FROM graded
)"""

VALID = """
valid AS (
  SELECT regexp_extract(listing_url, '^[^?#]*', 0) AS listing_key, *
  FROM validated WHERE reject_reason IS NULL
)"""

SILVER = """
silver AS (
  SELECT listing_key, search_category, product_title, price_amount, currency, condition,
         condition_grade, seller, location, listing_url, scraped_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY listing_key
      ORDER BY scraped_at DESC NULLS LAST, listing_url ASC NULLS FIRST,
               search_category ASC NULLS FIRST, product_title ASC NULLS FIRST, price ASC NULLS FIRST,
               price_amount ASC NULLS FIRST, currency ASC NULLS FIRST, condition ASC NULLS FIRST,
               condition_grade ASC NULLS FIRST, seller ASC NULLS FIRST, location ASC NULLS FIRST) AS rn
    FROM valid
  ) WHERE rn = 1
)"""

_CODE = SKU_CODE_PATTERN

CODES = f"""
codes AS (
  SELECT listing_key, CAST(pos AS INTEGER) AS pos, replace(m, '-', '') AS code
  FROM (
    SELECT listing_key, unnest(ms) AS m, generate_subscripts(ms, 1) AS pos
    FROM (SELECT listing_key, regexp_extract_all(upper(product_title), '{_CODE}') AS ms FROM silver)
  )
)"""

CATALOGUE = f"""
catalogue AS (
  SELECT sku, replace(upper(sku), '-', '') AS sku_norm, brand, model, category, list_price, units_sold,
         launched_on, {_seq('brand')} AS brand_tokens, {_distinct(_seq('model'))} AS model_tokens
  FROM products
)"""

EXACT = """
exact AS (
  SELECT DISTINCT c.listing_key, k.sku, 1.0::DOUBLE AS score
  FROM codes c JOIN catalogue k ON c.code = k.sku_norm
)"""

FUZZY = """
fuzzy AS (
  SELECT c.listing_key, k.sku,
         max(1.0 - 1.0 / greatest(length(c.code), length(k.sku_norm)))::DOUBLE AS score
  FROM codes c, catalogue k
  WHERE length(c.code) >= 5 AND levenshtein(c.code, k.sku_norm) = 1
  GROUP BY c.listing_key, k.sku
)"""

BRANDS = f"""
brand_phrases AS (
  SELECT brand, ' ' || array_to_string({_seq('brand')}, ' ') || ' ' AS phrase, len({_seq('brand')}) AS n_tokens
  FROM (SELECT DISTINCT brand FROM products) WHERE len({_seq('brand')}) > 0
),
tagged AS (
  SELECT s.listing_key, (
    SELECT b.brand FROM brand_phrases b
    WHERE instr(' ' || array_to_string({_seq('s.product_title')}, ' ') || ' ', b.phrase) > 0
    ORDER BY instr(' ' || array_to_string({_seq('s.product_title')}, ' ') || ' ', b.phrase), b.n_tokens DESC, b.brand
    LIMIT 1) AS brand
  FROM silver s
)"""

TITLES = f"""
title_tokens AS (
  SELECT s.listing_key, t.brand, {_distinct(_seq('s.product_title'))} AS toks
  FROM silver s JOIN tagged t USING (listing_key) WHERE t.brand IS NOT NULL
),
titles AS (
  SELECT l.listing_key, k.sku,
         CAST(len(list_filter(k.model_tokens, lambda x: list_contains(l.toks, x))) AS DOUBLE) / len(k.model_tokens) AS score
  FROM title_tokens l JOIN catalogue k ON l.brand = k.brand
  WHERE len(k.model_tokens) > 0
    AND len(list_filter(k.model_tokens, lambda x: regexp_matches(x, '[0-9]') AND NOT list_contains(l.toks, x))) = 0
    AND CAST(len(list_filter(k.model_tokens, lambda x: list_contains(l.toks, x))) AS DOUBLE) / len(k.model_tokens) >= 0.75
)"""

RESOLVED = """
candidates AS (
  SELECT listing_key, sku, score, 1 AS stage, 'exact' AS method FROM exact
  UNION ALL SELECT listing_key, sku, score, 2, 'fuzzy' FROM fuzzy
  UNION ALL SELECT listing_key, sku, score, 3, 'title' FROM titles
),
first_stage AS (SELECT listing_key, min(stage) AS stage FROM candidates GROUP BY listing_key),
staged AS (SELECT c.* FROM candidates c JOIN first_stage f USING (listing_key, stage)),
top_score AS (SELECT listing_key, max(score) AS score FROM staged GROUP BY listing_key),
decided AS (
  SELECT s.listing_key, min(s.sku) AS sku, any_value(s.method) AS method, any_value(s.score) AS score,
         count(*) > 1 AS ambiguous
  FROM staged s JOIN top_score t ON s.listing_key = t.listing_key AND s.score = t.score
  GROUP BY s.listing_key
),
matches AS (
  SELECT s.listing_key, d.sku, d.method, d.score, coalesce(d.ambiguous, false) AS ambiguous
  FROM silver s LEFT JOIN decided d USING (listing_key)
)"""

PRICED = """
priced AS (
  SELECT s.*, m.sku FROM silver s JOIN matches m USING (listing_key)
  WHERE m.sku IS NOT NULL AND NOT m.ambiguous AND s.currency = 'USD'
)"""

VALID_CLAIMS = """
valid_claims AS (
  SELECT DISTINCT * FROM warranty_claims WHERE claimed_on IS NOT NULL AND claimed_on >= sold_on
)"""

BOM_ROWS = """
bom_rows AS (SELECT DISTINCT * FROM bom WHERE sku IN (SELECT sku FROM products))
"""

JOIN_BOM_CTE = """
join_bom AS (
  SELECT p.sku, coalesce(b.component_count, 0)::BIGINT AS component_count,
         b.bom_cost::DECIMAL(22,2) AS bom_cost,
         CASE WHEN b.bom_cost IS NOT NULL THEN coalesce(b.reusable_cost, 0) END::DECIMAL(22,2) AS reusable_cost
  FROM products p LEFT JOIN (
    SELECT sku, count(DISTINCT component_id) AS component_count, sum(quantity * unit_cost) AS bom_cost,
           sum(CASE WHEN reusable THEN quantity * unit_cost END) AS reusable_cost
    FROM bom_rows GROUP BY sku) b USING (sku)
)"""

JOIN_WARRANTY_CTE = """
join_warranty AS (
  SELECT p.sku, coalesce(c.claims, 0)::BIGINT AS claims,
         CASE WHEN p.units_sold <> 0 THEN coalesce(c.claims, 0)::DOUBLE / p.units_sold END AS claim_rate,
         CASE WHEN coalesce(c.claims, 0) > 0 THEN c.repaired::DOUBLE / c.claims END AS repair_rate,
         c.mean_repair_cost::DOUBLE AS mean_repair_cost
  FROM products p LEFT JOIN (
    SELECT sku, count(*) AS claims, count_if(repaired) AS repaired,
           avg(CASE WHEN repaired THEN repair_cost END) AS mean_repair_cost
    FROM valid_claims GROUP BY sku) c USING (sku)
)"""

RESALE_CTE = """
resale_value AS (
  SELECT r.sku, r.condition_grade, r.listings, r.median_price, p.list_price,
         CASE WHEN p.list_price <> 0 THEN r.median_price / p.list_price END AS retention
  FROM (SELECT sku, condition_grade, count(*)::BIGINT AS listings, median(price_amount::DOUBLE) AS median_price
        FROM priced GROUP BY sku, condition_grade) r
  LEFT JOIN products p USING (sku)
)"""

SCORES_CTE = """
scores AS (
  SELECT sku, resale_term, reuse_term, refurbishment_term,
         ((resale_term IS NOT NULL)::INT + (reuse_term IS NOT NULL)::INT + (refurbishment_term IS NOT NULL)::INT)
           AS terms_used,
         CASE WHEN resale_term IS NOT NULL OR reuse_term IS NOT NULL OR refurbishment_term IS NOT NULL
              THEN 100.0 * (coalesce(resale_term, 0) + coalesce(reuse_term, 0) + coalesce(refurbishment_term, 0))
                   / ((resale_term IS NOT NULL)::INT + (reuse_term IS NOT NULL)::INT
                      + (refurbishment_term IS NOT NULL)::INT) END AS circularity_score,
         listing_count, claim_count
  FROM (
    SELECT p.sku,
           CASE WHEN l.resale_median IS NOT NULL AND p.list_price <> 0
                THEN least(l.resale_median / p.list_price, 1.0) END AS resale_term,
           CASE WHEN b.bom_cost <> 0 THEN b.reusable_cost::DOUBLE / b.bom_cost::DOUBLE END AS reuse_term,
           w.repair_rate AS refurbishment_term,
           coalesce(l.listing_count, 0)::BIGINT AS listing_count,
           w.claims AS claim_count
    FROM products p
    LEFT JOIN (SELECT sku, count(*) AS listing_count,
                      median(CASE WHEN condition_grade IN ('open_box', 'refurbished', 'used')
                                  THEN price_amount::DOUBLE END) AS resale_median
               FROM priced GROUP BY sku) l USING (sku)
    LEFT JOIN join_bom b USING (sku)
    LEFT JOIN join_warranty w USING (sku)
  )
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip() for c in ctes) + "\n"


_LISTING_CHAIN = (CLEANED, GRADED, VALIDATED, VALID, SILVER)
_MATCH_CHAIN = _LISTING_CHAIN + (CODES, CATALOGUE, EXACT, FUZZY, BRANDS, TITLES, RESOLVED)
_GOLD_CHAIN = _MATCH_CHAIN + (PRICED, VALID_CLAIMS, BOM_ROWS, JOIN_BOM_CTE, JOIN_WARRANTY_CTE, RESALE_CTE, SCORES_CTE)

CLEAN_LISTINGS_SQL = _with(CLEANED) + "SELECT * FROM cleaned"
GRADE_CONDITION_SQL = _with(CLEANED, GRADED) + "SELECT * FROM graded"
VALIDATE_LISTINGS_SQL = _with(CLEANED, GRADED, VALIDATED) + "SELECT * FROM validated"
LATEST_LISTINGS_SQL = _with(*_LISTING_CHAIN) + "SELECT * FROM silver"
TOKENIZE_TITLES_SQL = _with(*_LISTING_CHAIN) + (
    f"SELECT listing_key, {_norm('product_title')} AS title_norm, {_distinct(_seq('product_title'))} AS tokens FROM silver"
)
EXTRACT_SKUS_SQL = _with(*_LISTING_CHAIN, CODES) + "SELECT * FROM codes"
TAG_BRAND_SQL = _with(*_LISTING_CHAIN, BRANDS) + "SELECT * FROM tagged"
MATCH_EXACT_SQL = _with(*_LISTING_CHAIN, CODES, CATALOGUE, EXACT) + "SELECT * FROM exact"
MATCH_FUZZY_SQL = _with(*_LISTING_CHAIN, CODES, CATALOGUE, FUZZY) + "SELECT * FROM fuzzy"
MATCH_TITLES_SQL = _with(*_LISTING_CHAIN, CATALOGUE, BRANDS, TITLES) + "SELECT * FROM titles"
RESOLVE_MATCHES_SQL = _with(*_MATCH_CHAIN) + "SELECT * FROM matches"
MATCH_METHOD_SUMMARY_SQL = _with(*_MATCH_CHAIN) + """
SELECT s.search_category, coalesce(m.method, 'none') AS method, count(*)::BIGINT AS listings,
       count_if(m.ambiguous)::BIGINT AS ambiguous, avg(m.score) AS mean_score
FROM silver s JOIN matches m USING (listing_key) GROUP BY 1, 2"""

BRONZE_LISTING_COUNTS_SQL = "SELECT search_category, count(*)::BIGINT AS listings FROM raw_listings GROUP BY 1"
REJECT_REASON_COUNTS_SQL = _with(CLEANED, GRADED, VALIDATED) + """
SELECT search_category, coalesce(reject_reason, 'valid') AS outcome, count(*)::BIGINT AS rows
FROM validated GROUP BY 1, 2"""
CURRENCY_MIX_SQL = _with(CLEANED) + """
SELECT search_category, currency, count(*)::BIGINT AS rows, count_if(coalesce(price_amount > 0, false))::BIGINT AS priced_rows
FROM cleaned GROUP BY 1, 2"""

MARKET_SUMMARY_SQL = _with(*_LISTING_CHAIN) + """
SELECT search_category, condition_grade, currency, count(*)::BIGINT AS listings,
       count(DISTINCT seller)::BIGINT AS sellers, min(price_amount) AS min_price,
       median(price_amount::DOUBLE) AS median_price, avg(price_amount)::DOUBLE AS mean_price,
       max(price_amount) AS max_price
FROM silver GROUP BY 1, 2, 3"""

LOCATION_SUPPLY_SQL = _with(*_LISTING_CHAIN) + """
SELECT lower(location) AS city, condition_grade, count(*)::BIGINT AS listings,
       count(DISTINCT seller)::BIGINT AS sellers
FROM silver WHERE location IS NOT NULL GROUP BY 1, 2"""

JOIN_BOM_SQL = _with(BOM_ROWS, JOIN_BOM_CTE) + "SELECT * FROM join_bom"
JOIN_WARRANTY_SQL = _with(VALID_CLAIMS, JOIN_WARRANTY_CTE) + "SELECT * FROM join_warranty"
RESALE_VALUE_SQL = _with(*_MATCH_CHAIN, PRICED, RESALE_CTE) + "SELECT * FROM resale_value"
CIRCULARITY_SCORE_PRODUCTS_SQL = _with(*_GOLD_CHAIN) + "SELECT * FROM scores"

COMPONENT_LIFECYCLE_SQL = _with(VALID_CLAIMS, BOM_ROWS) + """
SELECT c.component_id, c.kind, coalesce(f.claims, 0)::BIGINT AS claims,
       coalesce(e.units_exposed, 0)::BIGINT AS units_exposed,
       CASE WHEN coalesce(e.units_exposed, 0) <> 0 THEN coalesce(f.claims, 0)::DOUBLE / e.units_exposed END
         AS failure_rate,
       f.median_days AS median_days_to_failure,
       CASE WHEN coalesce(f.claims, 0) > 0 THEN f.repaired::DOUBLE / f.claims END AS repair_rate
FROM components c
LEFT JOIN (SELECT component_id, count(*) AS claims, count_if(repaired) AS repaired,
                  median((claimed_on - sold_on)::DOUBLE) AS median_days
           FROM valid_claims WHERE component_id IS NOT NULL GROUP BY 1) f USING (component_id)
LEFT JOIN (SELECT b.component_id, sum(p.units_sold * b.quantity) AS units_exposed
           FROM bom_rows b JOIN products p USING (sku) GROUP BY 1) e USING (component_id)"""

REFURBISHMENT_OPPORTUNITIES_SQL = _with(*_MATCH_CHAIN, PRICED, RESALE_CTE, VALID_CLAIMS, JOIN_WARRANTY_CTE) + """
SELECT category, rank::INTEGER AS rank, sku, refurbished_median, buy_median, mean_repair_cost, margin FROM (
  SELECT p.category, m.sku, m.refurbished_median, m.buy_median, w.mean_repair_cost,
         m.refurbished_median - m.buy_median - w.mean_repair_cost AS margin,
         row_number() OVER (PARTITION BY p.category
                            ORDER BY m.refurbished_median - m.buy_median - w.mean_repair_cost DESC, m.sku) AS rank
  FROM (SELECT sku, max(CASE WHEN condition_grade = 'refurbished' THEN median_price END) AS refurbished_median,
               min(CASE WHEN condition_grade IN ('used', 'for_parts') THEN median_price END) AS buy_median
        FROM resale_value GROUP BY sku) m
  JOIN join_warranty w USING (sku) JOIN products p USING (sku)
  WHERE m.refurbished_median - m.buy_median - w.mean_repair_cost > 0
) WHERE rank <= 10"""

CIRCULARITY_SCORE_COMPONENTS_SQL = _with(*_GOLD_CHAIN) + """
SELECT component_id, resale_term, reuse_term, refurbishment_term,
       ((resale_term IS NOT NULL)::INT + (reuse_term IS NOT NULL)::INT + (refurbishment_term IS NOT NULL)::INT)
         AS terms_used,
       CASE WHEN resale_term IS NOT NULL OR reuse_term IS NOT NULL OR refurbishment_term IS NOT NULL
            THEN 100.0 * (coalesce(resale_term, 0) + coalesce(reuse_term, 0) + coalesce(refurbishment_term, 0))
                 / ((resale_term IS NOT NULL)::INT + (reuse_term IS NOT NULL)::INT
                    + (refurbishment_term IS NOT NULL)::INT) END AS circularity_score,
       sku_count, claim_count
FROM (
  SELECT c.component_id, b.resale_term,
         CASE WHEN b.costed <> 0 THEN coalesce(b.reusable_cost, 0)::DOUBLE / b.costed::DOUBLE END AS reuse_term,
         CASE WHEN coalesce(f.claims, 0) > 0 THEN f.repaired::DOUBLE / f.claims END AS refurbishment_term,
         coalesce(b.sku_count, 0)::BIGINT AS sku_count, coalesce(f.claims, 0)::BIGINT AS claim_count
  FROM components c
  LEFT JOIN (SELECT r.component_id, count(DISTINCT r.sku) AS sku_count, avg(s.resale_term) AS resale_term,
                    sum(CASE WHEN r.reusable THEN r.quantity * r.unit_cost END) AS reusable_cost,
                    sum(r.quantity * r.unit_cost) AS costed
             FROM bom_rows r LEFT JOIN scores s USING (sku) GROUP BY 1) b USING (component_id)
  LEFT JOIN (SELECT component_id, count(*) AS claims, count_if(repaired) AS repaired
             FROM valid_claims WHERE component_id IS NOT NULL GROUP BY 1) f USING (component_id)
)"""

LIFECYCLE_ROLLUP_SQL = _with(*_GOLD_CHAIN) + """
SELECT p.category, p.brand, s.sku, grouping(p.category, p.brand, s.sku)::INTEGER AS level,
       count(*)::BIGINT AS products, sum(s.listing_count)::BIGINT AS listings,
       sum(s.claim_count)::BIGINT AS claims, avg(s.circularity_score) AS mean_score
FROM scores s JOIN products p USING (sku)
GROUP BY ROLLUP (p.category, p.brand, s.sku)"""

BRAND_CIRCULARITY_RANKING_SQL = _with(*_GOLD_CHAIN) + """
SELECT row_number() OVER (ORDER BY mean_score DESC NULLS LAST, brand)::INTEGER AS rank, * FROM (
  SELECT p.brand, count(*)::BIGINT AS products, count(s.circularity_score)::BIGINT AS scored_products,
         avg(s.circularity_score) AS mean_score
  FROM products p LEFT JOIN scores s USING (sku) GROUP BY p.brand)"""

CLAIM_DELAY_BY_CATEGORY_SQL = _with(VALID_CLAIMS) + """
SELECT category, count(*)::BIGINT AS claims,
       min(days) FILTER (WHERE cd >= 0.5)::INTEGER AS p50_days,
       min(days) FILTER (WHERE cd >= 0.9)::INTEGER AS p90_days,
       avg(days) AS mean_days
FROM (SELECT p.category, (c.claimed_on - c.sold_on) AS days,
             cume_dist() OVER (PARTITION BY p.category ORDER BY c.claimed_on - c.sold_on) AS cd
      FROM valid_claims c JOIN products p USING (sku))
GROUP BY category"""

COMPONENT_FAILURE_BY_AGE_SQL = _with(VALID_CLAIMS) + """
SELECT kind, age_quarter, claims,
       claims / sum(claims) OVER (PARTITION BY kind) AS share,
       sum(claims) OVER (PARTITION BY kind ORDER BY age_quarter) / sum(claims) OVER (PARTITION BY kind)
         AS cumulative_share
FROM (SELECT k.kind, floor((c.claimed_on - c.sold_on) / 91)::INTEGER AS age_quarter, count(*)::BIGINT AS claims
      FROM valid_claims c JOIN components k USING (component_id) GROUP BY 1, 2)"""

REPEAT_FAILURES_SQL = _with(VALID_CLAIMS) + """
SELECT serial_no, sku, count(*)::BIGINT AS claims, count(DISTINCT component_id)::BIGINT AS distinct_components,
       min(claimed_on) AS first_claimed_on, max(claimed_on) AS last_claimed_on,
       (max(claimed_on) - min(claimed_on))::INTEGER AS days_between
FROM valid_claims GROUP BY 1, 2 HAVING count(*) >= 2"""

REPAIR_COST_BY_KIND_SQL = _with(VALID_CLAIMS) + """
SELECT kind, count(*)::BIGINT AS claims, count_if(repaired)::BIGINT AS repaired,
       count_if(repaired AND repair_cost IS NOT NULL)::BIGINT AS costed,
       sum(CASE WHEN repaired THEN repair_cost END)::DECIMAL(22,2) AS total_cost,
       sum(CASE WHEN repaired THEN repair_cost END)::DOUBLE
         / nullif(count_if(repaired AND repair_cost IS NOT NULL), 0) AS mean_cost,
       max(CASE WHEN repaired THEN repair_cost END) AS max_cost
FROM (SELECT k.kind, c.repaired, c.repair_cost FROM valid_claims c JOIN components k USING (component_id)
      UNION ALL
      SELECT 'undiagnosed', repaired, repair_cost FROM valid_claims WHERE component_id IS NULL)
GROUP BY kind"""

MONTHLY_CLAIM_TREND_SQL = _with(VALID_CLAIMS) + """
SELECT p.category, date_trunc('month', c.claimed_on)::DATE AS month, count(*)::BIGINT AS claims,
       count_if(c.repaired)::BIGINT AS repaired,
       coalesce(sum(CASE WHEN c.repaired THEN c.repair_cost END), 0)::DECIMAL(22,2) AS repair_cost
FROM valid_claims c JOIN products p USING (sku) GROUP BY 1, 2"""

PARTS_HARVEST_VALUE_SQL = _with(*_GOLD_CHAIN) + """
SELECT x.listing_key, x.sku, x.price_amount, b.reusable_cost,
       (b.reusable_cost - x.price_amount)::DECIMAL(23,2) AS harvest_margin
FROM priced x JOIN join_bom b USING (sku)
WHERE x.condition_grade = 'for_parts' AND b.reusable_cost IS NOT NULL"""

DEPRECIATION_BY_AGE_SQL = _with(*_MATCH_CHAIN, PRICED) + """
SELECT category, age_years, count(*)::BIGINT AS listings, median(retention) AS median_retention
FROM (SELECT p.category, floor((x.scraped_at::DATE - p.launched_on) / 365)::INTEGER AS age_years,
             x.price_amount::DOUBLE / p.list_price::DOUBLE AS retention
      FROM priced x JOIN products p USING (sku)
      WHERE x.scraped_at IS NOT NULL AND p.list_price IS NOT NULL
        AND x.condition_grade IN ('open_box', 'refurbished', 'used')
        AND x.scraped_at::DATE - p.launched_on >= 0)
GROUP BY 1, 2"""

DEPRECIATION_RATE_FIT_SQL = _with(*_MATCH_CHAIN, PRICED) + """
SELECT category, count(*)::BIGINT AS points, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       exp(regr_slope(y, x)) AS annual_retention
FROM (SELECT p.category, (x.scraped_at::DATE - p.launched_on) / 365.25 AS x,
             ln(x.price_amount::DOUBLE / p.list_price::DOUBLE) AS y
      FROM priced x JOIN products p USING (sku)
      WHERE x.condition_grade = 'used' AND x.scraped_at IS NOT NULL AND p.list_price IS NOT NULL
        AND x.scraped_at::DATE - p.launched_on >= 0)
GROUP BY category HAVING count(*) >= 2 AND var_pop(x) > 0"""

HARVESTABLE_COMPONENT_SUPPLY_SQL = _with(*_MATCH_CHAIN) + """
SELECT b.component_id, any_value(k.kind) AS kind, count(DISTINCT x.listing_key)::BIGINT AS for_parts_listings,
       count(DISTINCT x.sku)::BIGINT AS skus, sum(b.quantity)::BIGINT AS harvestable_units
FROM (SELECT s.listing_key, m.sku FROM silver s JOIN matches m USING (listing_key)
      WHERE m.sku IS NOT NULL AND NOT m.ambiguous AND s.condition_grade = 'for_parts') x
JOIN (SELECT DISTINCT * FROM bom) b ON b.sku = x.sku AND b.reusable
LEFT JOIN components k ON k.component_id = b.component_id
GROUP BY b.component_id"""

SELLER_ACTIVITY_SQL = _with(*_MATCH_CHAIN) + """
SELECT s.seller, count(*)::BIGINT AS listings, count(DISTINCT s.search_category)::BIGINT AS terms,
       count(DISTINCT CASE WHEN NOT m.ambiguous THEN m.sku END)::BIGINT AS matched_skus,
       count_if(s.condition_grade = 'for_parts')::DOUBLE / count(*) AS for_parts_share,
       count_if(s.currency = 'USD')::BIGINT AS usd_listings,
       median(CASE WHEN s.currency = 'USD' THEN s.price_amount::DOUBLE END) AS median_usd_price
FROM silver s JOIN matches m USING (listing_key) WHERE s.seller IS NOT NULL GROUP BY s.seller"""

_MATCHED_CATEGORY = """
SELECT s.*, m.sku, p.category FROM silver s JOIN matches m USING (listing_key) JOIN products p ON p.sku = m.sku
WHERE m.sku IS NOT NULL AND NOT m.ambiguous"""

CONDITION_MIX_BY_CATEGORY_SQL = _with(*_MATCH_CHAIN) + f"""
SELECT category, condition_grade, count(*)::BIGINT AS listings,
       count(*) / sum(count(*)) OVER (PARTITION BY category) AS share
FROM ({_MATCHED_CATEGORY}) GROUP BY 1, 2"""

TOP_SELLERS_PER_CATEGORY_SQL = _with(*_MATCH_CHAIN) + f"""
SELECT category, rank::INTEGER AS rank, seller, listings, share FROM (
  SELECT category, seller, count(*)::BIGINT AS listings,
         count(*) / sum(count(*)) OVER (PARTITION BY category) AS share,
         row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, seller) AS rank
  FROM ({_MATCHED_CATEGORY}) WHERE seller IS NOT NULL GROUP BY 1, 2)
WHERE rank <= 5"""

PRICE_OUTLIERS_SQL = _with(*_MATCH_CHAIN, PRICED) + """,
centre AS (SELECT sku, median(price_amount::DOUBLE) AS m FROM priced GROUP BY sku HAVING count(*) >= 5),
dev AS (SELECT x.listing_key, x.sku, x.price_amount, c.m, abs(x.price_amount::DOUBLE - c.m) AS d
        FROM priced x JOIN centre c USING (sku)),
mad AS (SELECT sku, median(d) AS mad FROM dev GROUP BY sku)
SELECT listing_key, sku, price_amount, m AS median_price, mad, (price_amount::DOUBLE - m) / (1.4826 * mad) AS robust_z
FROM dev JOIN mad USING (sku)
WHERE mad > 0 AND abs((price_amount::DOUBLE - m) / (1.4826 * mad)) > 3.5"""

_SEQUENCE = """
seq AS (
  SELECT listing_key, scraped_at, price_amount,
         lag(price_amount) OVER (PARTITION BY listing_key ORDER BY scraped_at, price_amount) AS previous_price,
         row_number() OVER (PARTITION BY listing_key ORDER BY scraped_at, price_amount) AS n
  FROM (SELECT DISTINCT listing_key, scraped_at, price_amount FROM valid WHERE scraped_at IS NOT NULL)
)"""

PRICE_HISTORY_SQL = _with(CLEANED, GRADED, VALIDATED, VALID, _SEQUENCE) + """
SELECT listing_key, count(*)::BIGINT AS scrapes, arg_min(price_amount, n) AS first_price,
       arg_max(price_amount, n) AS last_price, min(price_amount) AS min_price, max(price_amount) AS max_price,
       count_if(previous_price IS NOT NULL AND previous_price <> price_amount)::BIGINT AS price_changes
FROM seq GROUP BY listing_key"""

PRICE_DROPS_SQL = _with(CLEANED, GRADED, VALIDATED, VALID, _SEQUENCE) + """
SELECT listing_key, scraped_at, previous_price, price_amount AS price,
       (previous_price - price_amount)::DOUBLE / previous_price::DOUBLE AS drop_pct
FROM seq WHERE price_amount < previous_price"""

DAYS_ON_MARKET_SQL = _with(*_LISTING_CHAIN) + """
SELECT v.listing_key, v.first_seen, v.last_seen,
       epoch(v.last_seen - v.first_seen) / 86400.0 AS days_listed, s.condition_grade
FROM (SELECT listing_key, min(scraped_at) AS first_seen, max(scraped_at) AS last_seen
      FROM valid WHERE scraped_at IS NOT NULL GROUP BY 1) v
LEFT JOIN silver s USING (listing_key)"""

DAILY_LISTING_VOLUME_SQL = _with(CLEANED, GRADED, VALIDATED, VALID) + """
SELECT d.scrape_date, d.search_category, d.scrapes, coalesce(n.new_listings, 0)::BIGINT AS new_listings
FROM (SELECT scraped_at::DATE AS scrape_date, search_category, count(*)::BIGINT AS scrapes
      FROM valid WHERE scraped_at IS NOT NULL GROUP BY 1, 2) d
LEFT JOIN (SELECT scrape_date, search_category, count(*) AS new_listings FROM (
             SELECT listing_key, min(scraped_at)::DATE AS scrape_date,
                    arg_min(search_category, (scraped_at, search_category)) AS search_category
             FROM valid WHERE scraped_at IS NOT NULL GROUP BY listing_key) GROUP BY 1, 2) n
USING (scrape_date, search_category)"""

LISTING_DUPLICATE_REPORT_SQL = _with(CLEANED) + """,
raw_keyed AS (
  SELECT regexp_extract(trim(listing_url, """ + _WS + """), '^[^?#]*', 0) AS listing_key, *
  FROM raw_listings WHERE nullif(trim(listing_url, """ + _WS + """), '') IS NOT NULL
),
cleaned_keyed AS (
  SELECT regexp_extract(listing_url, '^[^?#]*', 0) AS listing_key, * FROM cleaned WHERE listing_url IS NOT NULL
)
SELECT c.listing_key, c.rows, c.rows - r.distinct_rows AS exact_repeats, c.distinct_terms, c.distinct_prices,
       c.first_scraped, c.last_scraped
FROM (SELECT listing_key, count(*)::BIGINT AS rows, count(DISTINCT search_category)::BIGINT AS distinct_terms,
             count(DISTINCT price_amount)::BIGINT AS distinct_prices, min(scraped_at) AS first_scraped,
             max(scraped_at) AS last_scraped
      FROM cleaned_keyed GROUP BY 1) c
JOIN (SELECT listing_key, count(*)::BIGINT AS distinct_rows FROM (
        SELECT DISTINCT listing_key, search_category, product_title, price, currency, condition, seller, location,
               listing_url, scraped_at FROM raw_keyed) GROUP BY 1) r USING (listing_key)"""

DATA_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*)::BIGINT AS total_rows, count_if({c} IS NULL)::BIGINT AS null_count,
       count_if({c} IS NOT NULL AND trim({c}, {_WS}) = '')::BIGINT AS blank_count,
       count(DISTINCT {c})::BIGINT AS distinct_count, max(length({c}))::INTEGER AS max_length
FROM raw_listings"""
    for c in [
        "search_category",
        "product_title",
        "price",
        "currency",
        "condition",
        "seller",
        "location",
        "listing_url",
        "scraped_at",
    ]
)

PREVIEW_LISTINGS_SQL = """
SELECT row_number() OVER (ORDER BY scraped_at DESC NULLS LAST, listing_url NULLS LAST, search_category NULLS LAST,
                          product_title NULLS LAST, price NULLS LAST, currency NULLS LAST, condition NULLS LAST,
                          seller NULLS LAST, location NULLS LAST)::INTEGER AS rank, *
FROM raw_listings
ORDER BY rank LIMIT 10"""

VALIDATE_WARRANTY_CLAIMS_SQL = """
SELECT c.*,
       CASE WHEN c.sku NOT IN (SELECT sku FROM products) THEN 'unknown_sku'
            WHEN c.claimed_on IS NULL THEN 'missing_claim_date'
            WHEN c.claimed_on < c.sold_on THEN 'claim_before_sale' END AS reject_reason,
       CASE WHEN c.claimed_on IS NOT NULL THEN (timezone('UTC', c.filed_at)::DATE - c.claimed_on) > 30 END AS filed_late
FROM (SELECT DISTINCT * FROM warranty_claims) c"""

VALIDATE_BOM_SQL = """
SELECT b.*,
       CASE WHEN b.sku NOT IN (SELECT sku FROM products) THEN 'unknown_sku'
            WHEN b.component_id NOT IN (SELECT component_id FROM components) THEN 'unknown_component'
            WHEN b.quantity <= 0 THEN 'bad_quantity'
            WHEN b.unit_cost IS NULL THEN 'missing_cost' END AS reject_reason
FROM (SELECT DISTINCT * FROM bom) b"""

LOAD_CATALOGUE_DIMENSION_SQL = _with(CATALOGUE) + """
SELECT sku, sku_norm, brand, brand_tokens, model, model_tokens, category, list_price, units_sold, launched_on
FROM catalogue"""

STREAM_CLAIMS_INGEST_SQL = "SELECT DISTINCT * FROM warranty_claims"

RESPONSE_ITEMS = """
parsed AS (
  SELECT response_id, search_category, fetched_at, http_status, body,
         coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false) AS parseable
  FROM search_responses
),
items AS (
  SELECT response_id, search_category, fetched_at, item
  FROM (SELECT response_id, search_category, fetched_at,
               unnest(json_extract(body, '$.itemSummaries[*]')) AS item
        FROM parsed WHERE parseable AND json_type(body, '$.itemSummaries') = 'ARRAY')
  WHERE json_type(item) = 'OBJECT'
)"""

FLATTEN_SEARCH_RESPONSES_SQL = _with(RESPONSE_ITEMS) + """
SELECT response_id, search_category,
       json_extract_string(item, '$.title') AS product_title,
       json_extract_string(item, '$.price.value') AS price,
       json_extract_string(item, '$.price.currency') AS currency,
       json_extract_string(item, '$.condition') AS condition,
       json_extract_string(item, '$.seller.username') AS seller,
       json_extract_string(item, '$.itemLocation.city') AS location,
       json_extract_string(item, '$.itemWebUrl') AS listing_url,
       strftime(timezone('UTC', fetched_at), '%Y-%m-%d %H:%M:%S') AS scraped_at
FROM items"""

SEARCH_TERM_YIELD_SQL = _with(RESPONSE_ITEMS) + """
SELECT p.search_category, count(*)::BIGINT AS responses, count_if(p.http_status = 200)::BIGINT AS ok,
       count_if(NOT p.parseable)::BIGINT AS unparseable,
       count_if(p.parseable AND coalesce(i.n, 0) = 0)::BIGINT AS empty,
       coalesce(sum(i.n), 0)::BIGINT AS items,
       coalesce(any_value(u.urls), 0)::BIGINT AS distinct_urls
FROM parsed p
LEFT JOIN (SELECT response_id, count(*) AS n FROM items GROUP BY 1) i USING (response_id)
LEFT JOIN (SELECT search_category, count(DISTINCT json_extract_string(item, '$.itemWebUrl')) AS urls
           FROM items GROUP BY 1) u ON u.search_category = p.search_category
GROUP BY p.search_category"""

SELLER_FEEDBACK_PROFILE_SQL = _with(RESPONSE_ITEMS) + """,
sellers AS (
  SELECT json_extract_string(item, '$.seller.username') AS seller, json_extract_string(item, '$.itemId') AS item_id,
         fetched_at, response_id,
         TRY_CAST(json_extract_string(item, '$.seller.feedbackPercentage') AS DOUBLE) AS pct,
         TRY_CAST(json_extract_string(item, '$.seller.feedbackScore') AS BIGINT) AS score
  FROM items WHERE json_extract_string(item, '$.seller.username') IS NOT NULL
),
ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY seller ORDER BY fetched_at DESC, response_id DESC) AS r FROM sellers
)
SELECT seller, count(*)::BIGINT AS items, count(DISTINCT item_id)::BIGINT AS distinct_items,
       max(pct) FILTER (WHERE r = 1) AS feedback_pct, max(score) FILTER (WHERE r = 1) AS feedback_score
FROM ranked GROUP BY seller"""

RESALE_PRICE_INDEX_SQL = _with(*_MATCH_CHAIN, PRICED) + """
SELECT p.category, x.condition_grade, date_trunc('month', x.scraped_at)::DATE AS month, count(*)::BIGINT AS listings,
       count(DISTINCT x.sku)::BIGINT AS skus, median(x.price_amount::DOUBLE / p.list_price::DOUBLE) AS median_retention
FROM priced x JOIN products p USING (sku)
WHERE x.scraped_at IS NOT NULL AND p.list_price > 0
GROUP BY 1, 2, 3"""

SEARCH_REQUESTS_SQL = """
SELECT search_category, marketplace_id,
       'https://api.resale.example/buy/browse/v1/item_summary/search?q='
       || replace(replace(replace(url_encode(search_category), '%20', '+'), '*', '%2A'), '%7E', '~')
       || '&limit=50' AS request_url
FROM search_terms"""

CURRENCY_CONVERTED_RESALE_VALUE_SQL = _with(*_MATCH_CHAIN) + """,
converted AS (
  SELECT m.sku, s.condition_grade, s.currency, s.price_amount::DOUBLE * CASE WHEN s.currency = 'USD' THEN 1 ELSE
           (SELECT max_by(usd_per_unit, rate_date) FROM fx_rates f
            WHERE f.usd_per_unit > 0 AND f.currency = s.currency AND f.rate_date <= s.scraped_at::DATE) END AS price_usd
  FROM silver s JOIN matches m USING (listing_key) WHERE m.sku IS NOT NULL AND NOT m.ambiguous)
SELECT sku, condition_grade, count(*)::BIGINT AS listings, count_if(currency <> 'USD')::BIGINT AS foreign_listings,
       median(price_usd) AS median_price_usd, any_value(p.list_price) AS list_price,
       median(price_usd) / nullif(any_value(p.list_price)::DOUBLE, 0) AS retention
FROM converted LEFT JOIN products p USING (sku) WHERE price_usd IS NOT NULL GROUP BY 1, 2"""

LISTING_VELOCITY_BY_GRADE_SQL = _with(*_LISTING_CHAIN) + """,
seen AS (
  SELECT listing_key, min(scraped_at)::DATE AS first_day, max(scraped_at)::DATE AS last_day
  FROM valid WHERE scraped_at IS NOT NULL GROUP BY 1),
gone AS (
  SELECT s.condition_grade, (floor(s.price_amount / 100) * 100)::DECIMAL(12,2) AS price_band, v.first_day,
         (SELECT min(c.scraped_at::DATE) FROM cleaned c
          WHERE c.search_category = s.search_category AND c.scraped_at::DATE > v.last_day) AS gone_on
  FROM seen v JOIN silver s USING (listing_key) WHERE s.currency = 'USD')
SELECT condition_grade, price_band, count(*)::BIGINT AS listings, count(gone_on)::BIGINT AS disappeared,
       median((gone_on - first_day)::DOUBLE) AS median_days
FROM gone GROUP BY 1, 2"""

MATERIAL_RECOVERY_POTENTIAL_SQL = """
SELECT p.category, c.kind, sum(kg) AS total_kg, coalesce(sum(kg) FILTER (b.reusable), 0) AS reusable_kg,
       coalesce(sum(kg) FILTER (c.hazardous), 0) AS hazardous_kg,
       coalesce(sum(kg) FILTER (c.hazardous AND b.reusable IS NOT TRUE), 0) AS disposal_kg
FROM (SELECT DISTINCT * FROM bom) b JOIN products p USING (sku) JOIN components c USING (component_id),
     LATERAL (SELECT p.units_sold * b.quantity * c.weight_g / 1000 AS kg)
GROUP BY 1, 2"""

WARRANTY_CLAIMS_TRIANGLE_SQL = _with(VALID_CLAIMS) + """,
named AS (SELECT p.category, date_trunc('month', sold_on)::DATE AS sold_month, date_trunc('month', claimed_on)::DATE AS claim_month
          FROM valid_claims JOIN products p USING (sku)),
cohorts AS (SELECT p.category, date_trunc('month', sold_month)::DATE AS sold_month, sum(units)::BIGINT AS units
            FROM (SELECT DISTINCT * FROM monthly_unit_sales) JOIN products p USING (sku) GROUP BY 1, 2 HAVING sum(units) > 0),
grid AS (SELECT c.*, unnest(range(0, 1 + date_diff('month', sold_month, (SELECT max(claim_month) FROM named))))::INTEGER AS months_in_service
         FROM cohorts c)
SELECT g.category, g.sold_month, g.months_in_service, g.units,
       (count(*) FILTER (date_diff('month', n.sold_month, n.claim_month) = months_in_service))::BIGINT AS claims,
       count(n.claim_month)::BIGINT AS cumulative_claims, count(n.claim_month) / g.units AS cumulative_rate
FROM grid g LEFT JOIN named n
  ON n.category = g.category AND n.sold_month = g.sold_month AND date_diff('month', n.sold_month, n.claim_month) <= months_in_service
GROUP BY 1, 2, 3, 4"""

BUILD_DASHBOARD_MODEL_SQL = _with(*_MATCH_CHAIN, VALID_CLAIMS) + """,
events AS (
  SELECT sold_month AS day, sku, units AS units_sold, 0 AS claims, 0 AS repaired, 0 AS listings
  FROM (SELECT DISTINCT * FROM monthly_unit_sales)
  UNION ALL SELECT claimed_on, sku, 0, 1, repaired::INT, 0 FROM valid_claims
  UNION ALL SELECT min(v.scraped_at)::DATE, any_value(CASE WHEN NOT m.ambiguous THEN m.sku END), 0, 0, 0, 1
  FROM valid v JOIN matches m USING (listing_key) WHERE v.scraped_at IS NOT NULL GROUP BY listing_key)
SELECT date_trunc('month', day)::DATE AS month, coalesce(p.sku, 'UNKNOWN') AS sku,
       coalesce(sum(e.units_sold), 0)::BIGINT AS units_sold, sum(claims)::BIGINT AS claims, sum(repaired)::BIGINT AS repaired,
       sum(listings)::BIGINT AS listings
FROM events e LEFT JOIN products p USING (sku) GROUP BY 1, 2"""

_AGE_RATES = f"""
WITH triangle AS ({WARRANTY_CLAIMS_TRIANGLE_SQL}),
rates AS (SELECT category, months_in_service AS age, sum(claims) / sum(units) AS rate FROM triangle GROUP BY 1, 2),
valid_claims AS (SELECT DISTINCT * FROM warranty_claims WHERE claimed_on >= sold_on)"""

WARRANTY_RESERVE_SQL = _AGE_RATES + """,
repairs AS (SELECT category, count_if(repaired) / count(*) AS repair_rate, avg(repair_cost) FILTER (repaired) AS mean_cost
            FROM valid_claims JOIN products USING (sku) GROUP BY 1),
cohorts AS (SELECT category, sold_month, units, max(months_in_service) AS age, sum(claims)::BIGINT AS claims FROM triangle GROUP BY 1, 2, 3),
expected AS (SELECT *, units * coalesce((SELECT sum(rate) FROM rates r WHERE r.category = c.category AND r.age > c.age), 0) AS expected_claims
             FROM cohorts c)
SELECT category, sold_month, units, claims, expected_claims, expected_claims * repair_rate * mean_cost AS expected_cost
FROM expected LEFT JOIN repairs USING (category)"""

FLAG_DEFECTIVE_BATCHES_SQL = _AGE_RATES + """,
last AS (SELECT date_trunc('month', max(claimed_on))::DATE AS month FROM valid_claims JOIN products USING (sku)),
batches AS (SELECT sku, category, date_trunc('month', sold_month)::DATE AS sold_month, sum(units)::BIGINT AS units
            FROM (SELECT DISTINCT * FROM monthly_unit_sales) JOIN products USING (sku) GROUP BY 1, 2, 3 HAVING sum(units) > 0),
counted AS (
  SELECT b.*, (SELECT count(*) FROM valid_claims v WHERE v.sku = b.sku AND date_trunc('month', v.sold_on) = b.sold_month) AS claims,
         units * coalesce((SELECT sum(rate) FROM rates r
                           WHERE r.category = b.category AND r.age <= date_diff('month', b.sold_month, last.month)), 0) AS expected_claims
  FROM batches b, last WHERE b.sold_month <= last.month),
compared AS (SELECT *, CASE WHEN expected_claims > 0 THEN (claims - expected_claims) / sqrt(expected_claims) END AS excess FROM counted)
SELECT sku, sold_month, units, claims, expected_claims, excess, coalesce(claims >= 3 AND excess > 3, false) AS suspect
FROM compared"""

LOAD_UNIT_SALES_SQL = """
WITH once AS (SELECT DISTINCT * FROM monthly_unit_sales),
filled AS (
  SELECT sku, sold_month, p.sku IS NOT NULL AS known, o.units AS reported,
         CASE WHEN count(*) FILTER (o.units IS NULL) OVER months = 1
              THEN p.units_sold - coalesce(sum(o.units) OVER months, 0) END AS left_over
  FROM once o LEFT JOIN products p USING (sku) WINDOW months AS (PARTITION BY o.sku))
SELECT sku, sold_month, coalesce(reported, CASE WHEN left_over > 0 THEN left_over END)::BIGINT AS units,
       reported IS NULL AND coalesce(left_over > 0, false) AS restored,
       CASE WHEN NOT known THEN 'unknown_sku'
            WHEN reported IS NULL AND coalesce(left_over <= 0, true) THEN 'missing_units' END AS reject_reason
FROM filled"""

PLAN_REFURBISHMENT_PURCHASES_SQL = _with(*_MATCH_CHAIN, PRICED, RESALE_CTE, VALID_CLAIMS, JOIN_WARRANTY_CTE) + """,
seen AS (SELECT listing_key, max(scraped_at)::DATE AS last_day FROM valid WHERE scraped_at IS NOT NULL GROUP BY 1),
offers AS (
  SELECT x.listing_key, x.sku, x.condition_grade, x.price_amount, x.price_amount::DOUBLE + w.mean_repair_cost AS cost, r.median_price
  FROM priced x JOIN seen v USING (listing_key) JOIN join_warranty w ON w.sku = x.sku
  JOIN resale_value r ON r.sku = x.sku AND r.condition_grade = 'refurbished'
  WHERE x.condition_grade IN ('used', 'for_parts') AND NOT EXISTS (
    SELECT 1 FROM cleaned c WHERE c.search_category = x.search_category AND c.scraped_at::DATE > v.last_day))
SELECT row_number() OVER best::INTEGER AS rank, listing_key, sku, condition_grade, price_amount, cost, median_price - cost AS margin,
       sum(cost) OVER best AS total_cost
FROM offers WHERE cost > 0 AND median_price - cost > 0
WINDOW best AS (ORDER BY (median_price - cost) / cost DESC, listing_key ROWS UNBOUNDED PRECEDING)"""

ORACLE_SQL: dict[str, str] = {
    "clean_listings": CLEAN_LISTINGS_SQL,
    "grade_condition": GRADE_CONDITION_SQL,
    "validate_listings": VALIDATE_LISTINGS_SQL,
    "latest_listings": LATEST_LISTINGS_SQL,
    "build_silver_listings": LATEST_LISTINGS_SQL,
    "tokenize_titles": TOKENIZE_TITLES_SQL,
    "extract_skus": EXTRACT_SKUS_SQL,
    "tag_brand": TAG_BRAND_SQL,
    "match_exact": MATCH_EXACT_SQL,
    "match_fuzzy": MATCH_FUZZY_SQL,
    "match_titles": MATCH_TITLES_SQL,
    "resolve_matches": RESOLVE_MATCHES_SQL,
    "match_listings_to_catalogue": RESOLVE_MATCHES_SQL,
    "match_method_summary": MATCH_METHOD_SUMMARY_SQL,
    "bronze_listing_counts": BRONZE_LISTING_COUNTS_SQL,
    "reject_reason_counts": REJECT_REASON_COUNTS_SQL,
    "currency_mix": CURRENCY_MIX_SQL,
    "market_summary": MARKET_SUMMARY_SQL,
    "location_supply": LOCATION_SUPPLY_SQL,
    "join_bom": JOIN_BOM_SQL,
    "join_warranty": JOIN_WARRANTY_SQL,
    "resale_value": RESALE_VALUE_SQL,
    "component_lifecycle": COMPONENT_LIFECYCLE_SQL,
    "refurbishment_opportunities": REFURBISHMENT_OPPORTUNITIES_SQL,
    "circularity_score_products": CIRCULARITY_SCORE_PRODUCTS_SQL,
    "build_gold_tables": CIRCULARITY_SCORE_PRODUCTS_SQL,
    "circularity_score_components": CIRCULARITY_SCORE_COMPONENTS_SQL,
    "lifecycle_rollup": LIFECYCLE_ROLLUP_SQL,
    "brand_circularity_ranking": BRAND_CIRCULARITY_RANKING_SQL,
    "claim_delay_by_category": CLAIM_DELAY_BY_CATEGORY_SQL,
    "component_failure_by_age": COMPONENT_FAILURE_BY_AGE_SQL,
    "repeat_failures": REPEAT_FAILURES_SQL,
    "repair_cost_by_kind": REPAIR_COST_BY_KIND_SQL,
    "monthly_claim_trend": MONTHLY_CLAIM_TREND_SQL,
    "parts_harvest_value": PARTS_HARVEST_VALUE_SQL,
    "depreciation_by_age": DEPRECIATION_BY_AGE_SQL,
    "depreciation_rate_fit": DEPRECIATION_RATE_FIT_SQL,
    "harvestable_component_supply": HARVESTABLE_COMPONENT_SUPPLY_SQL,
    "seller_activity": SELLER_ACTIVITY_SQL,
    "condition_mix_by_category": CONDITION_MIX_BY_CATEGORY_SQL,
    "top_sellers_per_category": TOP_SELLERS_PER_CATEGORY_SQL,
    "price_outliers": PRICE_OUTLIERS_SQL,
    "listing_duplicate_report": LISTING_DUPLICATE_REPORT_SQL,
    "data_quality_profile": DATA_QUALITY_PROFILE_SQL,
    "preview_listings": PREVIEW_LISTINGS_SQL,
    "validate_warranty_claims": VALIDATE_WARRANTY_CLAIMS_SQL,
    "validate_bom": VALIDATE_BOM_SQL,
    "load_catalogue_dimension": LOAD_CATALOGUE_DIMENSION_SQL,
    "stream_claims_ingest": STREAM_CLAIMS_INGEST_SQL,
    "flatten_search_responses": FLATTEN_SEARCH_RESPONSES_SQL,
    "search_term_yield": SEARCH_TERM_YIELD_SQL,
    "seller_feedback_profile": SELLER_FEEDBACK_PROFILE_SQL,
    "search_requests": SEARCH_REQUESTS_SQL,
    "resale_price_index": RESALE_PRICE_INDEX_SQL,
    "currency_converted_resale_value": CURRENCY_CONVERTED_RESALE_VALUE_SQL,
    "material_recovery_potential": MATERIAL_RECOVERY_POTENTIAL_SQL,
    "warranty_claims_triangle": WARRANTY_CLAIMS_TRIANGLE_SQL,
    "build_dashboard_model": BUILD_DASHBOARD_MODEL_SQL,
    "warranty_reserve": WARRANTY_RESERVE_SQL,
    "flag_defective_batches": FLAG_DEFECTIVE_BATCHES_SQL,
    "load_unit_sales": LOAD_UNIT_SALES_SQL,
}
