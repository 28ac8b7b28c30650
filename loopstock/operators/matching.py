"""Match Silver listings to catalogue SKUs.

Three stages, each an equi-join on a blocking key so that no stage compares
every listing with every product:

* exact: product codes found in a title equal a SKU's normal form;
* fuzzy: a code is one edit from a SKU's normal form.  Both sides are keyed
  by the string itself and each of its one-character deletions; two strings
  one edit apart always share such a key, so the join finds every pair and
  ``levenshtein`` confirms it.  Work runs on distinct codes, so a code repeated
  in many titles is compared once;
* title: the listing's tagged brand and model tokens.  A listing must show all
  tokens with digits and at least ``ceil(min_score * n)`` of a model's ``n``
  tokens, so a model is blocked on its first digit token together with each of
  the first ``n - ceil(min_score * n) + 1`` of its other, sorted tokens (prefix
  filtering), which is exact.

:func:`resolve_matches` then picks, per listing, the first stage with a
candidate, the top score in it and the lowest SKU on a tie.

Every operator takes the name of the key column (``listing_key`` by default)
so the same code matches Silver listings or single streamed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loopstock.functions import text
from loopstock.session import broadcast_if_small, cache_for_reuse

STAGES = [("exact", 1), ("fuzzy", 2), ("title", 3)]


def catalogue_dimension(products: DataFrame) -> DataFrame:
    """Products with ``sku_norm``, ``brand_tokens`` (all, in order) and ``model_tokens`` (distinct)."""
    return products.select(
        "sku",
        text.sku_normal_form(F.col("sku")).alias("sku_norm"),
        "brand",
        text.token_sequence(F.col("brand")).alias("brand_tokens"),
        "model",
        text.distinct_tokens(F.col("model")).alias("model_tokens"),
        "category",
        "list_price",
        "units_sold",
        "launched_on",
    )


def extract_skus(listings: DataFrame, key: str = "listing_key") -> DataFrame:
    """One row per product-code match in a title: ``key``, ``pos`` (from 1) and ``code`` (no hyphens)."""
    return listings.select(
        F.col(key), F.posexplode(text.code_matches(F.col("product_title"))).alias("p", "m")
    ).select(
        F.col(key),
        (F.col("p") + 1).cast("int").alias("pos"),
        F.regexp_replace("m", "-", "").alias("code"),
    )


def _brand_phrases(products: DataFrame) -> DataFrame:
    """Distinct catalogue brands with their token sequence and first token."""
    return (
        products.select("brand")
        .distinct()
        .select("brand", text.token_sequence(F.col("brand")).alias("brand_tokens"))
        .filter(F.size("brand_tokens") > 0)
        .select(
            "brand",
            "brand_tokens",
            F.col("brand_tokens")[0].alias("first_token"),
            F.size("brand_tokens").alias("n_tokens"),
        )
    )


def brand_hits(listings: DataFrame, products: DataFrame, key: str = "listing_key") -> DataFrame:
    """Listings whose title names a catalogue brand, with that brand.

    A brand is named when its token sequence occurs as consecutive title
    tokens.  Title tokens are exploded with their positions and joined to the
    brands on the brand's first token (a small, size-checked broadcast side);
    the whole phrase is then confirmed with ``slice``.  The earliest start
    wins, then the brand with more tokens, then the lowest brand string.
    """
    brands = broadcast_if_small(_brand_phrases(products))
    titled = listings.select(F.col(key), text.token_sequence(F.col("product_title")).alias("toks"))
    exploded = titled.select(F.col(key), "toks", F.posexplode("toks").alias("pos", "tok"))
    return (
        exploded.join(brands, F.col("tok") == F.col("first_token"))
        .filter(F.slice("toks", F.col("pos") + 1, F.col("n_tokens")) == F.col("brand_tokens"))
        .groupBy(key)
        .agg(
            F.min(F.struct(F.col("pos"), (-F.col("n_tokens")).alias("neg_len"), F.col("brand")))
            .getField("brand")
            .alias("brand")
        )
    )


def tag_brand(listings: DataFrame, products: DataFrame, key: str = "listing_key") -> DataFrame:
    """The catalogue brand a title names, one row per listing (null when none)."""
    return listings.select(key).join(brand_hits(listings, products, key), key, "left")


def match_exact(codes: DataFrame, catalogue: DataFrame, key: str = "listing_key") -> DataFrame:
    """Listing and SKU pairs where a title code equals the SKU's normal form; score 1.0."""
    skus = catalogue.select("sku", F.col("sku_norm").alias("code"))
    return (
        codes.select(key, "code")
        .join(skus, "code")
        .select(key, "sku")
        .distinct()
        .withColumn("score", F.lit(1.0))
    )


def deletion_keys(col: str) -> F.Column:
    """The string itself and each of its one-character deletions."""
    return F.array_union(
        F.array(F.col(col)),
        F.expr(
            f"transform(sequence(1, length({col})), i -> concat(substr({col}, 1, i - 1), substr({col}, i + 1)))"
        ),
    )


def one_edit_pairs(left: DataFrame, left_col: str, right: DataFrame, right_col: str) -> DataFrame:
    """Distinct (left value, right value) pairs at Levenshtein distance exactly 1.

    Each side is exploded to its deletion keys and the two are equi-joined on
    the key, so only strings that can be one edit apart meet.
    """
    lk = left.select(left_col).distinct().select(left_col, F.explode(deletion_keys(left_col)).alias("_dk"))
    rk = right.select(right_col).distinct().select(right_col, F.explode(deletion_keys(right_col)).alias("_dk"))
    return (
        lk.join(rk, "_dk")
        .select(left_col, right_col)
        .distinct()
        .filter(F.levenshtein(F.col(left_col), F.col(right_col)) == 1)
    )


def match_fuzzy(
    codes: DataFrame, catalogue: DataFrame, key: str = "listing_key", min_code_length: int = 5
) -> DataFrame:
    """Listing and SKU pairs where a title code is exactly one edit from the SKU's normal form.

    score = 1 - 1 / (the greater length); the best score per pair is kept.
    Codes shorter than ``min_code_length`` are skipped.
    """
    usable = codes.filter(F.length("code") >= min_code_length).select(key, "code")
    skus = catalogue.select("sku", "sku_norm")
    pairs = one_edit_pairs(usable, "code", skus, "sku_norm").join(skus, "sku_norm")
    scored = pairs.select(
        "code",
        "sku",
        (F.lit(1.0) - F.lit(1.0) / F.greatest(F.length("code"), F.length("sku_norm"))).alias("score"),
    )
    return usable.join(scored, "code").groupBy(key, "sku").agg(F.max("score").alias("score"))


def _title_blocks(catalogue: DataFrame, min_score: float) -> DataFrame:
    """Blocking keys of each model for title matching: its first digit token and one of its ``prefix`` tokens."""
    digit_tokens = F.filter("model_tokens", lambda t: t.rlike("[0-9]"))
    others = F.array_sort(F.filter("model_tokens", lambda t: ~t.rlike("[0-9]")))
    n = F.size("model_tokens")
    required = F.ceil(F.lit(min_score) * n - F.lit(1e-9)).cast("int")
    # The digit tokens alone may reach the score; then no other token is needed.
    prefix = F.when(required > F.size(digit_tokens), F.slice(others, 1, n - required + 1)).otherwise(F.array(F.lit("")))
    return catalogue.filter(n > 0).select(
        "*",
        digit_tokens.alias("digit_tokens"),
        F.coalesce(F.get(digit_tokens, F.lit(0)), F.lit("")).alias("digit_key"),
        prefix.alias("prefix"),
    ).select("*", F.posexplode("prefix").alias("block_index", "block_key"))


def match_titles(
    listings: DataFrame,
    catalogue: DataFrame,
    brands: DataFrame,
    key: str = "listing_key",
    min_score: float = 0.75,
) -> DataFrame:
    """Listing and SKU pairs whose brand agrees and whose model tokens the title shows.

    ``brands`` holds listings with their tagged brand (:func:`brand_hits`).  Every digit-bearing model token
    must appear in the title, and score = model tokens found / model tokens
    must reach ``min_score`` (which must be above 0).
    """
    models = catalogue.select("sku", "brand", "model_tokens")
    return _title_hits(listings, models, brands, key, min_score).select(key, "sku", "score")


def distinct_models(catalogue: DataFrame) -> DataFrame:
    """Each brand's distinct models with their lowest ``sku`` and their number of products, ``skus``.

    Products of one model match the same titles, so a title need only be compared with the model.
    """
    return catalogue.groupBy("brand", F.array_sort("model_tokens").alias("model_tokens")).agg(
        F.min("sku").alias("sku"), F.count(F.lit(1)).alias("skus")
    )


def _title_hits(listings: DataFrame, models: DataFrame, brands: DataFrame, key: str, min_score: float) -> DataFrame:
    """Each listing with every row of ``models`` that its title shows, and the ``score``."""
    if not 0 < min_score <= 1:
        raise ValueError("min_score must lie in (0, 1]")
    titled = (
        listings.select(F.col(key), text.distinct_tokens(F.col("product_title")).alias("tokens"))
        .join(brands.filter(F.col("brand").isNotNull()).select(key, "brand"), key)
    )
    no_token = F.array(F.lit(""))
    digits = F.concat(no_token, F.filter("tokens", lambda t: t.rlike("[0-9]")))
    others = F.concat(no_token, F.filter("tokens", lambda t: ~t.rlike("[0-9]")))
    exploded = titled.select(key, "brand", "tokens", others.alias("others"), F.explode(digits).alias("digit_key")).select(
        key, "brand", "tokens", "digit_key", F.explode("others").alias("block_key")
    )
    joined = exploded.join(_title_blocks(models, min_score), ["brand", "digit_key", "block_key"])
    earlier = F.slice("prefix", 1, F.col("block_index"))
    first_hit = (F.col("block_index") == 0) | ~F.exists(earlier, lambda t: F.array_contains(F.col("tokens"), t))
    score = F.size(F.array_intersect("model_tokens", "tokens")).cast("double") / F.size(
        "model_tokens"
    ).cast("double")
    return (
        joined.filter(first_hit)
        .filter(F.forall("digit_tokens", lambda t: F.array_contains(F.col("tokens"), t)))
        .select(key, *models.columns, score.alias("score"))
        .filter(F.col("score") >= F.lit(min_score))
    )


def choose_best(keys: DataFrame, candidates: DataFrame, key: str = "listing_key") -> DataFrame:
    """One row per key: the earliest stage, its top score, the lowest SKU on a tie.

    ``candidates`` holds ``key, sku, score, stage, method, skus``, where ``sku``
    stands for the lowest of ``skus`` products.  They are hash
    partitioned by key once; both aggregations then run without another
    shuffle.  Keys without a candidate keep a row with null sku, method and
    score, and ``ambiguous`` false.
    """
    per_score = (
        candidates.repartition(key)
        .groupBy(key, "stage", "method", "score")
        .agg(F.min("sku").alias("sku"), F.sum("skus").alias("n"))
    )
    best = per_score.groupBy(key).agg(
        F.min_by(
            F.struct("sku", "method", "score", "n"),
            F.struct(F.col("stage"), (-F.col("score")).alias("neg_score")),
        ).alias("b")
    )
    decided = best.select(
        key,
        F.col("b.sku").alias("sku"),
        F.col("b.method").alias("method"),
        F.col("b.score").alias("score"),
        (F.col("b.n") > 1).alias("ambiguous"),
    )
    return (
        keys.select(key)
        .join(decided, key, "left")
        .select(key, "sku", "method", "score", F.coalesce("ambiguous", F.lit(False)).alias("ambiguous"))
    )


def resolve_matches(
    listings: DataFrame,
    products: DataFrame,
    key: str = "listing_key",
    min_score: float = 0.75,
    keep_candidates: bool = True,
) -> DataFrame:
    """One SKU, method, score and ambiguity flag for every listing.

    Exact beats fuzzy, which beats title.  The code candidates (exact and
    fuzzy) are computed once and kept: they feed both the final choice and
    the anti-join that leaves the title stage only the listings without a
    code candidate, which is where most of its work would otherwise go.
    Pass ``keep_candidates=False`` where nothing may stay cached after the
    result is written (micro-batches of a long-running stream).
    """
    catalogue = catalogue_dimension(products)
    base = listings.select(key, "product_title")
    codes = extract_skus(base, key)
    code_candidates = (
        match_exact(codes, catalogue, key)
        .withColumn("stage", F.lit(1))
        .withColumn("method", F.lit("exact"))
        .unionByName(
            match_fuzzy(codes, catalogue, key).withColumn("stage", F.lit(2)).withColumn("method", F.lit("fuzzy"))
        )
    )
    code_candidates = code_candidates.withColumn("skus", F.lit(1).cast("bigint"))
    if keep_candidates:
        code_candidates = cache_for_reuse(code_candidates)
    rest = base.join(code_candidates.select(key), key, "left_anti")
    brands = brand_hits(rest, products, key)
    title = _title_hits(rest, distinct_models(catalogue), brands, key, min_score).select(key, "sku", "skus", "score")
    candidates = code_candidates.unionByName(
        title.withColumn("stage", F.lit(3)).withColumn("method", F.lit("title"))
    )
    return choose_best(base, candidates, key)


def unambiguous_matches(listings: DataFrame, matches: DataFrame) -> DataFrame:
    """Listings joined to their resolved SKU, keeping unambiguous matches only."""
    good = matches.filter(F.col("sku").isNotNull() & ~F.col("ambiguous")).select("listing_key", "sku")
    return listings.join(good, "listing_key")


def resolve_titles(listings: DataFrame, products: DataFrame) -> DataFrame:
    """``product_title, sku, ambiguous`` for every distinct title: the match any listing of that title gets."""
    titles = listings.select("product_title").dropna().distinct().withColumn("_title", F.col("product_title"))
    return resolve_matches(titles, products, key="_title").select(F.col("_title").alias("product_title"), "sku", "ambiguous")


def rank_within(df: DataFrame, partition: list[str], order: list[F.Column], k: int) -> DataFrame:
    """Rows ranked 1..k within each partition by ``order`` (``rank`` column, INT).

    ``row_number`` with a ``<= k`` filter lets Spark insert a partial per-task
    limit before the shuffle, so a large group is cut to k rows per task.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
