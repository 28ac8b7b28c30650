"""Title similarity: near-duplicate adverts and topic clusters of titles.

Near duplicates first collapse listings to distinct token sets (identical
adverts become one row with a count, however many sellers post them), then
use MinHash signatures from built-in hash functions and locality-sensitive
hashing bands to attach each set to the most common similar set in its
buckets.  Nothing enumerates pairs of listings or sets.

Topic clusters run TF-IDF and k-means from Spark ML over title tokens.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loopstock.functions import text
from loopstock.session import cache_for_reuse


def minhash_signature(tokens: F.Column, n_hashes: int) -> F.Column:
    """``n_hashes`` MinHash values of a token set; hash ``i`` is xxhash64 of (token, i)."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(n_hashes - 1)),
        lambda i: F.array_min(F.transform(tokens, lambda t: F.xxhash64(t, i))),
    )


def _set_key(tokens: F.Column) -> F.Column:
    return F.concat_ws(" ", tokens)


def near_duplicate_sets(
    sets: DataFrame, bands: int = 8, rows_per_band: int = 4, threshold: float = 0.8
) -> DataFrame:
    """Attach each distinct token set to the most common similar set it shares a band with.

    ``sets`` holds ``set_key, tokens, n`` (listings carrying the set).  Each
    set gets ``bands * rows_per_band`` MinHash values; in every band bucket the
    set with most listings (then the lowest key) leads.  A set joins the
    largest leader among its buckets whose estimated Jaccard similarity
    (share of equal MinHash values) reaches ``threshold`` (itself, failing
    any other).  One pointer jump then sends followers of a set that joined
    another leader to that leader.  Every step is a join or an aggregation on
    one row per set and band, so no pair of sets is ever enumerated.
    """
    n_hashes = bands * rows_per_band
    signed = cache_for_reuse(sets.select("set_key", "n", minhash_signature(F.col("tokens"), n_hashes).alias("sig")))
    # Signatures are long, so they stay out of the buckets and join only the sets that have a leader to compare.
    buckets = signed.select(
        "set_key",
        "n",
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.lit(bands - 1)),
                lambda b: F.struct(b.alias("band"), F.xxhash64(b, F.slice("sig", b * rows_per_band + 1, rows_per_band)).alias("bucket")),
            )
        ).alias("b"),
    ).select("set_key", "n", "b.*")
    leaders = buckets.groupBy("band", "bucket").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("set_key").alias("leader"))).alias("l")
    )
    offers = buckets.join(leaders, ["band", "bucket"]).select("set_key", "l.leader", (-F.col("l.neg_n")).alias("leader_n")).distinct()
    same = F.aggregate(
        F.zip_with("sig", "leader_sig", lambda a, b: F.when(a == b, 1).otherwise(0)), F.lit(0), lambda acc, x: acc + x
    ) / F.lit(float(n_hashes))
    itself = F.col("leader") == F.col("set_key")
    compared = (
        offers.filter(~itself)
        .join(signed.select("set_key", "sig"), "set_key")
        .join(signed.select(F.col("set_key").alias("leader"), F.col("sig").alias("leader_sig")), "leader")
        .select("set_key", "leader", "leader_n", same.alias("similarity"))
    )
    scored = compared.unionByName(offers.filter(itself).withColumn("similarity", F.lit(1.0))).filter(F.col("similarity") >= threshold)
    choice = scored.groupBy("set_key").agg(
        F.min_by(
            F.struct("leader", "similarity"),
            F.struct((-F.col("leader_n")).alias("neg_n"), (-F.col("similarity")).alias("neg_sim"), F.col("leader")),
        ).alias("c")
    ).select("set_key", F.col("c.leader").alias("leader"), F.col("c.similarity").alias("similarity"))
    # Read twice below, and again by callers that use the groups twice.
    choice = cache_for_reuse(choice)
    hop = choice.select(F.col("set_key").alias("leader"), F.col("leader").alias("final"))
    return (
        sets.select("set_key")
        .join(choice, "set_key", "left")
        .join(hop, "leader", "left")
        .select(
            "set_key",
            F.coalesce("final", "leader", "set_key").alias("group_key"),
            F.coalesce("similarity", F.lit(1.0)).alias("similarity"),
        )
    )


def near_duplicate_listings(silver: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Near-copy titles offered by more than one seller: each listing with its group.

    Titles are reduced to their sorted distinct tokens, so case, punctuation,
    spacing and word order do not matter; identical sets are copies, and
    :func:`near_duplicate_sets` joins sets that differ in a few tokens.
    Columns: ``listing_key, seller, product_title, group_id`` (lowest listing
    key of the group), ``group_size, group_sellers, similarity`` (estimated
    Jaccard similarity of the listing's tokens to the group's leading set).
    Only groups with at least two distinct sellers are kept.
    """
    rows = silver.filter(F.col("seller").isNotNull() & F.col("product_title").isNotNull()).select(
        "listing_key",
        "seller",
        "product_title",
        F.array_sort(text.distinct_tokens(F.col("product_title"))).alias("tokens"),
    ).filter(F.size("tokens") > 0).withColumn("set_key", _set_key(F.col("tokens")))
    sets = rows.groupBy("set_key").agg(F.count(F.lit(1)).alias("n"), F.first("tokens").alias("tokens"))
    grouped = rows.join(near_duplicate_sets(sets, threshold=threshold), "set_key")
    per_group = grouped.groupBy("group_key").agg(
        F.min("listing_key").alias("group_id"),
        F.count(F.lit(1)).alias("group_size"),
        F.count_distinct("seller").alias("group_sellers"),
    )
    return grouped.join(per_group.filter(F.col("group_sellers") > 1), "group_key").select(
        "listing_key", "seller", "product_title", "group_id", "group_size", "group_sellers", "similarity"
    )


def title_topic_clusters(listings: DataFrame, k: int = 12, seed: int = 7, top_terms: int = 6) -> DataFrame:
    """Cluster titles by wording with TF-IDF and k-means; describe each cluster by its top tokens.

    Listings with the same token set are one weighted document, so repeated
    adverts cost nothing extra and ``k`` never exceeds the distinct documents.
    Returns ``listing_key, cluster, cluster_size, top_terms``.
    """
    rows = listings.select(
        "listing_key", F.array_sort(text.distinct_tokens(F.col("product_title"))).alias("tokens")
    ).filter(F.size("tokens") > 0).withColumn("set_key", _set_key(F.col("tokens")))
    docs = rows.groupBy("set_key").agg(
        F.first("tokens").alias("tokens"), F.count(F.lit(1)).cast("double").alias("weight")
    )
    distinct_docs = docs.count()
    if distinct_docs == 0:
        return rows.select(
            "listing_key",
            F.lit(0).alias("cluster"),
            F.lit(0).cast("bigint").alias("cluster_size"),
            F.array().cast("array<string>").alias("top_terms"),
        ).limit(0)
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 18),
            IDF(inputCol="tf", outputCol="tfidf"),
            Normalizer(inputCol="tfidf", outputCol="features"),
            KMeans(
                featuresCol="features",
                predictionCol="cluster",
                weightCol="weight",
                k=max(1, min(k, distinct_docs)),
                seed=seed,
                maxIter=20,
            ),
        ]
    )
    assigned_docs = pipeline.fit(docs).transform(docs).select("set_key", "tokens", "weight", "cluster")
    assigned = rows.join(assigned_docs.select("set_key", "cluster"), "set_key")
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    counts = (
        assigned_docs.select("cluster", "weight", F.explode("tokens").alias("token"))
        .groupBy("cluster", "token")
        .agg(F.sum("weight").alias("n"))
    )
    w = Window.partitionBy("cluster").orderBy(F.col("n").desc(), F.col("token"))
    terms = (
        counts.withColumn("r", F.row_number().over(w))
        .filter(F.col("r") <= top_terms)
        .groupBy("cluster")
        .agg(F.array_sort(F.collect_list(F.struct("r", "token"))).alias("t"))
        .select("cluster", F.col("t.token").alias("top_terms"))
    )
    return assigned.join(sizes, "cluster").join(terms, "cluster").select(
        "listing_key", F.col("cluster").cast("int").alias("cluster"), "cluster_size", "top_terms"
    )
