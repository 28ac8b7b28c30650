"""Connected components over DataFrames.

Graphs here connect *members* (SKUs, listings) through *hubs* (a shared
substitution key, a shared product code).  A hub stands for "all members
attached to me are linked", so a hub shared by a third of all members costs
one edge per member instead of one edge per pair.

Components are found by minimum-label propagation: every member starts with
its own id, hubs start without a label, and each round every node takes the
smallest label among itself and its neighbours, then follows its label one
pointer further (pointer jumping).  A round is a few joins and one
aggregation (combined map-side); the labels are written to the shared
checkpoint folder after every round so the lineage stays short, and rounds
repeat until no label changes.  The number of rounds grows with the
logarithm of the graph's diameter, not with its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopstock.session import materialize


def connected_components(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Component label of every member: the smallest member id connected to it.

    ``members`` has a string column ``id``; ``edges`` has string columns
    ``src`` and ``dst`` (undirected).  Edge endpoints that are not members are
    hubs.  Returns ``id, component``.

    Each round takes the smallest label among a node and its neighbours, then
    jumps: a node whose label names another node takes that node's label if
    it is smaller.  Jumping lets labels travel along paths of doubling length,
    so the rounds grow with the logarithm of the component diameter.  Labels
    only ever name members of the same component and only decrease, so when a
    round changes nothing every component carries its smallest member id.
    """
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    ).distinct()
    both = materialize(both, "cc-edges")
    hubs = both.select(F.col("src").alias("id")).distinct().join(members.select("id"), "id", "left_anti")
    labels = members.select("id", F.col("id").alias("label")).unionByName(
        hubs.select("id", F.lit(None).cast("string").alias("label"))
    )
    labels = materialize(labels, "cc-labels")
    while True:
        offers = (
            both.join(labels.filter(F.col("label").isNotNull()).withColumnRenamed("id", "src"), "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.min("label").alias("offer"))
        )
        stepped = labels.join(offers, "id", "left").select(
            "id",
            F.col("label").alias("before"),
            _smaller(F.col("label"), F.col("offer")).alias("label"),
        )
        target = stepped.select(F.col("id").alias("label"), F.col("label").alias("jump"))
        jumped = stepped.join(target, "label", "left").select(
            "id", "before", _smaller(F.col("label"), F.col("jump")).alias("label")
        )
        jumped = materialize(jumped, "cc-labels")
        if jumped.filter(~F.col("label").eqNullSafe(F.col("before"))).limit(1).count() == 0:
            break
        labels = jumped.drop("before")
    return members.select("id").join(jumped.select("id", F.col("label").alias("component")), "id")


def _smaller(a: F.Column, b: F.Column) -> F.Column:
    """The smaller of two nullable labels; null only when both are null."""
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(F.least(a, b))


def substitution_keys(col: str) -> F.Column:
    """For each position, the string with that character removed, tagged with length and position.

    Two strings of equal length share such a key exactly when they differ
    only at that position, i.e. are one substitution apart.
    """
    return F.expr(
        f"transform(sequence(1, length({col})), i -> concat(length({col}), ':', i, ':', "
        f"substr({col}, 1, i - 1), substr({col}, i + 1)))"
    )


def plain_deletions(col: str) -> F.Column:
    """Each one-character deletion of the string (no position tag)."""
    return F.expr(f"transform(sequence(1, length({col})), i -> concat(substr({col}, 1, i - 1), substr({col}, i + 1)))")


def sku_sibling_groups(products: DataFrame) -> DataFrame:
    """Families of catalogue SKUs linked by normal forms one edit apart.

    Substitutions link through hubs keyed by (length, position, rest);
    an insertion or deletion links the longer SKU directly to the SKU its
    deletion equals.  ``group_id`` is the lowest SKU string of the family.
    """
    skus = products.select("sku", F.regexp_replace(F.upper("sku"), "-", "").alias("norm")).filter(
        F.length("norm") > 0
    )
    members = skus.select(F.concat(F.lit("m:"), F.col("sku")).alias("id"), "sku")
    subst = skus.select(
        F.concat(F.lit("m:"), F.col("sku")).alias("src"),
        F.explode(F.transform(substitution_keys("norm"), lambda k: F.concat(F.lit("h:"), k))).alias("dst"),
    )
    deletions = skus.select(F.col("sku").alias("longer"), F.explode(plain_deletions("norm")).alias("norm"))
    indel = deletions.join(skus, "norm").select(
        F.concat(F.lit("m:"), F.col("longer")).alias("src"), F.concat(F.lit("m:"), F.col("sku")).alias("dst")
    )
    comp = connected_components(members.select("id"), subst.unionByName(indel))
    labelled = members.join(comp, "id").select("sku", F.expr("substr(component, 3)").alias("group_id"))
    sizes = labelled.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labelled.join(sizes, "group_id").select("sku", "group_id", "group_size")


def code_groups(codes: DataFrame, key: str = "listing_key") -> DataFrame:
    """Groups of listings connected through shared codes, with each group's most held code.

    ``codes`` holds ``key, code``.  Returns ``key, group_id, group_size,
    top_code`` where ``group_id`` is the lowest key of the group and
    ``top_code`` the code held by most of its listings (lowest on a tie).
    """
    pairs = codes.select(key, "code").distinct()
    members = pairs.select(F.concat(F.lit("m:"), F.col(key)).alias("id")).distinct()
    edges = pairs.select(
        F.concat(F.lit("m:"), F.col(key)).alias("src"), F.concat(F.lit("h:"), F.col("code")).alias("dst")
    )
    comp = connected_components(members, edges).select(
        F.expr("substr(id, 3)").alias(key), F.expr("substr(component, 3)").alias("group_id")
    )
    sizes = comp.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    holders = (
        pairs.join(comp, key)
        .groupBy("group_id", "code")
        .agg(F.count(F.lit(1)).alias("holders"))
        .groupBy("group_id")
        .agg(F.min(F.struct((-F.col("holders")).alias("neg"), F.col("code"))).getField("code").alias("top_code"))
    )
    return comp.join(sizes, "group_id").join(holders, "group_id").select(key, "group_id", "group_size", "top_code")
