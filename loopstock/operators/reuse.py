"""Matching of demand to supply where a product may not serve itself.

Claims ask for one unit of a component, and broken units of other products
offer some.  Per component the most claims that can be served follow from
totals per product alone, and so does a matching of that size: lay all claims
and units that take part on a line, product by product, and pair each place with
the one half the line further on.  No product fills more than half the line, so
both are of different products.  Where two claims meet, two units meet
elsewhere, and exchanging partners between the two pairs is always possible.
Every step is a running total or an equality join; claims and listings are never
paired to try them out.  Tables that several steps read are worked out once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loopstock.session import materialize

#: Numbering splits each group into so many parts, so a hot group is sorted by several tasks.
PARTS = 64


def number_within(rows: DataFrame, keys: list[str], unique: str, number: str) -> DataFrame:
    """Number the rows of every group from 0, in any fixed order; ``unique`` tells the rows of a group apart."""
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(unique), F.lit(PARTS)))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy(*keys, "_part").agg(F.count(F.lit(1)).alias("_n")).select(
        *keys, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    own = F.row_number().over(Window.partitionBy(*keys, "_part").orderBy(unique))
    return (
        dealt.withColumn("_own", own)
        .join(offsets, [*keys, "_part"])
        .withColumn(number, F.col("_offset") + F.col("_own") - 1)
        .drop("_part", "_own", "_offset")
    )


def shares(totals: DataFrame) -> DataFrame:
    """How many claims and units of each product take part, and where they lie on the component's line.

    ``totals`` has ``component_id, sku, claims, units``.  Of D claims and U
    units, min(D, U, D + U - M) can be matched, where M is the most claims and
    units that one product has together.  Adds ``matched, claims_in, units_in,
    begin``.
    """
    part = Window.partitionBy("component_id")
    largest = F.max(F.struct(F.col("claims") + F.col("units"), "sku")).over(part)
    sums = totals.select("*", F.sum("claims").over(part).alias("d"), F.sum("units").over(part).alias("u"), largest.alias("top"))
    sums = sums.withColumn("matched", F.least("d", "u", F.col("d") + F.col("u") - F.col("top.col1")))
    # A product with more than its half of the line gives way on both sides; otherwise only the longer side is cut.
    dominated = (F.col("matched") < F.col("d")) & (F.col("matched") < F.col("u"))
    is_top = F.col("sku") == F.col("top.sku")
    claims_most = (
        F.when(dominated, F.when(is_top, F.col("u") - F.col("units")).otherwise(F.col("claims")))
        .when(F.col("d") > F.col("u"), F.least("claims", F.col("matched") - F.col("units")))
        .otherwise(F.col("claims"))
    )
    units_most = (
        F.when(dominated, F.when(is_top, F.col("d") - F.col("claims")).otherwise(F.col("units")))
        .when(F.col("u") > F.col("d"), F.least("units", F.col("matched") - F.col("claims")))
        .otherwise(F.col("units"))
    )
    before = part.orderBy("sku").rowsBetween(Window.unboundedPreceding, -1)
    most = sums.withColumns({"claims_most": claims_most, "units_most": units_most})

    def within(most_name: str) -> F.Column:
        earlier = F.coalesce(F.sum(most_name).over(before), F.lit(0))
        return F.greatest(F.lit(0), F.least(F.col(most_name), F.col("matched") - earlier)).cast("bigint")

    cut = most.withColumns({"claims_in": within("claims_most"), "units_in": within("units_most")})
    begin = F.coalesce(F.sum(F.col("claims_in") + F.col("units_in")).over(before), F.lit(0))
    return cut.select("component_id", "sku", "matched", "claims_in", "units_in", begin.cast("bigint").alias("begin"))


def match_reusable_components(claims: DataFrame, listings: DataFrame, parts: DataFrame) -> DataFrame:
    """Serve as many claims as possible with components of other products.

    ``claims`` has ``claim_id, sku, component_id``, one row per open claim;
    ``listings`` has ``listing_key, sku``, one row per broken unit on sale; ``parts``
    has ``sku, component_id, quantity``, what one such unit offers.  Returns
    every claim with ``donor_listing_key`` and ``donor_sku``, null when it goes
    unserved.
    """
    claims = materialize(claims.select("claim_id", "sku", "component_id"), "open-claims")
    listings = materialize(listings.select("listing_key", "sku"), "broken-units")
    offered = parts.filter(F.col("quantity") > 0).groupBy("sku", "component_id").agg(F.sum("quantity").alias("quantity"))
    numbered = number_within(listings, ["sku"], "listing_key", "listing_no")
    supply = listings.groupBy("sku").agg(F.count(F.lit(1)).alias("n")).join(offered, "sku").select(
        "component_id", "sku", "quantity", (F.col("n") * F.col("quantity")).alias("units")
    )
    demand = claims.groupBy("component_id", "sku").agg(F.count(F.lit(1)).alias("claims"))
    wanted = supply.join(demand.select("component_id").distinct(), "component_id", "left_semi")
    totals = demand.join(wanted, ["component_id", "sku"], "full").fillna(0, ["claims", "units", "quantity"])
    line = shares(totals).join(totals.select("component_id", "sku", "quantity"), ["component_id", "sku"]).filter(F.col("matched") > 0)
    line = materialize(line, "component-lines")

    asking = (
        number_within(claims, ["component_id", "sku"], "claim_id", "no")
        .join(line, ["component_id", "sku"])
        .filter(F.col("no") < F.col("claims_in"))
        .select("component_id", "sku", "matched", (F.col("begin") + F.col("no")).alias("place"), "claim_id", F.lit(None).cast("string").alias("listing_key"))
    )
    first = F.col("listing_no") * F.col("quantity")
    unit = F.explode(F.sequence(first, F.least(first + F.col("quantity"), F.col("units_in")) - 1)).alias("no")
    giving = (
        numbered.join(line.filter(F.col("units_in") > 0), "sku")
        .filter(first < F.col("units_in"))
        .select("*", unit)
        .select("component_id", "sku", "matched", (F.col("begin") + F.col("claims_in") + F.col("no")).alias("place"), F.lit(None).cast("bigint").alias("claim_id"), "listing_key")
    )
    member = F.struct("place", "sku", "claim_id", "listing_key")
    pairs = (
        asking.unionByName(giving)
        .groupBy("component_id", F.pmod("place", "matched").alias("slot"))
        .agg(F.min(member).alias("a"), F.max(member).alias("b"))
    )
    pairs = materialize(pairs, "paired-places")
    a_asks, b_asks = F.col("a.claim_id").isNotNull(), F.col("b.claim_id").isNotNull()
    mixed = pairs.filter(a_asks != b_asks).select(
        F.coalesce("a.claim_id", "b.claim_id").alias("claim_id"),
        F.coalesce("a.listing_key", "b.listing_key").alias("donor_listing_key"),
        F.when(a_asks, F.col("b.sku")).otherwise(F.col("a.sku")).alias("donor_sku"),
    )
    alike = number_within(pairs.filter(a_asks == b_asks).withColumn("asks", a_asks), ["component_id", "asks"], "slot", "no")
    two_claims = alike.filter("asks").select("component_id", "no", F.col("a").alias("one"), F.col("b").alias("two"))
    two_units = alike.filter(~F.col("asks")).select("component_id", "no", "a", "b")
    straight = (F.col("one.sku") != F.col("a.sku")) & (F.col("two.sku") != F.col("b.sku"))

    def served(claim: str, given: F.Column) -> F.Column:
        return F.struct(F.col(f"{claim}.claim_id").alias("claim_id"), given.getField("listing_key").alias("donor_listing_key"), given.getField("sku").alias("donor_sku"))

    exchanged = two_claims.join(two_units, ["component_id", "no"]).select(
        F.explode(
            F.array(
                served("one", F.when(straight, F.col("a")).otherwise(F.col("b"))),
                served("two", F.when(straight, F.col("b")).otherwise(F.col("a"))),
            )
        ).alias("s")
    ).select("s.*")
    return claims.join(mixed.unionByName(exchanged), "claim_id", "left")
