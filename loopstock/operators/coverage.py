"""Greedy maximum coverage: which sets add most to what earlier sets already hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopstock.session import cache_for_reuse

#: Sets weighed against each other in one pass; a pass returns at most 2 ** PASS_SETS counts.
PASS_SETS = 12


def rank_by_coverage(pairs: DataFrame, name: str, item: str) -> DataFrame:
    """Every value of ``name`` ranked so that each adds the most items not held by those before it.

    ``pairs`` says which ``name`` holds which ``item``; repeats and nulls do
    not matter.  Ties go to the lowest name.  Returns ``rank, name, items,
    new_items, cumulative_share``.

    Items held by the same names are counted together first.  What a set would
    add can only shrink as others are chosen, so its last known gain is an upper
    bound.  A pass recounts only the sets with the highest bounds, with all
    their overlaps, and chooses among them for as long as the best one beats
    the bound of every set outside the pass.  The driver holds one number per
    name, which is also the size of the result.
    """
    spark = pairs.sparkSession
    holders = (
        pairs.select(name, item).dropna().groupBy(item).agg(F.collect_set(name).alias("names"))
        .select(F.array_sort("names").alias("names")).groupBy("names").agg(F.count(F.lit(1)).alias("n"))
    )
    left = holders = cache_for_reuse(holders)
    sizes = {r[0]: r[1] for r in holders.select(F.explode("names").alias("name"), "n").groupBy("name").agg(F.sum("n")).collect()}
    total = holders.agg(F.sum("n")).first()[0]
    bounds, chosen = dict(sizes), []
    while bounds:
        ordered = sorted(bounds, key=lambda x: (-bounds[x], x))
        tried, outside = ordered[:PASS_SETS], ordered[PASS_SETS:]
        limit = (-bounds[outside[0]], outside[0]) if outside else (1, "")
        overlap = F.array_intersect("names", F.array(*map(F.lit, tried))).alias("names")
        counts = [(set(r[0]), r[1]) for r in left.select(overlap, "n").filter(F.size("names") > 0).groupBy("names").agg(F.sum("n")).collect()]
        taken = []
        while tried:
            gains = {x: sum(n for names, n in counts if x in names) for x in tried}
            best = min(tried, key=lambda x: (-gains[x], x))
            bounds.update(gains)
            if (-gains[best], best) >= limit:
                break
            taken.append((best, gains[best]))
            tried.remove(best)
            del bounds[best]
            counts = [(names, n) for names, n in counts if best not in names]
        chosen += taken
        if taken:
            left = left.filter(~F.arrays_overlap("names", F.array(*[F.lit(x) for x, _ in taken])))
    holders.unpersist()
    rows, covered = [], 0
    for rank, (x, gain) in enumerate(chosen, 1):
        covered += gain
        rows.append((rank, x, sizes[x], gain, covered / total))
    return spark.createDataFrame(rows, f"rank int, {name} string, items bigint, new_items bigint, cumulative_share double")
