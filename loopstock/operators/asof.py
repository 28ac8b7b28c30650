"""As-of joins: the value of a history that was valid at a given date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_on_or_before(
    facts: DataFrame, history: DataFrame, key: str, at: str, since: str, value: str
) -> DataFrame:
    """``facts`` with the ``value`` of ``history`` that has the same ``key`` and the latest ``since`` on or before ``at``.

    Only the dates that occur matter: the distinct (key, date) pairs of the
    facts are merged with the history, each carries the last value forward,
    and the facts then look theirs up by equality.  So a key that most facts
    share costs one row per date, and no range of dates is ever joined.

    History rows with a null value do not count, and of several on one date the
    highest value counts.  Facts without a value (null key or date, or none
    early enough) keep a null.
    """
    asked = facts.select(F.col(key).alias("_key"), F.col(at).alias("_at")).dropna().distinct()
    known = (
        history.filter(F.col(value).isNotNull())
        .groupBy(F.col(key).alias("_key"), F.col(since).alias("_at"))
        .agg(F.max(value).alias("_known"))
    )
    so_far = Window.partitionBy("_key").orderBy("_at")
    carried = asked.withColumn("_asked", F.lit(True)).join(known, ["_key", "_at"], "full").select(
        "_key", "_at", "_asked", F.last("_known", ignorenulls=True).over(so_far).alias(value)
    )
    found = carried.filter(F.col("_asked")).drop("_asked")
    return facts.join(found, (facts[key] == found["_key"]) & (facts[at] == found["_at"]), "left").drop("_key", "_at")
