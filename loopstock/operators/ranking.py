"""One order over a whole table, without bringing its rows into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loopstock.session import materialize


def rank_all(df: DataFrame, order: list[F.Column], running: str, total: str) -> DataFrame:
    """Add ``rank``, counted from 1 in ``order``, and ``total``, the running sum of column ``running``.

    Rows are dealt to tasks by ranges of the order and written once, so that
    each range keeps its rows; a range then needs only the number and the sum
    of the rows before it, of which there is one pair per range.  ``order``
    names columns with ``F.col`` and must leave no ties.
    """
    ranges = materialize(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranked")
    sizes = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"), F.sum(running).alias("_sum"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_range",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_sum_before"),
    )
    within = Window.partitionBy("_range").orderBy(*order)
    up_to = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        ranges.join(F.broadcast(offsets), "_range")
        .withColumn("rank", (F.col("_rows_before") + F.row_number().over(within)).cast("int"))
        .withColumn(total, F.col("_sum_before") + F.sum(running).over(up_to))
        .drop("_range", "_rows_before", "_sum_before")
    )
