"""Input tables: one Parquet dataset per table under a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INPUT_TABLES = (
    "products",
    "components",
    "bom",
    "search_terms",
    "monthly_unit_sales",
    "fx_rates",
    "raw_listings",
    "search_responses",
    "listing_pages",
    "warranty_claims",
)


def table_path(tables_dir: str, name: str) -> str:
    """Path of an input table under ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_in_table_order(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table with ``_file`` and ``_row`` columns that give its stored row order.

    Table order is file name order, then row position within the file.  The
    position comes from the Parquet reader's row index, so no global sort or
    single-partition numbering is needed.
    """
    df = read_input(spark, tables_dir, name)
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )


def with_table_position(df: DataFrame) -> DataFrame:
    """Add ``_pos``, the 0-based global position of each row in table order.

    Needs ``_file`` and ``_row`` from :func:`read_in_table_order`.  Per-file row
    counts are a small table (one row per file), summed into offsets with a
    window over files and joined back.
    """
    from pyspark.sql import Window

    files = df.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    offsets = files.select(
        "_file",
        (F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    from loopstock.session import broadcast_if_small

    return df.join(broadcast_if_small(offsets), "_file").withColumn("_pos", F.col("_offset") + F.col("_row")).drop(
        "_offset"
    )
