"""Layer tables in the session catalog.

Tables are external: each lives at an explicit path and is registered under a
name such as ``bronze.listings``, which may also lack the namespace or have a
catalog before it.  Overwriting replaces all rows of
the table (a snapshot load).  Parquet is the default format; ``delta`` is
passed through for sessions that have it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def tag_source(df: DataFrame, source: str) -> DataFrame:
    """Add a constant ``source`` label, replacing any existing column of that name."""
    return df.withColumn("source", F.lit(source))


def stamp_ingested_at(df: DataFrame, at=None) -> DataFrame:
    """Add ``ingested_at``: one timestamp shared by the whole load (the query's time by default)."""
    ts = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    return df.withColumn("ingested_at", ts)


def namespace_of(name: str) -> str | None:
    """The namespace of a table name of one to three parts: ``schema``, ``catalog.schema`` or none."""
    return name.rpartition(".")[0] or None


def ensure_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create the layer's namespace if it is missing."""
    if location:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION '{location}'")
    else:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name}")


def ensure_namespace_beside(spark: SparkSession, name: str, path: str) -> None:
    """Create the namespace of table ``name``, if it has one, beside the table's folder ``path``."""
    namespace = namespace_of(name)
    if namespace:
        ensure_namespace(spark, namespace, f"{path.rstrip('/').rsplit('/', 2)[0]}/{namespace.rpartition('.')[2]}.db")


def overwrite_table(
    df: DataFrame,
    name: str,
    path: str,
    format: str = "parquet",
    partition_by: list[str] | None = None,
) -> None:
    """Create ``name`` at ``path`` or replace all of its rows."""
    writer = df.write.format(format).mode("overwrite").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def replace_partitions(df: DataFrame, name: str, path: str, by: str, format: str = "parquet") -> None:
    """Replace the partitions of ``name`` that ``df`` has rows for; all others keep their rows.

    Creates the table at ``path``, partitioned by ``by``, if it is missing.
    Rows are dealt so that a partition gets few files and a very large one is
    written by several tasks.
    """
    spark = df.sparkSession
    dealt = df.hint("rebalance", by)
    if not spark.catalog.tableExists(name):
        overwrite_table(dealt, name, path, format, [by])
        return
    dealt.write.format(format).mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).save(path)
    if format != "delta" and spark.conf.get("spark.sql.catalogImplementation") == "hive":
        spark.catalog.recoverPartitions(name)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Every column of a catalog table."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def preview(df: DataFrame, n: int = 10, order_by: list | None = None) -> DataFrame:
    """``n`` rows of ``df``; with ``order_by`` the first ``n`` in that order.

    An ordered preview plans as a per-task top-n followed by a merge, so it
    never sorts the whole table.
    """
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def count_records(df: DataFrame) -> DataFrame:
    """``total_records``: every row, duplicates and all-null rows included."""
    return df.agg(F.count(F.lit(1)).alias("total_records"))


@dataclass
class LoadReport:
    """Result of a table load: the table, row counts before and after, a preview."""

    table: DataFrame
    rows_before: int
    rows_after: int
    preview: DataFrame

    @property
    def consistent(self) -> bool:
        return self.rows_before == self.rows_after


def load_snapshot(
    df: DataFrame,
    name: str,
    path: str,
    format: str = "parquet",
    preview_rows: int = 10,
) -> LoadReport:
    """Count, overwrite ``name`` with ``df``, re-read it and count again."""
    spark = df.sparkSession
    ensure_namespace_beside(spark, name, path)
    before = df.count()
    overwrite_table(df, name, path, format)
    table = read_table(spark, name)
    after = table.count()
    return LoadReport(table, before, after, preview(table, preview_rows))
