"""Bronze, Silver and Gold layer builds.

Each build writes its tables under a root folder and registers them in the
catalog under ``<layer>.<name>``; the next layer reads the previous layer's
table, never the in-memory plan, so every layer boundary is also a lineage
cut.  Loads are snapshots: a rerun replaces all rows, so rerunning on the
same inputs gives the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopstock.operators import cleaning, lifecycle, matching
from loopstock.sources import catalog, feeds
from loopstock.sources.pages import tag_lineage

LAYER_TABLES = [
    "bronze.listings",
    "silver.listings",
    "silver.rejects",
    "silver.matches",
    "gold.bom_by_sku",
    "gold.warranty_by_sku",
    "gold.resale_value",
    "gold.component_lifecycle",
    "gold.refurbishment",
    "gold.circularity_products",
    "gold.circularity_components",
    "gold.lifecycle_rollup",
]


def table_location(root: str, name: str) -> str:
    return "/".join([root, *name.split(".")[-2:]])


def write_table(df: DataFrame, name: str, root: str, format: str = "parquet") -> DataFrame:
    """Replace table ``name`` under ``root``, creating its namespace if needed; return the table."""
    spark = df.sparkSession
    catalog.ensure_namespace_beside(spark, name, table_location(root, name))
    catalog.overwrite_table(df, name, table_location(root, name), format)
    return catalog.read_table(spark, name)


def ingest_bronze(
    spark: SparkSession,
    feed_path: str,
    root: str,
    source: str = "marketplace_api",
    multiline: bool = True,
    name: str = "bronze.listings",
    ingested_at=None,
    format: str = "parquet",
) -> catalog.LoadReport:
    """Load a raw listing JSON feed into Bronze with lineage columns.

    The feed is read with an explicit schema; malformed records keep their
    text in ``_corrupt_record``.  ``source`` replaces any existing column of
    that name and ``ingested_at`` is one value for the whole load.  Counts
    before and after the write are reported with a ten-row preview.
    """
    feed = feeds.read_json_feed(spark, feed_path, multiline=multiline)
    rows = tag_lineage(feed, source, ingested_at)
    cols = [c for c in rows.columns if c != "_corrupt_record"] + ["_corrupt_record"]
    return catalog.load_snapshot(rows.select(*cols), name, table_location(root, name), format)


@dataclass
class SilverReport:
    silver: DataFrame
    rejects: DataFrame
    bronze_rows: int
    silver_rows: int
    rejected_rows: int
    superseded_rows: int

    @property
    def balanced(self) -> bool:
        """Silver + rejected + superseded rows account for every Bronze row.

        Superseded rows (valid scrapes replaced by a newer one) can never be
        negative: Silver holds at most one row per valid row.
        """
        return self.superseded_rows >= 0 and (
            self.silver_rows + self.rejected_rows + self.superseded_rows == self.bronze_rows
        )


def build_silver(spark: SparkSession, bronze: DataFrame, root: str) -> SilverReport:
    """Clean, grade, validate and deduplicate Bronze rows into Silver and rejects."""
    validated = cleaning.prepare_listings(bronze)
    rejects = write_table(validated.filter(F.col("reject_reason").isNotNull()), "silver.rejects", root)
    silver = write_table(
        cleaning.latest_listings(validated.filter(F.col("reject_reason").isNull())),
        "silver.listings",
        root,
    )
    # Counts come from the Bronze input and the written tables, so validation
    # is not run a third time just to count.
    bronze_rows = bronze.count()
    rejected_rows = rejects.count()
    silver_rows = silver.count()
    superseded = bronze_rows - rejected_rows - silver_rows
    return SilverReport(silver, rejects, bronze_rows, silver_rows, rejected_rows, superseded)


def build_matches(spark: SparkSession, silver: DataFrame, products: DataFrame, root: str) -> DataFrame:
    """Resolve every Silver listing to a catalogue SKU and write ``silver.matches``."""
    return write_table(matching.resolve_matches(silver, products), "silver.matches", root)


@dataclass
class GoldTables:
    tables: dict[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]


def build_gold(
    spark: SparkSession,
    silver: DataFrame,
    matches: DataFrame,
    products: DataFrame,
    components: DataFrame,
    bom: DataFrame,
    claims: DataFrame,
    root: str,
    currency: str = "USD",
    k: int = 10,
    weights: dict[str, float] | None = None,
    with_rollup: bool = True,
) -> GoldTables:
    """Write the Gold tables; each later table reads the Gold tables it builds on."""
    out = GoldTables()
    priced = lifecycle.priced_matches(silver, matches, currency)
    out.tables["gold.bom_by_sku"] = bom_by_sku = write_table(lifecycle.join_bom(products, bom), "gold.bom_by_sku", root)
    out.tables["gold.warranty_by_sku"] = warranty = write_table(
        lifecycle.join_warranty(products, claims), "gold.warranty_by_sku", root
    )
    out.tables["gold.resale_value"] = resale = write_table(
        lifecycle.resale_value(priced, products), "gold.resale_value", root
    )
    out.tables["gold.component_lifecycle"] = write_table(
        lifecycle.component_lifecycle(components, products, bom, claims), "gold.component_lifecycle", root
    )
    out.tables["gold.refurbishment"] = write_table(
        lifecycle.refurbishment_opportunities(resale, warranty, products, k), "gold.refurbishment", root
    )
    out.tables["gold.circularity_products"] = scores = write_table(
        lifecycle.circularity_score_products(products, priced, bom_by_sku, warranty, weights),
        "gold.circularity_products",
        root,
    )
    out.tables["gold.circularity_components"] = write_table(
        lifecycle.circularity_score_components(components, products, bom, claims, scores, weights),
        "gold.circularity_components",
        root,
    )
    if with_rollup:
        out.tables["gold.lifecycle_rollup"] = write_table(
            lifecycle.lifecycle_rollup(scores, products), "gold.lifecycle_rollup", root
        )
    return out


def build_all_layers(
    spark: SparkSession,
    feed_path: str,
    products: DataFrame,
    components: DataFrame,
    bom: DataFrame,
    claims: DataFrame,
    root: str,
    source: str = "marketplace_api",
    multiline: bool = True,
) -> DataFrame:
    """Bronze, Silver, matches and Gold end to end; one row per table written with its row count."""
    bronze = ingest_bronze(spark, feed_path, root, source, multiline).table
    silver_report = build_silver(spark, bronze, root)
    matches = build_matches(spark, silver_report.silver, products, root)
    gold = build_gold(spark, silver_report.silver, matches, products, components, bom, claims, root)
    tables = {
        "bronze.listings": bronze,
        "silver.listings": silver_report.silver,
        "silver.rejects": silver_report.rejects,
        "silver.matches": matches,
        **gold.tables,
    }
    rows = [(name, tables[name].count()) for name in LAYER_TABLES]
    return spark.createDataFrame(rows, "table_name STRING, row_count BIGINT")
