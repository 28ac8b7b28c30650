"""Derived inputs shared by the named jobs.

Each job reads the input tables from a folder and derives what it needs from
them with the operators; nothing is cached between jobs, so a job's work
grows with its tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopstock.functions import text
from loopstock.operators import cleaning, lifecycle, matching
from loopstock.session import cache_for_reuse
from loopstock.sources.tables import read_input


class Inputs:
    """Lazily derived frames over one folder of input tables."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._memo: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._memo:
            self._memo[name] = read_input(self.spark, self.tables_dir, name)
        return self._memo[name]

    def _derive(self, name: str, build) -> DataFrame:
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    @property
    def raw_listings(self) -> DataFrame:
        return self.table("raw_listings")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def components(self) -> DataFrame:
        return self.table("components")

    @property
    def bom(self) -> DataFrame:
        return self.table("bom")

    @property
    def claims(self) -> DataFrame:
        return self.table("warranty_claims")

    @property
    def validated(self) -> DataFrame:
        """Every raw row cleaned, graded and validated."""
        return self._derive("validated", lambda: cleaning.prepare_listings(self.raw_listings))

    @property
    def valid(self) -> DataFrame:
        """Validated rows without a reject reason, keyed by ``listing_key``."""
        return self._derive(
            "valid",
            lambda: self.validated.filter(F.col("reject_reason").isNull()).withColumn(
                "listing_key", text.listing_key(F.col("listing_url"))
            ),
        )

    @property
    def silver(self) -> DataFrame:
        """Silver listings as a plan, for jobs that read them once."""
        return self._derive(
            "silver", lambda: cleaning.latest_listings(self.validated.filter(F.col("reject_reason").isNull()))
        )

    @property
    def silver_table(self) -> DataFrame:
        """Silver listings computed once, for jobs that read them in several branches."""
        return self._derive("silver_table", lambda: cache_for_reuse(self.silver))

    @property
    def matches(self) -> DataFrame:
        """The resolved match of every Silver listing, computed once."""
        return self._derive(
            "matches", lambda: cache_for_reuse(matching.resolve_matches(self.silver_table, self.products))
        )

    def priced(self, currency: str | None = "USD") -> DataFrame:
        return self._derive(
            f"priced:{currency}", lambda: lifecycle.priced_matches(self.silver_table, self.matches, currency)
        )

    @property
    def bom_summary(self) -> DataFrame:
        return self._derive("bom_summary", lambda: lifecycle.join_bom(self.products, self.bom))

    @property
    def warranty(self) -> DataFrame:
        return self._derive("warranty", lambda: lifecycle.join_warranty(self.products, self.claims))

    @property
    def valid_claims(self) -> DataFrame:
        return self._derive("valid_claims", lambda: lifecycle.valid_claims(self.claims))

    def resale(self, currency: str = "USD") -> DataFrame:
        return self._derive(
            f"resale:{currency}", lambda: lifecycle.resale_value(self.priced(currency), self.products)
        )

    def product_scores(self, currency: str = "USD", weights: dict | None = None) -> DataFrame:
        return self._derive(
            f"scores:{currency}:{sorted((weights or {}).items())}",
            lambda: lifecycle.circularity_score_products(
                self.products, self.priced(currency), self.bom_summary, self.warranty, weights
            ),
        )
