"""Rows extracted from the landed scraped pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from diamondlake.sources.html import html_table_rows as extract_rows
from diamondlake.sources.tables import read_table


def html_table_rows(spark: SparkSession, base_dir: str, key_attr: str = "data-stat") -> DataFrame:
    """Every table body row of every page (commented tables included), cells keyed by ``key_attr``."""
    return extract_rows(read_table(spark, base_dir, "pages"), key_attr)
