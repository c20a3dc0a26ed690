"""Named data-quality, sketch and entity queries over the deposit lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.branch_rules import parse_lines
from ledgerflow.operators import quality
from ledgerflow.operators.entities import branch_entity_links as _entity_links
from ledgerflow.sources.tables import branch_lines


def branch_entity_links(spark: SparkSession, folder: str) -> DataFrame:
    """Entity id per valid deposit line (iterative; checkpoints to the shared folder)."""
    return _entity_links(branch_lines(spark, folder))


def source_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.source_file_summary(branch_lines(spark, folder))


def duplicate_branch_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_branch_lines(branch_lines(spark, folder))


def arrival_order_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.arrival_order_report(branch_lines(spark, folder))


def city_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    return quality.city_spelling_variants(branch_lines(spark, folder))


def distinct_cities_approx(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct city spellings per state among valid lines."""
    parsed = parse_lines(branch_lines(spark, folder).select("value"), "value").filter(F.col("is_valid"))
    return parsed.groupBy("state").agg(F.approx_count_distinct("city", rsd).cast("double").alias("cities"))
