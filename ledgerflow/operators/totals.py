"""Deposit totals: per city, per city and state, per state, per window and in long form.

Every total is a plain ``groupBy().agg(sum)``: Spark adds a partial aggregate
before the shuffle, so a hot city (one city may hold a large share of all lines)
is summed inside each map task and crosses the network as one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.schema import DEPOSIT_COLS, YEARS


def deposit_sums() -> list[Column]:
    return [F.sum(c).cast("bigint").alias(c) for c in DEPOSIT_COLS]


def city_deposit_totals(df: DataFrame, keys: Sequence[str] = ("city",)) -> DataFrame:
    """Seven summed deposits per key (by default the exact city string)."""
    return df.groupBy(*keys).agg(*deposit_sums())


def merge_city_deposits(valid_records: DataFrame) -> DataFrame:
    """Totals per lower-cased city over valid records; letter case alone never splits a city."""
    return (
        valid_records.filter(F.col("is_valid"))
        .groupBy(F.lower("city").alias("city"))
        .agg(*deposit_sums())
    )


def windowed_city_totals(
    df: DataFrame,
    time_col: str = "arrived_at",
    window: str = "10 milliseconds",
    keys: Sequence[str] = ("city",),
    count_col: str | None = None,
) -> DataFrame:
    """Per-key sums in tumbling windows ``[start, start + window)`` aligned to the epoch.

    Works on batch and streaming DataFrames alike. ``count_col`` adds a row count.
    """
    aggs = deposit_sums()
    if count_col:
        aggs = [F.count(F.lit(1)).alias(count_col)] + aggs
    grouped = df.groupBy(F.window(time_col, window).alias("_lf_w"), *keys).agg(*aggs)
    extra = [count_col] if count_col else []
    return grouped.select(
        *keys,
        F.col("_lf_w.start").alias("window_start"),
        F.col("_lf_w.end").alias("window_end"),
        *extra,
        *DEPOSIT_COLS,
    )


def city_state_totals(valid_rows: DataFrame) -> DataFrame:
    """Row count and deposit sums per (city, state)."""
    return valid_rows.groupBy("city", "state").agg(F.count(F.lit(1)).alias("branch_rows"), *deposit_sums())


def state_deposit_totals(valid_rows: DataFrame) -> DataFrame:
    """Rows, distinct branches, distinct cities and deposit sums per state.

    Distinct counts are exact: Spark rewrites them into an expand plus two-level
    aggregate, which is partially aggregated like the sums.
    """
    return valid_rows.groupBy("state").agg(
        F.count(F.lit(1)).alias("branch_rows"),
        F.count_distinct("institution_name", "branch_number").alias("branches"),
        F.count_distinct("city").alias("cities"),
        *deposit_sums(),
    )


def city_year_deposits(totals: DataFrame) -> DataFrame:
    """Long form of city totals: one (city, year, deposits) row per city and year."""
    pairs = ", ".join(f"{y}, deposits{y}" for y in YEARS)
    return totals.select(
        "city", F.expr(f"stack({len(YEARS)}, {pairs}) AS (year, deposits)")
    ).select("city", F.col("year").cast("int"), F.col("deposits").cast("bigint"))
