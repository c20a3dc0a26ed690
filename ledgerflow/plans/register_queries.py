"""Named queries over the branch register (latest valid filing per branch)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import geo, nearest, register
from ledgerflow.operators.entities import written
from ledgerflow.schema import BRANCH_FIELDS, DEPOSIT_COLS
from ledgerflow.session import work_dir
from ledgerflow.sources.tables import branch_lines, stream_table
from ledgerflow.streaming.city_index import city_documents, maintain_city_documents
from ledgerflow.streaming.common import run_until_done
from ledgerflow.streaming.history import maintain_history, stored_history
from ledgerflow.streaming.register import maintain_register, stored_register, withdraw_file
from ledgerflow.streaming.warehouse import load_warehouse, warehouse_deposits


def current_register(spark: SparkSession, folder: str, *columns: str, as_of=None) -> DataFrame:
    """The key and ``columns`` of every branch's latest filing."""
    return register.latest_filings(register.valid_filings(branch_lines(spark, folder)), as_of, columns)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, "branch_lines", spread_to=spark.sparkContext.defaultParallelism)


def _filled_register(spark: SparkSession, folder: str) -> str:
    """A new stored register that has taken in all lines; returns its folder."""
    path = work_dir(spark, "branch_register")
    run_until_done(maintain_register(_lines(spark, folder), path))
    return path


def branch_register_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The stored register after a stream has taken in all lines: latest valid filing per (institution, branch number), filing count."""
    return stored_register(spark, _filled_register(spark, folder)).select(*BRANCH_FIELDS, "line_id", "arrived_at", "filings")


def delivery_rollback(spark: SparkSession, folder: str, source_file: str | None = None) -> DataFrame:
    """Withdraw a delivered file (default: the last by name) from the stored register; what that changes, branch by branch."""
    source_file = source_file or branch_lines(spark, folder).agg(F.max("source_file")).first()[0]
    return withdraw_file(spark, _filled_register(spark, folder), source_file)


def live_city_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The city documents of the search index after a stream has read all filings, each branch counted by its latest one."""
    path = work_dir(spark, "live_city_totals")
    run_until_done(maintain_city_documents(_lines(spark, folder), path))
    return city_documents(spark, path)


def deposit_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly deposits of every branch from the warehouse tables that a stream has loaded, with the tables' keys."""
    path = work_dir(spark, "warehouse")
    run_until_done(load_warehouse(_lines(spark, folder), path))
    return warehouse_deposits(spark, path)


def nearest_branch(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest other branch of every branch with plausible coordinates, and the distance to it."""
    located = written(current_register(spark, folder, "latitude", "longitude"), work_dir(spark, "branch_places"))
    located = located.join(register.bad_coordinates(located), [*register.KEY], "left_anti")
    found = nearest.nearest_neighbours(located, register.KEY)
    return found.select(
        *register.KEY,
        "distance_km",
        F.col("neighbour.institution_name").alias("neighbour_institution"),
        F.col("neighbour.branch_number").alias("neighbour_number"),
    )


def branch_register_as_of(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Each branch's latest valid filing that had arrived by ``as_of`` (default: all filings)."""
    return current_register(spark, folder, "line_id", "arrived_at", *DEPOSIT_COLS, as_of=as_of).drop("filings")


def branch_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """The stored deposit versions of every branch, with validity intervals, after a stream has merged all lines."""
    path = work_dir(spark, "branch_history")
    run_until_done(maintain_history(_lines(spark, folder), path))
    return stored_history(spark, path)


def city_deposit_growth(spark: SparkSession, folder: str) -> DataFrame:
    return register.city_deposit_growth(current_register(spark, folder, "city", "deposits2010", "deposits2016"))


def top_cities_2016(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return register.top_cities_2016(current_register(spark, folder, "city", "deposits2016"), k)


def city_rank_within_state(spark: SparkSession, folder: str) -> DataFrame:
    return register.city_rank_within_state(current_register(spark, folder, "state", "city", "deposits2016"))


def branch_share_of_city(spark: SparkSession, folder: str) -> DataFrame:
    return register.branch_share_of_city(current_register(spark, folder, "city", "deposits2016"))


def institution_summary(spark: SparkSession, folder: str) -> DataFrame:
    return register.institution_summary(current_register(spark, folder, "is_main_office", "city", "established_date", "deposits2016"))


def branch_age_decades(spark: SparkSession, folder: str) -> DataFrame:
    return register.branch_age_decades(current_register(spark, folder, "established_date", "deposits2016"))


def dormant_branches(spark: SparkSession, folder: str) -> DataFrame:
    return register.dormant_branches(current_register(spark, folder, "city", "state", "established_date", "line_id", *DEPOSIT_COLS))


def deposit_drop_alerts(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    return register.deposit_drop_alerts(current_register(spark, folder, *DEPOSIT_COLS), threshold)


def geo_grid_totals(spark: SparkSession, folder: str) -> DataFrame:
    return register.geo_grid_totals(current_register(spark, folder, "latitude", "longitude", "deposits2016"))


def bad_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    return register.bad_coordinates(current_register(spark, folder, "latitude", "longitude"))


def network_yearly_totals(spark: SparkSession, folder: str) -> DataFrame:
    return register.network_yearly_totals(current_register(spark, folder, *DEPOSIT_COLS))


def zip_code_issues(spark: SparkSession, folder: str) -> DataFrame:
    return register.zip_code_issues(current_register(spark, folder, "state", "zip_code"))


def city_deposit_trend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return register.city_deposit_trend_forecast(current_register(spark, folder, "city", *DEPOSIT_COLS))


def branch_deposit_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return register.branch_deposit_anomalies(current_register(spark, folder, *DEPOSIT_COLS))


def deposit_quantiles_by_state_approx(spark: SparkSession, folder: str) -> DataFrame:
    return register.deposit_quantiles_by_state(current_register(spark, folder, "state", "deposits2016"))


def branch_geo_clusters(spark: SparkSession, folder: str, cell_degrees: float = 0.5) -> DataFrame:
    """Geographic service cluster of every located register branch."""
    return geo.branch_geo_clusters(current_register(spark, folder, "latitude", "longitude", "deposits2016"), cell_degrees)
