"""Named batch queries over the deposit lines table (``branch_lines``).

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.branch_rules import parse_lines
from ledgerflow.operators import branches, markets, repair, totals
from ledgerflow.schema import DEPOSIT_COLS
from ledgerflow.session import work_dir
from ledgerflow.sinks.files import routed
from ledgerflow.sources.tables import branch_lines


def _valid_csv_rows(spark: SparkSession, folder: str) -> DataFrame:
    scanned = branches.csv_branch_scan(branch_lines(spark, folder))
    return branches.validate_branches(scanned).filter(F.col("is_valid"))


def csv_branch_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the CSV path keeps, 20 typed columns, dates still as text."""
    return branches.csv_branch_scan(branch_lines(spark, folder))


def validate_branches(spark: SparkSession, folder: str, allow_blank_acquired: bool = False) -> DataFrame:
    """CSV-path rows with both dates parsed and ``is_valid``."""
    scanned = branches.csv_branch_scan(branch_lines(spark, folder))
    return branches.validate_branches(scanned, allow_blank_acquired)


def parse_branch_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line-rule parse of every deposit line."""
    return branches.parse_branch_lines(branch_lines(spark, folder))


def project_city_deposits(spark: SparkSession, folder: str) -> DataFrame:
    """City and deposits per line, invalid lines as the sentinel city."""
    parsed = branches.parse_branch_lines(branch_lines(spark, folder))
    return branches.project_city_deposits(parsed, keep=("line_id",))


def windowed_city_totals(spark: SparkSession, folder: str, window: str = "10 milliseconds") -> DataFrame:
    """Per-city sums in tumbling windows of arrival time, sentinel included."""
    parsed = parse_lines(branch_lines(spark, folder).select("arrived_at", "value"), "value")
    projected = branches.project_city_deposits(parsed, keep=("arrived_at",))
    return totals.windowed_city_totals(projected, "arrived_at", window)


def stream_city_totals_batch(spark: SparkSession, folder: str, window: str = "10 milliseconds") -> DataFrame:
    """Windowed city totals without the invalid city: the stream job's result computed in batch."""
    return branches.drop_invalid_city(windowed_city_totals(spark, folder, window))


def line_path_city_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-city totals over valid line-rule records, the invalid city excluded."""
    parsed = branches.parse_branch_lines(branch_lines(spark, folder))
    valid = branches.drop_invalid_city(parsed.filter(F.col("is_valid")))
    return totals.city_deposit_totals(valid)


def branch_summary_text(spark: SparkSession, folder: str) -> DataFrame:
    """One summary text per valid CSV-path branch row."""
    return branches.branch_summary_text(_valid_csv_rows(spark, folder))


def merge_city_deposits(spark: SparkSession, folder: str) -> DataFrame:
    """CSV-path totals per lower-cased city, valid rows only."""
    return totals.merge_city_deposits(validate_branches(spark, folder))


def city_state_totals(spark: SparkSession, folder: str) -> DataFrame:
    """CSV-path totals per (city, state), valid rows only."""
    return totals.city_state_totals(_valid_csv_rows(spark, folder))


def state_deposit_totals(spark: SparkSession, folder: str) -> DataFrame:
    """CSV-path totals, branch and city counts per state, valid rows only."""
    return totals.state_deposit_totals(_valid_csv_rows(spark, folder))


def csv_city_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The batch job's city totals computed from the lines table (sentinel included)."""
    validated = validate_branches(spark, folder)
    return totals.city_deposit_totals(branches.project_city_deposits(validated))


def city_year_deposits(spark: SparkSession, folder: str) -> DataFrame:
    """Batch city totals in long form, one row per city and year."""
    return totals.city_year_deposits(csv_city_totals(spark, folder))


def branch_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Line-rule status and first failed rule of every line; records and rejected lines are stored apart."""
    lines = routed(branches.branch_line_quarantine(branch_lines(spark, folder)), work_dir(spark, "branch_records"))
    return lines.select("line_id", "source_file", "line_no", "status", "reason")


def csv_scan_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """CSV-path outcome and reason of every line."""
    return branches.csv_scan_rejects(branch_lines(spark, folder))


def path_outcome_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts per (CSV-path outcome, line-path outcome)."""
    return branches.path_outcome_matrix(branch_lines(spark, folder))


def raw_index_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw line as a ``{"data": ...}`` document."""
    return branches.raw_index_documents(branch_lines(spark, folder))


__all__ = [name for name in dir() if not name.startswith("_") and name not in ("F", "DataFrame", "SparkSession", "DEPOSIT_COLS", "annotations", "branches", "totals", "branch_lines")]


def branch_line_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines after repair: repaired records and lines that stay in quarantine are stored as a table each."""
    return routed(repair.repair_rejected_lines(branch_lines(spark, folder)), work_dir(spark, "repaired_lines")).drop("value")


def market_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Concentration and leader of each county's deposit market per year."""
    scanned = branches.csv_branch_scan(branch_lines(spark, folder), "arrived_at", "line_id")
    valid = branches.validate_branches(scanned, allow_blank_acquired=True).where("is_valid")
    return markets.market_concentration(markets.market_deposits(valid))
