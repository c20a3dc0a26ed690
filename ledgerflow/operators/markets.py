"""How concentrated the deposit markets are: one market per state and county."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.schema import DEPOSIT_COLS, YEARS


def market_deposits(filings: DataFrame) -> DataFrame:
    """Deposits of every institution in each market and year: state, county, year, institution and deposits.

    ``filings`` are valid branch records with arrived_at and line_id. A branch counts once, by its latest
    filing, and its negative amounts count as 0. Institution names that differ in case or outer spaces are one.
    """
    named = filings.withColumn("institution", F.lower(F.trim("institution_name")))
    latest = F.max_by(F.struct("state", "county", *DEPOSIT_COLS), F.struct("arrived_at", "line_id")).alias("filed")
    branches = named.groupBy("institution", "branch_number").agg(latest).select("institution", "filed.*")
    years = ", ".join(f"{year}, {column}" for year, column in zip(YEARS, DEPOSIT_COLS))
    yearly = branches.select("state", "county", "institution", F.expr(f"stack({len(YEARS)}, {years}) AS (year, amount)"))
    held = F.sum(F.greatest("amount", F.lit(0))).alias("deposits")
    return yearly.groupBy("state", "county", F.col("year").cast("int").alias("year"), "institution").agg(held)


def market_concentration(deposits: DataFrame) -> DataFrame:
    """Total, institutions with deposits, Herfindahl-Hirschman index and leader of every market and year.

    ``deposits`` is what :func:`market_deposits` returns. The index sums the squared percentages that the
    institutions hold. Of equally large leaders the first by name counts; a market without deposits has none.
    """
    amount = F.col("deposits").cast("double")
    markets = deposits.groupBy("state", "county", "year").agg(
        F.sum("deposits").alias("total"),
        F.count_if(F.col("deposits") > 0).alias("institutions"),
        F.sum(amount * amount).alias("squares"),
        F.min(F.struct((-F.col("deposits")).alias("less"), "institution")).alias("first"),
    )
    total, some = F.col("total").cast("double"), F.col("total") > 0
    return markets.select(
        "state",
        "county",
        "year",
        F.col("total").alias("deposits"),
        "institutions",
        F.when(some, 10_000 * F.col("squares") / (total * total)).alias("hhi"),
        F.when(some, F.col("first.institution")).alias("leader"),
        F.when(some, -F.col("first.less") / total).alias("leader_share"),
    )
