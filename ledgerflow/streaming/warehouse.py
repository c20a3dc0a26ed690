"""The branch register as linked warehouse tables, loaded while filings arrive.

``institutions``, ``places`` (state, county and city) and ``branches`` give every name a key, and ``deposits``
has one row per branch and year that refers to them. A key stays the same from load to load. Each micro-batch
is one load: it adds keys for new names, and its rows replace the place, the other fields and the deposits of
branches that were filed again. A replayed load overwrites what it wrote, as keys come from earlier loads only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import register
from ledgerflow.schema import BRANCH_FIELDS, DEPOSIT_COLS, YEARS
from ledgerflow.sinks.files import exists
from ledgerflow.streaming.common import latest_by_key, upsert_batches

PLACE = ("state", "county", "city")
NAMES = {"institution": ("institution_name",), "place": PLACE, "branch": register.KEY}


def _keys(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path}/{name}_keys")


def _add_keys(rows: DataFrame, path: str, name: str, names: Sequence[str], load: int) -> DataFrame:
    """Give the ``names`` in ``rows`` that have no key yet one each; returns all keys."""
    spark, key = rows.sparkSession, f"{name}_key"
    new, first = rows.select(*names).distinct(), 0
    if load and exists(spark, f"{path}/{name}_keys"):
        known = _keys(spark, path, name).where(F.col("batch_id") < load)
        new = new.join(known, [*names], "left_anti")
        first = (known.agg(F.max(key)).first()[0] or 0) + 1
    upsert_batches(f"{path}/{name}_keys")(new.withColumn(key, F.monotonically_increasing_id() + first), load)
    return _keys(spark, path, name).where(F.col("batch_id") <= load).drop("batch_id")


def load_warehouse(lines: DataFrame, path: str):
    """Start loading arriving lines into the tables at ``path``; stops when all present lines are loaded."""
    latest = register.latest_filings(register.valid_filings(lines))

    def load(batch: DataFrame, batch_id: int) -> None:
        # the batch is read for every table
        batch = batch.persist()
        rows = batch
        for name, names in NAMES.items():
            rows = rows.join(_add_keys(batch, path, name, names, batch_id), [*names])
        keys = [f"{name}_key" for name in NAMES]
        fields = [c for c in BRANCH_FIELDS if c not in (*PLACE, *DEPOSIT_COLS)]
        upsert_batches(f"{path}/branches")(rows.select("branch_key", *fields), batch_id)
        years = ", ".join(f"{year}, {column}" for year, column in zip(YEARS, DEPOSIT_COLS))
        facts = rows.select(*keys, F.expr(f"stack({len(YEARS)}, {years}) AS (year, deposits)"))
        upsert_batches(f"{path}/deposits")(facts, batch_id)
        batch.unpersist()

    return latest.writeStream.outputMode("update").foreachBatch(load).option("checkpointLocation", f"{path}/checkpoint").trigger(availableNow=True).start()


def warehouse_deposits(spark: SparkSession, path: str) -> DataFrame:
    """The deposits table joined with the others: one row per branch and year, with names and keys."""
    facts = latest_by_key(spark, f"{path}/deposits", ["branch_key", "year"])
    facts = facts.join(_keys(spark, path, "institution").select("institution_key"), "institution_key")
    for name in ("place", "branch"):
        facts = facts.join(_keys(spark, path, name).drop("batch_id"), f"{name}_key")
    return facts.select(*register.KEY, "year", *PLACE, "deposits", "institution_key", "place_key", "branch_key")
