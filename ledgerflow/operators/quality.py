"""Data-quality reports over the deposit lines: file health, repeats, arrival order, spellings."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerflow.functions.branch_rules import parse_lines
from ledgerflow.operators.branches import csv_outcomes
from ledgerflow.operators.ordered import min_after_in_key
from ledgerflow.session import ship_code

HEADER_PREFIX = "Institution Name,"


def is_header(value) -> F.Column:
    """A header line: after one leading byte-order mark, it starts with the header's first field."""
    v = F.col(value) if isinstance(value, str) else value
    stripped = F.when(v.startswith("\ufeff"), F.substring(v, 2, 1 << 30)).otherwise(v)
    return stripped.startswith(HEADER_PREFIX)


def source_file_summary(lines: DataFrame) -> DataFrame:
    """One health row per delivered file: size, headers, arrival span and parser acceptance."""
    keys = ("source_file", "line_no", "arrived_at", "value")
    parsed = parse_lines(lines.select(*keys), "value")
    both = csv_outcomes(parsed.select(*keys, "is_valid", is_header("value").alias("_lf_header")))
    counts = both.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("_lf_header"), 1)).alias("header_lines"),
        F.min_by("_lf_header", "line_no").alias("first_is_header"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
        F.count(F.when(F.col("csv_outcome") == "valid", 1)).alias("csv_valid"),
        F.count(F.when(F.col("is_valid"), 1)).alias("line_valid"),
    )
    # texts are counted by themselves, so that the join for first lines does not move them
    texts = lines.groupBy("source_file").agg(F.count_distinct("value").alias("distinct_values"))
    return counts.join(texts, "source_file")


def duplicate_branch_lines(lines: DataFrame) -> DataFrame:
    """Non-empty line texts that occur in two or more rows, with copies, files and the first line id."""
    return (
        lines.filter(F.col("value") != "")
        .groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("source_file").alias("files"),
            F.min("line_id").alias("first_line_id"),
        )
        .filter(F.col("copies") >= 2)
    )


def arrival_order_report(lines: DataFrame, bucket_lines: int = 100_000) -> DataFrame:
    """Late and out-of-order arrival per file.

    A row is late when a row with a larger line_no arrived strictly earlier; its
    delay is its arrival minus the earliest arrival among rows with larger line_no.
    """
    base = lines.select("source_file", "line_no", "arrived_at")
    scanned = min_after_in_key(base, ["source_file"], "line_no", "arrived_at", bucket_lines, out="_lf_after")
    late = F.col("_lf_after") < F.col("arrived_at")
    delay = (F.unix_micros("arrived_at") - F.unix_micros("_lf_after")) / 1e6
    span = (F.unix_micros(F.max("arrived_at")) - F.unix_micros(F.min("arrived_at"))) / 1e6
    return scanned.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(late, 1)).alias("late_lines"),
        F.coalesce(F.max(F.when(late, delay)), F.lit(0.0)).alias("max_delay_seconds"),
        span.alias("span_seconds"),
    )


@F.pandas_udf(StringType())
def nfc(texts: pd.Series) -> pd.Series:
    """Unicode NFC composition (Spark SQL has no normalization function)."""
    return texts.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def strip_enclosing_quotes(c: F.Column) -> F.Column:
    """Remove one pair of enclosing double quotes."""
    quoted = c.startswith('"') & c.endswith('"') & (F.length(c) >= 2)
    return F.when(quoted, c.substr(F.lit(2), F.length(c) - 2)).otherwise(c)


def city_spelling_variants(lines: DataFrame) -> DataFrame:
    """City spellings that differ only by case, padding spaces, enclosing quotes or composition.

    Lines are reduced to one row per distinct spelling first (partial
    aggregation), so the Python normalization runs once per spelling, not per line.
    """
    ship_code(lines.sparkSession)
    parsed = parse_lines(lines.select("value"), "value").filter(F.col("is_valid"))
    spellings = parsed.groupBy("city").agg(F.count(F.lit(1)).alias("_lf_lines"))
    trimmed = spellings.withColumn("_lf_s", F.trim("city"))
    unquoted = trimmed.withColumn("_lf_s", strip_enclosing_quotes(F.col("_lf_s")))
    normed = unquoted.withColumn("norm", F.lower(nfc("_lf_s")))
    grouped = normed.groupBy("norm").agg(
        F.sort_array(F.collect_list("city")).alias("variants"),
        F.sum("_lf_lines").cast("bigint").alias("lines"),
    )
    return grouped.filter(F.size("variants") >= 2)
