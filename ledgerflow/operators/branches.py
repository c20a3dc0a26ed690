"""Branch records from deposit lines: the CSV path, the line path and their reports.

The CSV path reads a file the way the batch job does: the first line of every
file is skipped, a line that fails typing is dropped by the scan, and a kept row
with a bad date becomes invalid. The line path parses every line alone, headers
included, into a record flagged valid or invalid. The two paths accept different
lines, so the same file gives different totals on each; both are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.branch_rules import date_checks, parse_lines, scan_csv
from ledgerflow.functions.text import tuple_text, with_float_texts
from ledgerflow.schema import BRANCH_FIELDS, DEPOSIT_COLS, SENTINEL_CITY

SCAN_COLUMNS = BRANCH_FIELDS


def mark_first_lines(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``is_first`` to parsed rows of ``lines``: whether the row is its source file's first line (lowest line_no).

    The first line of each file is found by a partial aggregate over two columns and
    joined on file and line number, so a file that holds most lines is spread over all
    tasks. Callers parse first and drop the text, which then never crosses the network.
    """
    firsts = lines.groupBy("source_file").agg(F.min("line_no").alias("line_no")).withColumn("_lf_first", F.lit(True))
    marked = rows.join(firsts, ["source_file", "line_no"], "left")
    return marked.withColumn("is_first", F.coalesce("_lf_first", F.lit(False))).drop("_lf_first")


def csv_scan(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Rows the CSV scan keeps from lines whose file headers are already removed.

    Output: the 20 scanned columns (texts after quote removal, dates as text,
    flag, branch number, coordinates and deposits typed) plus any other input
    columns the caller carried along.
    """
    scanned = scan_csv(lines, value_col)
    return scanned.filter(F.col("scan_reason").isNull()).drop("scan_reason")


def csv_branch_scan(lines: DataFrame, *keep: str) -> DataFrame:
    """The CSV scan over a table of lines (``source_file``, ``line_no``, ``value`` and the ``keep`` columns)."""
    kept = csv_scan(lines.select("source_file", "line_no", *keep, "value")).select("source_file", "line_no", *SCAN_COLUMNS, *keep)
    return mark_first_lines(kept, lines).filter(~F.col("is_first")).select(*SCAN_COLUMNS, *keep)


def validate_branches(scanned: DataFrame, allow_blank_acquired: bool = False) -> DataFrame:
    """Scanned rows with both dates parsed; ``is_valid`` is false when either date fails.

    Dates are null unless the row is valid. With ``allow_blank_acquired`` a blank
    acquired date is a null date and the row stays valid.
    """
    est, acq, reason = date_checks(F.col("established_date"), F.col("acquired_date"), allow_blank_acquired)
    checked = scanned.withColumn("_lf_date_reason", reason).withColumn(
        "is_valid", F.col("_lf_date_reason").isNull()
    )
    valid = F.col("is_valid")
    out = checked.withColumns(
        {"established_date": F.when(valid, est), "acquired_date": F.when(valid, acq)}
    ).drop("_lf_date_reason")
    return out.select(*SCAN_COLUMNS, "is_valid", *[c for c in out.columns if c not in SCAN_COLUMNS and c != "is_valid"])


def parse_branch_lines(lines: DataFrame, allow_blank_acquired: bool = False) -> DataFrame:
    """Line-rule parse of every line: line_id, is_valid and the 20 typed fields (null when invalid)."""
    parsed = parse_lines(lines.select("line_id", "value"), "value", allow_blank_acquired)
    return parsed.select("line_id", "is_valid", *BRANCH_FIELDS)


def project_city_deposits(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """City and seven deposits per record; an invalid record becomes ``("Empty", 0, ..., 0)``.

    One row in, one row out, nothing null. ``keep`` names extra columns to carry along.
    """
    valid = F.col("is_valid")
    return records.select(
        *keep,
        F.when(valid, F.col("city")).otherwise(F.lit(SENTINEL_CITY)).alias("city"),
        *[F.when(valid, F.col(c)).otherwise(F.lit(0).cast("bigint")).alias(c) for c in DEPOSIT_COLS],
    )


def drop_invalid_city(df: DataFrame, city_col: str = "city") -> DataFrame:
    """Remove rows whose city is ``empty`` in any letter case (the sentinel and real look-alikes)."""
    return df.filter(F.lower(F.col(city_col)) != F.lit(SENTINEL_CITY.lower()))


def branch_summary_text(valid_records: DataFrame) -> DataFrame:
    """``[number,MAINOFFICE|BRANCH,city,state,longitude,d2010,...,d2016]`` per valid record."""
    kind = F.when(F.col("is_main_office"), F.lit("MAINOFFICE")).otherwise(F.lit("BRANCH"))
    texts = with_float_texts(valid_records, {"_lf_lon_text": "longitude"})
    body = F.concat_ws(
        ",",
        F.col("branch_number").cast("string"),
        kind,
        F.col("city"),
        F.col("state"),
        F.col("_lf_lon_text"),
        *[F.col(c).cast("string") for c in DEPOSIT_COLS],
    )
    return texts.select(F.concat(F.lit("["), body, F.lit("]")).alias("summary"))


def scan_export_lines(scanned: DataFrame) -> DataFrame:
    """One ``(f1,...,f20)`` tuple line per scanned row: texts as scanned, floats in shortest text."""
    texts = with_float_texts(scanned, {"_lf_lat_text": "latitude", "_lf_lon_text": "longitude"})
    names = {"latitude": "_lf_lat_text", "longitude": "_lf_lon_text"}
    return texts.select(tuple_text(*[F.col(names.get(n, n)) for n in SCAN_COLUMNS]).alias("line"))


def city_totals_lines(totals: DataFrame) -> DataFrame:
    """One ``(city,d2010,...,d2016)`` tuple line per city total."""
    return totals.select(tuple_text(F.col("city"), *[F.col(c) for c in DEPOSIT_COLS]).alias("line"))


def branch_line_quarantine(lines: DataFrame) -> DataFrame:
    """Line-rule outcome of every line: status ``valid`` or ``rejected`` and the first failed rule.

    Valid lines carry their record, rejected ones their unchanged text, ``value``.
    """
    parsed = parse_lines(lines.select("line_id", "source_file", "line_no", "arrived_at", "value"), "value")
    valid = F.col("is_valid")
    return parsed.select(
        "line_id",
        "source_file",
        "line_no",
        F.when(valid, F.lit("valid")).otherwise(F.lit("rejected")).alias("status"),
        "reason",
        "arrived_at",
        *[F.when(valid, F.col(c)).alias(c) for c in BRANCH_FIELDS],
        F.when(~valid, F.col("value")).alias("value"),
    )


def csv_outcomes(lines: DataFrame) -> DataFrame:
    """CSV-path outcome of every line: ``skipped``, ``dropped``, ``invalid`` or ``valid`` with a reason.

    Replaces the text, ``value``, by ``csv_outcome`` and ``csv_reason``.
    """
    others = [c for c in lines.columns if c != "value"]
    scanned = scan_csv(lines, "value")
    _, _, date_reason = date_checks(F.col("established_date"), F.col("acquired_date"))
    reasons = scanned.select(*others, "scan_reason", date_reason.alias("_lf_date_reason"))
    marked = mark_first_lines(reasons, lines)
    outcome = (
        F.when(F.col("is_first"), F.lit("skipped"))
        .when(F.col("scan_reason").isNotNull(), F.lit("dropped"))
        .when(F.col("_lf_date_reason").isNotNull(), F.lit("invalid"))
        .otherwise(F.lit("valid"))
    )
    reason = (
        F.when(F.col("is_first"), F.lit(None).cast("string"))
        .when(F.col("scan_reason").isNotNull(), F.col("scan_reason"))
        .otherwise(F.col("_lf_date_reason"))
    )
    return marked.select(*others, outcome.alias("csv_outcome"), reason.alias("csv_reason"))


def csv_scan_rejects(lines: DataFrame) -> DataFrame:
    """Per line: what the CSV path does with it and why."""
    return csv_outcomes(lines.select("line_id", "source_file", "line_no", "value")).select(
        "line_id", F.col("csv_outcome").alias("outcome"), F.col("csv_reason").alias("reason")
    )


def path_outcome_matrix(lines: DataFrame) -> DataFrame:
    """Line counts for each combination of CSV-path outcome and line-path outcome."""
    line_outcome = F.when(F.col("is_valid"), F.lit("valid")).otherwise(F.lit("invalid")).alias("line_outcome")
    parsed = parse_lines(lines.select("source_file", "line_no", "value"), "value")
    both = csv_outcomes(parsed.select("source_file", "line_no", "value", line_outcome))
    return both.groupBy("csv_outcome", "line_outcome").agg(F.count(F.lit(1)).alias("lines"))


def raw_index_documents(lines: DataFrame) -> DataFrame:
    """Each raw line wrapped as the search document ``{"data": line}``."""
    return lines.select("line_id", F.to_json(F.struct(F.col("value").alias("data"))).alias("body"))
