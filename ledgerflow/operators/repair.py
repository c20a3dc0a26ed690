"""Repairs deposit lines that the line rules reject, as far as only their form is at fault."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.branch_rules import DECIMAL, LINE_INT, MDY_DATE, computed_once, csv_fields, parse_lines
from ledgerflow.schema import BRANCH_FIELDS, DEPOSIT_COLS, TEXT_FIELDS


def _integer(text: Column, kind: str) -> Column:
    """``text`` without thousands commas and one final ``.0`` as an integer, else null."""
    plain = F.regexp_replace(F.replace(text, F.lit(","), F.lit("")), r"\.0\z", "")
    return F.when(plain.rlike(LINE_INT), plain.try_cast(kind))


def _date(text: Column) -> Column:
    """A real date written month/day/year or yyyy-mm-dd, else null."""
    other = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.call_function("try_to_date", text, F.lit("yyyy-MM-dd")))
    return F.when(text.rlike(MDY_DATE), F.call_function("try_to_date", text, F.lit("M/d/y"))).otherwise(other)


def repair_rejected_lines(lines: DataFrame) -> DataFrame:
    """Every line that the line rules reject: line_id, status, the 20 branch fields and, if it stays rejected, its text.

    Quotes enclose fields that hold commas, padding and a byte-order mark are ignored, and so are fields after
    the 20th. Numbers may have thousands commas or end in ``.0``, dates may be written yyyy-mm-dd, and the
    acquired date may be missing. A line that fits then is ``repaired``; the rest are ``unrepairable``, without fields.
    """
    rejected = parse_lines(lines.select("line_id", "value"), "value").where(~F.col("is_valid")).select("line_id", "value")
    fields = csv_fields(F.regexp_replace("value", "^\ufeff", ""))
    split = computed_once(rejected, "f", F.transform(fields, lambda field: F.trim(field)))
    text = {name: F.get("f", F.lit(at)) for at, name in enumerate(BRANCH_FIELDS)}
    flag = F.lower(text["is_main_office"])
    typed = {name: text[name] for name in TEXT_FIELDS} | {
        "is_main_office": F.when(flag.isin("1", "true"), True).when(flag.isin("0", "false"), False),
        "branch_number": _integer(text["branch_number"], "int"),
        "established_date": _date(text["established_date"]),
        "acquired_date": _date(text["acquired_date"]),
    }
    for name in ("latitude", "longitude"):
        typed[name] = F.when(text[name] == "", F.lit(0.0).cast("float")).when(text[name].rlike(DECIMAL), text[name].try_cast("float"))
    for name in DEPOSIT_COLS:
        typed[name] = F.when(text[name] == "", F.lit(0).cast("bigint")).otherwise(_integer(text[name], "bigint"))
    read = computed_once(split, "r", F.struct(*[typed[name].alias(name) for name in BRANCH_FIELDS]))
    fits = (F.size("f") >= 20) & (F.col("r.acquired_date").isNotNull() | (text["acquired_date"] == ""))
    for name in BRANCH_FIELDS:
        if name != "acquired_date":
            fits = fits & F.col(f"r.{name}").isNotNull()
    return read.select(
        "line_id",
        F.when(fits, "repaired").otherwise("unrepairable").alias("status"),
        *[F.when(fits, F.col(f"r.{name}")).alias(name) for name in BRANCH_FIELDS],
        F.when(~fits, F.col("value")).alias("value"),
    )
