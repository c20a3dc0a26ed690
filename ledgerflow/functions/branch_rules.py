"""Column expressions for the two ways a deposit line becomes a branch record.

* **Line rules**: each raw line alone. Trailing commas are removed and the rest is
  split on every comma; quotes are ordinary characters. Exactly 20 tokens are
  needed, blank coordinates and deposits read as zero.
* **CSV rules**: the line is one record of a CSV file. Fields split on commas
  outside double quotes, and the quotes are removed. At least 20 fields are
  needed (extras ignored), numbers must not be blank, and the main-office flag is
  ``1``, ``0``, ``true`` or ``false`` in any case.

Everything here is a built-in Spark expression, so parsing runs inside
whole-stage code generation on the executors and works the same on a batch or a
streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.schema import BRANCH_FIELDS, DEPOSIT_COLS

# Text forms accepted as numbers and dates.
LINE_INT = r"^[+-]?[0-9]+\z"  # optional sign, ASCII digits
CSV_INT = r"^-?[0-9]+\z"  # optional minus, ASCII digits
DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"
MDY_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{1,4}\z"

# One CSV field after a leading comma: runs of plain characters or quoted
# sections (a quote left open runs to the end of the line). Possessive
# quantifiers keep the matcher linear on lines thousands of characters long.
CSV_FIELD = r',((?:[^,"]++|"[^"]*+(?:"|$))*+)'

# Reasons a line fails the line rules, in the order they are tested.
LINE_REASONS = (
    "token_count",
    "flag",
    "branch_number",
    "established_date",
    "acquired_date",
    "coordinates",
    "deposits",
)
# Reasons the CSV scan drops a line, in the order they are tested.
CSV_DROP_REASONS = ("field_count", "flag", "branch_number", "coordinates", "deposits")

_TOK = "_lf_tok"


def line_tokens(value: Column) -> Column:
    """Tokens of a line under the line rules: trailing commas removed, split on every comma."""
    return F.split(F.rtrim(value, F.lit(",")), ",", -1)


def csv_fields(value: Column) -> Column:
    """Fields of a CSV record: split on commas outside double quotes, quotes removed."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), value), F.lit(CSV_FIELD), 1)
    return F.transform(raw, lambda f: F.replace(f, F.lit('"'), F.lit("")))


def _try_date(text: Column) -> Column:
    """A real calendar date written month/day/year (1-2 digit month and day, 1-4 digit year), else null."""
    return F.when(text.rlike(MDY_DATE), F.call_function("try_to_date", text, F.lit("M/d/y")))


def _int_of(text: Column, pattern: str, type_name: str) -> Column:
    return F.when(text.rlike(pattern), text.try_cast(type_name))


def _float_of(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL), text.try_cast("float"))


def _tok(i: int) -> Column:
    return F.get(F.col(_TOK), i)


def computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add column ``name`` = ``expr``, evaluated exactly once per row.

    The value goes through a one-element ``explode``. The optimizer cannot push
    a later filter below a generator that produces the column it reads, so a
    filter on a value derived from ``name`` does not inline ``expr`` again at
    every reference (it would otherwise re-split a line once per field).
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def parse_lines(df: DataFrame, value_col: str = "value", allow_blank_acquired: bool = False) -> DataFrame:
    """Add the line-rule parse of ``value_col``: ``is_valid``, ``reason`` and the 20 typed fields.

    ``reason`` names the first failed rule (see :data:`LINE_REASONS`) and is null
    for a valid line. The branch fields are null unless the line is valid.
    ``allow_blank_acquired`` lets a blank acquired date stay valid as a null date.
    """
    with_tokens = computed_once(df, _TOK, line_tokens(F.col(value_col)))
    flag = _int_of(_tok(1), LINE_INT, "int")
    branch_number = _int_of(_tok(3), LINE_INT, "int")
    established = _try_date(_tok(4))
    acquired = _try_date(_tok(5))
    lat = F.when(_tok(11) == "", F.lit(0.0).cast("float")).otherwise(_float_of(_tok(11)))
    lon = F.when(_tok(12) == "", F.lit(0.0).cast("float")).otherwise(_float_of(_tok(12)))
    deposits = [
        F.when(_tok(13 + i) == "", F.lit(0).cast("bigint")).otherwise(_int_of(_tok(13 + i), LINE_INT, "bigint"))
        for i in range(len(DEPOSIT_COLS))
    ]
    conversions = {
        "_lf_flag": flag,
        "_lf_bn": branch_number,
        "_lf_est": established,
        "_lf_acq": acquired,
        "_lf_lat": lat,
        "_lf_lon": lon,
        **{f"_lf_d{i}": d for i, d in enumerate(deposits)},
    }
    # The conversions also sit behind a generator, so a filter on validity reads
    # their results instead of repeating every pattern test and cast.
    converted = computed_once(with_tokens, "_lf_conv", F.struct(*[c.alias(n) for n, c in conversions.items()]))
    typed = converted.withColumns({n: F.col(f"_lf_conv.{n}") for n in conversions}).drop("_lf_conv")
    acquired_ok = F.col("_lf_acq").isNotNull()
    if allow_blank_acquired:
        acquired_ok = acquired_ok | (_tok(5) == "")
    deposits_ok = F.lit(True)
    for i in range(len(DEPOSIT_COLS)):
        deposits_ok = deposits_ok & F.col(f"_lf_d{i}").isNotNull()
    reason = (
        F.when(F.size(F.col(_TOK)) != 20, F.lit("token_count"))
        .when(F.col("_lf_flag").isNull(), F.lit("flag"))
        .when(F.col("_lf_bn").isNull(), F.lit("branch_number"))
        .when(F.col("_lf_est").isNull(), F.lit("established_date"))
        .when(~acquired_ok, F.lit("acquired_date"))
        .when(F.col("_lf_lat").isNull() | F.col("_lf_lon").isNull(), F.lit("coordinates"))
        .when(~deposits_ok, F.lit("deposits"))
    )
    checked = typed.withColumn("reason", reason).withColumn("is_valid", F.col("reason").isNull())
    valid = F.col("is_valid")
    fields = {
        "institution_name": _tok(0),
        "is_main_office": F.col("_lf_flag") == 1,
        "branch_name": _tok(2),
        "branch_number": F.col("_lf_bn"),
        "established_date": F.col("_lf_est"),
        "acquired_date": F.col("_lf_acq"),
        "street_address": _tok(6),
        "city": _tok(7),
        "county": _tok(8),
        "state": _tok(9),
        "zip_code": _tok(10),
        "latitude": F.col("_lf_lat"),
        "longitude": F.col("_lf_lon"),
        **{c: F.col(f"_lf_d{i}") for i, c in enumerate(DEPOSIT_COLS)},
    }
    out = checked.withColumns({name: F.when(valid, expr) for name, expr in fields.items()})
    return out.drop(_TOK, "_lf_flag", "_lf_bn", "_lf_est", "_lf_acq", "_lf_lat", "_lf_lon", *[f"_lf_d{i}" for i in range(7)])


def scan_csv(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the CSV-rule scan of ``value_col``.

    Adds ``scan_reason`` (first reason the scan drops the line, see
    :data:`CSV_DROP_REASONS`; null when kept) and the 20 scanned fields: texts
    after quote removal (blank stays ``""``), the dates still as text, the flag,
    branch number, coordinates and deposits converted. Fields are null for a
    dropped line; callers filter on ``scan_reason``.
    """
    with_fields = computed_once(df, _TOK, csv_fields(F.col(value_col)))
    flag_text = F.lower(_tok(1))
    conversions = {
        "_lf_bn": _int_of(_tok(3), CSV_INT, "int"),
        "_lf_lat": _float_of(_tok(11)),
        "_lf_lon": _float_of(_tok(12)),
        **{f"_lf_d{i}": _int_of(_tok(13 + i), CSV_INT, "bigint") for i in range(len(DEPOSIT_COLS))},
    }
    # behind a generator like those of the line rules: a filter on the outcome reads their results
    converted = computed_once(with_fields, "_lf_conv", F.struct(*[c.alias(n) for n, c in conversions.items()]))
    typed = converted.withColumns({n: F.col(f"_lf_conv.{n}") for n in conversions}).drop("_lf_conv")
    deposits_ok = F.lit(True)
    for i in range(len(DEPOSIT_COLS)):
        deposits_ok = deposits_ok & F.col(f"_lf_d{i}").isNotNull()
    reason = (
        F.when(F.size(F.col(_TOK)) < 20, F.lit("field_count"))
        .when(~flag_text.isin("1", "0", "true", "false"), F.lit("flag"))
        .when(F.col("_lf_bn").isNull(), F.lit("branch_number"))
        .when(F.col("_lf_lat").isNull() | F.col("_lf_lon").isNull(), F.lit("coordinates"))
        .when(~deposits_ok, F.lit("deposits"))
    )
    checked = typed.withColumn("scan_reason", reason)
    kept = F.col("scan_reason").isNull()
    fields = {
        "institution_name": _tok(0),
        "is_main_office": flag_text.isin("1", "true"),
        "branch_name": _tok(2),
        "branch_number": F.col("_lf_bn"),
        "established_date": _tok(4),
        "acquired_date": _tok(5),
        "street_address": _tok(6),
        "city": _tok(7),
        "county": _tok(8),
        "state": _tok(9),
        "zip_code": _tok(10),
        "latitude": F.col("_lf_lat"),
        "longitude": F.col("_lf_lon"),
        **{c: F.col(f"_lf_d{i}") for i, c in enumerate(DEPOSIT_COLS)},
    }
    out = checked.withColumns({name: F.when(kept, expr) for name, expr in fields.items()})
    return out.drop(_TOK, "_lf_bn", "_lf_lat", "_lf_lon", *[f"_lf_d{i}" for i in range(7)])


def date_checks(established_text: Column, acquired_text: Column, allow_blank_acquired: bool = False):
    """(established date, acquired date, invalid reason) for two month/day/year texts.

    The reason is ``established_date`` or ``acquired_date`` for the first date
    that fails, null when both parse. With ``allow_blank_acquired`` a blank
    acquired date is a null date and not a failure.
    """
    est = _try_date(established_text)
    acq = _try_date(acquired_text)
    acquired_ok = acq.isNotNull()
    if allow_blank_acquired:
        acquired_ok = acquired_ok | (acquired_text == "")
    reason = F.when(est.isNull(), F.lit("established_date")).when(~acquired_ok, F.lit("acquired_date"))
    return est, acq, reason


__all__ = [
    "BRANCH_FIELDS",
    "CSV_DROP_REASONS",
    "LINE_REASONS",
    "csv_fields",
    "date_checks",
    "line_tokens",
    "parse_lines",
    "scan_csv",
]
