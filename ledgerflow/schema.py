"""Column names and Spark schemas shared by every module."""

from __future__ import annotations

from pyspark.sql import types as T

YEARS = tuple(range(2010, 2017))
DEPOSIT_COLS = tuple(f"deposits{y}" for y in YEARS)

# Branch record fields in file order (the deposit CSV has these 20 positional fields).
BRANCH_FIELDS = (
    "institution_name",
    "is_main_office",
    "branch_name",
    "branch_number",
    "established_date",
    "acquired_date",
    "street_address",
    "city",
    "county",
    "state",
    "zip_code",
    "latitude",
    "longitude",
    *DEPOSIT_COLS,
)
TEXT_FIELDS = (
    "institution_name",
    "branch_name",
    "street_address",
    "city",
    "county",
    "state",
    "zip_code",
)

SENTINEL_CITY = "Empty"

BRANCH_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

TEXT_LINES = T.StructType(
    [
        T.StructField("channel", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

CITY_DOCS = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("index_name", T.StringType()),
        T.StructField("doc_type", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("indexed_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

CITY_TOTALS = T.StructType(
    [T.StructField("city", T.StringType())] + [T.StructField(c, T.LongType()) for c in DEPOSIT_COLS]
)
