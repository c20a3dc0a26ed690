"""Golden and edge cases for the two branch-line parsers, on rows built here (all invented)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from ledgerflow.operators import branches, totals

HEADER = (
    "institution_name,is_main_office,branch_name,branch_number,established_date,acquired_date,street_address,"
    "city,county,state,zip_code,latitude,longitude,deposits2010,deposits2011,deposits2012,deposits2013,"
    "deposits2014,deposits2015,deposits2016"
)
# A small invented deposit file: quoted comma, blank acquired date, blank coordinates,
# blank 2016 deposits, letter-case variants and a real city named EMPTY.
GOLDEN = [
    HEADER,
    "Acme Bank,1,Head,0,01/01/1824,07/14/1996,1 Main St,Troy,Miami,OH,45373,40.5,-84.25,1,2,3,4,5,6,7",
    "Acme Bank,0,North,1,1/5/1999,03/31/2001,2 Oak St,Troy,Rensselaer,NY,12180,42.75,-73.5,10,20,30,40,50,60,70",
    'Acme Bank,0,East,2,01/05/1999,03/31/2001,"3 Elm St, Suite 4",Troy,Miami,OH,45373,40.5,-84.25,100,100,100,100,100,100,100',
    "Acme Bank,0,West,3,01/05/1999,,4 Ash St,Salem,Essex,MA,01970,42.5,-70.875,9,9,9,9,9,9,9",
    "Acme Bank,0,South,4,01/05/1999,03/31/2001,5 Fir St,Salem,Essex,MA,01970,,,,5,5,5,5,5,5",
    "Acme Bank,0,Dock,5,01/05/1999,03/31/2001,6 Bay St,Salem,Essex,MA,01970,42.5,-70.875,8,8,8,8,8,8,",
    "Acme Bank,0,Mall,6,01/05/1999,03/31/2001,7 Gum St,TROY,Miami,OH,45373,40.5,-84.25,1,1,1,1,1,1,1",
    "Acme Bank,0,Farm,7,01/05/1999,03/31/2001,8 Yew St,EMPTY,Miami,OH,45373,40.5,-84.25,2,2,2,2,2,2,2",
]


def _lines(spark, values, file="f1.csv"):
    start = dt.datetime(2026, 4, 6, 0, 0, 0)
    rows = [(i + 1, file, i + 1, start + dt.timedelta(milliseconds=3 * i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id bigint, source_file string, line_no int, arrived_at timestamp, value string")


def _tuples(df):
    return sorted(tuple(r) for r in df.collect())


def test_table_csv_path_matches_file_path(spark):
    scanned = branches.csv_branch_scan(_lines(spark, GOLDEN))
    validated = branches.validate_branches(scanned)
    result = totals.city_deposit_totals(branches.project_city_deposits(validated))
    assert ("Troy", 111, 122, 133, 144, 155, 166, 177) in _tuples(result)
    assert scanned.count() == 6  # header skipped, blank coordinates and blank 2016 dropped


def test_line_path_golden(spark):
    parsed = branches.parse_branch_lines(_lines(spark, GOLDEN))
    valid = branches.drop_invalid_city(parsed.filter("is_valid"))
    assert _tuples(totals.city_deposit_totals(valid)) == sorted(
        [("Troy", 11, 22, 33, 44, 55, 66, 77), ("TROY", 1, 1, 1, 1, 1, 1, 1), ("Salem", 0, 5, 5, 5, 5, 5, 5)]
    )


def test_line_break_after_the_last_number_is_no_digit(spark):
    valid = [r.value for r in _lines(spark, GOLDEN).collect()]
    before = [r.is_valid for r in branches.parse_branch_lines(_lines(spark, valid)).collect()]
    after = [r.is_valid for r in branches.parse_branch_lines(_lines(spark, [v + "\r" for v in valid])).collect()]
    assert any(before) and not any(after)


def test_line_path_reasons(spark):
    lines = _lines(
        spark,
        [
            HEADER,
            "",
            "Acme Bank,2,X,1,01/05/1999,03/31/2001,a,C,c,S,1,1.0,2.0,1,2,3,4,5,6,7",  # flag 2: valid, not main
            "Acme Bank,Y,X,1,01/05/1999,03/31/2001,a,C,c,S,1,1.0,2.0,1,2,3,4,5,6,7",
            "Acme Bank,1,X,99999999999,01/05/1999,03/31/2001,a,C,c,S,1,1.0,2.0,1,2,3,4,5,6,7",
            "Acme Bank,1,X,1,02/30/2000,03/31/2001,a,C,c,S,1,1.0,2.0,1,2,3,4,5,6,7",
            "Acme Bank,1,X,1,01/05/1999,2001-03-31,a,C,c,S,1,1.0,2.0,1,2,3,4,5,6,7",
            "Acme Bank,1,X,1,01/05/1999,1/5/99,a,C,c,S,1,n/a,2.0,1,2,3,4,5,6,7",
            "Acme Bank,1,X,1,01/05/1999,1/5/99,a,C,c,S,1,1.0,2.0,1,2.5,3,4,5,6,7",
            "Acme Bank,1,X,1,01/05/1999,1/5/99,a,C,c,S,1,1.0,2.0,1,2,3,4,5,6,7,,",
            "Acme Bank,1,X,1,01/05/1999,1/5/99,a,C,c,S,1,1.0,2.0,1,2,3,4,5,6,7,x",
        ],
    )
    got = {r.line_id: (r.status, r.reason) for r in branches.branch_line_quarantine(lines).collect()}
    assert got == {
        1: ("rejected", "flag"),
        2: ("rejected", "token_count"),
        3: ("valid", None),
        4: ("rejected", "flag"),
        5: ("rejected", "branch_number"),
        6: ("rejected", "established_date"),
        7: ("rejected", "acquired_date"),
        8: ("rejected", "coordinates"),
        9: ("rejected", "deposits"),
        10: ("valid", None),
        11: ("rejected", "token_count"),
    }
    parsed = {r.line_id: r for r in branches.parse_branch_lines(lines).collect()}
    assert parsed[10].acquired_date == dt.date(99, 1, 5)
    assert parsed[3].is_main_office is False


def test_csv_path_outcomes(spark):
    lines = _lines(
        spark,
        [
            "data line that is first and therefore skipped",
            'Acme Bank,TRUE,X,1,01/05/1999,03/31/2001,"1 Main St, Suite 2",C,c,S,1,1.0,2.0,1,2,3,4,5,6,7',
            'Acme Bank,0,X,1,01/05/1999,03/31/2001,a,"Quoted",c,S,1,1.0,2.0,1,2,3,4,5,6,7,x',
            "Acme Bank,2,X,1,01/05/1999,03/31/2001,a,C,c,S,1,1.0,2.0,1,2,3,4,5,6,7",
            "Acme Bank,0,X, 1,01/05/1999,03/31/2001,a,C,c,S,1,1.0,2.0,1,2,3,4,5,6,7",
            "Acme Bank,0,X,1,01/05/1999,03/31/2001,a,C,c,S,1,,2.0,1,2,3,4,5,6,7",
            'Acme Bank,0,X,1,01/05/1999,03/31/2001,a,C,c,S,1,1.0,2.0,"1,234",2,3,4,5,6,7',
            "Acme Bank,0,X,1,13/05/1999,03/31/2001,a,C,c,S,1,1.0,2.0,1,2,3,4,5,6,7",
            "Acme Bank,0,X,1,01/05/1999,,a,C,c,S,1,1.0,2.0,1,2,3,4,5,6,7",
            "Acme Bank,0,X,1,01/05/1999",
        ],
    )
    got = {r.line_id: (r.outcome, r.reason) for r in branches.csv_scan_rejects(lines).collect()}
    assert got == {
        1: ("skipped", None),
        2: ("valid", None),
        3: ("valid", None),
        4: ("dropped", "flag"),
        5: ("dropped", "branch_number"),
        6: ("dropped", "coordinates"),
        7: ("dropped", "deposits"),
        8: ("invalid", "established_date"),
        9: ("invalid", "acquired_date"),
        10: ("dropped", "field_count"),
    }
    scanned = {r.branch_name: r for r in branches.csv_branch_scan(lines).collect()}
    assert len(scanned) == 1  # every kept row here has branch name X
    rows = branches.csv_branch_scan(lines).collect()
    assert {r.street_address for r in rows} == {"1 Main St, Suite 2", "a"}
    assert {r.city for r in rows} == {"C", "Quoted"}


def test_allow_blank_acquired(spark):
    lines = _lines(spark, [HEADER, "Acme Bank,0,West,3,01/05/1999,,4 Ash St,Salem,Essex,MA,01970,42.5,-70.875,9,9,9,9,9,9,9"])
    strict = branches.validate_branches(branches.csv_branch_scan(lines)).first()
    relaxed = branches.validate_branches(branches.csv_branch_scan(lines), allow_blank_acquired=True).first()
    assert strict.is_valid is False and relaxed.is_valid is True and relaxed.acquired_date is None


def test_branch_summary_and_export_text(spark):
    scanned = branches.csv_branch_scan(_lines(spark, GOLDEN))
    valid = branches.validate_branches(scanned).filter("is_valid")
    summaries = {r.summary for r in branches.branch_summary_text(valid).collect()}
    assert "[0,MAINOFFICE,Troy,OH,-84.25,1,2,3,4,5,6,7]" in summaries
    exported = {r.line for r in branches.scan_export_lines(scanned).collect()}
    assert "(Acme Bank,false,West,3,01/05/1999,,4 Ash St,Salem,Essex,MA,01970,42.5,-70.875,9,9,9,9,9,9,9)" in exported
    assert any("3 Elm St, Suite 4" in line for line in exported)


def test_projection_and_invalid_city(spark):
    parsed = branches.parse_branch_lines(_lines(spark, GOLDEN))
    projected = branches.project_city_deposits(parsed, keep=("line_id",))
    assert projected.filter(F.col("city").isNull()).count() == 0
    assert projected.filter("city = 'Empty'").count() == 4  # header, East, West and Dock are invalid
    assert branches.drop_invalid_city(projected).filter(F.lower("city") == "empty").count() == 0
