"""Export-line parsing: header binding, quoting, rejects and the per-file audit."""

from __future__ import annotations

from blotter.operators import export_lines as xl

H1 = "ID,Case Number,Date,Primary Type,Location Description,Arrest,Beat,Year"
H2 = "﻿ID,Case Number,Date,Primary Type,Location Description,Arrest,Beat,Ward,Year,Location"
# Made-up export files.  f1 has a byte-order-free header, f2 a byte-order mark,
# carriage returns, all-quoted fields and a second layout.
LINES = [
    ("f1", 1, H1),
    ("f1", 2, '1,C1,01/05/2015 01:05:00 PM,THEFT,"SCHOOL, PUBLIC",true,0421,2015'),
    ("f1", 3, '2,C2,,BATTERY,"say ""hi"", ok",FALSE,012,2016'),
    ("f1", 4, '3,C3,x,THEFT,"unclosed,true,1,2015'),
    ("f1", 5, '4,C4,x,THEFT,STREET,true,1,2015,extra'),
    ("f1", 6, ',C5,x,THEFT,STREET,true,1,2015'),
    ("f1", 7, 'abc,C6,x,THEFT,STREET,true,1,2015'),
    ("f1", 8, ""),
    ("f1", 9, H1),
    ("f1", 10, '1,C1,01/05/2015 01:05:00 PM,THEFT,"SCHOOL, PUBLIC",true,0421,2015'),
    ("f1", 11, '5,C7,x,THEFT,STREET,Y,x1,2015'),
    ("f2", 1, H2 + "\r"),
    ("f2", 2, '"7","C8","1/5/2015 1:05:00 pm","THEFT","","TRUE","0110","05","2014","(1.5, 2.5)"\r'),
    ("f2", 3, "\r"),
]
SCHEMA = "file_name string, line_number bigint, line string"


def lines(spark):
    return spark.createDataFrame(LINES, SCHEMA)


def test_csv_scan_binds_by_name_and_keeps_text(spark):
    got = {(r.file_name, r.line_number): r for r in xl.csv_scan(lines(spark)).collect()}
    assert set(got) == {("f1", 2), ("f1", 3), ("f1", 6), ("f1", 7), ("f1", 10), ("f1", 11),
                        ("f2", 2)}
    r = got[("f1", 2)]
    assert (r.id, r.location_description, r.beat, r.ward, r.date) == (
        "1", "SCHOOL, PUBLIC", "0421", None, "01/05/2015 01:05:00 PM")
    assert got[("f1", 3)].location_description == 'say "hi", ok'
    assert got[("f1", 3)].date is None
    r = got[("f2", 2)]
    assert (r.id, r.location_description, r.ward, r.year, r.location) == (
        "7", None, "05", "2014", "(1.5, 2.5)")


def test_quarantine_reasons(spark):
    got = {r.line_number: r.reason
           for r in xl.quarantined_lines(xl.classify_lines(lines(spark))).collect()}
    assert got == {4: "unclosed_quote", 5: "field_count", 6: "bad_id", 7: "bad_id"}


def test_typed_rows(spark):
    got = {(r.file_name, r.line_number): r
           for r in xl.typed_rows(xl.classify_lines(lines(spark))).collect()}
    assert set(got) == {("f1", 2), ("f1", 3), ("f1", 10), ("f1", 11), ("f2", 2)}
    assert (got[("f1", 2)].id, got[("f1", 2)].beat, got[("f1", 2)].arrest) == (1, 421, True)
    assert got[("f1", 3)].arrest is False
    assert (got[("f1", 11)].arrest, got[("f1", 11)].beat) == (None, None)
    assert (got[("f2", 2)].ward, got[("f2", 2)].arrest, got[("f2", 2)].district) == (5, True, None)


def test_file_summary_adds_up(spark):
    got = {r.file_name: r for r in xl.export_file_summary(lines(spark)).collect()}
    f1, f2 = got["f1"], got["f2"]
    assert (f1.lines, f1.headers, f1.blank, f1.rejected, f1.accepted, f1.columns) == (
        11, 2, 1, 4, 4, 8)
    assert (f2.lines, f2.headers, f2.blank, f2.rejected, f2.accepted, f2.columns) == (
        3, 1, 1, 0, 1, 10)
