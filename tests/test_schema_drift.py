"""Schema drift of export files, against a plain reading of the lines."""

from __future__ import annotations

import csv
import re
from collections import defaultdict

import pytest

from blotter.operators.export_lines import export_schema_drift
from blotter.sources.readers import read_export_lines

TYPES = {"integer": r"-?[0-9]+", "double": r"-?[0-9]+(\.[0-9]+)?", "boolean": r"(?i:true|false)"}
CLOSED = re.compile(r'(?:"(?:[^"]|"")*"|[^",][^,]*|)(?:,(?:"(?:[^"]|"")*"|[^",][^,]*|))*')

# Invented export lines: file, then its lines in order.
FILES = {
    "in/2025-01-01/a.csv": ["﻿ID,Ward,Domestic,Note\r", "1,2,TRUE,\r", '2,3,false,""'],
    "in/2025-01-01/b.csv": ["ID,Extra Field", "3,1", "", "ID,Extra Field", "x,words", "4,1,2", '5,"open'],
    "in/2025-01-02/a.csv": ["ID,Ward,Domestic,Note", '1,2.5,true,"a, b"', "2,-3,maybe,1"],
    "in/2025-01-04/a.csv": ["ID,Ward,Domestic,Note", "1,2.,no,text", "2,,,"],
}
CHANGES = {
    ("2025-01-01", "id", "added", None, "integer"), ("2025-01-01", "ward", "added", None, "integer"),
    ("2025-01-01", "domestic", "added", None, "boolean"), ("2025-01-01", "note", "added", None, "string"),
    ("2025-01-01", "extra_field", "added", None, "integer"), ("2025-01-02", "extra_field", "removed", "integer", None),
    ("2025-01-02", "ward", "retyped", "integer", "double"), ("2025-01-02", "domestic", "retyped", "boolean", "string"),
    ("2025-01-04", "ward", "retyped", "double", "string"),
}


def direct(lines):
    """Changes between dates, from (file name, line number, line)."""
    files, seen = defaultdict(dict), defaultdict(lambda: defaultdict(set))
    for name, number, line in lines:
        files[name][number] = line.removeprefix("﻿").removesuffix("\r")
    for name, numbered in files.items():
        header, columns = numbered[1], seen[name.split("/")[-2]]
        names = [c.lower().replace(" ", "_") for c in next(csv.reader([header]))]
        for column in names:
            columns[column]
        for line in numbered.values():
            if line in ("", header) or not CLOSED.fullmatch(line):
                continue
            fields = next(csv.reader([line]))
            if len(fields) == len(names) and re.fullmatch(r"[+-]?\d+", fields[names.index("id")]):
                for column, value in zip(names, fields):
                    columns[column] |= {value} - {""}
    found, before = set(), {}
    for date in sorted(seen):
        after = {c: next((t for t, p in TYPES.items() if v and all(re.fullmatch(p, x) for x in v)), "string")
                 for c, v in seen[date].items()}
        for c in before.keys() | after.keys():
            if before.get(c) != after.get(c):
                change = "added" if c not in before else "removed" if c not in after else "retyped"
                found.add((date, c, change, before.get(c), after.get(c)))
        before = after
    return found


def test_invented_files(spark):
    lines = [(name, n, line) for name, file in FILES.items() for n, line in enumerate(file, 1)]
    df = spark.createDataFrame(lines + lines[:4], "file_name string, line_number bigint, line string")
    assert {tuple(r) for r in export_schema_drift(df).collect()} == CHANGES == direct(lines)
    assert export_schema_drift(df.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_stored_lines(spark, data_root, folder):
    lines = read_export_lines(spark, f"{data_root}/{folder}").select("file_name", "line_number", "line")
    found = [tuple(r) for r in export_schema_drift(lines).collect()]
    assert len(found) == len(set(found)) and set(found) == direct(lines.collect())
