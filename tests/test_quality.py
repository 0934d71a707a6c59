"""Repeats, latest versions and validation, checked against brute force."""

from __future__ import annotations

import pandas as pd

from blotter.operators import quality

SCHEMA = ("id bigint, date string, primary_type string, location_description string, "
          "arrest boolean, year int, updated_on string")
# Made-up incident versions: repeats, corrections, a tie on updated_on and an
# out-of-order late row.
ROWS = [
    (1, "01/05/2015 01:05:00 PM", "THEFT", "STREET", True, 2015, "01/06/2015 10:00:00 AM"),
    (1, "01/05/2015 01:05:00 PM", "THEFT", "STREET", True, 2015, "01/06/2015 10:00:00 AM"),
    (1, "01/05/2015 01:05:00 PM", "THEFT", "ALLEY", False, 2015, "03/01/2016 09:00:00 PM"),
    (1, "01/05/2015 01:05:00 PM", "THEFT", "PARK", True, 2015, "12/31/2015 11:59:59 PM"),
    (2, "x", None, " ", None, None, "01/01/2020 12:00:00 AM"),
    (2, "  ", "A", "B", False, 2019, "01/01/2020 12:00:00 AM"),
    (3, "02/01/2014 01:00:00 AM", "BATTERY", "STREET", False, 2015, "02/02/2014 01:00:00 AM"),
    (4, None, "", None, True, 2014, "05/05/2014 05:05:05 PM"),
]


def frame(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_dedupe_exact_rows(spark):
    got = sorted(map(tuple, quality.dedupe_exact_rows(frame(spark)).collect()), key=repr)
    assert got == sorted(set(ROWS), key=repr)


def test_latest_versions_brute_force(spark):
    got = {r.id: tuple(r) for r in quality.latest_versions(frame(spark)).collect()}
    pdf = pd.DataFrame(ROWS, columns=[c.split()[0] for c in SCHEMA.split(", ")])
    pdf["v"] = pd.to_datetime(pdf["updated_on"], format="%m/%d/%Y %I:%M:%S %p")
    for key, group in pdf.groupby("id"):
        latest = group[group["v"] == group["v"].max()].drop(columns="v")
        candidates = {tuple(None if pd.isna(x) else x for x in row)
                      for row in latest.itertuples(index=False)}
        assert got[key] in candidates
    assert got[1][3] == "ALLEY"
    assert frame(spark).columns == quality.latest_versions(frame(spark)).columns


def test_latest_versions_is_order_independent(spark):
    a = sorted(quality.latest_versions(frame(spark).repartition(3)).collect(), key=repr)
    b = sorted(quality.latest_versions(frame(spark).coalesce(1)).collect(), key=repr)
    assert a == b


def test_validation_reasons(spark):
    got = [(r.id, r.reasons) for r in quality.quarantined_rows(frame(spark))
           .select("id", "reasons").collect()]
    assert got == [
        (2, ["arrest_missing", "date_invalid", "location_missing", "type_missing",
             "year_missing"]),
        (2, ["date_missing"]),
        (3, ["year_mismatch"]),
        (4, ["date_missing", "location_missing", "type_missing"]),
    ]
    assert quality.clean_rows(frame(spark)).count() == 4


def test_clean_rows_have_no_reasons_and_dates_are_parsed_once(spark):
    dates = ["1/2/2015 1:00:00 PM", "2/30/2015 1:00:00 PM", " ", None]
    rows = [(d, y, t, p, a) for d in dates for y in (2015, 2016, None) for t in ("THEFT", " ", None)
            for p in ("STREET", "\t", None) for a in (True, None)]
    df = spark.createDataFrame(rows, "date string, year int, primary_type string, location_description string, arrest boolean")
    clean = quality.clean_rows(df)
    assert [tuple(r) for r in clean.collect()] == [(dates[0], 2015, "THEFT", "STREET", True)]
    bad = quality.quarantined_rows(df).collect()
    assert len(bad) == len(rows) - 1 and all(r.reasons for r in bad)
    plan = clean._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().replace("_", "").count("maketimestamp") == 1
