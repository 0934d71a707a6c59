"""Date parsing, the calendar shift, year windows, hour bands and name rules."""

from __future__ import annotations

import datetime as dt

import pytest

from blotter.functions.dates import is_blank, parse_incident_time, shift_timestamp
from blotter.functions.filters import hour_band, lagged_year, trailing_years, year_range
from blotter.functions.names import normalized_names

PARSES = [
    ("01/05/2015 12:00:00 AM", dt.datetime(2015, 1, 5, 0, 0)),
    ("01/05/2015 12:00:00 PM", dt.datetime(2015, 1, 5, 12, 0)),
    ("1/5/2015 1:05:00 PM", dt.datetime(2015, 1, 5, 13, 5)),
    ("01/05/2015 01:05:00 pm", dt.datetime(2015, 1, 5, 13, 5)),
    ("01/05/2015 01:05:00 Am", dt.datetime(2015, 1, 5, 1, 5)),
    ("02/29/2012 11:00:00 PM", dt.datetime(2012, 2, 29, 23, 0)),
    ("03/08/2015 02:30:00 AM", dt.datetime(2015, 3, 8, 2, 30)),  # a US daylight-saving gap
    ("01/05/2015 01:05:00 PM CST", None),
    ("02/30/2015 01:00:00 AM", None),
    ("01/05/2015 13:00:00 PM", None),
    ("01/05/2015 00:30:00 AM", None),
    ("01/05/2015 01:60:00 AM", None),
    ("01/05/2015 01:00:60 AM", None),
    ("2015-01-05 13:05:00", None),
    ("01/05/15 01:05:00 PM", None),
    ("01/05/2015  01:05:00 PM", None),
    ("01/05/2015 01:05:00 PM\n", None),
    ("N/A", None),
    ("", None),
    ("   ", None),
    (None, None),
]


def test_parse_incident_time(spark):
    df = spark.createDataFrame([(t,) for t, _ in PARSES], "t string")
    got = [r[0] for r in df.select(parse_incident_time("t")).collect()]
    assert got == [want for _, want in PARSES]
    assert df.select(parse_incident_time("t")).schema[0].dataType.simpleString() == "timestamp_ntz"


def test_parse_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("03/08/2015 02:30:00 AM",)], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        got = df.select(parse_incident_time("t")).collect()[0][0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == dt.datetime(2015, 3, 8, 2, 30)


def test_shift_keeps_time_and_clamps_leap_day(spark):
    df = spark.createDataFrame([("02/29/2012 11:15:00 PM",), ("12/31/2013 09:59:59 PM",)], "t string")
    got = [r[0] for r in df.select(shift_timestamp(parse_incident_time("t"), 3)).collect()]
    assert got == [dt.datetime(2015, 2, 28, 23, 15), dt.datetime(2016, 12, 31, 21, 59, 59)]
    same = df.select(shift_timestamp(parse_incident_time("t"), 0)).collect()[0][0]
    assert same == dt.datetime(2012, 2, 29, 23, 15)


def test_year_windows(spark):
    df = spark.createDataFrame([(y,) for y in [None, 2014, 2015, 2016, 2017, 2018, 2019, 2020]],
                               "year int")

    def kept(pred):
        return sorted(r[0] for r in df.where(pred).collect())

    assert kept(trailing_years("year", 2020, 3)) == [2017, 2018, 2019, 2020]
    assert kept(lagged_year("year", 2020, 5)) == [2015]
    assert kept(year_range("year", 2016, 2019)) == [2016, 2017, 2018, 2019]


@pytest.mark.parametrize("start,end,hours", [
    (22, 4, [0, 1, 2, 3, 4, 22, 23]),
    (9, 17, list(range(9, 18))),
    (5, 5, [5]),
])
def test_hour_band(spark, start, end, hours):
    rows = [(dt.datetime(2020, 1, 1, h, 59, 59),) for h in range(24)] + [(None,)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    got = sorted(r[0].hour for r in df.where(hour_band("ts", start, end)).collect())
    assert got == hours


def test_hour_band_rejects_bad_hours():
    with pytest.raises(ValueError):
        hour_band("ts", 24, 4)


def test_is_blank(spark):
    df = spark.createDataFrame([(None,), ("",), ("  ",), ("\t",), (" x ",)], "t string")
    assert [r[0] for r in df.select(is_blank("t")).collect()] == [True, True, True, True, False]


def test_normalized_names():
    assert normalized_names(["Primary Type", "a  b", "a-b", "ID"]) == [
        "Primary_Type", "a__b", "a-b", "ID"]
    with pytest.raises(ValueError):
        normalized_names(["a b", "a_b"])


def test_raw_year_between_matches_the_shifted_window(spark):
    from blotter.functions.dates import shift_year
    from blotter.functions.filters import raw_year_between

    # Made-up year texts as an untyped CSV read yields them, junk included.
    texts = [("2013",), ("2016",), ("2017",), (" 2015",), ("x",), (None,), ("2012",)]
    df = spark.createDataFrame(texts, "year string")
    pre = sorted(str(r[0]) for r in df.where(raw_year_between(2016, 2019, 3)).collect())
    post = sorted(str(r[0]) for r in df.where(shift_year("year", 3).between(2016, 2019))
                  .collect())
    assert pre == post
