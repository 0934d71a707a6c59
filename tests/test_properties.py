"""Generated inputs: the date rule against plain Python, and report invariants."""

from __future__ import annotations

import calendar
import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter.functions.dates import parse_incident_time, shift_timestamp
from blotter.functions.filters import hour_band, may_be_in_hour_band
from blotter.operators.prepare import prepare_incidents
from blotter.plans import pipelines, reports

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

_RULE = re.compile(r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2}) ([AaPp][Mm])\Z")


def expected(text, years=3):
    """The parsing rule written out directly, then the calendar shift."""
    m = _RULE.match(text or "")
    if not m:
        return None
    mo, d, y, h, mi, s = (int(g) for g in m.groups()[:6])
    if not (1 <= h <= 12 and mi <= 59 and s <= 59):
        return None
    h24 = h % 12 + (12 if m.group(7).upper() == "PM" else 0)
    try:
        base = dt.datetime(y, mo, d, h24, mi, s)
    except ValueError:
        return None
    ty = y + years
    day = min(d, calendar.monthrange(ty, mo)[1])
    return base.replace(year=ty, day=day)


def pad(n, width):
    return st.sampled_from([str(n), str(n).zfill(width)])


@st.composite
def date_texts(draw):
    mo, d = draw(st.integers(0, 14)), draw(st.integers(0, 32))
    y = draw(st.integers(1000, 2030))
    h, mi, s = draw(st.integers(0, 14)), draw(st.integers(0, 61)), draw(st.integers(0, 61))
    ampm = draw(st.sampled_from(["AM", "PM", "am", "pM", "XM", "A.M."]))
    text = (f"{draw(pad(mo, 2))}/{draw(pad(d, 2))}/{y} "
            f"{draw(pad(h, 2))}:{draw(pad(mi, 2))}:{draw(pad(s, 2))} {ampm}")
    tail = draw(st.sampled_from(["", "", "", " CST", " ", "\r"]))
    return text + tail


@SETTINGS
@given(st.lists(date_texts(), min_size=1, max_size=150))
def test_parse_and_shift_follow_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(shift_timestamp(parse_incident_time("t"), 3)).collect()]
    assert got == [expected(t) for t in texts]


@st.composite
def incident_rows(draw):
    n = draw(st.integers(1, 60))
    rows = []
    for i in range(n):
        date = draw(st.one_of(st.none(), st.just("junk"), date_texts()))
        rows.append((i, date,
                     draw(st.sampled_from([None, "THEFT", "theft", "BATTERY", "THEFT "])),
                     draw(st.sampled_from([None, "STREET", "ALLEY", "CAFÉ", "CAFÉ"])),
                     draw(st.sampled_from([None, True, False])),
                     draw(st.one_of(st.none(), st.integers(2010, 2020)))))
    return rows


SCHEMA = ("id bigint, date string, primary_type string, location_description string, "
          "arrest boolean, year int")


@SETTINGS
@given(incident_rows())
def test_report_invariants(spark, rows):
    prepared = prepare_incidents(spark.createDataFrame(rows, SCHEMA).repartition(3))
    yearly = reports.yearly_totals(prepared).collect()
    assert sum(r.total_crimes for r in yearly) == sum(1 for r in rows if r[5] is not None)
    counts = pipelines.report_counts(prepared, 2020)
    for name in reports.REPORTS:
        one_pass = [tuple(r) for r in pipelines.finished_report(counts, name).collect()]
        separate = [tuple(r) for r in reports.run_report(prepared, name, 2020).collect()]
        assert one_pass == separate, name
    night = reports.night_location_counts(prepared).agg(F.sum("location_count")).collect()[0][0]
    assert (night or 0) == prepared.where(
        (F.hour("date") >= 22) | (F.hour("date") <= 4)).count()


@SETTINGS
@given(st.lists(date_texts(), min_size=1, max_size=150),
       st.integers(0, 23), st.integers(0, 23))
def test_hour_pre_check_never_drops_a_kept_row(spark, texts, start, end):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    full = hour_band(shift_timestamp(parse_incident_time("t"), 3), start, end)
    bad = df.where(F.coalesce(full, F.lit(False)) & ~may_be_in_hour_band("t", start, end))
    assert bad.count() == 0
