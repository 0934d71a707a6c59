"""Small hand-built incident rows covering the edge cases of the reports.

All rows are made up for the tests.  Columns follow the incident export
(lower case, underscores); ``date`` is text as exported.
"""

from __future__ import annotations

INCIDENT_SCHEMA = ("id bigint, date string, primary_type string, location_description string, "
                   "arrest boolean, year int")

# id, date text, type, location, arrest, year
EDGE_ROWS = [
    (1, "01/15/2014 10:00:00 PM", "THEFT", "STREET", True, 2014),
    (2, "06/01/2017 04:59:59 AM", "THEFT", "STREET", True, 2017),
    (3, "06/01/2018 05:00:00 AM", "THEFT", "STREET", False, 2018),
    (4, "12/31/2013 09:59:59 PM", "THEFT", "ALLEY", True, 2013),
    (5, "02/29/2012 12:00:00 AM", "BATTERY", "SCHOOL, PUBLIC", True, 2012),
    (6, "03/08/2012 02:30:00 AM", None, "ALLEY", False, 2012),
    (7, "not a date", "THEFT", "ALLEY", False, 2015),
    (8, None, "BATTERY", "STREET", False, 2012),
    (9, "07/04/2016 12:00:00 PM", None, "PARK", True, 2016),
    (10, "07/04/2016 11:30:00 PM", "THEFT", None, None, 2016),
    (11, "08/09/2015 01:00:00 AM", "THEFT", "STREET", True, None),
    (12, "1/5/2015 1:05:00 PM", "theft", "PARK", True, 2015),
]

AS_OF_YEAR = 2020

# Expected report rows, in order, for EDGE_ROWS with a three-year shift.
EXPECTED = {
    "top_theft_locations": [("STREET", 2), ("ALLEY", 1), (None, 1)],
    "top_theft_locations_dated": [("STREET", 2), (None, 1)],
    "monthly_totals": [(None, 1), (2, 1), (3, 0)],
    "monthly_totals_trailing": [(None, 2), (1, 2), (2, 1), (3, 0), (6, 1), (7, 1), (12, 1)],
    "monthly_totals_dated": [(2, 1), (3, 0)],
    "yearly_totals": [(2015, 3), (2016, 1), (2017, 1), (2018, 2), (2019, 2), (2020, 1),
                      (2021, 1)],
    "top_arrest_types": [("THEFT", 2), ("theft", 1), (None, 0)],
    "quietest_night_locations": [("ALLEY", 1), ("SCHOOL, PUBLIC", 1), (None, 1), ("STREET", 3)],
}


def edge_incidents(spark):
    return spark.createDataFrame(EDGE_ROWS, INCIDENT_SCHEMA)
