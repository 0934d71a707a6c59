"""Reports written as SQL text over a frame, with the year bound as a parameter.

The statement names its input with ``{incidents}``; ``spark.sql`` substitutes
the frame passed in for that name, so the query reads only the frame it is
given and never a view left behind by an earlier query in the session.  The
as-of year is a named parameter (``:as_of_year``), bound rather than pasted
into the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Trailing-years theft locations, the 10 largest, ties by location (NULL last).
TOP_THEFT_LOCATIONS_SQL = """
SELECT location_description, COUNT(*) AS count
FROM {incidents}
WHERE primary_type = 'THEFT'
  AND year BETWEEN :as_of_year - 3 AND :as_of_year
GROUP BY location_description
ORDER BY count DESC, location_description ASC NULLS LAST
LIMIT 10
"""


def sql_over_frame(spark: SparkSession, prepared: DataFrame, as_of_year: int,
                   text: str = TOP_THEFT_LOCATIONS_SQL) -> DataFrame:
    """Run report SQL over ``prepared`` with ``as_of_year`` bound."""
    return spark.sql(text, args={"as_of_year": as_of_year}, incidents=prepared)
