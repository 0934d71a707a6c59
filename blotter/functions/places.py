"""Distances on the globe, and the cells in which near places meet.

Places are points in space, in metres from the centre of the earth, so that neither the poles nor the date line are
special.  Two places within reach of each other on the ground are within reach in a straight line too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_M = 6_371_000.0


def has_position(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """True where both coordinates are finite numbers."""
    finite = [F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")) for c in (latitude, longitude)]
    return F.coalesce(finite[0] & finite[1], F.lit(False))


def place(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """The point (x, y, z) of a position in degrees."""
    up, round_ = F.radians(latitude), F.radians(longitude)
    return F.struct((F.cos(up) * F.cos(round_) * EARTH_M).alias("x"), (F.cos(up) * F.sin(round_) * EARTH_M).alias("y"),
                    (F.sin(up) * EARTH_M).alias("z"))


def metres(a: str, b: str) -> Column:
    """Great-circle distance of two places."""
    straight = F.sqrt(sum((F.col(f"{a}.{c}") - F.col(f"{b}.{c}")) ** 2 for c in "xyz"))
    return F.asin(F.least(straight / (2 * EARTH_M), F.lit(1.0))) * (2 * EARTH_M)


def cell(at: str, reach: float) -> Column:
    """The cell, four times ``reach`` wide, that a place lies in."""
    return F.struct(*[F.floor(F.col(f"{at}.{c}") / (4 * reach)).alias(c) for c in "xyz"])


def with_cells_in_reach(df: DataFrame, at: str, reach: float, name: str) -> DataFrame:
    """One row for every cell within ``reach`` of a place.  A place near it lies in exactly one of them."""
    for c in "xyz":
        side = [F.floor((F.col(f"{at}.{c}") + d) / (4 * reach)) for d in (-reach - 1, reach + 1)]
        df = df.withColumn(f"_{c}", F.explode(F.sequence(*side)))
    return df.withColumn(name, F.struct(*[F.col(f"_{c}").alias(c) for c in "xyz"])).drop("_x", "_y", "_z")
