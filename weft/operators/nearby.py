"""Points near each other on the globe, found through grid cells instead of comparing all pairs."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS = 6_371_000.0


def great_circle(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Metres between two points given in degrees, on a sphere; the same in both directions."""
    half_lat, half_lon = F.sin(F.radians(lat2 - lat1) / 2), F.sin(F.radians(lon2 - lon1) / 2)
    part = half_lat * half_lat + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half_lon * half_lon
    return F.asin(F.sqrt(F.least(part, F.lit(1.0)))) * (2 * EARTH_RADIUS)


def _columns(band: Column, height: float, metres: float) -> Column:
    """How many cells a band of latitude has, each at least as wide as two near points can lie apart there.

    The points may lie in the bands beside it too, so the width is that at the far edge of those. One cell spans the
    whole band near the poles.
    """
    edge = F.greatest(F.abs(band - 1), F.abs(band + 2)) * height
    narrowest = F.cos(F.radians(F.least(edge, F.lit(90.0))))
    reach = math.sin(min(metres / (2 * EARTH_RADIUS), math.pi / 2)) * 1.000001
    width = F.when(narrowest * 0.999999 > reach, F.asin(F.lit(reach) / (narrowest * 0.999999)) * 2)
    return F.coalesce(F.greatest(F.floor(F.lit(2 * math.pi) / width), F.lit(1)), F.lit(1))


def neighbours(points: DataFrame, metres: float) -> DataFrame:
    """Every ordered pair of different points at most ``metres`` apart: ``id``, ``neighbour``, ``metres``.

    ``points`` has a unique ``id``, and ``latitude`` and ``longitude`` in degrees within 90 and 180 either way. The globe is
    cut into bands of latitude a little higher than the distance, and each band into cells. A point lies in one cell and
    looks into those around it, across the 180th meridian too, so pairs meet by equal cells. A cell that holds very many
    points is split by Spark's skew handling; its pairs are part of the result.
    """
    height = max(math.degrees(metres / EARTH_RADIUS), 1e-6) * 1.000001
    band = F.floor(F.col("latitude") / height)

    def cell(of_band: Column, aside: int) -> Column:
        n = _columns(of_band, height, metres)
        at = F.least(F.floor((F.col("longitude") + 180) / 360 * n), n - 1)
        return F.struct(of_band.alias("band"), F.pmod(at + aside, n).alias("column"))

    there = points.select(
        cell(band, 0).alias("cell"), F.col("id").alias("neighbour"), F.col("latitude").alias("lat2"), F.col("longitude").alias("lon2")
    )
    around = F.array_distinct(F.array(*[cell(band + up, aside) for up in (-1, 0, 1) for aside in (-1, 0, 1)]))
    here = points.select("id", "latitude", "longitude", F.explode(around).alias("cell"))
    apart = great_circle(F.col("latitude"), F.col("longitude"), F.col("lat2"), F.col("lon2"))
    pairs = here.join(there, "cell").where("id != neighbour").select("id", "neighbour", apart.alias("metres"))
    return pairs.where(F.col("metres") <= metres)
