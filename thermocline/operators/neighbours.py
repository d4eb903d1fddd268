"""Nearest places on a sphere without comparing all pairs.

Places become points in space, where neither longitude 180 nor the poles are
special, and the space is divided into cubes.  Whatever lies within a cube's width
of a place is in its own or an adjoining cube, so as soon as enough places are that
near, no nearer one can exist elsewhere.  Places that see too few look again in
wider cubes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermocline.session import scratch_path

# Cubes are narrowed until none holds more places, down to about ten metres.
PLACES_PER_CUBE = 64
NARROWEST = 2.0 ** -19
WIDENED_BY = 4.0


def _cube(width: float) -> list:
    return [F.floor(F.col(axis) / width).alias(f"cube_{axis}") for axis in "xyz"]


def nearest_places(places: DataFrame, k: int) -> DataFrame:
    """``place``, ``neighbour`` and ``rank``: the ``k`` nearest others of every place, all if there are fewer.

    ``places`` has unique ``place`` and its ``latitude`` and ``longitude`` in degrees.
    Equal distances go to the smaller name.
    """
    spark, folder = places.sparkSession, scratch_path(places.sparkSession, "neighbours")
    lat, lon = F.radians("latitude"), F.radians("longitude")
    places.select("place", lat.alias("lat"), lon.alias("lon"), (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"),
                  F.sin(lat).alias("z")).write.parquet(f"{folder}/points")
    points = spark.read.parquet(f"{folder}/points")
    width = 2.0  # of the whole sphere, in radii
    while width > NARROWEST and (points.groupBy(*_cube(width)).count().agg(F.max("count")).first()[0] or 0) > PLACES_PER_CUBE:
        width /= WIDENED_BY
    cubes, looking, found = [f"cube_{axis}" for axis in "xyz"], points, []
    while True:
        around = looking.select(F.col("place").alias("own"), F.col("lat").alias("own_lat"), F.col("lon").alias("own_lon"), *_cube(width))
        for cube in cubes:
            around = around.withColumn(cube, F.explode(F.array(*(F.col(cube) + i for i in (-1, 0, 1)))))
        pairs = around.join(points.select("place", "lat", "lon", *_cube(width)), cubes).where("own <> place")
        half = F.pow(F.sin((F.col("lat") - F.col("own_lat")) / 2), 2) + F.cos("lat") * F.cos("own_lat") * F.pow(F.sin((F.col("lon") - F.col("own_lon")) / 2), 2)
        near = pairs.withColumn("distance", half)  # the square of half the straight line between both, in radii
        near = near if width >= 2 else near.where(4 * F.col("distance") <= width * width)
        ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("own").orderBy("distance", "place"))).where(F.col("rank") <= k)
        complete = F.max("rank").over(Window.partitionBy("own")) == k
        level = f"{folder}/level={len(found)}"
        (ranked if width >= 2 else ranked.withColumn("complete", complete).where("complete")).select("own", "place", "rank").write.parquet(level)
        found.append(spark.read.parquet(level))
        looking = looking.join(found[-1].select(F.col("own").alias("place")).distinct(), "place", "left_anti")
        if width >= 2 or looking.isEmpty():
            return reduce(DataFrame.unionByName, found).select(F.col("own").alias("place"), F.col("place").alias("neighbour"), "rank")
        width = min(2.0, width * WIDENED_BY)
