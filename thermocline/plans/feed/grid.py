"""Air temperature on a grid, so that regions crowded with stations don't dominate the world mean."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermocline.plans.feed.jobs import station_day_means
from thermocline.plans.feed.neighbours import station_places
from thermocline.sources.tables import load_table

CELL_DEGREES = 5


def with_cells(places: DataFrame, degrees: int = CELL_DEGREES) -> DataFrame:
    """Places on the map, with the southern and western edge of their cell.

    A place on an edge belongs to the cell north or east of it, the north pole to the last one.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    return places.where(lat.between(-90, 90) & lon.between(-180, 180)).withColumns({
        "south_lat": F.least(F.floor(lat / degrees) * degrees, F.lit(90 - degrees)).cast("int"),
        "west_lon": F.when(lon == 180, -180).otherwise(F.floor(lon / degrees) * degrees).cast("int")})


def gridded_daily_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean air temperature per cell, with the cell's share of the area observed that day."""
    cells = with_cells(station_places(load_table(spark, data_dir, "stations"))).select(F.col("place").alias("station"), "south_lat", "west_lon")
    means = station_day_means(spark, data_dir).join(cells, "station").groupBy("day", "south_lat", "west_lon").agg(
        F.avg("daily_mean_c").alias("mean_temp_c"), F.count(F.lit(1)).alias("stations"))
    # All cells are equally wide, so their areas differ by the height of their band on the sphere's axis.
    area = F.sin(F.radians(F.col("south_lat") + CELL_DEGREES)) - F.sin(F.radians("south_lat"))
    return means.withColumn("area_share", area / F.sum(area).over(Window.partitionBy("day")))
