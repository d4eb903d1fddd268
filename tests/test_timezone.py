"""Days and hours are UTC calendar units whatever the session time zone."""

from pyspark.sql import functions as F

from thermocline.plans.feed import jobs as feed


def test_results_do_not_depend_on_session_time_zone(spark, data_dir):
    def snapshot():
        days = sorted((r.station, r.variable, str(r.day), r.readings)
                      for r in feed.station_daily_stats(spark, data_dir).collect())
        hours = sorted((r.station, r.variable, r.t) for r in feed.station_hourly_means(spark, data_dir).select(
            "station", "variable", F.unix_seconds("hour_start").alias("t")).collect())
        return days, hours

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = snapshot()
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == shifted
