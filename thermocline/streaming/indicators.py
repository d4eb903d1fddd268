"""Tumbling-window means of any indicator stream, with a watermark.

Rows are assigned to fixed windows of their event time; a window is final
once the watermark (the latest event time seen minus ``delay``) passes its
end, and append mode then emits it exactly once; the newest windows stay open
until later data moves the watermark.  Rows that arrive behind the watermark
may be dropped (they are, once their window's state is gone) — the usual
trade of completeness for bounded state.
For the station feed, where lateness is judged against arrival time instead,
see :mod:`thermocline.streaming.feed`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def stream_indicators(stream: DataFrame, time: str, measure: str, duration: str = "1 hour",
                      delay: str = "1 hour", keys: tuple[str, ...] = ()) -> DataFrame:
    """Per window (and keys): mean, count, minimum and maximum of ``measure``.

    Null and NaN measures are dropped first.  ``time`` must be a timestamp.
    """
    v = F.col(measure)
    clean = stream.where(F.col(time).isNotNull() & v.isNotNull() & ~F.isnan(v.cast("double")))
    agg = clean.withWatermark(time, delay).groupBy(F.window(time, duration).alias("w"), *keys).agg(
        F.avg(measure).alias("mean_value"), F.count(F.lit(1)).alias("readings"),
        F.min(measure).alias("min_value"), F.max(measure).alias("max_value"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys,
                      "mean_value", "readings", "min_value", "max_value")


def start_indicator_sink(windows: DataFrame, path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Append finished windows to a Parquet table (the file sink's log makes it exactly once)."""
    writer = (windows.writeStream.outputMode("append").format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
