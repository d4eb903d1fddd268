"""Ingest anomaly series files as they land in a watched folder.

The file stream source records every file it has handed out in the
checkpoint, so after a restart only files not yet processed arrive.  Each
micro-batch numbers the lines of its files straight from the scan (no
second read), parses them with the series ingest rules and writes the rows
into a folder named by the batch id; a replayed batch overwrites that folder.
Files are never split across batches, so no file is ever half ingested.
A batch takes files up to a number of bytes: series files are small and many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermocline.plans.series.jobs import SERIES_COLUMNS, anomaly_records
from thermocline.sources.landing import number_lines, relative_to


def start_series_file_ingest(spark: SparkSession, watch_dir: str, root: str, checkpoint: str,
                             bytes_per_batch: int = 256 * 1024 * 1024, available_now: bool = True) -> StreamingQuery:
    stream = (spark.readStream.format("text").option("lineSep", "\n")
              .option("maxBytesPerTrigger", bytes_per_batch).option("recursiveFileLookup", "true")
              .load(watch_dir)
              .select(F.col("value").alias("line"),
                      F.col("_metadata.file_path").alias("file_path"),
                      F.col("_metadata.file_block_start").alias("block_start")))
    out = f"{root}/silver/series_records"

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = number_lines(batch).withColumn("file_path", relative_to(F.col("file_path"), watch_dir))
        anomaly_records(lines).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    writer = (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
              .queryName("series_file_ingest"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_series(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/silver/series_records").select(*SERIES_COLUMNS)
