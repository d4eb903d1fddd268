"""Deals records to weighted shards by rendezvous hashing.

Every shard draws a number for a record's key, and the smallest number for its
weight wins.  A record's shard therefore depends on its key and the shards alone:
one more shard takes its share from all others and moves nothing between them.
Everything here is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermocline.llm.storage import stored

# Consecutive rows that are numbered together: 2 to this power at most.
GROUP_BITS = 18


def shard_of(keys: list[Column], weights: list[float]) -> Column:
    """The shard, from 0 to ``len(weights) - 1``, that records with these keys belong to.

    A shard gets records in proportion to its weight, and none if that is 0.  Null
    keys count as keys of their own.
    """
    if not any(x > 0 for x in weights):
        raise ValueError("at least one shard needs a weight above 0")
    shards = F.array(*(F.struct(F.lit(i).alias("shard"), F.lit(float(x)).alias("weight")) for i, x in enumerate(weights) if x > 0))
    key = F.xxhash64(*keys)

    def drawn(shard: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, shard["shard"]), 12).cast("double") + 0.5) / float(1 << 52)
        return F.struct((-F.log(uniform) / shard["weight"]).alias("draw"), shard["shard"].alias("shard"))

    return F.array_min(F.transform(shards, drawn))["shard"]


def record_keys(id_column: str, text_column: str) -> list[Column]:
    """A record's id; records without one go by their text."""
    return [F.col(id_column), F.when(F.col(id_column).isNull(), F.col(text_column))]


def placed(docs: DataFrame, weights: list[float], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The shard of every row, its ``slot`` there, and where it goes if a shard of weight 1 is added.

    Returns ``doc_id``, ``size`` (the text's UTF-8 bytes), ``text_crc32``, ``shard``,
    ``slot`` and ``grown_shard``.  A null text has no bytes.  Slots count from 0 without
    gaps in the order in which the rows are read; repeated rows have slots of their own.
    """
    keys, text = record_keys(id_column, text_column), F.encode(F.coalesce(F.col(text_column), F.lit("")), "UTF-8")
    rows = stored(docs.select(
        F.monotonically_increasing_id().alias("_row"), F.col(id_column).alias("doc_id"), F.octet_length(text).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        shard_of(keys, weights).alias("shard"), shard_of(keys, [*weights, 1.0]).alias("grown_shard")), "placed")
    # Runs of rows are numbered on their own and start where the shard's earlier runs end, so a shard is never in one task.
    rows = rows.withColumn("_group", F.shiftright("_row", GROUP_BITS))
    counts = rows.groupBy("shard", "_group").agg(F.count(F.lit(1)).alias("_rows"))
    before = counts.select("shard", "_group", (F.sum("_rows").over(Window.partitionBy("shard").orderBy("_group")) - F.col("_rows")).alias("_before"))
    number = F.row_number().over(Window.partitionBy("shard", "_group").orderBy("_row")) - 1
    numbered = rows.withColumn("_number", number).join(before, ["shard", "_group"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("_before") + F.col("_number")).alias("slot"), "grown_shard")


def write_shards(docs: DataFrame, folder: str, weights: list[float], files_per_shard: int = 1, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Writes all rows, unchanged, into one subfolder ``shard=N`` per shard of a new folder.

    A column named ``shard`` is replaced.  Each shard is written by up to ``files_per_shard`` tasks.
    """
    dealt = docs.withColumn("shard", shard_of(record_keys(id_column, text_column), weights))
    dealt.repartition("shard", F.spark_partition_id() % files_per_shard).write.partitionBy("shard").parquet(folder)
