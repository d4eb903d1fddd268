"""The training-data operators applied to the corpus tables.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet
dataset per table, and covers the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.llm import (
    alignment, exact_topk, host_rules, license_scan, line_dedup, mixing, near_dedup, packing, secret_scan, sharding, toxicity, warc, whitening,
)


# Sources in code-point order take these weights in turn.
SOURCE_WEIGHTS = [3, 1, 2]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def default_tokenizer(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer in the folder that ``TOKENIZER_DIR`` names, by default the word-level one."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, data_dir, "documents"), default_tokenizer())


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's lines before, lines dropped because others hold them, and a digest of the rest."""
    docs = line_dedup.drop_repeated_lines(table(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, from a model that has not seen the held-out quarter."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.toxicity_model(docs, table(spark, data_dir, "labels"))
    return toxicity.score(docs, model, score_column="score").select(
        "doc_id", toxicity.held_out().alias("held_out"), "score",
        (F.col("score") >= toxicity.TOXIC_FROM).cast("int").alias("predicted"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix takes that holds half as many words again as the corpus."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix(docs, SOURCE_WEIGHTS).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to, and the one document kept of each."""
    return near_dedup.near_duplicate_groups(table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return exact_topk.top_k(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's record as the archive holds it after writing and reading back."""
    return warc.archived(spark, table(spark, data_dir, "pages")).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def documents_judged_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether it stays, by its own faults and its host's."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return host_rules.judged(docs).select("doc_id", *host_rules.MEASURES, "base_failed", "kept")


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by form, a digest of their places, and all places."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return secret_scan.scan_secrets(docs, secret_scan.trained()).select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def licenses_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every document: where phrases name one, and which templates match."""
    return license_scan.scan_licenses(table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 24 shards that its id decides, and where it would go with one more.

    A document's size is its text's UTF-8 bytes and 8 more for its record.
    """
    places = sharding.placed(table(spark, data_dir, "documents").select("doc_id", "text"), [1.0] * 24)
    return places.select("doc_id", (F.col("size") + 8).alias("size"), "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level and the piece-level tokens of every document overlap, and how usual its links are."""
    a_path, b_path = default_tokenizer("byte_bpe_50k.json"), default_tokenizer("piece_bpe_32k.model")
    rows = alignment.aligned(table(spark, data_dir, "documents"), a_path, b_path)
    rows = rows.withColumn("groups_sha256", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))).drop("groups")
    counted = alignment.with_link_counts(rows, alignment.vocabulary_size(b_path))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 strongest whitened components of every vector, in steps of 1/64.

    ``deviation`` is null where a long can't hold it.
    """
    rows = table(spark, data_dir, "embeddings").where(whitening.is_finite(F.col("embedding")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("bigint") + 1_000_000)
    done = whitening.whiten(rows, steps, ["vec_id"])
    each = done.rows.select("*", F.posexplode("whitened").alias("place", "value"))
    explained = F.get(F.array(*map(F.lit, done.explained)).cast("array<double>"), F.col("place"))
    return each.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(done.count).cast("bigint").alias("n"), F.expr("try_cast(deviation as bigint)").alias("deviation"),
                       F.col("value").alias("whitened"), explained.alias("explained"), F.lit(done.identity_error).alias("identity_error"))
