"""From raw documents to packed training sequences.

Toxic documents go, lines that many documents repeat stay in one of them, one
document of each group of near duplicates stays, the sources are mixed by target
weights, and the mix is packed into sequences of token ids.  Every stage reads
what the one before has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.llm import line_dedup, mixing, near_dedup, packing, queries, toxicity
from thermocline.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on their labelled part, doesn't reject."""
    model = toxicity.toxicity_model(docs, queries.table(spark, sf_dir, "labels"))
    return toxicity.score(docs, model, score_column="_toxicity").where(F.col("_toxicity") < toxicity.TOXIC_FROM).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that others hold; ``n_chars`` follows the text."""
    left = line_dedup.drop_repeated_lines(docs).select(*docs.columns)
    return left.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else left


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates; rows without an id all stay."""
    groups = near_dedup.near_duplicate_groups(docs)
    return docs.join(groups.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it: not at all, once or twice."""
    copies = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return mixing.mix(docs, queries.SOURCE_WEIGHTS).where("copies > 0").withColumn("_copy", copies).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of at most 2048 tokens."""
    return packing.pack_documents(docs, queries.default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; stores what each but the last returns."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
