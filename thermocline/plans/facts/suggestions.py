"""Known countries for labels that match none, such as misspelled or former names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.functions.text import normalize_label
from thermocline.operators.similar import similar_texts
from thermocline.plans.facts.jobs import orphan_country_labels
from thermocline.sources.tables import load_table

EDITS = 2


def runs_of_words(label: Column, longest: int) -> Column:
    """All runs of consecutive words of a label, up to ``longest`` characters."""
    words = F.split(label, " ")
    most = longest // 2 + 1  # words in so many characters, each with a space
    starts = F.sequence(F.lit(1), F.size(words))
    runs = F.flatten(F.transform(starts, lambda i: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(most), F.size(words) - i + 1)), lambda n: F.array_join(F.slice(words, i, n), " "))))
    return F.array_distinct(F.filter(runs, lambda run: F.length(run) <= longest))


def suggested_codes(labels: DataFrame, codes: DataFrame) -> DataFrame:
    """For each ``label`` (with its ``rows``) the codes of countries that a part of it nearly names."""
    names = codes.select(normalize_label(F.col("name")).alias("other"), "code", "name", "country_id")
    longest = names.agg(F.max(F.length("other"))).first()[0] or 0
    parts = labels.select("label", "rows", F.explode(runs_of_words(F.col("label"), longest + EDITS)).alias("text"))
    near = similar_texts(parts.select("text"), names.select("other"), EDITS)
    best = parts.join(near, "text").join(names, "other").groupBy("label", "rows", "code").agg(
        F.min(F.struct("distance", "country_id", "name")).alias("best"))
    return best.select("label", "code", "best.name", "best.distance", "rows")


def suggest_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unmatched label with the countries it may mean, the edits between them and the rows at stake."""
    labels = orphan_country_labels(spark, data_dir).groupBy("label").agg(F.sum("rows").alias("rows"))
    return suggested_codes(labels, load_table(spark, data_dir, "country_codes"))
