"""Texts that differ by a few characters, found without comparing all pairs.

If at most ``n`` insertions, deletions and replacements turn one text into another,
then deleting at most ``n`` characters from each can give the same text.  So both sides
are joined on what is left after such deletions, and only those pairs are measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deletions(text: Column, count: int) -> Column:
    """The text and every text that deleting up to ``count`` of its characters leaves."""

    def shorter(t: Column) -> Column:
        each = F.transform(F.sequence(F.lit(1), F.length(t)), lambda i: F.concat(t.substr(F.lit(1), i - 1), t.substr(i + 1, F.length(t))))
        return F.when(F.length(t) > 0, each).otherwise(F.array().cast("array<string>"))

    out = F.array(text)
    for _ in range(count):
        out = F.array_distinct(F.concat(out, F.flatten(F.transform(out, shorter))))
    return out


def similar_texts(texts: DataFrame, others: DataFrame, distance: int = 2) -> DataFrame:
    """``text``, ``other`` and ``distance`` of all pairs at most ``distance`` single characters apart.

    ``texts`` and ``others`` have one string column each; nulls match nothing, repeats count once.
    Each text takes about half its squared length in variants, so this is for names, not for documents.
    """
    sides = [df.toDF(name).where(F.col(name).isNotNull()).distinct().select(name, F.explode(deletions(F.col(name), distance)).alias("left_over"))
             for df, name in ((texts, "text"), (others, "other"))]
    pairs = sides[0].join(sides[1], "left_over").select("text", "other").distinct()
    return pairs.withColumn("distance", F.levenshtein("text", "other")).where(F.col("distance") <= distance)
