"""Quality rules judged per host.

Each document is measured and tested against a few rules.  A host's failure
rates are shrunk towards what is usual for all hosts, by a beta prior fitted to
them, so a host with few documents needs strong evidence; the verdict on a host
then applies to its documents.  All of it runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermocline.llm.storage import stored

MIN_WORDS = 50
REPEATED_PERCENT = 50
# A host is rejected if it fails a rule at more than this shrunken rate.
REJECTED_FROM = 0.5
# The prior counts as so many documents at least, so a few can't condemn their host.
PRIOR_DOCUMENTS = 10.0

# A document fails a host-level rule if its condition holds.
RULES = {
    "too_short": f"n_words < {MIN_WORDS}",
    "repetitive": f"100 * n_repeat_words > {REPEATED_PERCENT} * n_words",
    "symbols": "10 * n_symbols > word_chars",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "odd_words": "n_words > 0 and (word_chars < 2 * n_words or word_chars > 20 * n_words)",
}
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measured(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``row``, all columns of ``docs`` but the text, with the ``MEASURES`` and ``n_lines``.

    Words lie between white space.  Repeated words are those in a window of three
    words that occurs twice or more: the windows' hashes are sorted together with
    their places, so equal ones become neighbours, and the places found are sorted
    again to count overlapping words once.  That holds for texts of any length.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    others = [c for c in docs.columns if c != text_column]
    split = docs.select(F.struct(*others).alias("row"), F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("_words"), lines.alias("_lines"),
                        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"))
    split = split.select("row", "n_symbols", F.size("_words").cast("bigint").alias("n_words"), F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
                         F.size("_lines").cast("bigint").alias("n_lines"), (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
                         F.expr("transform(_words, x -> xxhash64(x))").alias("_words"))
    known = ["row", "n_symbols", "n_words", "word_chars", "n_lines", "n_dup_lines"]
    split = split.select(*known, F.expr(
        "sort_array(transform(slice(_words, 1, cast(greatest(n_words - 2, 0) as int)),"
        " (x, i) -> struct(xxhash64(x, get(_words, i + 1), get(_words, i + 2)) as hash, i as place)))").alias("_windows"))
    split = split.select(*known, F.expr(
        "sort_array(transform(filter(_windows, (x, i) -> coalesce(x.hash = get(_windows, i - 1).hash, false)"
        " or coalesce(x.hash = get(_windows, i + 1).hash, false)), x -> x.place))").alias("_places"))
    return split.select(*known, F.expr("aggregate(transform(_places, (x, i) -> least(3L, coalesce(get(_places, i + 1), x + 3) - x)), 0L, (a, x) -> a + x)").alias("n_repeat_words"))


def host_verdicts(documents: DataFrame, host_column: str = "source") -> DataFrame:
    """Per host: ``documents``, a shrunken failure rate per rule, and ``rejected``.

    The prior of each rule has the mean and spread of the hosts' rates, weighted by
    documents.  Without any spread it counts as much as all documents together.
    """
    fails = documents.groupBy(host_column).agg(F.count(F.lit(1)).alias("documents"), *(F.count_if(F.expr(rule)).alias(name) for name, rule in RULES.items()))
    total = F.sum("documents")
    spread = []
    for name in RULES:
        mean = F.sum(name) / total
        spread += [mean.alias(f"{name}_mean"), (F.sum(F.col(name) * F.col(name) / F.col("documents")) / total - mean * mean).alias(f"{name}_variance")]
    joined = fails.crossJoin(F.broadcast(fails.agg(total.alias("all_documents"), *spread)))  # one row

    def rate(name: str) -> Column:
        mean, variance = F.col(f"{name}_mean"), F.col(f"{name}_variance")
        weight = F.when(variance > 1e-12, F.greatest(mean * (1 - mean) / F.greatest(variance, F.lit(1e-12)) - 1, F.lit(PRIOR_DOCUMENTS))).otherwise(F.col("all_documents"))
        return (F.col(name) + mean * weight) / (F.col("documents") + weight)

    rates = joined.select(host_column, "documents", *(rate(name).alias(name) for name in RULES))
    return rates.withColumn("rejected", F.greatest(*RULES) > REJECTED_FROM)


def judged(docs: DataFrame, text_column: str = "text", host_column: str = "source") -> DataFrame:
    """``docs`` without the text but with its measures, ``base_failed`` and ``kept``.

    A document goes if it is too short or repetitive itself, or if its host is
    rejected.  Documents without a host are judged alone.  A null text has no words.
    Repeated rows all count and all return; columns named as the results are replaced.
    """
    base = F.expr(f"({RULES['too_short']}) or ({RULES['repetitive']})")
    documents = stored(measured(docs, text_column).withColumn("host", F.col("row").getField(host_column)), "measures")
    hosts = stored(host_verdicts(documents.where("host is not null"), "host").select("host", "rejected"), "hosts")
    added = [*MEASURES, "n_lines", "base_failed", "kept"]
    others = [F.col("row").getField(c).alias(c) for c in docs.columns if c not in (text_column, *added)]
    verdict = documents.join(hosts, "host", "left").withColumn("base_failed", base)
    return verdict.withColumn("kept", ~F.col("base_failed") & ~F.coalesce("rejected", F.lit(False))).select(*others, *added)
