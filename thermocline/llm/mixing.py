"""Mixes sources into a corpus by target weights, measured in words.

A source's target says how often each of its documents is wanted on average.
Whole copies are certain; the rest is a Pareto order sample.  Every document has
an inclusion probability of its own, which grows with its importance, by default
with the square root of its length, so that whole long texts are favoured.  The
probabilities are scaled until the expected words meet the source's target.
Documents are then ranked by the odds of a random number divided by the odds of
their inclusion, and the best ranks are taken until the target is met.  The cut is
found on sums over slices of the ranking, so no task sees a whole source, and the
decision about a document depends on that document and its source's cut alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermocline.llm.storage import stored

# Slices of each source's ranking in which the cut is looked for.
RANK_SLICES = 4096
# Importance is rounded to so many steps per doubling, which bounds the classes of a source.
STEPS_PER_DOUBLING = 4

WHITE_SPACE = "[\\x20\\x09-\\x0D]+"


def word_count(text: Column) -> Column:
    """Words between white space; 0 for null."""
    return F.coalesce(F.size(F.array_remove(F.split(text, WHITE_SPACE), "")), F.lit(0)).cast("bigint")


def _draw(id_column: str, text_column: str, seed: int) -> Column:
    """A number in (0, 1) that is the same for a row in every run."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column)), 12)
    return (bits.cast("double") + 0.5) / float(1 << 52)


def _rank(draw: Column, inclusion: Column) -> Column:
    """Orders documents as the ratio of the odds does, but lies between 0 and 1."""
    low, high = draw * (F.lit(1.0) - inclusion), inclusion * (F.lit(1.0) - draw)
    return low / (low + high)


def inclusion_scales(classes: DataFrame, keys: list[str]) -> DataFrame:
    """Per source, the ``_scale`` that turns importance into inclusion probabilities.

    ``classes`` has a row per source and ``importance`` with its ``words`` and the source's
    ``_need``.  A document is included with probability ``importance * _scale``, or surely
    if that is above 1, and the expected words are what is needed.
    """
    falling = Window.partitionBy(*keys).orderBy(F.desc("importance"))
    sure, rest = falling.rowsBetween(Window.unboundedPreceding, -1), falling.rowsBetween(0, Window.unboundedFollowing)
    scale = (F.col("_need") - F.coalesce(F.sum("words").over(sure), F.lit(0))) / F.sum(F.col("words") * F.col("importance")).over(rest)
    # The first class that needn't be sure, given that all before it are, has the scale of the whole source.
    scaled = classes.withColumn("_scale", scale).where(F.col("_scale") * F.col("importance") <= 1)
    return scaled.groupBy(*keys).agg(F.max_by("_scale", "importance").alias("_scale"))


def _before_cut() -> Column:
    return (F.col("_slice") < F.col("_edge")) | (F.col("_rank") <= F.col("_cut"))


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """The words wanted of each source.

    ``sizes`` has ``source`` and ``source_size``, one row per source.  Sources in
    code-point order, null last, take the ``weights`` in turn and divide ``share``
    times all words by them; no target exceeds ``most`` times its source's size,
    and what is over goes to the others by weight.
    """
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1)).withColumn("cap", F.col("source_size") * float(most))
    # In rising order of cap per weight, a source is capped if an equal level for all that follow exceeds it;
    # the first that isn't has the level of all the others, and later levels only fall.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    earlier, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = (F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))) \
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
    levelled = weighed.withColumn("level", level)
    open_level = F.max(F.when(F.col("cap") > F.col("level") * F.col("weight"), F.col("level"))).over(everything)
    target = F.least(F.col("cap"), F.coalesce(open_level * F.col("weight"), F.col("cap")))
    return levelled.select("source", "source_size", target.alias("target"))


def mix(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0, seed: int = 0,
        id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", importance: Column | None = None) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, the times the mix takes each row.

    Columns of these names are replaced.  Documents without words are never
    needed and get the certain copies only.  A null source is a source of its own.
    Rows that repeat id and text share one draw and are taken together.  The same input
    gives the same mix.  ``importance`` is a positive column of ``docs``; rows without one
    count 1.
    """
    added = ("size", "source_size", "target", "copies")
    kept = [F.col(c) for c in docs.columns if c not in added]
    draw, words = _draw(id_column, text_column, seed), word_count(F.col(text_column))
    steps = F.round(F.log2(F.sqrt(words) if importance is None else importance.cast("double")) * STEPS_PER_DOUBLING) / STEPS_PER_DOUBLING
    weight = F.coalesce(F.pow(F.lit(2.0), steps), F.lit(1.0))
    sized = stored(docs.select(F.col(source_column).alias("source"), words.alias("size"), draw.alias("draw"), weight.alias("importance")), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    rates = stored(source_targets(totals, weights, share, most).select(
        F.coalesce("source", F.lit("")).alias("_source"), F.isnull("source").alias("_unnamed"), "source_size", "target",
        F.floor(rate).cast("int").alias("_certain"), ((rate - F.floor(rate)) * F.col("source_size")).alias("_need")), "rates")
    source = ["_source", "_unnamed"]
    named = sized.select(F.coalesce("source", F.lit("")).alias("_source"), F.isnull("source").alias("_unnamed"), "size", "draw", "importance")
    classes = named.groupBy(*source, "importance").agg(F.sum("size").alias("words")).join(rates, source).where("_need > 0 and words > 0")
    rates = stored(rates.join(inclusion_scales(classes, source), source, "left").fillna(0.0, ["_scale"]), "scales")
    rank = _rank(F.col("draw"), F.least(F.col("importance") * F.col("_scale"), F.lit(1.0)))
    ranked = named.join(rates, source).where("_scale > 0 and size > 0").select(*source, "size", "draw", rank.alias("_rank"), F.floor(rank * RANK_SLICES).alias("_slice"), "_need")
    ordered = Window.partitionBy(*source)
    slices = ranked.groupBy(*source, "_slice").agg(F.sum("size").alias("_words"), F.first("_need").alias("_need"))
    slices = slices.withColumn("_before", F.sum("_words").over(ordered.orderBy("_slice")) - F.col("_words"))
    edges = slices.where("_before <= _need and _need < _before + _words").select(*source, "_slice", "_before")
    inside = ranked.join(edges, [*source, "_slice"]).withColumn("_total", F.col("_before") + F.sum("size").over(ordered.orderBy("_rank")))
    fits = F.col("_total") <= F.col("_need")
    cuts = stored(inside.groupBy(*source).agg(
        F.first("_slice").alias("_edge"), F.coalesce(F.max(F.when(fits, F.col("_rank"))), F.lit(-1.0)).alias("_cut"),
        (F.first("_need") - F.coalesce(F.max(F.when(fits, F.col("_total"))), F.first("_before"))).alias("_gap")), "cuts")
    # One more document per source: the one that best fills what the cut leaves.
    miss = F.abs(F.col("size") - F.col("_gap"))
    last = ranked.join(cuts, source).where(~_before_cut()).where(miss < F.col("_gap")).groupBy(*source).agg(F.min(F.struct(miss, "_rank", "draw")).alias("_last"))
    together = ranked.join(last.select(*source, F.col("_last.draw").alias("draw")), [*source, "draw"]).groupBy(*source).agg(F.sum("size").alias("_words"))
    fitting = F.abs(F.col("_words") - F.col("_gap")) < F.col("_gap")  # all copies of a repeated row
    last = last.join(together, source).join(cuts.select(*source, "_gap"), source).where(fitting)
    plan = stored(rates.join(cuts, source, "left").join(last.select(*source, "_last.draw"), source, "left").withColumnRenamed("draw", "_last"), "plan")
    joined = docs.select(F.struct(*kept).alias("_row"), F.coalesce(F.col(source_column), F.lit("")).alias("_source"), F.isnull(source_column).alias("_unnamed"),
                         words.alias("size"), draw.alias("draw"), weight.alias("importance")).join(plan, source)
    joined = joined.withColumn("_rank", rank).withColumn("_slice", F.floor(F.col("_rank") * RANK_SLICES))
    more = F.when((F.col("_scale") > 0) & (F.col("size") > 0) & (_before_cut() | (F.col("draw") == F.col("_last"))), 1).otherwise(0)
    return joined.select("_row.*", "size", "source_size", "target", (F.col("_certain") + more).alias("copies"))
