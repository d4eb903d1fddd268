"""Row totals, period splitting and wide/long reshaping."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocline.functions.text import digits_or_null
from thermocline.operators.clean import measure_array, require_measures


def row_total(df: DataFrame, measures: Iterable[str], name: str) -> DataFrame:
    """Add ``name``: the measures summed left to right (fill nulls first).

    An array fold keeps the expression tree shallow for very wide rows.
    """
    return df.withColumn(name, F.aggregate(measure_array(measures), F.lit(0.0), lambda acc, v: acc + v))


def split_period(df: DataFrame, column: str, year: str = "Year", month: str = "Month") -> DataFrame:
    """Characters 1-4 of a packed ``yyyyMM`` text become the year, 5-6 the month.

    No calendar check: month 13 stays.  Non-digit parts give null.
    """
    text = F.col(column).cast("string")
    return df.withColumns({
        year: digits_or_null(F.substring(text, 1, 4)),
        month: digits_or_null(F.substring(text, 5, 2)),
    }).drop(column)


def column_totals(df: DataFrame, measures: Iterable[str]) -> DataFrame:
    """One row: the sum of each measure over all rows."""
    measures = require_measures(measures)
    return df.agg(*[F.sum(c).alias(c) for c in measures])


def to_long(df: DataFrame, ids: list[str], measures: list[str], name: str, value: str) -> DataFrame:
    """Unpivot measures into ``(name, value)`` rows; null cells are kept."""
    return df.unpivot(ids, measures, name, value)


def to_wide(long: DataFrame, keys: list[str], name: str, value: str, names: list[str]) -> DataFrame:
    """Pivot ``(name, value)`` rows into one column per name in ``names``.

    ``names`` is passed explicitly so the pivot needs no extra pass to
    discover them; each key's row collects its cells in one aggregation.
    """
    return long.groupBy(*keys).pivot(name, names).agg(F.first(value))
