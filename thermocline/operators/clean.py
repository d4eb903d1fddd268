"""Renaming, casting, filling and filtering."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermocline.functions.text import NAME_DISALLOWED


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by name; names absent from ``df`` are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def assign_names(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Rename every column by position; the count must match."""
    names = list(names)
    if len(names) != len(df.columns):
        raise ValueError(f"expected {len(df.columns)} names, got {len(names)}")
    return df.toDF(*names)


def sanitized_names(names: Iterable[str], first: str | None = None) -> list[str]:
    """Header names made safe: non-word characters become ``_``, blanks ``_c<pos>``,
    and a name equal (ignoring case) to an earlier one gets ``_2``, ``_3``, ...

    Works on a header's names only (driver-side, never on data).
    """
    import regex

    out: list[str] = []
    taken: set[str] = set()
    for pos, raw in enumerate(names):
        if pos == 0 and first is not None:
            name = first
        elif raw is None or raw.strip() == "":
            name = f"_c{pos}"
        else:
            name = regex.sub(NAME_DISALLOWED, "_", raw)
        final = name
        k = 2
        while final.lower() in taken:
            final = f"{name}_{k}"
            k += 1
        taken.add(final.lower())
        out.append(final)
    return out


def sanitize_names(df: DataFrame, first: str | None = None) -> DataFrame:
    """Rename columns to their sanitized names (no data pass)."""
    return df.toDF(*sanitized_names(df.columns, first))


def cast_measures(df: DataFrame, key: str, measures: Iterable[str] | None = None) -> DataFrame:
    """Key first as a string, every measure as a double (unparsable text gives null)."""
    measures = [c for c in (measures or df.columns) if c != key]
    return df.select(F.col(key).cast("string").alias(key),
                     *[F.col(c).try_cast("double").alias(c) for c in measures])


def select_columns(df: DataFrame, include: Iterable[str] | None = None,
                   exclude: Iterable[str] = ()) -> DataFrame:
    cols = list(include) if include is not None else list(df.columns)
    drop = set(exclude)
    return df.select(*[c for c in cols if c not in drop])


def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    return df.where(F.col(key).isNotNull())


def fill_nulls(df: DataFrame, value=0, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace null and NaN in numeric columns (strings are left alone)."""
    cols = list(columns) if columns is not None else None
    return df.na.fill(value, cols) if cols is None or cols else df


def require_measures(measures: Iterable[str]) -> list[str]:
    measures = list(measures)
    if not measures:
        raise ValueError("at least one measure column is required")
    return measures


def measure_array(measures: Iterable[str]) -> Column:
    """The measures of a row as one array of doubles.

    Written as one text, since building hundreds of columns one by one takes seconds.
    """
    quoted = (c.replace("`", "``") for c in require_measures(measures))
    return F.expr("array(" + ", ".join(f"CAST(`{c}` AS DOUBLE)" for c in quoted) + ")")


def drop_all_zero_rows(df: DataFrame, measures: Iterable[str]) -> DataFrame:
    """Keep a row when any measure is non-zero (a row of 5 and -5 stays).

    Folds an array of the measures, which stays shallow for thousands of columns.
    """
    return df.where(F.exists(measure_array(measures), lambda v: v != 0))


def drop_missing(df: DataFrame, columns: Iterable[str], sentinels: Iterable[float] = ()) -> DataFrame:
    """Drop rows with null, NaN or a sentinel value in any of ``columns``."""
    cond = F.lit(True)
    sentinels = list(sentinels)
    for c in columns:
        col = F.col(c)
        keep = col.isNotNull()
        if dict(df.dtypes)[c] in ("double", "float"):
            keep = keep & ~F.isnan(col)
        if sentinels:
            keep = keep & ~col.isin(sentinels)
        cond = cond & keep
    return df.where(cond)


def deduplicate(df: DataFrame, keys: Iterable[str] | None = None,
                order_by: Iterable | None = None) -> DataFrame:
    """Drop exact copies, or keep the first row per key by ``order_by``.

    With keys, the winner per key is found by a ``min`` over a struct of the
    ordering columns and the row: a hash aggregate with map-side partial
    aggregation, so a hot key costs one partial row per partition rather
    than a sort of all its rows.
    """
    if keys is None:
        return df.dropDuplicates()
    keys = list(keys)
    order = list(order_by or [])
    return first_per_key(df, keys, order)


def first_per_key(df: DataFrame, keys: list[str], order: list, largest: bool = False) -> DataFrame:
    """One row per key: the smallest (or largest) by ``order`` columns, then the whole row."""
    others = [c for c in df.columns if c not in keys]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    packed = F.struct(*[oc.alias(f"__o{i}") for i, oc in enumerate(order_cols)],
                      F.struct(*[F.col(c) for c in others]).alias("__row"))
    agg = F.max(packed) if largest else F.min(packed)
    return df.groupBy(*keys).agg(agg.alias("__best")).select(
        *keys, *[F.col("__best.__row").getField(c).alias(c) for c in others]
    ).select(*df.columns)


def standardize_dates(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """Replace (or add as ``name``) a date parsed from mixed text forms; unreadable gives null."""
    from thermocline.functions.dates import parse_mixed_date

    return df.withColumn(name or column, parse_mixed_date(F.col(column)))


def standardize_units(df: DataFrame, value: str, unit: str, factors: DataFrame, name: str = "value_base",
                      with_offset: bool = True) -> DataFrame:
    """``value * scale (+ offset)`` from a unit table (``unit, scale, offset``); unknown units give null.

    Differences (anomalies) take the scale alone: ``with_offset=False``.
    """
    from thermocline.operators.joins import bounded_broadcast

    table = factors.select(F.col("unit").alias("__unit"), F.col("scale").alias("__scale"),
                           F.col("offset").alias("__offset"))
    joined = df.join(bounded_broadcast(table), F.col(unit) == F.col("__unit"), "left")
    converted = F.col(value) * F.col("__scale") + (F.col("__offset") if with_offset else F.lit(0.0))
    return joined.withColumn(name, converted).drop("__unit", "__scale", "__offset")
