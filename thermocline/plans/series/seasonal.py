"""Monthly forecasts from a series' level, trend and season.

Exponential smoothing follows a series month by month.  Many settings run side by side,
and every twelve months each forecasts the year ahead.  A forecast is made by the setting
that did best in the years before it, a straight line through all points being one of them.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.plans.series.jobs import anomalies_in_celsius
from thermocline.session import job_root
from thermocline.sources.layers import read_table, write_table
from thermocline.sources.tables import load_table

AHEAD = 12
ORIGINS = 6  # a year apart, up to the last month
FEWEST_POINTS = 36
BACKTESTS = 20  # years on which settings are compared, at most

# How fast level, trend and season follow the series.  The trend fades by a fiftieth a month.
SETTINGS = np.array(list(product((0.02, 0.05, 0.1, 0.2, 0.4), (0.0, 0.02, 0.1), (0.0, 0.05, 0.15))))
FADING = 0.98

MODELS = ("source_file string, origin_month int, level_rate double, trend_rate double, season_rate double, level double, trend double, "
          "season array<double>, backtest_rmse double, line_backtest_rmse double, predicted array<double>, line array<double>")


def line_ahead(months: np.ndarray, values: np.ndarray, last: int) -> np.ndarray:
    """The least-squares line through all points, in the months after ``last``."""
    x = months - months.mean()
    slope = (x * values).sum() / max((x * x).sum(), 1e-300)
    return values.mean() + slope * (np.arange(last + 1, last + AHEAD + 1) - months.mean())


def fitted(months: np.ndarray, values: np.ndarray) -> list[tuple]:
    """A model per origin, for points in order of their month; see :data:`MODELS` for the fields after the file."""
    first, last = int(months[0]), int(months[-1])
    series = np.full(last - first + 1 + AHEAD, np.nan)
    series[months - first] = values
    alpha, beta, gamma = SETTINGS.T
    start = series[:AHEAD]
    level, trend, season = np.full(len(SETTINGS), np.nanmean(start)), np.zeros(len(SETTINGS)), np.zeros((12, len(SETTINGS)))
    fade = np.cumsum(FADING ** np.arange(1, AHEAD + 1))[:, None]
    errors, counts, out = [], [], []
    for at in range(last - first + 1):
        level, trend = level + FADING * trend, FADING * trend
        if not np.isnan(series[at]):
            missed = series[at] - level - season[at % 12]
            level, trend = level + alpha * missed, trend + alpha * beta * missed
            season[at % 12] += gamma * (1 - alpha) * missed
        left = last - first - at
        known = int(np.searchsorted(months, first + at, "right"))
        if left % 12 or known < FEWEST_POINTS:
            continue
        turned = np.arange(at + 1, at + AHEAD + 1) % 12
        line = line_ahead(months[:known], values[:known], first + at)
        forecasts = np.column_stack([line, level + trend * fade + season[turned]])
        if left < 12 * ORIGINS:
            past, n = np.sum(errors[-BACKTESTS:], axis=0), sum(counts[-BACKTESTS:])
            best = int(np.argmin(past)) if n else 0
            rmse = [float(np.sqrt(past[i] / n)) if n else None for i in (best, 0)]
            own = best - 1
            state = (*map(float, SETTINGS[own]), float(level[own]), float(trend[own]), season[(np.arange(12) - first) % 12, own].tolist()) if best else (None,) * 6
            out.append((first + at, *state, *rmse, forecasts[:, best].tolist(), line.tolist()))
        actual = series[at + 1:at + AHEAD + 1]
        seen = ~np.isnan(actual)
        errors.append(((forecasts[seen] - actual[seen, None]) ** 2).sum(0))
        counts.append(int(seen.sum()))
    return out


def monthly_points(lines: DataFrame) -> DataFrame:
    """One value in degrees Celsius per file and ``month``, counted from year 0: its first record."""
    return anomalies_in_celsius(lines).where(F.col("Month").between(1, 12) & F.col("anomaly_c").isNotNull()).groupBy(
        "source_file", (F.col("Year") * 12 + F.col("Month") - 1).alias("month")).agg(F.min_by("anomaly_c", "line_no").alias("anomaly_c"))


def forecast_models(points: DataFrame) -> DataFrame:
    """The chosen model of every file and origin, with its forecast and the straight line's.

    A file is one task's work: it has at most twelve points a year.
    """

    def fit(file: pd.DataFrame) -> pd.DataFrame:
        file = file.sort_values("month")
        rows = fitted(file["month"].to_numpy(np.int64), file["anomaly_c"].to_numpy(float))
        return pd.DataFrame([(file["source_file"].iloc[0], *r) for r in rows], columns=[x.split()[0] for x in MODELS.split(", ")])

    return points.groupBy("source_file").applyInPandas(fit, MODELS)


def forecasts(models: DataFrame, points: DataFrame) -> DataFrame:
    """The twelve months after each origin, as predicted, by the line alone, and as they were where that is known."""
    ahead = models.select("source_file", "origin_month", F.posexplode(F.arrays_zip("predicted", "line")).alias("step", "by")).select(
        "source_file", "origin_month", (F.col("origin_month") + F.col("step") + 1).alias("month"), F.col("by.predicted").alias("predicted_c"), F.col("by.line").alias("line_c"))
    return ahead.join(points.withColumnRenamed("anomaly_c", "actual_c"), ["source_file", "month"], "left")


def forecast_monthly_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every file's next twelve months, and past years as they could have been forecast.

    Stores the models, the forecasts, and each file's error on past years next to the straight line's.
    """
    root = job_root(spark, "forecast_monthly_anomaly")
    write_table(monthly_points(load_table(spark, data_dir, "series_lines")), root, "silver", "monthly_anomalies")
    points = read_table(spark, root, "silver", "monthly_anomalies")
    write_table(forecast_models(points), root, "gold", "monthly_forecast_models")

    def period(month: str) -> F.Column:
        return (F.floor(F.col(month) / 12) * 100 + F.col(month) % 12 + 1).cast("int")

    rows = forecasts(read_table(spark, root, "gold", "monthly_forecast_models"), points)
    write_table(rows.select("source_file", period("origin_month").alias("origin"), period("month").alias("period"), "predicted_c", "actual_c", "line_c"),
                root, "gold", "monthly_forecasts")
    stored = read_table(spark, root, "gold", "monthly_forecasts")
    write_table(forecast_errors(stored), root, "gold", "monthly_forecast_errors")
    return stored.drop("line_c")


def forecast_errors(rows: DataFrame) -> DataFrame:
    """Per file the root mean squared error of its forecasts and of the straight line."""
    error = {name: F.sqrt(F.avg((F.col(column) - F.col("actual_c")) ** 2)) for name, column in (("rmse", "predicted_c"), ("line_rmse", "line_c"))}
    return rows.where("actual_c is not null").groupBy("source_file").agg(F.count(F.lit(1)).alias("months"), *(e.alias(name) for name, e in error.items()))
