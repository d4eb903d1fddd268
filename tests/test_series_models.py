"""Breaks in trends against all possible cuts, and seasonal forecasts against a straight line."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from thermocline.plans.series import breaks, seasonal


def residuals(x, y) -> float:
    return float(((y - np.polyval(np.polyfit(x, y, 1), x)) ** 2).sum())


@pytest.mark.parametrize("seed", range(8))
def test_breaks_have_the_least_error_of_all_cuts(seed):
    draw, n, shortest = np.random.default_rng(seed), 17, 3
    x = np.sort(draw.choice(np.arange(1900, 1930), n, replace=False)).astype(float)
    y = np.abs(x - 1912) * draw.normal() + 5 * (x > 1920) + draw.normal(size=n) * 0.5 * (seed % 4)
    price = 3 * np.log(n) * np.mean(np.diff(y) ** 2) / 2
    every = [cuts for k in range(n // shortest) for cuts in combinations(range(shortest, n - shortest + 1), k)
             if all(b - a >= shortest for a, b in zip((0, *cuts), (*cuts, n)))]
    costs = {cuts: sum(residuals(x[a:b], y[a:b]) + price for a, b in zip((0, *cuts), (*cuts, n))) for cuts in every}
    assert costs[tuple(breaks.best_cuts(x, y, shortest))] == pytest.approx(min(costs.values()), rel=1e-6)


def test_segments_of_short_level_and_broken_series(spark):
    years = range(1950, 2010)
    rows = [("short", y, float(y % 3)) for y in range(2000, 2019)] + [("level", y, 1.0) for y in years] + [("one", 2000, 3.0)]
    rows += [("broken", y, 0.0 if y < 1980 else (y - 1980) * 0.5) for y in years]
    found = breaks.trend_segments(spark.createDataFrame(rows, "source_file string, Year int, mean_anomaly double")).orderBy("source_file", "first_year").collect()
    assert [tuple(r)[:4] for r in found if r.source_file != "broken"] == [("level", 1950, 2009, 60), ("one", 2000, 2000, 1), ("short", 2000, 2018, 19)]
    assert found[-2].slope_per_decade is None or found[-2].source_file != "one"
    broken = [r for r in found if r.source_file == "broken"]
    assert [r.first_year for r in broken] in ([1950, 1980], [1950, 1981]) and broken[1].slope_per_decade == pytest.approx(5)


def test_forecasts_follow_the_season_and_never_look_ahead():
    months = np.arange(1990 * 12, 2010 * 12)
    values = np.sin(months * np.pi / 6) + np.random.default_rng(0).normal(size=len(months)) * 0.1
    whole, earlier = seasonal.fitted(months, values), seasonal.fitted(months[:-24], values[:-24])
    assert [r[0] for r in whole] == [months[-1] - 12 * i for i in range(5, -1, -1)]
    assert [r for r in whole if r[0] <= months[-25]] == earlier[2:]
    truth = np.sin(np.arange(months[-1] + 1, months[-1] + 13) * np.pi / 6)
    assert np.abs(np.array(whole[-1][-2]) - truth).max() < 0.3 < np.abs(np.array(whole[-1][-1]) - truth).max()


def test_series_with_gaps_and_too_few_points():
    months = np.arange(24000, 24200)
    kept = np.array([m for m in months if m % 7 and not 24060 <= m < 24100])
    rows = seasonal.fitted(kept, np.cos(kept / 5.0))
    assert len(rows) == 6 and all(np.isfinite(r[-2]).all() and len(r[-2]) == 12 for r in rows)
    assert seasonal.fitted(months[:35], np.ones(35)) == [] and len(seasonal.fitted(months[:36], np.ones(36))) == 1


def test_forecast_beats_the_straight_line(spark, data_dir):
    rows = seasonal.forecast_monthly_anomaly(spark, data_dir)
    assert rows.where("predicted_c is null or isnan(predicted_c)").count() == 0
    assert rows.groupBy("source_file", "origin", "period").count().where("count > 1").count() == 0
    folder = rows.inputFiles()[0].rsplit("/", 2)[0]
    errors = spark.read.parquet(f"{folder}/monthly_forecast_errors").agg(
        F.sum(F.col("months") * F.col("rmse") ** 2), F.sum(F.col("months") * F.col("line_rmse") ** 2)).first()
    assert errors[0] <= errors[1]
