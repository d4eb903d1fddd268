"""The years in which a series' warming or cooling trend changed.

Each series of yearly means is cut into segments with a straight line each.  Of all
possible cuts, those with the least total error are found by dynamic programming: the
best cut up to a year extends the best cut up to an earlier one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from thermocline.plans.series.jobs import yearly_mean_anomaly

SHORTEST = 10  # points of a segment
PENALTY = 3.0  # of a further segment, in variances of the noise times ln(points)
SAME = 1e-9  # errors that differ by less, relative to the whole spread, are equal


class Lines:
    """Least-squares lines through any consecutive points, from running sums."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        x, y = x - x.mean(), y - y.mean()
        self.sums = np.concatenate([np.zeros((5, 1)), np.cumsum([x, y, x * x, x * y, y * y], axis=1)], axis=1)

    def moments(self, start, end):
        x, y, xx, xy, yy = self.sums[:, end, None] - self.sums[:, np.atleast_1d(start)]
        n = end - np.atleast_1d(start)
        return xx - x * x / n, xy - x * y / n, yy - y * y / n

    def errors(self, start, end) -> np.ndarray:
        """The sum of squared residuals of the points from each ``start`` up to ``end``."""
        xx, xy, yy = self.moments(start, end)
        return np.maximum(yy - np.divide(xy * xy, xx, out=np.zeros_like(xx), where=xx > 0), 0)

    def slope(self, start: int, end: int) -> float | None:
        xx, xy, _ = self.moments(start, end)
        return float(xy[0] / xx[0]) if end - start > 1 else None


def best_cuts(x: np.ndarray, y: np.ndarray, shortest: int = SHORTEST, penalty: float = PENALTY) -> list[int]:
    """Where the segments after the first begin, for points in order of ``x``.

    Equal errors go to fewer segments, then to the earliest cuts.
    """
    n = len(y)
    if n < 2 * shortest or y.min() == y.max():
        return []
    lines, price = Lines(x, y), penalty * np.log(n) * np.mean(np.diff(y) ** 2) / 2
    same = SAME * float(np.sum((y - y.mean()) ** 2))
    total, cuts = np.full(n + 1, np.inf), {0: []}
    total[0] = 0
    # A start that already costs more than a cut at some end can't win once a segment fits behind that end.
    useful_until = np.full(n + 1, n + 1)
    for end in range(shortest, n + 1):
        starts = np.arange(end - shortest + 1)
        starts = starts[np.isfinite(total[starts]) & (useful_until[starts] > end)]
        own = total[starts] + lines.errors(starts, end)
        least = own.min() + price
        chosen = min((int(s) for s in starts[own + price <= least + same]), key=lambda s: (len(cuts[s]), cuts[s] + [s]))
        total[end], cuts[end] = least, cuts[chosen] + [chosen] * (chosen > 0)
        beaten = starts[own > least + same]
        useful_until[beaten] = np.minimum(useful_until[beaten], end + shortest)
    return cuts[n]


def trend_segments(yearly: DataFrame) -> DataFrame:
    """One row per segment of every file's yearly means.

    A file is one task's work: it has one point a year, however many records it holds.
    """

    def cut(points: pd.DataFrame) -> pd.DataFrame:
        points = points.sort_values("Year")
        x, y = points["Year"].to_numpy(float), points["mean_anomaly"].to_numpy(float)
        borders, lines = [0, *best_cuts(x, y), len(x)], Lines(x, y)
        rows = [(points["source_file"].iloc[0], int(x[a]), int(x[b - 1]), b - a, None if (s := lines.slope(a, b)) is None else 10 * s)
                for a, b in zip(borders, borders[1:])]
        return pd.DataFrame(rows, columns=["source_file", "first_year", "last_year", "years", "slope_per_decade"])

    return yearly.select("source_file", "Year", "mean_anomaly").groupBy("source_file").applyInPandas(
        cut, "source_file string, first_year int, last_year int, years bigint, slope_per_decade double")


def anomaly_trend_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every file's periods of steady warming or cooling, with the trend in each."""
    return trend_segments(yearly_mean_anomaly(spark, data_dir))
