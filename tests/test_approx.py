"""Approximate feed reports checked against exact answers and their error bounds."""

from collections import defaultdict

from thermocline.plans.feed import jobs
from thermocline.plans.feed.statements import FEED_CTE


def test_reading_quantiles_within_rank_bounds(spark, data_dir, duck):
    got = {(r.station, r.variable): r for r in jobs.approx_reading_quantiles(spark, data_dir).collect()}
    rows = duck.sql("WITH" + FEED_CTE + " SELECT station, variable, value_base FROM clean").fetchall()
    groups = defaultdict(list)
    for station, variable, v in rows:
        groups[(station, variable)].append(v)
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        r = got[key]
        assert r.readings == n
        for q, p in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == p]
            assert ranks, (key, q, p)
            assert min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1, (key, q, p)


def test_distinct_stations_within_five_percent(spark, data_dir, duck):
    got = {r.country: r.stations_estimate for r in jobs.approx_distinct_stations_per_country(spark, data_dir).collect()}
    exact = dict(duck.sql("WITH" + FEED_CTE + """
        SELECT s.country, count(DISTINCT r.station) FROM readings r JOIN st s ON r.station = s.station
        WHERE s.country IS NOT NULL GROUP BY s.country""").fetchall())
    assert set(got) == set(exact)
    for country, n in exact.items():
        assert abs(got[country] - n) <= 0.05 * n, (country, got[country], n)


def test_top_stations_bounds(spark, data_dir, duck):
    got = jobs.approx_top_stations(spark, data_dir).collect()
    exact = dict(duck.sql("WITH" + FEED_CTE + " SELECT station, count(*) FROM dedup GROUP BY station").fetchall())
    total = sum(exact.values())
    ordered = sorted(exact.values(), reverse=True)
    c20 = ordered[19] if len(ordered) >= 20 else 0
    names = {r.station for r in got}
    assert len(got) == min(20, len(exact))
    assert sorted(r.rank for r in got) == list(range(1, len(got) + 1))
    for r in got:
        assert abs(r.readings_estimate - exact[r.station]) <= 0.001 * total
    for station, n in exact.items():
        if n > c20 + 0.002 * total:
            assert station in names
        if n < c20 - 0.002 * total:
            assert station not in names
