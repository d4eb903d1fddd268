"""Nearest places against a comparison of all pairs."""

import math
import random

import pytest

from thermocline.operators import neighbours


def angle(a, b) -> float:
    (lat, lon), (lat2, lon2) = (map(math.radians, x) for x in (a, b))
    return math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2


@pytest.mark.parametrize("per_cube", [64, 3])
def test_nearest_places_equal_all_pairs(spark, monkeypatch, per_cube):
    monkeypatch.setattr(neighbours, "PLACES_PER_CUBE", per_cube)
    draw = random.Random(4)
    places = {f"p{i:03}": (draw.uniform(-90, 90), draw.uniform(-180, 180)) for i in range(60)}
    places |= {f"date-line{i}": (i / 10, 179.95 if i % 2 else -179.95) for i in range(12)}  # neighbours across longitude 180
    places |= {f"pole{i}": (89.9, 45.0 * i) for i in range(8)} | {f"crowd{i}": (50 + i / 1e4, 8.0) for i in range(20)} | {"same1": (10.0, 10.0), "same2": (10.0, 10.0)}
    rows = neighbours.nearest_places(spark.createDataFrame([(k, *v) for k, v in places.items()], "place string, latitude double, longitude double"), 5).collect()
    found = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        found.setdefault(r.place, []).append(r.neighbour)
    for name, at in places.items():
        others = sorted((round(angle(at, x), 18), k) for k, x in places.items() if k != name)
        assert [round(angle(at, places[x]), 15) for x in found[name]] == [round(d, 15) for d, _ in others[:5]], name


def test_fewer_places_than_wanted(spark):
    rows = neighbours.nearest_places(spark.createDataFrame([("a", 0.0, 0.0), ("b", 0.0, 180.0)], "place string, latitude double, longitude double"), 5).collect()
    assert sorted(map(tuple, rows)) == [("a", "b", 1), ("b", "a", 1)]
    assert neighbours.nearest_places(spark.createDataFrame([], "place string, latitude double, longitude double"), 5).count() == 0
