"""Releases of the dashboard's tables become current whole or not at all."""

import pytest

from thermocline.plans.layers import release


def tables(spark, year: int) -> dict:
    """Made-up tables of one row each."""
    out = {name: spark.createDataFrame([tuple("a" if c != "year" else year for c in key)], ", ".join(f"{c} {'int' if c == 'year' else 'string'}" for c in key))
           for name, key in release.KEYS.items()}
    return out


def test_only_whole_and_sound_releases_become_current(spark, tmp_path):
    root = str(tmp_path)
    assert release.current_release(spark, root) is None
    release.publish(spark, root, tables(spark, 2000))
    twice = tables(spark, 2001)
    twice["emissions_by_sector"] = twice["emissions_by_sector"].unionByName(twice["emissions_by_sector"])
    strange = tables(spark, 2001) | {"year_dimension": spark.createDataFrame([(1999,)], "year int")}
    for faulty, message in ((twice, "emissions_by_sector holds 1 keys twice"), (strange, "1 facts have no row in year_dimension")):
        with pytest.raises(ValueError, match=message):
            release.publish(spark, root, faulty)
    with pytest.raises(Exception):  # a table is missing: the run stops half way
        release.publish(spark, root, dict(list(tables(spark, 2001).items())[:3]))
    assert release.current_release(spark, root)["regional_rollup"].first().year == 2000
    release.publish(spark, root, tables(spark, 2002))
    assert {t.first()["year"] for name, t in release.current_release(spark, root).items() if "year" in release.KEYS[name]} == {2002}
