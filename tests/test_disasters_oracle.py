"""Disaster reports against their SQL statements."""

import pytest

from thermocline.plans.disasters import episodes
from thermocline.plans.disasters import statements as sql
from tests.compare import assert_same_rows


def test_episodes_match_sql(spark, data_dir, odd_dir, duck, duck_odd):
    for folder, con in ((data_dir, duck), (odd_dir, duck_odd)):
        assert_same_rows(episodes.disaster_episodes(spark, folder), con, sql.DISASTER_EPISODES_SQL)
