"""What counts as one JSON object, on payloads made up for the test."""

import datetime as dt

import pytest

from thermocline.plans.feed.jobs import classify_messages

GOOD = '{"reading_id": 1, "station": "ws-1", "observed_at": "2024-01-01T00:00:00Z", "variable": "air_temp", "value": 1.5, "unit": "degC", "qc": "ok"}'

CASES = {
    GOOD: None,
    f" {GOOD} ": None,
    f"{GOOD} and more": "malformed",
    f"{GOOD}{GOOD}": "malformed",
    f"{GOOD},{GOOD}": "malformed",
    f"[{GOOD}]": "malformed",
    GOOD.replace('"', "'"): "malformed",
    GOOD.replace("1.5", "NaN"): "malformed",
    GOOD[:40]: "malformed",
    "  ": "empty",
}


@pytest.mark.parametrize("payload", CASES)
def test_only_one_object_is_valid(spark, payload):
    feed = spark.createDataFrame([(0, 0, dt.datetime(2024, 1, 1), payload)], "partition int, msg_offset bigint, broker_ts timestamp, payload string")
    assert [r.reason for r in classify_messages(feed).collect()] == [CASES[payload]]
