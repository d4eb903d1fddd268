"""Streaming jobs on a small made-up feed, restarted between landed files."""

import datetime as dt
import json
import os

UNITS = [("degC", "temperature", "degC", 1.0, 0.0), ("K", "temperature", "degC", 1.0, -273.15)]


def reading(rid, station, observed, value, unit="degC", qc="ok"):
    # Made-up station reading.
    return json.dumps({"reading_id": rid, "station": station, "observed_at": observed.strftime("%Y-%m-%dT%H:%M:%SZ"),
                       "variable": "air_temp", "value": value, "unit": unit, "qc": qc})


def batches():
    t0 = dt.datetime(2024, 1, 1, 0, 0)
    h = dt.timedelta(hours=1)
    m = dt.timedelta(minutes=1)
    first = [
        (0, 0, "WS-1", reading(1, "ws-1", t0 + 10 * m, 10.0), t0 + 11 * m),
        (0, 1, "WS-1", reading(2, "ws-1", t0 + 20 * m, 293.15, "K"), t0 + 21 * m),
        (1, 0, None, "{broken", t0 + 22 * m),
        (1, 1, "WS-2", reading(3, "WS-2", t0 + 30 * m, 99.0), t0 + 31 * m),
    ]
    second = [
        (0, 2, "WS-1", reading(1, "ws-1", t0 + 10 * m, 10.0), t0 + 2 * h),
        (0, 3, "WS-1", reading(4, "ws-1", t0 + 15 * m, 30.0), t0 + 3 * h),
        (1, 2, "WS-2", reading(5, "WS-2", t0 + 2 * h + 5 * m, 12.0), t0 + 2 * h + 6 * m),
    ]
    third = [
        (0, 4, "WS-1", reading(6, "ws-1", t0 + 5 * h, 40.0), t0 + 5 * h + m),
        (1, 3, "WS-2", "", t0 + 5 * h + 2 * m),
    ]
    return [first, second, third]


def test_indicator_windows_close_with_the_watermark(spark, tmp_path):
    from thermocline.streaming.indicators import start_indicator_sink, stream_indicators

    watch = tmp_path / "ind"
    watch.mkdir()
    t0 = dt.datetime(2024, 1, 1)
    # Made-up readings: two windows, then a jump that moves the watermark past both,
    # then a reading for the first window that is now behind the watermark.
    batches = [
        [("a", t0 + dt.timedelta(minutes=5), 1.0), ("a", t0 + dt.timedelta(minutes=50), 3.0)],
        [("a", t0 + dt.timedelta(hours=1, minutes=10), 10.0), ("a", t0 + dt.timedelta(hours=5), 7.0)],
        [("a", t0 + dt.timedelta(minutes=20), 100.0), ("a", t0 + dt.timedelta(hours=9), 1.0)],
    ]
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    schema = "station string, ts timestamp, v double"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(watch / f"b{i}"))
        for f in (watch / f"b{i}").glob("*.parquet"):
            os.utime(f, (1_700_000_000 + i, 1_700_000_000 + i))
    stream = (spark.readStream.schema(schema).option("recursiveFileLookup", "true")
              .option("maxFilesPerTrigger", 1).parquet(str(watch)))
    start_indicator_sink(stream_indicators(stream, "ts", "v", "1 hour", "1 hour", ("station",)), out, ckpt) \
        .awaitTermination()
    rows = spark.read.parquet(out).collect()
    starts = [r.window_start for r in rows]
    assert len(starts) == len(set(starts))
    # Final watermark is 08:00: windows ending by then are emitted, the 09:00 one stays open.
    assert sorted(starts) == [t0, t0 + dt.timedelta(hours=1), t0 + dt.timedelta(hours=5)]
    by_start = {r.window_start: r for r in rows}
    assert (by_start[t0 + dt.timedelta(hours=1)].readings, by_start[t0 + dt.timedelta(hours=1)].mean_value) == (1, 10.0)
    assert by_start[t0].readings in (2, 3)


def test_series_file_stream_ingests_each_file_once(spark, tmp_path):
    from tests.test_units import SERIES
    from thermocline.streaming.series_files import ingested_series, start_series_file_ingest

    watch, root, ckpt = tmp_path / "watch", str(tmp_path / "root"), str(tmp_path / "ckpt")
    (watch / "a").mkdir(parents=True)
    (watch / "a" / "s1.csv").write_text(SERIES + "\n", encoding="utf-8")
    start_series_file_ingest(spark, str(watch), root, ckpt).awaitTermination()
    (watch / "b").mkdir()
    (watch / "b" / "s2.csv").write_text(SERIES.replace("2001", "1999") + "\n", encoding="utf-8")
    start_series_file_ingest(spark, str(watch), root, ckpt).awaitTermination()
    start_series_file_ingest(spark, str(watch), root, ckpt).awaitTermination()
    rows = ingested_series(spark, root).collect()
    per_file = {}
    for r in rows:
        per_file.setdefault(r.source_file, []).append(r.line_no)
    assert {k: sorted(v) for k, v in per_file.items()} == {"a/s1.csv": list(range(6, 13)), "b/s2.csv": list(range(6, 13))}


def test_many_small_series_files_come_in_one_batch(spark, tmp_path):
    from tests.test_units import SERIES
    from thermocline.streaming.series_files import ingested_series, start_series_file_ingest

    watch, root = tmp_path / "watch", str(tmp_path / "root")
    watch.mkdir()
    for i in range(9):
        (watch / f"s{i}.csv").write_text(SERIES + "\n", encoding="utf-8")
    start_series_file_ingest(spark, str(watch), root, str(tmp_path / "ckpt")).awaitTermination()
    assert ingested_series(spark, root).select("source_file").distinct().count() == 9
    assert [x.name for x in (tmp_path / "root" / "silver" / "series_records").iterdir() if x.is_dir()] == ["batch=0"]
