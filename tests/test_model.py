"""The anomaly regressor: test error no worse than the per-file mean baseline."""

import math

from pyspark.sql import functions as F

from thermocline.plans.series.model import model_rows, train_and_score, train_anomaly_regressor
from thermocline.session import lake_root
from thermocline.sources.tables import load_table


def test_beats_file_mean_baseline(spark, data_dir, tmp_path):
    spark.conf.set("thermocline.lake.root", str(tmp_path / "lake"))
    try:
        pred = train_anomaly_regressor(spark, data_dir)
        metrics = spark.read.parquet(f"{lake_root(spark)}/gold/anomaly_model_metrics").first()
    finally:
        spark.conf.unset("thermocline.lake.root")
    rows = model_rows(load_table(spark, data_dir, "series_lines"))
    train = rows.where(F.col("Year") <= 2015)
    means = {r.source_file: r.m for r in train.groupBy("source_file").agg(F.avg("anomaly_c").alias("m")).collect()}
    overall = train.agg(F.avg("anomaly_c")).first()[0]
    got = pred.collect()
    expected_rows = rows.where(F.col("Year").between(2016, 2023)).count()
    assert len(got) == expected_rows > 0
    model_sse = sum((r.predicted_c - r.actual_c) ** 2 for r in got)
    base_sse = sum((means.get(r.source_file, overall) - r.actual_c) ** 2 for r in got)
    assert math.sqrt(model_sse / len(got)) <= math.sqrt(base_sse / len(got)) + 1e-12
    assert metrics.test_rows == len(got)


def test_report_compares_with_baseline(spark, data_dir):
    from thermocline.plans.series.model import anomaly_model_report

    row = anomaly_model_report(spark, data_dir).first()
    assert row.test_rows > 0
    assert row.rmse_model <= row.rmse_baseline


def test_series_are_parsed_once(spark, data_dir):
    _, metrics = train_and_score(load_table(spark, data_dir, "series_lines"))
    assert all("/model_rows-" in f for f in metrics.inputFiles())
