"""A regression model of monthly temperature anomalies (degrees Celsius).

Features come only from time and the file's header: a level per series
file, a linear trend per file (file indicator times centred year), the
calendar month, and the title's surface (land, ocean, both, global).  The
model is Spark ML's linear regression, trained where the data lies.

The candidate is kept only if it beats the per-file mean on a hold-out of the
last training years; otherwise the per-file mean is used.  Test error of the
chosen predictor and of the per-file mean are stored next to the saved model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import Interaction, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.plans.series.jobs import anomalies_in_celsius, series_metadata
from thermocline.session import job_root, scratch_path
from thermocline.sources.tables import load_table

TRAIN_LAST_YEAR = 2015
TEST_YEARS = (2016, 2023)
VALIDATION_YEARS = 8


def model_rows(series_lines: DataFrame) -> DataFrame:
    """Rows with a calendar month and a Celsius value, plus header features."""
    rows = anomalies_in_celsius(series_lines).where(
        F.col("Month").between(1, 12) & F.col("anomaly_c").isNotNull())
    titles = series_metadata(series_lines).select(
        "source_file",
        F.when(F.col("title").startswith("Global "), F.lit("global"))
        .when(F.col("title").contains(" Land and Ocean "), F.lit("land_ocean"))
        .when(F.col("title").contains(" Land "), F.lit("land"))
        .when(F.col("title").contains(" Ocean "), F.lit("ocean"))
        .otherwise(F.lit("other")).alias("surface"))
    return rows.join(titles, on="source_file", how="left").withColumn(
        "year_c", (F.col("Year") - F.lit(2000)).cast("double"))


def build_regressor() -> Pipeline:
    stages = [
        StringIndexer(inputCol="source_file", outputCol="file_idx", handleInvalid="keep"),
        StringIndexer(inputCol="surface", outputCol="surface_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["file_idx", "surface_idx", "Month"],
                      outputCols=["file_vec", "surface_vec", "month_vec"], dropLast=False,
                      handleInvalid="keep"),
        Interaction(inputCols=["file_vec", "year_c"], outputCol="file_trend"),
        VectorAssembler(inputCols=["file_vec", "file_trend", "surface_vec", "month_vec", "year_c"],
                        outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="anomaly_c", predictionCol="prediction",
                         regParam=1e-4, elasticNetParam=0.0),
    ]
    return Pipeline(stages=stages)


def file_means(train: DataFrame) -> tuple[DataFrame, float]:
    overall = train.agg(F.avg("anomaly_c")).first()[0]
    return train.groupBy("source_file").agg(F.avg("anomaly_c").alias("baseline")), overall


def with_baseline(df: DataFrame, train: DataFrame) -> DataFrame:
    means, overall = file_means(train)
    return df.join(means, on="source_file", how="left").withColumn(
        "baseline", F.coalesce("baseline", F.lit(overall)))


def rmse(df: DataFrame, column: str) -> float:
    return df.agg(F.sqrt(F.avg((F.col(column) - F.col("anomaly_c")) ** 2))).first()[0]


def train_and_score(series_lines: DataFrame, model_path: str | None = None):
    """Fit, choose against the baseline on a hold-out, refit, and score the test years.

    Returns (predictions, metrics).
    """
    spark = series_lines.sparkSession
    parsed = scratch_path(spark, "model_rows")  # fitting and scoring read the rows many times
    model_rows(series_lines).withColumn("Month", F.col("Month").cast("double")).select(
        "source_file", "line_no", "Year", "Month", "anomaly_c", "surface", "year_c").write.parquet(parsed)
    rows = spark.read.parquet(parsed)
    train = rows.where(F.col("Year") <= TRAIN_LAST_YEAR)
    test = rows.where(F.col("Year").between(*TEST_YEARS))
    fit_part = train.where(F.col("Year") <= TRAIN_LAST_YEAR - VALIDATION_YEARS)
    hold_out = train.where(F.col("Year") > TRAIN_LAST_YEAR - VALIDATION_YEARS)
    use_model = False
    if fit_part.limit(1).count() and hold_out.limit(1).count():
        trial = build_regressor().fit(fit_part)
        scored = with_baseline(trial.transform(hold_out), fit_part)
        use_model = rmse(scored, "prediction") <= rmse(scored, "baseline")
    # The fitted model is saved even where the file means predict better.
    final = build_regressor().fit(train) if use_model or (model_path and not train.isEmpty()) else None
    scored = final.transform(test) if use_model else test.withColumn("prediction", F.lit(None).cast("double"))
    scored = with_baseline(scored, train)
    predicted = F.coalesce(F.col("prediction"), F.col("baseline")) if use_model else F.col("baseline")
    out = scored.select("source_file", "line_no", F.col("anomaly_c").alias("actual_c"),
                        predicted.alias("predicted_c"), "baseline")
    if final is not None and model_path:
        final.write().overwrite().save(model_path)
    metrics = out.agg(
        F.sqrt(F.avg((F.col("predicted_c") - F.col("actual_c")) ** 2)).alias("rmse_model"),
        F.sqrt(F.avg((F.col("baseline") - F.col("actual_c")) ** 2)).alias("rmse_baseline"),
        F.count(F.lit(1)).alias("test_rows"),
    ).withColumn("chosen", F.lit("linear_regression" if use_model else "file_mean"))
    return out.drop("baseline"), metrics


def train_anomaly_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save the model and its test error, and return test-year predictions."""
    root = job_root(spark, "train_anomaly_regressor")
    predictions, metrics = train_and_score(load_table(spark, data_dir, "series_lines"),
                                           f"{root}/models/anomaly_regressor")
    metrics.write.mode("overwrite").parquet(f"{root}/gold/anomaly_model_metrics")
    predictions.write.mode("overwrite").parquet(f"{root}/gold/anomaly_predictions")
    return spark.read.parquet(f"{root}/gold/anomaly_predictions")


def anomaly_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: test RMSE of the chosen predictor and of the per-file mean, the test rows and the choice."""
    _, metrics = train_and_score(load_table(spark, data_dir, "series_lines"))
    return metrics.select("chosen", "test_rows", "rmse_model", "rmse_baseline")
