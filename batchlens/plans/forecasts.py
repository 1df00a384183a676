"""Forecasts of the next day's mean temperature at every station.

Input: ``dated_readings``, reduced to daily means as in :mod:`batchlens.plans.dated`.
The model predicts how far a day departs from the usual temperature of its
station and calendar month, from the departures of the days before.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchlens.functions.dates import epoch_day
from batchlens.plans.dated import TABLE, daily_readings
from batchlens.session import fresh_dir, stored
from batchlens.sources.lines import read_table
from batchlens.sources.sinks import write_table

PREDICTIONS = "station string, obs_date date, daily_mean double, predicted double"
EARLIER_DAYS = {"day_before": 1, "week_before": 7, "month_before": 30}


def with_usual(daily: DataFrame, test_year: int) -> DataFrame:
    """``daily`` with the ``usual`` temperature of each day, and ``own_usual``, which is null where its station has none.

    The usual temperature is the mean of the station's days in the same
    calendar month of all years before ``test_year`` but the day's own, so days
    to learn from are treated like days to come. Other stations stand in where
    there is no such day.
    """
    dated = daily.withColumns({"year": F.year("obs_date"), "month": F.month("obs_date")})
    known = F.when(F.col("year") < test_year, F.col("daily_mean"))
    month, same_year = Window.partitionBy("station", "month"), Window.partitionBy("station", "month", "year")
    others = F.count(known).over(month) - F.count(known).over(same_year)
    own = F.when(others > 0, (F.coalesce(F.sum(known).over(month), F.lit(0.0)) - F.coalesce(F.sum(known).over(same_year), F.lit(0.0))) / others)
    earlier = dated.where(F.col("year") < test_year)
    by_month = {r["month"]: r["usual"] for r in earlier.groupBy("month").agg(F.avg("daily_mean").alias("usual")).collect()}
    anywhere = F.lit(sum(by_month.values()) / len(by_month))
    for number, usual in by_month.items():
        anywhere = F.when(F.col("month") == number, F.lit(usual)).otherwise(anywhere)
    return dated.withColumn("own_usual", own).withColumn("usual", F.coalesce("own_usual", anywhere))


def with_earlier_departures(days: DataFrame) -> DataFrame:
    """``days`` with the mean departure from the usual temperature over the day, week and month before; 0 where nothing is known."""
    dated = days.withColumns({"departure": F.col("daily_mean") - F.col("usual"), "_day": epoch_day(F.col("obs_date"))})
    by_day = Window.partitionBy("station").orderBy("_day")
    means = {name: F.coalesce(F.avg("departure").over(by_day.rangeBetween(-n, -1)), F.lit(0.0)) for name, n in EARLIER_DAYS.items()}
    return dated.withColumns(means).drop("_day")


def write_forecasts(lines: DataFrame, model_path: str, predictions_path: str, errors_path: str) -> DataFrame:
    """Learn from all years before the latest, forecast each day of that year, and return the written predictions.

    A prediction uses readings of earlier dates only. The errors have a row for
    each station: its forecast days with a usual temperature of their own, and
    the root mean squared error of the predictions and of the usual temperature
    over these days. Without earlier years there is no model and no prediction.
    """
    spark = lines.sparkSession
    daily = stored(daily_readings(lines).select("station", "obs_date", "daily_mean"), "daily-means")
    first, last = daily.agg(F.year(F.min("obs_date")), F.year(F.max("obs_date"))).first()
    if first == last:
        write_table(spark.createDataFrame([], PREDICTIONS), predictions_path)
        return spark.read.schema(PREDICTIONS).parquet(predictions_path)
    days = stored(with_earlier_departures(with_usual(daily, last)), "temperature-departures")
    stages = [
        VectorAssembler(inputCols=list(EARLIER_DAYS), outputCol="inputs"),
        LinearRegression(featuresCol="inputs", labelCol="departure", predictionCol="expected", solver="normal", regParam=0.01),
    ]
    model = Pipeline(stages=stages).fit(days.where(F.col("year") < last))
    model.write().overwrite().save(model_path)
    forecast = model.transform(days.where(F.col("year") == last)).withColumn("predicted", F.col("usual") + F.col("expected"))
    tested = forecast.where("own_usual is not null").groupBy("station").agg(
        F.count(F.lit(1)).alias("days"),
        F.sqrt(F.avg((F.col("daily_mean") - F.col("predicted")) ** 2)).alias("error"),
        F.sqrt(F.avg((F.col("daily_mean") - F.col("own_usual")) ** 2)).alias("usual_error"),
    )
    write_table(tested, errors_path)
    write_table(forecast.select("station", "obs_date", "daily_mean", "predicted"), predictions_path)
    return spark.read.schema(PREDICTIONS).parquet(predictions_path)


def forecast_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station's mean temperature one day ahead over the latest year, with a model of the years before."""
    folder = fresh_dir(spark, "temperature-forecasts")
    return write_forecasts(read_table(spark, data_dir, TABLE), f"{folder}/model", f"{folder}/predictions", f"{folder}/errors")
