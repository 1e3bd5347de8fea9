"""Two learning jobs over valid trips: a metered-fare model and an hourly demand forecast.

Both stay on Spark: the fare model is Spark ML's linear regression solved
with the normal equations (one distributed pass builds the small Gram
matrix), and the forecast is a grouped mean over a calendar grid of hours.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.plans.inputs import valid_trips

# Rate codes as meters report them: 1 standard, 2 airport flat fare, 3 and 4
# out-of-town, 5 negotiated, 6 group ride, 99 unknown. Anything else shares
# one extra group.
RATE_CODES = [1, 2, 3, 4, 5, 6, 99]

FARE_OUTPUT = ["pickup_ts", "dropoff_ts", "pickup_location_id", "dropoff_location_id", "rate_code_id",
               "trip_distance", "trip_duration_minutes", "fare_amount", "predicted_fare"]


def _fare_features(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Per rate code: an intercept, a per-mile and a per-minute term (rate code x metric).

    A missing distance contributes 0 miles plus its own indicator, so every
    row gets a prediction.
    """
    miles = F.coalesce(F.col("trip_distance"), F.lit(0.0))
    minutes = F.coalesce(F.col("trip_duration_minutes"), F.lit(0.0))
    known = F.col("rate_code_id").isin(*[float(r) for r in RATE_CODES])
    groups: list[tuple[str, Column]] = [(f"r{r}", F.col("rate_code_id") == float(r)) for r in RATE_CODES]
    groups.append(("rother", F.coalesce(~known, F.lit(True))))
    cols = {"miles_missing": F.col("trip_distance").isNull().cast("double")}
    for name, cond in groups:
        ind = F.coalesce(cond, F.lit(False)).cast("double")
        cols[f"{name}_base"] = ind
        cols[f"{name}_miles"] = ind * miles
        cols[f"{name}_minutes"] = ind * minutes
    return df.withColumns(cols), list(cols)


#: Predicted for every trip when there is no earlier fare to learn from.
DEFAULT_FARE = 15.0


def fare_estimate(valid: DataFrame, split_date: dt.date, end_date: dt.date) -> DataFrame:
    """Fit on valid trips before ``split_date``; predict trips from then to ``end_date``.

    Predictions are never NULL: without any known fare to learn from, each is DEFAULT_FARE.
    """
    featured, names = _fare_features(valid)
    assembled = VectorAssembler(inputCols=names, outputCol="features").transform(featured)
    train = assembled.filter(F.col("pickup_date") < F.lit(split_date)).filter("fare_amount IS NOT NULL AND NOT isnan(fare_amount)")
    test = assembled.filter(F.col("pickup_date").between(F.lit(split_date), F.lit(end_date)))
    if train.isEmpty():
        return test.withColumn("predicted_fare", F.lit(DEFAULT_FARE)).select(*FARE_OUTPUT)
    model = LinearRegression(featuresCol="features", labelCol="fare_amount", predictionCol="predicted_fare",
                             solver="normal", fitIntercept=False, regParam=1e-6).fit(train)
    return model.transform(test).select(*FARE_OUTPUT)


def fare_estimate_model(spark: SparkSession, folder: str) -> DataFrame:
    """Metered fare learned on valid trips before March 2024, predicted for March 2024."""
    return fare_estimate(valid_trips(spark, folder), dt.date(2024, 3, 1), dt.date(2024, 3, 31))


def _hour_grid(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """Every (pickup_date, pickup_hour) from ``first`` 00h to ``last`` 23h: a calendar, not data."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("pickup_date"))
    return days.select("pickup_date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("pickup_hour"))


def hourly_forecast(spark: SparkSession, valid: DataFrame, test_start: dt.date, test_end: dt.date,
                    weekly_weight: float = 0.9) -> DataFrame:
    """Forecast each test hour by the weighted mean count of the same weekday and hour in all earlier weeks.

    A week counts ``weekly_weight`` times as much as the one after it, so the
    recent past leads and stray trips from years ago hardly matter. Hours
    without trips count as 0 in every week that has trips at all.
    """
    counts = valid.groupBy("pickup_date", "pickup_hour").agg(F.count(F.lit(1)).alias("n"))
    age = F.floor(F.datediff(F.lit(test_start), "pickup_date") / 7 - F.lit(1e-9))
    train = (counts.filter(F.col("pickup_date") < F.lit(test_start))
             .withColumn("week", age).withColumn("weight", F.pow(F.lit(weekly_weight), F.col("week"))))
    weeks = train.select("week", "weight").distinct().agg(F.sum("weight").alias("weights"))
    profile = (train.groupBy(F.dayofweek("pickup_date").alias("dow"), "pickup_hour")
               .agg(F.sum(F.col("n") * F.col("weight")).alias("weighted"))
               .crossJoin(F.broadcast(weeks))  # one row
               .select("dow", "pickup_hour", (F.col("weighted") / F.col("weights")).alias("forecast_count")))
    test = (_hour_grid(spark, test_start, test_end)
            .join(counts, ["pickup_date", "pickup_hour"], "left")
            .withColumn("dow", F.dayofweek("pickup_date")))
    return (test.join(profile, ["dow", "pickup_hour"], "left")
            .select("pickup_date", "pickup_hour",
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("actual_count"),
                    F.greatest(F.coalesce("forecast_count", F.lit(0.0)), F.lit(0.0)).cast("double")
                    .alias("forecast_count"))
            .orderBy("pickup_date", "pickup_hour"))


def hourly_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly valid-trip counts for 2024-03-18 to 2024-03-31, forecast from the weeks before."""
    return hourly_forecast(spark, valid_trips(spark, folder), dt.date(2024, 3, 18), dt.date(2024, 3, 31))
