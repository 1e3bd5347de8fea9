"""Trips that were probably reported twice with slightly different times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.functions.columns import round_half_up
from tablegate.plans.inputs import valid_trips
from tablegate.plans.trips import silver_sql

MOST_SECONDS = 120
MOST_HUNDREDTHS = 10
SAME = ["vendor_id", "pickup_location_id", "dropoff_location_id"]


def shifted_pairs(trips: DataFrame, seconds: int = MOST_SECONDS, hundredths: int = MOST_HUNDREDTHS) -> DataFrame:
    """Pairs of trips of one vendor between the same zones whose times and distance differ a little.

    Pickup and dropoff are each at most ``seconds`` apart, distances (rounded to
    hundredths of a mile) at most ``hundredths``; at least one time differs.
    Rows equal in all of these count as one trip. The first of a pair has the
    earlier pickup, then the earlier dropoff.

    Trips meet in cells of pickup time as long as the band, each looking into
    its own cell and the next: no zone's trips are all compared, and each pair
    is found once.
    """
    width = seconds * 1_000_000
    own = trips.select(*SAME, "pickup_ts", "dropoff_ts", "trip_distance").distinct().select(
        *SAME, F.unix_micros("pickup_ts").alias("pickup"), F.unix_micros("dropoff_ts").alias("dropoff"),
        "pickup_ts", "dropoff_ts", F.col("trip_distance").alias("distance"),
        F.round(round_half_up("trip_distance") * 100).cast("long").alias("hundredths")).withColumn(
            "cell", F.floor(F.col("pickup") / width)).where("hundredths IS NOT NULL")
    measured = ("pickup", "dropoff", "hundredths", "pickup_ts", "dropoff_ts", "distance")
    first = own.select(*SAME, F.explode(F.array("cell", F.col("cell") + 1)).alias("cell"), *(F.col(c).alias(f"first_{c}") for c in measured))
    second = own.select(*SAME, "cell", *(F.col(c).alias(f"second_{c}") for c in measured))
    later = F.col("second_pickup") - F.col("first_pickup")
    ends = F.col("second_dropoff") - F.col("first_dropoff")
    return (first.join(second, [*SAME, "cell"])
            .where(((later > 0) | ((later == 0) & (ends > 0))) & (later <= width) & (F.abs(ends) <= width)
                   & (F.abs(F.col("first_hundredths") - F.col("second_hundredths")) <= hundredths))
            .select(*SAME, *(f"{side}_{c}" for side in ("first", "second") for c in ("pickup_ts", "dropoff_ts", "distance"))))


def shifted_trip_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Valid trips that look like one trip reported twice with shifted times."""
    return shifted_pairs(valid_trips(spark, folder))


SHIFTED_TRIP_PAIRS_SQL = f"""
WITH {silver_sql()}, trips AS (
  SELECT DISTINCT vendor_id, pickup_location_id, dropoff_location_id, pickup_ts, dropoff_ts, trip_distance,
         CAST(round(CAST(trip_distance AS DECIMAL(38,8)), 2) * 100 AS BIGINT) AS hundredths
  FROM valid
)
SELECT a.vendor_id, a.pickup_location_id, a.dropoff_location_id, a.pickup_ts AS first_pickup_ts, a.dropoff_ts AS first_dropoff_ts,
       a.trip_distance AS first_distance, b.pickup_ts AS second_pickup_ts, b.dropoff_ts AS second_dropoff_ts, b.trip_distance AS second_distance
FROM trips a JOIN trips b
  ON a.vendor_id = b.vendor_id AND a.pickup_location_id = b.pickup_location_id AND a.dropoff_location_id = b.dropoff_location_id
 AND (a.pickup_ts, a.dropoff_ts) < (b.pickup_ts, b.dropoff_ts)
 AND b.pickup_ts - a.pickup_ts <= INTERVAL {MOST_SECONDS} SECOND
 AND abs(epoch_us(b.dropoff_ts) - epoch_us(a.dropoff_ts)) <= {MOST_SECONDS} * 1000000
 AND abs(a.hundredths - b.hundredths) <= {MOST_HUNDREDTHS}
"""
