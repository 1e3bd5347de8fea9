"""Gold KPI tables over valid silver trips.

* ``daily_revenue``: per pickup day, trip count, revenue, mean amount and
  mean distance.
* ``hourly_demand``: per pickup day and hour, trip count, revenue, mean
  duration and unweighted mean of per-trip speeds.
* ``revenue_efficiency``: per pickup day, rounded sums of revenue, miles and
  minutes and the two ratios taken from those rounded sums.

All three can be produced from one hourly partial aggregate
(:func:`hourly_partials`), so building gold costs one scan of silver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.functions.columns import round_half_up
from tablegate.operators import kpi
from tablegate.plans.inputs import valid_trips
from tablegate.plans.trips import round_sql, silver_sql

DAY = ["pickup_date"]
DAY_HOUR = ["pickup_date", "pickup_hour"]

DAILY_REVENUE = [
    kpi.count("trip_count"),
    kpi.total("total_revenue", "total_amount"),
    kpi.mean("avg_total_amount", "total_amount"),
    kpi.mean("avg_trip_distance", "trip_distance"),
]

HOURLY_DEMAND = [
    kpi.count("trip_count"),
    kpi.total("total_revenue", "total_amount"),
    kpi.mean("avg_duration_minutes", "trip_duration_minutes"),
    kpi.mean("avg_speed_mph", "avg_speed_mph"),
]

REVENUE_EFFICIENCY = [
    kpi.count("trip_count"),
    kpi.total("total_revenue", "total_amount"),
    kpi.total("total_miles", "trip_distance"),
    kpi.total("total_minutes", "trip_duration_minutes"),
    kpi.ratio("revenue_per_mile", "total_revenue", "total_miles"),
    kpi.ratio("revenue_per_hour", "total_revenue", "total_minutes", scale=60.0),
]

# Stored gold tables: name -> (keys, measures).
GOLD_TABLES = {
    "daily_revenue": (DAY, DAILY_REVENUE),
    "hourly_demand": (DAY_HOUR, HOURLY_DEMAND),
    "revenue_efficiency": (DAY, REVENUE_EFFICIENCY),
}

ALL_VALUE_COLUMNS = []
for _keys, _measures in GOLD_TABLES.values():
    for _c in kpi.value_columns(_measures):
        if _c not in ALL_VALUE_COLUMNS:
            ALL_VALUE_COLUMNS.append(_c)


def daily_revenue(valid: DataFrame) -> DataFrame:
    """Daily revenue KPIs over valid trips, ordered by day."""
    return kpi.kpi_table(valid, DAY, DAILY_REVENUE)


def hourly_demand(valid: DataFrame) -> DataFrame:
    """Hourly demand KPIs over valid trips, ordered by day and hour."""
    return kpi.kpi_table(valid, DAY_HOUR, HOURLY_DEMAND)


def revenue_efficiency(valid: DataFrame) -> DataFrame:
    """Daily revenue per mile and per hour from rounded sums, ordered by day."""
    return kpi.kpi_table(valid, DAY, REVENUE_EFFICIENCY)


def hourly_partials(valid: DataFrame) -> DataFrame:
    """Exact per-hour sums and counts that every gold table can be rolled up from."""
    return kpi.partials(valid, DAY_HOUR, ALL_VALUE_COLUMNS)


def gold_from_partials(parts: DataFrame) -> dict[str, DataFrame]:
    """The three gold tables from :func:`hourly_partials`, each ordered by its keys."""
    return {name: kpi.kpi_from_partials(parts, DAY_HOUR, keys, measures)
            for name, (keys, measures) in GOLD_TABLES.items()}


# ---------------------------------------------------------------------------
# Jobs over a folder of raw tables. Each reads trip_records and returns the
# KPI table; nothing is stored.

def daily_revenue_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue KPIs over valid trips, one row per pickup day."""
    return daily_revenue(valid_trips(spark, folder))


def hourly_demand_report(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly trips, revenue, mean duration and mean speed over valid trips."""
    return hourly_demand(valid_trips(spark, folder))


def revenue_efficiency_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue per mile and per hour from rounded daily sums."""
    return revenue_efficiency(valid_trips(spark, folder))


# The same tables stated in DuckDB SQL over the raw ``trip_records`` view.
DAILY_REVENUE_SQL = f"""
WITH {silver_sql()}
SELECT pickup_date, CAST(count(*) AS BIGINT) AS trip_count,
       {round_sql("sum(total_amount)")} AS total_revenue,
       {round_sql("avg(total_amount)")} AS avg_total_amount,
       {round_sql("avg(trip_distance)")} AS avg_trip_distance
FROM valid GROUP BY pickup_date ORDER BY pickup_date
"""

HOURLY_DEMAND_SQL = f"""
WITH {silver_sql()}
SELECT pickup_date, pickup_hour, CAST(count(*) AS BIGINT) AS trip_count,
       {round_sql("sum(total_amount)")} AS total_revenue,
       {round_sql("avg(trip_duration_minutes)")} AS avg_duration_minutes,
       {round_sql("avg(avg_speed_mph)")} AS avg_speed_mph
FROM valid GROUP BY pickup_date, pickup_hour ORDER BY pickup_date, pickup_hour
"""

REVENUE_EFFICIENCY_SQL = f"""
WITH {silver_sql()}, sums AS (
  SELECT pickup_date, CAST(count(*) AS BIGINT) AS trip_count,
         {round_sql("sum(total_amount)")} AS total_revenue,
         {round_sql("sum(trip_distance)")} AS total_miles,
         {round_sql("sum(trip_duration_minutes)")} AS total_minutes
  FROM valid GROUP BY pickup_date
)
SELECT *, {round_sql("total_revenue / nullif(total_miles, 0)")} AS revenue_per_mile,
       {round_sql("total_revenue / nullif(total_minutes / 60e0, 0)")} AS revenue_per_hour
FROM sums ORDER BY pickup_date
"""


def revenue_trend_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and revenue of the seven days up to each day, against the seven days before those.

    Each day's totals are added to the fourteen days that they count for, so
    days without trips need no rows of their own.
    """
    days = valid_trips(spark, folder).groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
    ahead = days.select("trips", "revenue", F.posexplode(
        F.sequence("pickup_date", F.date_add("pickup_date", 13))).alias("age", "pickup_date"))
    recent = F.col("age") < 7
    sums = ahead.groupBy("pickup_date").agg(
        F.min("age").alias("youngest"), F.sum(F.when(recent, F.col("trips"))).alias("trips_7d"),
        round_half_up(F.sum(F.when(recent, F.col("revenue")))).alias("revenue_7d"),
        round_half_up(F.coalesce(F.sum(F.when(~recent, F.col("revenue"))), F.lit(0.0))).alias("prior_revenue_7d"))
    prior = F.col("prior_revenue_7d")
    return (sums.where("youngest = 0").drop("youngest")
            .withColumn("revenue_change", F.when(prior != 0, (F.col("revenue_7d") - prior) / prior))
            .orderBy("pickup_date"))


REVENUE_TREND_WEEKLY_SQL = f"""
WITH {silver_sql()}, days AS (
  SELECT pickup_date, count(*) AS trips, sum(total_amount) AS revenue FROM valid GROUP BY 1
), weeks AS (
  SELECT pickup_date,
         CAST(sum(trips) OVER (ORDER BY pickup_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS trips_7d,
         {round_sql("sum(revenue) OVER (ORDER BY pickup_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)")} AS now,
         {round_sql("coalesce(sum(revenue) OVER (ORDER BY pickup_date RANGE BETWEEN INTERVAL 13 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING), 0)")} AS prior
  FROM days
)
SELECT pickup_date, trips_7d, now AS revenue_7d, prior AS prior_revenue_7d,
       CASE WHEN prior <> 0 THEN (now - prior) / prior END AS revenue_change
FROM weeks ORDER BY 1
"""


# Dimension -> flag of the rows that cover all its values.
TOTAL_LEVELS = {"pickup_date": "all_dates", "vendor_id": "all_vendors", "payment_type": "all_payment_types"}


def revenue_totals_all_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and revenue by day, vendor and payment type, with every subtotal and the grand total."""
    measures = DAILY_REVENUE[:3]
    parts = kpi.partials(valid_trips(spark, folder), list(TOTAL_LEVELS), ["total_amount"])
    return kpi.finish(kpi.all_levels(parts, TOTAL_LEVELS, ["total_amount"]), [*TOTAL_LEVELS.values(), *TOTAL_LEVELS], measures)


REVENUE_TOTALS_ALL_LEVELS_SQL = f"""
WITH {silver_sql()}
SELECT grouping(pickup_date) = 1 AS all_dates, grouping(vendor_id) = 1 AS all_vendors, grouping(payment_type) = 1 AS all_payment_types,
       pickup_date, vendor_id, payment_type, CAST(count(*) AS BIGINT) AS trip_count,
       {round_sql("sum(total_amount)")} AS total_revenue, {round_sql("avg(total_amount)")} AS avg_total_amount
FROM valid GROUP BY CUBE (pickup_date, vendor_id, payment_type)
"""
