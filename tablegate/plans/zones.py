"""Demand by place: KPIs keyed by pickup/dropoff zone and borough.

Trips are first aggregated by location id (partial aggregation on the map
side, so the hot airport zone collapses early); only those small per-id
aggregates meet the 265-row zone lookup. Borough groups are then formed by
re-aggregating. Only :func:`silver_zone_enriched`, which returns trip rows,
joins at row level, with a size-checked broadcast of the lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablegate.functions.columns import local_date, local_hour
from tablegate.operators import kpi
from tablegate.operators.dedup import distinct_rows
from tablegate.operators.lookup import attach, missing_keys
from tablegate.plans import gold, trips
from tablegate.plans.inputs import raw_trips, silver_trips, valid_trips, zones
from tablegate.plans.trips import round_sql, silver_sql, valid


def _with_boroughs(parts: DataFrame, zone_table: DataFrame, roles: dict[str, str]) -> DataFrame:
    """Attach the borough of each location-id column in ``roles`` (id column -> output)."""
    out = parts
    for id_col, name in roles.items():
        out = attach(out, id_col, zone_table, "LocationID", {"Borough": name})
    return out


def _by_borough(spark, folder, keys_by_id, roles, out_keys, measures):
    v = valid_trips(spark, folder)
    cols = kpi.value_columns(measures)
    parts = kpi.partials(v, keys_by_id, cols)
    named = _with_boroughs(parts, zones(spark, folder), roles)
    return kpi.kpi_from_partials(named, keys_by_id + list(roles.values()), out_keys, measures, order=False)


def zone_daily_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Daily valid trips and revenue per pickup borough (NULL borough is its own group)."""
    measures = [kpi.count("trip_count"), kpi.total("total_revenue", "total_amount")]
    out = _by_borough(spark, folder, ["pickup_date", "pickup_location_id"],
                      {"pickup_location_id": "pickup_borough"}, ["pickup_date", "pickup_borough"], measures)
    return out.orderBy("pickup_date", F.col("pickup_borough").asc_nulls_first())


def zone_vehicle_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly departures and arrivals per zone with the day's running balance, to see where vehicles run short.

    Each valid trip counts once where it leaves and once where it arrives, in
    one scan; the running balance sees at most a zone's 24 hours of a day.
    """
    leaves = F.struct(F.col("pickup_date").alias("balance_date"), F.col("pickup_hour").alias("balance_hour"),
                      F.col("pickup_location_id").alias("location_id"), F.lit(1).alias("leaves"))
    arrives = F.struct(local_date("dropoff_ts", trips.CLOCK_ZONE).alias("balance_date"),
                       local_hour("dropoff_ts", trips.CLOCK_ZONE).alias("balance_hour"),
                       F.col("dropoff_location_id").alias("location_id"), F.lit(0).alias("leaves"))
    hours = (valid_trips(spark, folder).select(F.inline(F.array(leaves, arrives)))
             .groupBy("balance_date", "balance_hour", "location_id")
             .agg(F.sum("leaves").alias("departures"), F.count_if(F.col("leaves") == 0).alias("arrivals"))
             .withColumn("net_arrivals", F.col("arrivals") - F.col("departures")))
    so_far = Window.partitionBy("balance_date", "location_id").orderBy("balance_hour")
    return hours.withColumn("running_balance", F.sum("net_arrivals").over(so_far))


ZONE_VEHICLE_BALANCE_SQL = f"""
WITH {silver_sql()}, moves AS (
  SELECT pickup_ts AS moment, pickup_location_id AS location_id, 1 AS departures, 0 AS arrivals FROM valid
  UNION ALL SELECT dropoff_ts, dropoff_location_id, 0, 1 FROM valid
), hours AS (
  SELECT CAST(moment AS DATE) AS balance_date, CAST(hour(moment) AS INTEGER) AS balance_hour, location_id,
         CAST(sum(departures) AS BIGINT) AS departures, CAST(sum(arrivals) AS BIGINT) AS arrivals
  FROM moves GROUP BY ALL
)
SELECT *, arrivals - departures AS net_arrivals,
       CAST(sum(arrivals - departures) OVER (PARTITION BY balance_date, location_id ORDER BY balance_hour) AS BIGINT)
         AS running_balance
FROM hours
"""


def borough_flow_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Valid trips, revenue and mean distance between each pickup and dropoff borough."""
    measures = [kpi.count("trip_count"), kpi.total("total_revenue", "total_amount"),
                kpi.mean("avg_trip_distance", "trip_distance")]
    out = _by_borough(spark, folder, ["pickup_location_id", "dropoff_location_id"],
                      {"pickup_location_id": "pickup_borough", "dropoff_location_id": "dropoff_borough"},
                      ["pickup_borough", "dropoff_borough"], measures)
    return out.orderBy(F.col("pickup_borough").asc_nulls_first(), F.col("dropoff_borough").asc_nulls_first())


def borough_revenue_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue per mile and per hour for each pickup borough."""
    out = _by_borough(spark, folder, ["pickup_date", "pickup_location_id"],
                      {"pickup_location_id": "pickup_borough"}, ["pickup_date", "pickup_borough"],
                      gold.REVENUE_EFFICIENCY)
    return out.orderBy("pickup_date", F.col("pickup_borough").asc_nulls_first())


def zone_hourly_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly valid trips and revenue per pickup zone id."""
    measures = [kpi.count("trip_count"), kpi.total("total_revenue", "total_amount")]
    return kpi.kpi_table(valid_trips(spark, folder), ["pickup_date", "pickup_hour", "pickup_location_id"], measures)


def daily_revenue_by_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue KPIs over valid trips, split by vendor."""
    return kpi.kpi_table(valid_trips(spark, folder), ["pickup_date", "vendor_id"], gold.DAILY_REVENUE)


def top_routes_daily(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest pickup-to-dropoff zone pairs of each day by valid trips.

    Routes are counted first; the ranking window then sees at most one row
    per route and day.
    """
    counts = (valid_trips(spark, folder)
              .groupBy("pickup_date", "pickup_location_id", "dropoff_location_id")
              .agg(F.count(F.lit(1)).alias("trip_count")))
    w = Window.partitionBy("pickup_date").orderBy(F.desc("trip_count"), F.asc_nulls_first("pickup_location_id"),
                                                  F.asc_nulls_first("dropoff_location_id"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("pickup_date", "rank", "pickup_location_id", "dropoff_location_id", "trip_count")


def orphan_zone_check(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips whose pickup or dropoff zone id is missing from the zone lookup."""
    raw = raw_trips(spark, folder)
    z = zones(spark, folder)
    frames = []
    for role, col in (("pickup", "PULocationID"), ("dropoff", "DOLocationID")):
        per_id = raw.groupBy(F.col(col).cast("bigint").alias("location_id")).agg(
            F.count(F.lit(1)).alias("row_count"))
        frames.append(missing_keys(per_id, "location_id", z, "LocationID").select(
            F.lit(role).alias("role"), "location_id", "row_count"))
    return frames[0].unionByName(frames[1])


def silver_zone_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Valid silver trips with pickup and dropoff zone and borough names."""
    v = valid(silver_trips(spark, folder, lineage=True))
    z = zones(spark, folder)
    out = attach(v, "pickup_location_id", z, "LocationID", {"Zone": "pickup_zone", "Borough": "pickup_borough"})
    return attach(out, "dropoff_location_id", z, "LocationID", {"Zone": "dropoff_zone", "Borough": "dropoff_borough"})


def dedup_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue KPIs after exactly repeated raw rows are kept once."""
    distinct_raw = distinct_rows(raw_trips(spark, folder))
    return gold.daily_revenue(trips.valid(trips.to_silver(distinct_raw, lineage=False)))


def approx_hourly_duration_median(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Exact trip count and approximate median duration per pickup day and hour.

    ``percentile_approx`` keeps a bounded, mergeable sketch per group, so a
    busy hour never needs all of its values in memory; with ``accuracy`` A
    the rank error is at most count / A.
    """
    return (valid_trips(spark, folder).groupBy("pickup_date", "pickup_hour")
            .agg(F.count(F.lit(1)).alias("trip_count"),
                 F.percentile_approx("trip_duration_minutes", 0.5, accuracy).alias("median_duration_minutes"))
            .orderBy("pickup_date", "pickup_hour"))


def route_duration_percentiles(spark: SparkSession, folder: str, accuracy: int = 1_000) -> DataFrame:
    """Trips and approximate median and 90th-percentile duration per zone pair, for route-time estimates.

    One grouped aggregate with a bounded ``percentile_approx`` sketch per
    pair; with ``accuracy`` A the rank error is at most trip_count / A.
    """
    return (valid_trips(spark, folder).groupBy("pickup_location_id", "dropoff_location_id")
            .agg(F.count(F.lit(1)).alias("trip_count"),
                 F.percentile_approx("trip_duration_minutes", [0.5, 0.9], accuracy).alias("_p"))
            .select("pickup_location_id", "dropoff_location_id", "trip_count",
                    F.col("_p")[0].alias("median_duration_minutes"), F.col("_p")[1].alias("p90_duration_minutes"))
            .orderBy("pickup_location_id", "dropoff_location_id"))


# The same results stated in DuckDB SQL over the raw views.

_BOROUGH_CTES = f"""{silver_sql()}, zb AS (SELECT LocationID, min(Borough) AS Borough FROM taxi_zones GROUP BY LocationID)"""

ZONE_DAILY_DEMAND_SQL = f"""
WITH {_BOROUGH_CTES}
SELECT pickup_date, zb.Borough AS pickup_borough, CAST(count(*) AS BIGINT) AS trip_count,
       {round_sql("sum(total_amount)")} AS total_revenue
FROM valid LEFT JOIN zb ON valid.pickup_location_id = zb.LocationID
GROUP BY 1, 2 ORDER BY 1, 2 NULLS FIRST
"""

ZONE_HOURLY_DEMAND_SQL = f"""
WITH {silver_sql()}
SELECT pickup_date, pickup_hour, pickup_location_id, CAST(count(*) AS BIGINT) AS trip_count,
       {round_sql("sum(total_amount)")} AS total_revenue
FROM valid GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""

BOROUGH_FLOW_MATRIX_SQL = f"""
WITH {_BOROUGH_CTES}
SELECT p.Borough AS pickup_borough, d.Borough AS dropoff_borough, CAST(count(*) AS BIGINT) AS trip_count,
       {round_sql("sum(total_amount)")} AS total_revenue, {round_sql("avg(trip_distance)")} AS avg_trip_distance
FROM valid LEFT JOIN zb p ON valid.pickup_location_id = p.LocationID
           LEFT JOIN zb d ON valid.dropoff_location_id = d.LocationID
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""

BOROUGH_REVENUE_EFFICIENCY_SQL = f"""
WITH {_BOROUGH_CTES}, sums AS (
  SELECT pickup_date, zb.Borough AS pickup_borough, CAST(count(*) AS BIGINT) AS trip_count,
         {round_sql("sum(total_amount)")} AS total_revenue,
         {round_sql("sum(trip_distance)")} AS total_miles,
         {round_sql("sum(trip_duration_minutes)")} AS total_minutes
  FROM valid LEFT JOIN zb ON valid.pickup_location_id = zb.LocationID GROUP BY 1, 2
)
SELECT *, {round_sql("total_revenue / nullif(total_miles, 0)")} AS revenue_per_mile,
       {round_sql("total_revenue / nullif(total_minutes / 60e0, 0)")} AS revenue_per_hour
FROM sums ORDER BY 1, 2 NULLS FIRST
"""

DAILY_REVENUE_BY_VENDOR_SQL = f"""
WITH {silver_sql()}
SELECT pickup_date, vendor_id, CAST(count(*) AS BIGINT) AS trip_count,
       {round_sql("sum(total_amount)")} AS total_revenue,
       {round_sql("avg(total_amount)")} AS avg_total_amount,
       {round_sql("avg(trip_distance)")} AS avg_trip_distance
FROM valid GROUP BY 1, 2 ORDER BY 1, 2
"""

TOP_ROUTES_DAILY_SQL = f"""
WITH {silver_sql()}, counts AS (
  SELECT pickup_date, pickup_location_id, dropoff_location_id, CAST(count(*) AS BIGINT) AS trip_count
  FROM valid GROUP BY 1, 2, 3
), ranked AS (
  SELECT pickup_date, CAST(row_number() OVER (PARTITION BY pickup_date ORDER BY trip_count DESC,
           pickup_location_id NULLS FIRST, dropoff_location_id NULLS FIRST) AS INTEGER) AS rank,
         pickup_location_id, dropoff_location_id, trip_count
  FROM counts
)
SELECT * FROM ranked WHERE rank <= 10 ORDER BY pickup_date, rank
"""

ORPHAN_ZONE_CHECK_SQL = """
SELECT 'pickup' AS role, CAST(PULocationID AS BIGINT) AS location_id, CAST(count(*) AS BIGINT) AS row_count
FROM trip_records WHERE PULocationID IS NOT NULL
  AND PULocationID NOT IN (SELECT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL) GROUP BY 1, 2
UNION ALL
SELECT 'dropoff', CAST(DOLocationID AS BIGINT), CAST(count(*) AS BIGINT)
FROM trip_records WHERE DOLocationID IS NOT NULL
  AND DOLocationID NOT IN (SELECT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL) GROUP BY 1, 2
"""

DEDUP_DAILY_REVENUE_SQL = f"""
WITH distinct_raw AS (SELECT DISTINCT * FROM trip_records), {silver_sql('distinct_raw')}
SELECT pickup_date, CAST(count(*) AS BIGINT) AS trip_count,
       {round_sql("sum(total_amount)")} AS total_revenue,
       {round_sql("avg(total_amount)")} AS avg_total_amount,
       {round_sql("avg(trip_distance)")} AS avg_trip_distance
FROM valid GROUP BY pickup_date ORDER BY pickup_date
"""
