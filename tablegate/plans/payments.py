"""Payment, tip and upload-path KPIs over trips.

* payment mix: valid trips and revenue per day and payment type, with each
  type's share of the day's trips;
* tip share: for card payments (the only ones with recorded tips), tips as
  a share of fares per pickup zone;
* store-and-forward share: raw trips held in the vehicle before upload per
  vendor and day, with the flag's spelling variants normalised.

Each is one grouped aggregate (partial aggregation first); the day shares
use a window over the already aggregated rows, a handful per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablegate.functions.columns import clock_to_instant, local_date, nan_to_null, round_half_up
from tablegate.operators import kpi
from tablegate.plans.inputs import raw_trips, valid_trips
from tablegate.plans.trips import CLOCK_ZONE, round_sql, silver_sql

CARD_PAYMENT = 1


def payment_mix_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Valid trips and revenue per pickup day and payment type, with the type's share of the day."""
    measures = [kpi.count("trip_count"), kpi.total("total_revenue", "total_amount")]
    per_type = kpi.kpi_table(valid_trips(spark, folder), ["pickup_date", "payment_type"], measures, order=False)
    day_total = F.sum("trip_count").over(Window.partitionBy("pickup_date"))
    return (per_type.withColumn("trip_share", round_half_up(F.col("trip_count") / day_total, 4))
            .orderBy("pickup_date", "payment_type"))


#: What a trip's charged total is made of.
FARE_PARTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
              "congestion_surcharge", "Airport_fee"]


def fare_component_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips whose charged total equals, or differs from, the sum of its parts, per vendor and payment type.

    Without a fare or a total a trip is unchecked; other missing parts count
    as nothing. Differences are summed in whole cents.
    """
    raw = raw_trips(spark, folder)
    parts = F.lit(0.0)
    for c in FARE_PARTS:
        parts = parts + F.coalesce(nan_to_null(c), F.lit(0.0))
    known = nan_to_null("fare_amount").isNotNull() & nan_to_null("total_amount").isNotNull()
    cents = F.when(known, F.round((F.col("total_amount") - parts) * 100).cast("bigint"))
    return (raw.select(F.col("VendorID").alias("vendor_id"), "payment_type", cents.alias("cents"))
            .groupBy("vendor_id", "payment_type")
            .agg(F.count(F.lit(1)).alias("trip_count"), F.count_if(F.col("cents") == 0).alias("balanced_count"),
                 F.count_if(F.col("cents") != 0).alias("unbalanced_count"),
                 F.count_if(F.col("cents").isNull()).alias("unchecked_count"),
                 (F.coalesce(F.sum(F.abs("cents")), F.lit(0)) / 100).alias("unexplained_amount")))


FARE_COMPONENT_AUDIT_SQL = f"""
WITH checked AS (
  SELECT VendorID AS vendor_id, payment_type,
         CASE WHEN NOT isnan(fare_amount) AND NOT isnan(total_amount) THEN CAST(round((total_amount - (
           {" + ".join(f"coalesce(CASE WHEN NOT isnan({c}) THEN {c} END, 0)" for c in FARE_PARTS)})) * 100) AS BIGINT) END AS cents
  FROM trip_records
)
SELECT vendor_id, payment_type, count(*) AS trip_count, count(*) FILTER (WHERE cents = 0) AS balanced_count,
       count(*) FILTER (WHERE cents <> 0) AS unbalanced_count, count(*) FILTER (WHERE cents IS NULL) AS unchecked_count,
       CAST(coalesce(sum(abs(cents)), 0) AS DOUBLE) / 100 AS unexplained_amount
FROM checked GROUP BY ALL
"""


def tip_share_by_pickup_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Card-paid valid trips per pickup zone: trips, tips, fares and tips as a share of fares."""
    card = valid_trips(spark, folder).filter(F.col("payment_type") == CARD_PAYMENT)
    sums = card.groupBy("pickup_location_id").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("tip_amount").alias("tips"), F.sum("fare_amount").alias("fares"))
    return sums.select(
        "pickup_location_id", "trip_count",
        round_half_up(F.col("tips"), 2).alias("total_tips"),
        round_half_up(F.col("fares"), 2).alias("total_fares"),
        round_half_up(F.when(F.col("fares") != 0, F.col("tips") / F.col("fares")), 4).alias("tip_share"),
    ).orderBy("pickup_location_id")


def store_and_forward_share(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips per vendor and pickup day, and the share whose record was held before upload.

    The flag is compared after trimming and upper-casing (``n``, `` N`` and
    ``N`` are the same answer); NULL or empty flags count as unknown.
    """
    raw = raw_trips(spark, folder)
    day = local_date(_pickup_instant(raw), CLOCK_ZONE)
    flag = F.upper(F.trim(F.col("store_and_fwd_flag")))
    grouped = raw.groupBy(F.col("VendorID").alias("vendor_id"), day.alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.count_if(flag == "Y").alias("held_count"),
        F.count_if(F.coalesce(flag, F.lit("")) == "").alias("unknown_count"))
    return (grouped.withColumn("held_share", round_half_up(F.col("held_count") / F.col("trip_count"), 4))
            .orderBy("vendor_id", "pickup_date"))


def _pickup_instant(raw: DataFrame):
    """The raw pickup clock as an instant, read in the trips' clock zone."""
    zone = raw.sparkSession.conf.get("spark.sql.session.timeZone", None)
    return clock_to_instant(F.col("tpep_pickup_datetime"), CLOCK_ZONE, zone)


PAYMENT_MIX_DAILY_SQL = f"""
WITH {silver_sql()}, per_type AS (
  SELECT pickup_date, payment_type, CAST(count(*) AS BIGINT) AS trip_count,
         {round_sql("sum(total_amount)")} AS total_revenue
  FROM valid GROUP BY 1, 2
)
SELECT *, {round_sql("CAST(trip_count AS DOUBLE) / sum(trip_count) OVER (PARTITION BY pickup_date)", 4)}
         AS trip_share
FROM per_type ORDER BY pickup_date, payment_type
"""

TIP_SHARE_BY_PICKUP_ZONE_SQL = f"""
WITH {silver_sql()}
SELECT pickup_location_id, CAST(count(*) AS BIGINT) AS trip_count,
       {round_sql("sum(tip_amount)")} AS total_tips, {round_sql("sum(fare_amount)")} AS total_fares,
       {round_sql("sum(tip_amount) / nullif(sum(fare_amount), 0)", 4)} AS tip_share
FROM valid WHERE payment_type = {CARD_PAYMENT} GROUP BY 1 ORDER BY 1
"""

STORE_AND_FORWARD_SHARE_SQL = f"""
WITH g AS (
  SELECT CAST(VendorID AS INTEGER) AS vendor_id, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
         CAST(count(*) AS BIGINT) AS trip_count,
         CAST(count(*) FILTER (WHERE upper(trim(store_and_fwd_flag)) = 'Y') AS BIGINT) AS held_count,
         CAST(count(*) FILTER (WHERE coalesce(upper(trim(store_and_fwd_flag)), '') = '') AS BIGINT) AS unknown_count
  FROM trip_records GROUP BY 1, 2
)
SELECT *, {round_sql("CAST(held_count AS DOUBLE) / trip_count", 4)} AS held_share FROM g ORDER BY 1, 2
"""
