"""Taxi trips: the silver layout, derived metrics, quarantine rules and checks.

This module holds the trip-specific declarations; the operators they feed
know nothing about taxis.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegate.functions.columns import (local_date, local_hour, positive_ratio,
                                         whole_second_minutes)
from tablegate.operators import quality as q
from tablegate.operators.conform import Field, cast_field, conform
from tablegate.operators.rules import Rule, split, tag, valid_rows
from tablegate.sources.files import LINEAGE_COLUMNS

# Zone in which raw meter clock times are read.
CLOCK_ZONE = "UTC"

# Raw column -> silver column and type, in silver column order.
SILVER_FIELDS = [
    Field("vendor_id", "VendorID", "int"),
    Field("pickup_ts", "tpep_pickup_datetime", "timestamp"),
    Field("dropoff_ts", "tpep_dropoff_datetime", "timestamp"),
    Field("passenger_count", "passenger_count", "double"),
    Field("trip_distance", "trip_distance", "double"),
    Field("rate_code_id", "RatecodeID", "double"),
    Field("pickup_location_id", "PULocationID", "int"),
    Field("dropoff_location_id", "DOLocationID", "int"),
    Field("payment_type", "payment_type", "bigint"),
    Field("fare_amount", "fare_amount", "double"),
    Field("tip_amount", "tip_amount", "double"),
    Field("total_amount", "total_amount", "double"),
]

# Source columns the conform step needs.
REQUIRED_RAW_COLUMNS = [f.source for f in SILVER_FIELDS]

DERIVED_COLUMNS = ["pickup_date", "pickup_hour", "trip_duration_minutes", "avg_speed_mph", "fare_per_mile"]

# Those of them that are worked out from other silver columns: long fractions that hardly compress.
MEASURED_COLUMNS = ["trip_duration_minutes", "avg_speed_mph", "fare_per_mile"]

SILVER_COLUMNS = [f.name for f in SILVER_FIELDS] + list(LINEAGE_COLUMNS) + DERIVED_COLUMNS
SILVER_COLUMNS_NO_LINEAGE = [f.name for f in SILVER_FIELDS] + DERIVED_COLUMNS

# The natural key of a trip; no trip id exists in the raw files.
RAW_TRIP_KEY = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"]
SILVER_TRIP_KEY = ["vendor_id", "pickup_ts", "dropoff_ts", "pickup_location_id", "dropoff_location_id"]

# Quarantine rules in order, with the reason texts written to rejected rows.
RULES = [
    Rule("R01", "pickup timestamp is null", "pickup_ts IS NULL"),
    Rule("R02", "dropoff timestamp is null", "dropoff_ts IS NULL"),
    Rule("R03", "dropoff before or equal to pickup", "dropoff_ts <= pickup_ts"),
    Rule("R04", "trip duration is null", "trip_duration_minutes IS NULL"),
    Rule("R05", "trip duration below 1 minute", "trip_duration_minutes < 1"),
    Rule("R06", "trip duration above 240 minutes", "trip_duration_minutes > 240"),
    Rule("R07", "trip distance is not positive", "trip_distance <= 0"),
    Rule("R08", "trip distance above 100 miles", "trip_distance > 100"),
    Rule("R09", "passenger count is null", "passenger_count IS NULL"),
    Rule("R10", "passenger count outside 1-6", "passenger_count NOT BETWEEN 1 AND 6"),
    Rule("R11", "fare amount is null", "fare_amount IS NULL"),
    Rule("R12", "fare amount is not positive", "fare_amount <= 0"),
    Rule("R13", "total amount is null", "total_amount IS NULL"),
    Rule("R14", "total amount is not positive", "total_amount <= 0"),
    Rule("R15", "average speed above 100 mph", "avg_speed_mph > 100"),
    Rule("R16", "pickup location id is null", "pickup_location_id IS NULL"),
    Rule("R17", "dropoff location id is null", "dropoff_location_id IS NULL"),
]

# The silver check suite, in report order.
SILVER_CHECKS = [
    q.not_null("pickup_ts"),
    q.not_null("dropoff_ts"),
    q.timestamp_order("pickup_ts", "dropoff_ts"),
    q.not_null("trip_duration_minutes"),
    q.in_range("trip_duration_minutes", 1, 240),
    q.in_range("trip_distance", 1e-06, 100),
    q.max_value("trip_distance", 110),
    q.not_null("passenger_count"),
    q.in_range("passenger_count", 1, 6),
    q.not_null("fare_amount"),
    q.positive("fare_amount"),
    q.not_null("total_amount"),
    q.positive("total_amount"),
    q.max_value("avg_speed_mph", 100),
    q.not_null("pickup_location_id"),
    q.not_null("dropoff_location_id"),
]

REPORT_DATASET = "nyc_yellow_taxi_trips"
REPORT_LAYER = "silver"


def derive(df: DataFrame, zone: str = CLOCK_ZONE) -> DataFrame:
    """Add calendar parts, duration and the two guarded ratios to conformed trips."""
    with_time = df.withColumns({
        "pickup_date": local_date("pickup_ts", zone),
        "pickup_hour": local_hour("pickup_ts", zone),
    })
    return measured(with_time)


def measured(df: DataFrame) -> DataFrame:
    """Add duration and the two guarded ratios to conformed trips."""
    return df.withColumn("trip_duration_minutes", whole_second_minutes("pickup_ts", "dropoff_ts")).withColumns({
        "avg_speed_mph": positive_ratio(F.col("trip_distance"), F.col("trip_duration_minutes") / 60),
        "fare_per_mile": positive_ratio("fare_amount", "trip_distance"),
    })


def moved(silver: DataFrame, move: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Silver trips after ``move`` has dealt them out anew.

    Duration and ratios are long fractions that hardly compress, a third of
    what a shuffle would carry. They stay behind and are worked out again.
    """
    narrow = silver.drop(*MEASURED_COLUMNS)
    return measured(move(narrow)).select(silver.columns)


def to_silver(raw: DataFrame, lineage: bool = True, zone: str = CLOCK_ZONE, keep: tuple[str, ...] = ()) -> DataFrame:
    """Conform raw (or bronze) trips and derive metrics: the 19 silver columns.

    With ``lineage=False`` the two lineage columns are left out (17 columns).
    Columns named in ``keep`` come first, as they are. No row is removed and
    nothing is rounded.
    """
    carried = (*keep, *LINEAGE_COLUMNS) if lineage else keep
    silver = derive(conform(raw, SILVER_FIELDS, keep=carried, zone=zone), zone)
    order = SILVER_COLUMNS if lineage else SILVER_COLUMNS_NO_LINEAGE
    return silver.select(*keep, *order)


def raw_pickup_day(raw: DataFrame, zone: str = CLOCK_ZONE) -> Column:
    """The pickup day of raw or bronze trips, equal to their ``pickup_date`` in silver."""
    pickup = next(f for f in SILVER_FIELDS if f.name == "pickup_ts")
    return local_date(cast_field(raw, pickup, zone), zone)


def tagged(silver: DataFrame) -> DataFrame:
    """Silver trips with ``rejection_reason`` ('' when no rule fires)."""
    return tag(silver, RULES)


def split_silver(silver: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid trips (no reason column) and rejected trips (with reasons)."""
    return split(silver, RULES)


def valid(silver: DataFrame) -> DataFrame:
    """Silver trips that break no quarantine rule."""
    return valid_rows(silver, RULES)


def _rule_sql_or() -> str:
    return "\n      OR ".join(f"coalesce({r.violated_when}, false)" for r in RULES)


# The silver trips in DuckDB SQL, as common table expressions over a view
# ``trip_records``: ``silver`` holds all conformed trips with a ``rejected``
# flag, ``valid`` the rows that break no rule. Clock times are read as UTC
# (DuckDB timestamps are zone-less), and ``date_diff('second', ...)`` counts
# whole-second boundaries like the silver duration does.
def silver_sql(source: str = "trip_records", lineage: bool = False, prefix: str = "", keep: str = "") -> str:
    """CTEs ``{prefix}silver`` and ``{prefix}valid`` over the raw view ``source``, with its column ``keep`` if named."""
    lineage_cols = ("ingest_timestamp, source_file," if lineage else "") + (keep and f"{keep},")
    p = prefix
    return f"""
{p}conformed AS (
  SELECT CAST(VendorID AS INTEGER) AS vendor_id,
         CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup_ts,
         CAST(tpep_dropoff_datetime AS TIMESTAMP) AS dropoff_ts,
         CAST(passenger_count AS DOUBLE) AS passenger_count,
         CAST(trip_distance AS DOUBLE) AS trip_distance,
         CAST(RatecodeID AS DOUBLE) AS rate_code_id,
         CAST(PULocationID AS INTEGER) AS pickup_location_id,
         CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
         CAST(payment_type AS BIGINT) AS payment_type,
         CAST(fare_amount AS DOUBLE) AS fare_amount,
         CAST(tip_amount AS DOUBLE) AS tip_amount,
         CAST(total_amount AS DOUBLE) AS total_amount,
         {lineage_cols}
         CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
         CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
         CAST(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS DOUBLE) / 60e0
           AS trip_duration_minutes
  FROM {source}
), {p}derived AS (
  SELECT *,
         CASE WHEN trip_duration_minutes / 60e0 > 0
              THEN trip_distance / (trip_duration_minutes / 60e0) END AS avg_speed_mph,
         CASE WHEN trip_distance > 0 THEN fare_amount / trip_distance END AS fare_per_mile
  FROM {p}conformed
), {p}silver AS (
  SELECT *, ({_rule_sql_or()}) AS rejected
  FROM {p}derived
), {p}valid AS (
  SELECT * EXCLUDE (rejected) FROM {p}silver WHERE NOT rejected
)"""


def round_sql(expr: str, places: int = 2) -> str:
    """DuckDB form of :func:`tablegate.functions.columns.round_half_up`."""
    return f"CAST(round(CAST({expr} AS DECIMAL(38,8)), {places}) AS DOUBLE)"


def reason_sql() -> str:
    """DuckDB form of the rejection reason text: firing rules joined by '; '."""
    parts = ", ".join(f"CASE WHEN coalesce({r.violated_when}, false) THEN '{r.reason}' END" for r in RULES)
    return f"concat_ws('; ', {parts})"
