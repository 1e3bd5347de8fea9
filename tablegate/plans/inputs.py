"""Readers for the raw trip tables kept as Parquet files in one folder.

Every job takes the folder as an argument; the files inside are named by
their tables: ``trip_records.parquet`` (current layout),
``trip_resends.parquet`` (a later delivery in an older layout) and
``taxi_zones.parquet`` (the zone lookup).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablegate.plans import trips
from tablegate.sources.files import read_parquet, read_with_lineage

TRIP_RECORDS = "trip_records"
TRIP_RESENDS = "trip_resends"
TAXI_ZONES = "taxi_zones"


def table_path(folder: str, table: str) -> str:
    """Path of ``table``'s Parquet file (or folder) inside ``folder``."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Scan one raw table with its stored schema."""
    return read_parquet(spark, table_path(folder, table))


def raw_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The current delivery of raw trips, as stored."""
    return read(spark, folder, TRIP_RECORDS)


def bronze_trips(spark: SparkSession, folder: str, table: str = TRIP_RECORDS) -> DataFrame:
    """Raw trips with lineage, as the bronze layer holds them."""
    return read_with_lineage(spark, table_path(folder, table))


def silver_trips(spark: SparkSession, folder: str, lineage: bool = True, table: str = TRIP_RECORDS) -> DataFrame:
    """Conformed trips with derived metrics (valid and rejected alike)."""
    raw = bronze_trips(spark, folder, table) if lineage else read(spark, folder, table)
    return trips.to_silver(raw, lineage=lineage)


def valid_trips(spark: SparkSession, folder: str, lineage: bool = False) -> DataFrame:
    """Silver trips that break no quarantine rule."""
    return trips.valid(silver_trips(spark, folder, lineage=lineage))


def zones(spark: SparkSession, folder: str) -> DataFrame:
    """The taxi zone lookup."""
    return read(spark, folder, TAXI_ZONES)
