"""Daily summaries that answer questions about any range of days without reading the trips again.

Quantiles and distinct counts do not add up over days, but their sketches
merge. So each day is stored once as a few kilobytes, a range is answered from
the summaries of its days, and a new or corrected day is summed up from its own
rows alone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablegate.plans.inputs import read, valid_trips
from tablegate.sources.tables import among, read_table, replace_days, write_by_day
from tablegate.sources.workspace import run_folder

MEASURES = ("fare_amount", "trip_distance", "trip_duration_minutes")
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
#: Values kept per level of a quantile sketch: ranks are off by about 0.3 % of the values.
QUANTILE_SKETCH_VALUES = 1000
#: Registers of a distinct sketch, as a power of two: counts are off by about 0.8 %.
DISTINCT_SKETCH_POWER = 14


def value_summaries(rows: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """pickup_date, measure, value_count and sketch of its values, without NULL and NaN."""
    def values(name: str) -> Column:
        return F.when(~F.isnan(name), F.col(name).cast("double"))

    days = rows.groupBy("pickup_date").agg(*(total for name in measures for total in (
        F.count(values(name)).alias(f"{name}_count"),
        F.kll_sketch_agg_double(values(name), F.lit(QUANTILE_SKETCH_VALUES)).alias(f"{name}_sketch"))))
    return days.select("pickup_date", F.inline(F.array(*(F.struct(
        F.lit(name).alias("measure"), F.col(f"{name}_count").alias("value_count"), F.col(f"{name}_sketch").alias("sketch"))
        for name in measures))))


def distinct_summaries(reports: DataFrame) -> DataFrame:
    """report_date, reports and sketch of the different trips among them."""
    return reports.groupBy(F.to_date("received_at").alias("report_date")).agg(
        F.count("*").alias("reports"), F.hll_sketch_agg("trip_id", F.lit(DISTINCT_SKETCH_POWER)).alias("sketch"))


def store_summaries(summaries: DataFrame, path: str, day: str, days: Sequence[dt.date | None] | None = None) -> None:
    """Write summaries by ``day``: all of them, or only ``days``, whose earlier summaries they replace.

    The condition on the day reaches the rows that are summed up, so a new day
    costs what its own rows cost.
    """
    if days is None:
        write_by_day(summaries, path, F.col(day))
    else:
        replace_days(summaries.filter(among(F.col(day), days)), path, F.col(day), days)


def quantiles_by_period(summaries: DataFrame, length: int = 7) -> DataFrame:
    """Quantiles of each measure over the ``length`` calendar days that end with each summed-up day.

    Each quantile is a value that occurs in the range. A range without values
    has value_count 0 and NULLs.
    """
    period = Window.partitionBy("measure").orderBy(F.unix_date("pickup_date")).rangeBetween(1 - length, 0)
    ranges = summaries.select(
        F.col("pickup_date").alias("last_date"), "measure", F.sum("value_count").over(period).alias("value_count"),
        F.kll_merge_agg_double(F.when(F.col("value_count") > 0, F.col("sketch"))).over(period).alias("sketch"))
    return ranges.select("last_date", "measure", "value_count", *(
        F.when(F.col("value_count") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(share))).alias(name)
        for name, share in QUANTILES.items())).orderBy("last_date", "measure")


def distinct_by_period(summaries: DataFrame, length: int = 7) -> DataFrame:
    """Reports and different trips of the ``length`` days that end with each day, and different trips up to it."""
    days = Window.partitionBy(F.lit(0)).orderBy(F.unix_date("report_date"))  # one small row per calendar day
    period, so_far = days.rangeBetween(1 - length, 0), days.rangeBetween(Window.unboundedPreceding, 0)
    return summaries.select(
        "report_date", F.sum("reports").over(period).alias("reports_7d"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(period)).alias("distinct_trips_7d"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).alias("distinct_trips_to_date")).orderBy("report_date")


def trip_quantiles_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of fares, distances and durations over the week up to each day."""
    path = run_folder(spark, "trip_quantiles_by_period")
    store_summaries(value_summaries(valid_trips(spark, folder)), path, "pickup_date")
    return quantiles_by_period(read_table(spark, path))


def feed_distinct_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Different trips that the live feed reported in the week up to each day, and since it began."""
    path = run_folder(spark, "feed_distinct_trips")
    store_summaries(distinct_summaries(read(spark, folder, "trip_feed")), path, "report_date")
    return distinct_by_period(read_table(spark, path))
