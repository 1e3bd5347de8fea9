"""Publishing one month of trips anew, through every stored layer.

Files of past months are corrected and published again. The new file takes the
place of everything that is stored for its month; all other months keep their
files. What is written comes from the new file alone, so a run that stopped is
simply run again, and a second run changes nothing.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.operators.conform import match_by_name
from tablegate.plans import gold, refresh, trips
from tablegate.plans.inputs import TRIP_RECORDS, TRIP_RESENDS, table_path
from tablegate.plans.layers import new_layout
from tablegate.plans.refresh import Layout
from tablegate.plans.resends import replace_silver
from tablegate.sources.files import read_with_lineage
from tablegate.sources.tables import among, read_table, replace_days, run_concurrently


def republish_month(spark: SparkSession, source: str, year: int, month: int, layout: Layout) -> None:
    """Replace a month in bronze, silver and gold by the trips of ``source`` that were picked up in it.

    ``layout`` must be by day. The file may be in an older layout: columns are
    matched by name, ignoring case. Its trips of other months are left out, and
    days of the month without trips are empty afterwards.
    """
    if not (layout.by_day and layout.bronze_by_day):
        raise ValueError("a month can only be replaced in tables that are stored by day")
    days = [dt.date(year, month, day + 1) for day in range(calendar.monthrange(year, month)[1])]
    published = match_by_name(read_with_lineage(spark, source), read_table(spark, layout.bronze, layout.fmt).schema)
    published = published.filter(among(trips.raw_pickup_day(published), days))
    replace_days(published, layout.bronze, trips.raw_pickup_day(published), days, layout.fmt)

    bronze = read_table(spark, layout.bronze, layout.fmt, days=days)
    replace_silver(trips.tagged(trips.to_silver(bronze)), layout, days)
    refresh_gold_days(read_table(spark, layout.silver_valid, layout.fmt, days=days), layout, days)


def refresh_gold_days(valid: DataFrame, layout: Layout, days: list[dt.date | None]) -> None:
    """Replace ``days`` in the three gold tables by the figures of their valid trips, ``valid``."""
    tables = gold.gold_from_partials(gold.hourly_partials(valid))
    run_concurrently(*[lambda name=name, table=table: replace_days(
        table, layout.gold(name), F.col("pickup_date"), days, layout.fmt) for name, table in tables.items()])


def stored_days(spark: SparkSession, layout: Layout) -> DataFrame:
    """Rows per pickup day in bronze and both silver tables, with the day's stored revenue (NULL without a valid trip)."""
    bronze = read_table(spark, layout.bronze, layout.fmt)
    layers = {"bronze_rows": bronze.select(trips.raw_pickup_day(bronze).alias("pickup_date")),
              "valid_rows": read_table(spark, layout.silver_valid, layout.fmt).select("pickup_date"),
              "rejected_rows": read_table(spark, layout.silver_rejected, layout.fmt).select("pickup_date")}
    rows = read_table(spark, layout.gold("daily_revenue"), layout.fmt).select("pickup_date", "total_revenue", F.lit(None).alias("layer"))
    for name, days in layers.items():
        rows = rows.unionByName(days.withColumn("layer", F.lit(name)), allowMissingColumns=True)
    return (rows.groupBy("pickup_date").agg(*(F.count_if(F.col("layer") == name).alias(name) for name in layers),
                                            F.max("total_revenue").alias("total_revenue"))
            .where("bronze_rows > 0").orderBy("pickup_date"))


def month_republish(spark: SparkSession, folder: str) -> DataFrame:
    """A full refresh, then February 2024 published anew from the later delivery; rows and revenue per stored day."""
    layout = new_layout(spark, "month_republish", by_day=True)
    refresh.full_refresh(spark, table_path(folder, TRIP_RECORDS), layout)
    republish_month(spark, table_path(folder, TRIP_RESENDS), 2024, 2, layout)
    return stored_days(spark, layout)


# The same figures from the raw tables, in DuckDB SQL.
MONTH_REPUBLISH_SQL = f"""
WITH {trips.silver_sql("trip_records", prefix="t_")}, {trips.silver_sql("trip_resends", prefix="s_")}, published AS (
  SELECT pickup_date, rejected, total_amount FROM t_silver
  WHERE NOT coalesce(pickup_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29', false)
  UNION ALL
  SELECT pickup_date, rejected, total_amount FROM s_silver WHERE pickup_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'
)
SELECT pickup_date, CAST(count(*) AS BIGINT) AS bronze_rows, CAST(count(*) FILTER (NOT rejected) AS BIGINT) AS valid_rows,
       CAST(count(*) FILTER (rejected) AS BIGINT) AS rejected_rows,
       {trips.round_sql("sum(total_amount) FILTER (NOT rejected)")} AS total_revenue
FROM published GROUP BY pickup_date ORDER BY pickup_date
"""
