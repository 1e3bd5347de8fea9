"""How far a new delivery of trips differs from the stored ones, column by column.

A delivery whose meters report in other units, use other codes or lack values
passes every rule on single rows and still spoils the figures. It shows when
the distributions of both sides are compared: for measures by the largest
distance between the two shares of values up to a point, for codes by the
share of rows that would have to change their code.

Each side is counted per different value in one pass. The running shares are
taken within cells of nearby values, and over the cells, so no task holds all
values of a column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablegate.plans.inputs import TRIP_RECORDS, TRIP_RESENDS, silver_trips
from tablegate.plans.trips import silver_sql

MEASURES = ["pickup_date", "pickup_hour", "passenger_count", "trip_distance", "fare_amount", "tip_amount", "total_amount",
            "trip_duration_minutes"]
CODES = ["vendor_id", "rate_code_id", "payment_type", "pickup_location_id", "dropoff_location_id"]

#: Cells per factor of e: values in one cell differ by about a percent.
CELLS = 64
_LAST_CELL = 2**62


def value_counts(history: DataFrame, delivery: DataFrame) -> DataFrame:
    """column_name, value (measures) or code, and the rows of the history and of the delivery that hold it."""
    def entry(name: str) -> Column:
        value = F.unix_date(name) if name == "pickup_date" else F.col(name)
        return F.struct(F.lit(name).alias("column_name"),
                        (value.cast("double") if name in MEASURES else F.lit(None).cast("double")).alias("value"),
                        (value.cast("string") if name in CODES else F.lit(None).cast("string")).alias("code"))

    columns = MEASURES + CODES
    both = (history.select(*columns, F.lit(True).alias("stored"))
            .unionByName(delivery.select(*columns, F.lit(False).alias("stored"))))
    return (both.select("stored", F.inline(F.array(*map(entry, columns)))).groupBy("column_name", "value", "code")
            .agg(F.count_if("stored").alias("history"), F.count_if(~F.col("stored")).alias("delivery")))


def _cell(value: str) -> Column:
    """A cell of nearby values; cells are in the order of their values, with NaN last."""
    v = F.col(value)
    return F.when(F.isnan(v) | (F.abs(v) == float("inf")), F.when(v < 0, -_LAST_CELL).otherwise(_LAST_CELL)).otherwise(
        F.floor(F.signum(v) * F.log1p(F.abs(v)) * CELLS))


def drift(history: DataFrame, delivery: DataFrame) -> DataFrame:
    """Per column the share of NULLs on both sides and the drift of the other values, from 0 (alike) to 1 (nothing shared).

    The drift is NULL if a side has no values, a share if it has no rows.
    """
    counts = value_counts(history, delivery)
    known = F.col("value").isNotNull() | F.col("code").isNotNull()
    sides = ("history", "delivery")
    totals = counts.groupBy("column_name").agg(
        *(F.sum(side).alias(f"{side}_rows") for side in sides),
        *(F.coalesce(F.sum(F.when(known, F.col(side))), F.lit(0)).alias(f"{side}_values") for side in sides))

    def gap(history: str, delivery: str) -> Column:
        return F.abs(F.try_divide(F.col(history), F.col("history_values")) - F.try_divide(F.col(delivery), F.col("delivery_values")))

    values = counts.where("value IS NOT NULL").withColumn("cell", _cell("value"))
    upto = Window.partitionBy("column_name").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = (values.groupBy("column_name", "cell").agg(*(F.sum(side).alias(side) for side in sides))
             .select("column_name", "cell", *(F.coalesce(F.sum(side).over(upto), F.lit(0)).alias(f"{side}_below") for side in sides)))
    within = Window.partitionBy("column_name", "cell").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    running = (values.select("column_name", "cell", *(F.sum(side).over(within).alias(side) for side in sides))
               .join(cells, ["column_name", "cell"])
               .select("column_name", *((F.col(side) + F.col(f"{side}_below")).alias(side) for side in sides)))

    few = F.broadcast(totals)  # a row per column compared
    measures = running.join(few, "column_name").groupBy("column_name").agg(F.max(gap(*sides)).alias("drift"))
    changed = F.sum(gap(*sides)) / 2
    codes = (counts.where("code IS NOT NULL").join(few, "column_name").groupBy("column_name")
             .agg(F.when(changed > 1, 1.0).otherwise(changed).alias("drift")))  # a sum of shares can end just above 1
    names = history.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, MEASURES + CODES))).alias("column_name"))
    return (names.join(few, "column_name", "left").join(measures.unionByName(codes), "column_name", "left")
            .select("column_name", *(F.try_divide(F.col(f"{side}_rows") - F.col(f"{side}_values"), F.col(f"{side}_rows"))
                                     .alias(f"{side}_null_share") for side in sides), "drift"))


def delivery_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """The later delivery compared with the stored trips before it is accepted."""
    return drift(silver_trips(spark, folder, lineage=False), silver_trips(spark, folder, lineage=False, table=TRIP_RESENDS))


def _column_sql(name: str) -> str:
    if name in CODES:
        change = f"""(SELECT sum(abs(h / nullif(hn, 0) - d / nullif(dn, 0))) / 2 FROM (
      SELECT {name}, count(*) FILTER (stored) AS h, count(*) FILTER (NOT stored) AS d FROM both_sides WHERE {name} IS NOT NULL GROUP BY 1))"""
    else:
        change = f"""(SELECT max(abs(h / nullif(hn, 0) - d / nullif(dn, 0))) FROM (
      SELECT count(*) FILTER (stored) OVER upto AS h, count(*) FILTER (NOT stored) OVER upto AS d FROM both_sides WHERE {name} IS NOT NULL
      WINDOW upto AS (ORDER BY {name} RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)))"""
    return f"""SELECT '{name}' AS column_name, 1 - hn / nullif(h_rows, 0) AS history_null_share, 1 - dn / nullif(d_rows, 0) AS delivery_null_share,
  {change} AS drift
FROM (SELECT count({name}) FILTER (stored) AS hn, count({name}) FILTER (NOT stored) AS dn,
             count(*) FILTER (stored) AS h_rows, count(*) FILTER (NOT stored) AS d_rows FROM both_sides)"""


DELIVERY_DRIFT_SQL = f"""
WITH {silver_sql(TRIP_RECORDS, prefix="t_")}, {silver_sql(TRIP_RESENDS, prefix="s_")}, both_sides AS (
  SELECT *, true AS stored FROM t_silver UNION ALL SELECT *, false FROM s_silver
)
""" + "\nUNION ALL\n".join(map(_column_sql, MEASURES + CODES))
