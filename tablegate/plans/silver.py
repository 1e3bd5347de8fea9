"""Analyses of the conformed (silver) trips before and after the quarantine split.

All jobs here read raw trips from a folder, conform them in the same map-only
stage and finish with one small aggregate; none stores anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.operators.quality import run_checks
from tablegate.operators.rules import REASON_COLUMN, any_fires, rule_hits
from tablegate.plans import trips
from tablegate.plans.inputs import TRIP_RECORDS, TRIP_RESENDS, silver_trips
from tablegate.plans.trips import RULES, SILVER_CHECKS, reason_sql, silver_sql


def _rejection_counts(silver: DataFrame, keys: list) -> DataFrame:
    broken = any_fires(RULES)
    return (silver.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("total_count"),
                 F.count_if(~broken).alias("valid_count"),
                 F.count_if(broken).alias("rejected_count"))
            .withColumn("rejection_rate", F.col("rejected_count") / F.col("total_count")))


def rejection_rate_by_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Share of conformed trips rejected per vendor (NULL vendor is its own group)."""
    silver = silver_trips(spark, folder, lineage=False)
    return _rejection_counts(silver, ["vendor_id"]).orderBy("vendor_id")


def rejection_rate_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Share of conformed trips rejected per pickup day (NULL day is its own group)."""
    silver = silver_trips(spark, folder, lineage=False)
    return _rejection_counts(silver, ["pickup_date"]).orderBy(F.col("pickup_date").asc_nulls_first())


def pickup_month_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Raw, valid and rejected trips per pickup month, showing rows outside the period."""
    silver = silver_trips(spark, folder, lineage=False)
    month = F.when(F.col("pickup_date").isNotNull(),
                   F.format_string("%04d-%02d", F.year("pickup_date"), F.month("pickup_date")))
    counts = _rejection_counts(silver.withColumn("pickup_month", month), ["pickup_month"])
    return (counts.select("pickup_month", F.col("total_count").alias("row_count"), "valid_count", "rejected_count")
            .orderBy(F.col("pickup_month").asc_nulls_first()))


def rule_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """For each single rule, the number of conformed trips it fires on."""
    return rule_hits(silver_trips(spark, folder, lineage=False), RULES)


def rejection_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected trips per whole reason text (a combination of rules), most frequent first."""
    silver = silver_trips(spark, folder, lineage=False)
    _, rejected = trips.split_silver(silver)
    return (rejected.groupBy(REASON_COLUMN).agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc(REASON_COLUMN)))


def quality_suite_all_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The 16 silver checks over all conformed trips, before the split, in one pass."""
    return run_checks(silver_trips(spark, folder, lineage=False), SILVER_CHECKS)


def schema_drift_conform(spark: SparkSession, folder: str) -> DataFrame:
    """Trips of both file layouts conformed into one silver-typed set.

    The two deliveries differ in integer widths, in whether counts are
    integers or doubles and in the spelling of a column the silver layout
    does not use; the conform casts absorb all of it.
    """
    parts = [silver_trips(spark, folder, lineage=False, table=t).select(F.lit(t).alias("source_table"), "*")
             for t in (TRIP_RECORDS, TRIP_RESENDS)]
    return parts[0].unionByName(parts[1])


# The same results stated in DuckDB SQL over the raw views.

def _rate_sql(key: str) -> str:
    return f"""
WITH {silver_sql()}
SELECT {key}, CAST(count(*) AS BIGINT) AS total_count,
       CAST(count(*) FILTER (WHERE NOT rejected) AS BIGINT) AS valid_count,
       CAST(count(*) FILTER (WHERE rejected) AS BIGINT) AS rejected_count,
       CAST(count(*) FILTER (WHERE rejected) AS DOUBLE) / count(*) AS rejection_rate
FROM silver GROUP BY {key} ORDER BY {key} NULLS FIRST
"""


REJECTION_RATE_BY_VENDOR_SQL = _rate_sql("vendor_id")
REJECTION_RATE_DAILY_SQL = _rate_sql("pickup_date")

PICKUP_MONTH_PROFILE_SQL = f"""
WITH {silver_sql()}
SELECT strftime(pickup_date, '%Y-%m') AS pickup_month, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE NOT rejected) AS BIGINT) AS valid_count,
       CAST(count(*) FILTER (WHERE rejected) AS BIGINT) AS rejected_count
FROM silver GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

RULE_HIT_COUNTS_SQL = f"WITH {silver_sql()}\n" + "\nUNION ALL\n".join(
    f"SELECT '{r.rule_id}' AS rule_id, '{r.reason}' AS reason, "
    f"CAST(count(*) FILTER (WHERE coalesce({r.violated_when}, false)) AS BIGINT) AS hit_count FROM silver"
    for r in RULES)

REJECTION_BREAKDOWN_SQL = f"""
WITH {silver_sql()}
SELECT {reason_sql()} AS rejection_reason, CAST(count(*) AS BIGINT) AS count
FROM silver WHERE rejected GROUP BY 1 ORDER BY count DESC, rejection_reason
"""


def checks_sql(relation: str, with_ordinal: bool = True) -> str:
    """The silver check suite over ``relation`` in DuckDB SQL, one row per check."""
    selects = []
    for i, c in enumerate(SILVER_CHECKS):
        predicate = c.fails_when.replace("`", '"')
        failed = f"CAST(count(*) FILTER (WHERE coalesce({predicate}, false)) AS BIGINT)"
        ordinal = f"{i + 1} AS ordinal, " if with_ordinal else ""
        selects.append(
            f"SELECT {ordinal}'{c.check_name}' AS check_name, "
            f"CASE WHEN {failed} = 0 THEN 'PASS' ELSE 'FAIL' END AS status, "
            f"{failed} AS failed_count, CAST(count(*) AS BIGINT) AS total_count, "
            f"coalesce(CAST({failed} AS DOUBLE) / nullif(count(*), 0), 0e0) AS failure_rate FROM {relation}")
    return "\nUNION ALL\n".join(selects)


QUALITY_SUITE_ALL_ROWS_SQL = f"WITH {silver_sql()}\n{checks_sql('silver')}"
QUALITY_SUITE_VALID_ROWS_SQL = f"WITH {silver_sql()}\n{checks_sql('valid')}"

SCHEMA_DRIFT_CONFORM_SQL = f"""
WITH {silver_sql('trip_records', prefix='t_')}, {silver_sql('trip_resends', prefix='s_')}
SELECT 'trip_records' AS source_table, * EXCLUDE (rejected) FROM t_silver
UNION ALL
SELECT 'trip_resends' AS source_table, * EXCLUDE (rejected) FROM s_silver
"""
