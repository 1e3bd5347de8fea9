"""The generic checks applied to trip keys and to other tables.

The check operators take any DataFrame and column names; these jobs show
them on raw trips, order lines, documents and events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablegate.operators import quality
from tablegate.operators.conform import schema_check
from tablegate.operators.dedup import one_row_per_key
from tablegate.plans.inputs import TRIP_RECORDS, TRIP_RESENDS, raw_trips, read
from tablegate.plans.trips import RAW_TRIP_KEY, REQUIRED_RAW_COLUMNS


def trip_key_duplicate_check(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate check on the natural trip key over the raw trips."""
    return quality.duplicate_check(raw_trips(spark, folder), RAW_TRIP_KEY)


def dedup_trips_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """One raw trip row per natural key; the same row survives on every rerun."""
    return one_row_per_key(raw_trips(spark, folder), RAW_TRIP_KEY)


def lineitem_key_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate check on order lines keyed by (order key, line number)."""
    return quality.duplicate_check(read(spark, folder, "lineitem"), ["l_orderkey", "l_linenumber"])


def document_text_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate check on whole document texts, with the number of distinct texts."""
    return quality.duplicate_check(read(spark, folder, "documents").select("text"), ["text"], with_distinct=True)


def events_value_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Positive-value and maximum-value checks on event values."""
    checks = [quality.positive("value"), quality.max_value("value", 100)]
    return quality.run_checks(read(spark, folder, "events").select("value"), checks)


def shipdate_after_orderdate_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each order line ships strictly after its order date; lines without an order are left out.

    An inner equi-join on the order key (both sides shuffle on it, or the
    orders side is broadcast when adaptive execution finds it small),
    pruned to the three columns the check needs.
    """
    lines = read(spark, folder, "lineitem").select("l_orderkey", "l_shipdate")
    orders = read(spark, folder, "orders").select("o_orderkey", "o_orderdate")
    paired = lines.join(orders, lines["l_orderkey"] == orders["o_orderkey"], "inner")
    return quality.run_checks(paired, [quality.timestamp_order("o_orderdate", "l_shipdate")], with_ordinal=False)


def raw_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw trip file's columns and types against what the conform step needs.

    Only the stored schemas (file footers) are read.
    """
    rows = []
    for table in (TRIP_RECORDS, TRIP_RESENDS):
        for name, found, status in schema_check(read(spark, folder, table).schema, REQUIRED_RAW_COLUMNS):
            rows.append((table, name, found, status))
    return spark.createDataFrame(rows, "table_name string, column_name string, found_type string, status string")


def _dup_sql(table: str, keys: list[str], with_distinct: bool = False) -> str:
    cols = ", ".join(f'"{k}"' for k in keys)
    name = f"Duplicate check for columns {list(keys)!r}".replace("'", "''")
    distinct = ", distinct_count" if with_distinct else ""
    return f"""
WITH c AS (SELECT CAST(count(*) AS BIGINT) AS total,
                  CAST((SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {table})) AS BIGINT) AS distinct_count
           FROM {table})
SELECT '{name}' AS check_name, CASE WHEN total - distinct_count = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       total - distinct_count AS failed_count, total AS total_count,
       coalesce(CAST(total - distinct_count AS DOUBLE) / nullif(total, 0), 0e0) AS failure_rate{distinct}
FROM c
"""


TRIP_KEY_DUPLICATE_CHECK_SQL = _dup_sql("trip_records", RAW_TRIP_KEY)
LINEITEM_KEY_DUPLICATES_SQL = _dup_sql("lineitem", ["l_orderkey", "l_linenumber"])
DOCUMENT_TEXT_DUPLICATES_SQL = _dup_sql("documents", ["text"], with_distinct=True)

EVENTS_VALUE_CHECKS_SQL = """
WITH c AS (SELECT CAST(count(*) AS BIGINT) AS total,
                  CAST(count(*) FILTER (WHERE value <= 0) AS BIGINT) AS f1,
                  CAST(count(*) FILTER (WHERE value > 100) AS BIGINT) AS f2 FROM events)
SELECT 1 AS ordinal, 'Positive value check for value' AS check_name,
       CASE WHEN f1 = 0 THEN 'PASS' ELSE 'FAIL' END AS status, f1 AS failed_count, total AS total_count,
       coalesce(CAST(f1 AS DOUBLE) / nullif(total, 0), 0e0) AS failure_rate FROM c
UNION ALL
SELECT 2, 'Maximum value check for value <= 100', CASE WHEN f2 = 0 THEN 'PASS' ELSE 'FAIL' END, f2, total,
       coalesce(CAST(f2 AS DOUBLE) / nullif(total, 0), 0e0) FROM c
"""

SHIPDATE_AFTER_ORDERDATE_CHECK_SQL = """
WITH c AS (SELECT CAST(count(*) AS BIGINT) AS total,
                  CAST(count(*) FILTER (WHERE l_shipdate <= o_orderdate) AS BIGINT) AS f
           FROM lineitem JOIN orders ON l_orderkey = o_orderkey)
SELECT 'Timestamp order check: l_shipdate > o_orderdate' AS check_name,
       CASE WHEN f = 0 THEN 'PASS' ELSE 'FAIL' END AS status, f AS failed_count, total AS total_count,
       coalesce(CAST(f AS DOUBLE) / nullif(total, 0), 0e0) AS failure_rate FROM c
"""

DEDUP_TRIPS_BY_KEY_COUNT_SQL = f"""
SELECT count(*) FROM (SELECT DISTINCT {", ".join(RAW_TRIP_KEY)} FROM trip_records)
"""

