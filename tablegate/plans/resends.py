"""Later deliveries: classify, append to bronze, merge into silver, refresh gold days.

A later delivery (``trip_resends``) arrives in an older file layout and
holds trips re-sent unchanged, trips re-sent with corrections and trips
reported late. A trip is identified by its natural key (vendor, pickup
and dropoff time, pickup and dropoff zone; NULL equal to NULL), which is
not guaranteed unique.

Joins against the (large) existing trips always run on de-duplicated
sides: exact repeats and repeated keys collapse in a partial aggregate
first, so a hot key cannot skew the join and no join multiplies rows.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tablegate.operators.conform import match_by_name
from tablegate.operators.rules import REASON_COLUMN
from tablegate.plans import gold, refresh, trips
from tablegate.plans.inputs import TRIP_RECORDS, TRIP_RESENDS, silver_trips, table_path
from tablegate.plans.layers import new_layout
from tablegate.plans.refresh import Layout
from tablegate.plans.trips import SILVER_COLUMNS, SILVER_COLUMNS_NO_LINEAGE, SILVER_TRIP_KEY, silver_sql
from tablegate.sources.files import with_lineage
from tablegate.sources.tables import (among, read_json_marker, read_table, replace_days, run_concurrently,
                                      write_json_marker, write_table)

SOURCE_TABLE = "source_table"

#: Flags of rows staged for a merge: ``_arrives`` if the row's key replaces stored rows, ``_stays`` if nothing replaces the row itself.
ARRIVES, STAYS = "_arrives", "_stays"


def _null_safe_match(left: DataFrame, right: DataFrame, cols: list[str], prefix: str) -> Column:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[f"{prefix}{c}"])
        cond = term if cond is None else cond & term
    return cond


def _flagged(df: DataFrame, other: DataFrame, cols: list[str], flag: str) -> DataFrame:
    """``df`` plus a boolean ``flag``: some row of ``other`` equals it on ``cols``.

    ``other`` is reduced to its distinct ``cols`` first, so each row of
    ``df`` matches at most once.
    """
    prefix = f"_{flag}_"
    right = (other.select(*cols).distinct()
             .select(*[F.col(c).alias(f"{prefix}{c}") for c in cols], F.lit(True).alias(flag)))
    joined = df.join(right, _null_safe_match(df, right, cols, prefix), "left")
    return joined.select(*df.columns, F.coalesce(F.col(flag), F.lit(False)).alias(flag))


def delivered_keys(delivered: DataFrame, prefix: str = "_k_") -> DataFrame:
    """Distinct natural keys of a delivery, renamed with ``prefix``."""
    return delivered.select(*[F.col(c).alias(f"{prefix}{c}") for c in SILVER_TRIP_KEY]).distinct()


def sharing_a_key(existing: DataFrame, delivered: DataFrame) -> DataFrame:
    """Existing rows whose natural key occurs in the delivery (NULL equal to NULL).

    Only the delivery's distinct keys take part, which adaptive execution
    broadcasts while they are small.
    """
    keys = delivered_keys(delivered)
    return existing.join(keys, _null_safe_match(existing, keys, SILVER_TRIP_KEY, "_k_"), "left_semi")


def classify(resent: DataFrame, existing: DataFrame) -> DataFrame:
    """Label each delivered row ``unchanged``, ``corrected`` or ``new``.

    Only existing rows that share a key with the delivery can make a
    delivered row unchanged or corrected, so the comparison joins run on
    that subset.
    """
    cols = SILVER_COLUMNS_NO_LINEAGE
    relevant = sharing_a_key(existing.select(*cols), resent)
    s = _flagged(_flagged(resent.select(*cols), relevant, cols, "_same_row"), relevant, SILVER_TRIP_KEY, "_same_key")
    label = (F.when(F.col("_same_row"), "unchanged").when(F.col("_same_key"), "corrected").otherwise("new"))
    return s.withColumn("change_class", label).drop("_same_row", "_same_key")


def resend_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the later delivery per change class, and days touched by new trips."""
    t = silver_trips(spark, folder, lineage=False, table=TRIP_RECORDS)
    s = silver_trips(spark, folder, lineage=False, table=TRIP_RESENDS)
    labelled = classify(s, t)
    return (labelled.groupBy("change_class")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.when(F.first("change_class") == "new", F.count_distinct("pickup_date"))
                 .cast("bigint").alias("new_days"))
            .orderBy("change_class"))


# --------------------------------------------------------------------------- bronze append

def append_to_bronze(spark: SparkSession, source: str, layout: Layout, run_id: str | None = None) -> int:
    """Append one delivered file to bronze, once, reconciling its layout.

    Columns are matched by name ignoring case and cast to the bronze types;
    lineage is stamped on the scan. A state file per delivery records the
    append to this run of the bronze table, so a rebuilt bronze takes the
    delivery again. After a stop, only the rows that have not landed yet are
    added, so reruns add each row once in total. Returns the number of rows
    appended by this call.
    """
    run_id = run_id or uuid.uuid4().hex
    name = source.rstrip("/").rsplit("/", 1)[-1]
    # Keyed by the full path, so same-named deliveries from different folders stay apart.
    marker = layout.state(f"append-{name}-{hashlib.sha1(source.encode('utf-8')).hexdigest()[:16]}")
    state = read_json_marker(spark, marker)
    bronze_run = (read_json_marker(spark, layout.state("bronze")) or {}).get("run")
    if state and state.get("state") == "done" and state.get("bronze_run") == bronze_run:
        return 0
    bronze = read_table(spark, layout.bronze, layout.fmt)
    delivered = with_lineage(spark.read.parquet(source))
    appended = match_by_name(delivered, bronze.schema)
    landed = bronze.join(delivered.select("source_file").distinct(), "source_file", "left_semi").select(bronze.columns)
    if not landed.isEmpty():
        rest = appended.drop("ingest_timestamp").exceptAll(landed.drop("ingest_timestamp"))
        appended = rest.withColumn("ingest_timestamp", F.current_timestamp()).select(bronze.columns)
        # Stored first: the rows to add may not be read from the table while it is written to.
        missing = layout.work(f"append-{run_id}")
        write_table(appended, missing, layout.fmt)
        appended = read_table(spark, missing, layout.fmt)
    write_json_marker(spark, marker, {"run": run_id, "state": "started"})
    obs = Observation(f"append-{name}")
    refresh.store_bronze(appended.observe(obs, F.count(F.lit(1)).alias("rows")), layout, mode="append")
    n = int(obs.get.get("rows") or 0)
    write_json_marker(spark, marker, {"run": run_id, "state": "done", "rows": n, "bronze_run": bronze_run})
    return n


def bronze_append_resends(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze from trip_records, then the later delivery appended once; the stored bronze."""
    layout = new_layout(spark, "bronze_append_resends")
    refresh.bronze_stage(spark, table_path(folder, TRIP_RECORDS), layout, "append")
    append_to_bronze(spark, table_path(folder, TRIP_RESENDS), layout)
    # A second run of the same append adds nothing.
    append_to_bronze(spark, table_path(folder, TRIP_RESENDS), layout)
    return read_table(spark, layout.bronze, layout.fmt)


# --------------------------------------------------------------------------- silver merge

def _with_source(df: DataFrame) -> DataFrame:
    # A table is a file or a folder of part files; either way the first name ending in .parquet is the table's.
    # Finding it as plain text takes a small part of the time that the pattern takes, which is left for paths without one.
    name = F.substring_index(F.substring_index(F.concat("source_file", F.lit("/")), ".parquet/", 1), "/", -1)
    other = F.regexp_extract("source_file", r"([^/]+?)(\.parquet(/.*)?)?$", 1)
    return df.withColumn(SOURCE_TABLE, F.when(name != "", name).otherwise(other))


def merged(staged: DataFrame, own: Column) -> DataFrame:
    """Rows of one silver table, those in ``own``, once staged rows are merged by key.

    Rows are dealt out by pickup time, which is part of the key. That brings
    together equal keys and days alike, so trips are shuffled once for both the
    merge and the table by day.
    """
    def arrived(rows: DataFrame) -> DataFrame:
        key = Window.partitionBy("pickup_date", *SILVER_TRIP_KEY)
        together = rows.repartitionByRange("pickup_date", "pickup_ts")
        return together.withColumn("_replaced", F.max(ARRIVES).over(key)).filter(own & (F.col(STAYS) | ~F.col("_replaced")))
    rows = staged.filter(own | F.col(ARRIVES))
    return trips.moved(rows, arrived).drop(STAYS, ARRIVES)


def upsert_silver(spark: SparkSession, source: str, layout: Layout, run_id: str | None = None) -> dict:
    """Merge a delivered file into the stored silver tables.

    The pickup time is part of the key, so only the pickup days that occur in
    the delivery can change. Where the layout is by day, no other day is read or
    written. Their stored and delivered rows are staged under the root first and
    then merged over the stored ones, so nothing is overwritten while it is being
    read. The pickup days of removed and inserted valid rows are stored as well,
    for the incremental gold refresh. A merge that stopped while writing is
    finished from its staged rows before anything else; the next merge takes
    their place.
    """
    run_id = run_id or uuid.uuid4().hex
    silver_run = (read_json_marker(spark, layout.state("silver")) or {}).get("run")
    last = read_json_marker(spark, layout.state("merge")) or {}
    if last.get("state") == "staged" and last.get("silver_run") == silver_run:
        _store_merged(spark, layout, last)
        if last["source"] == source:
            return {"stage": last["stage"]}
    delivered = trips.tagged(trips.to_silver(with_lineage(spark.read.parquet(source)), lineage=True))
    inserted = delivered.dropDuplicates([c for c in delivered.columns if c not in ("ingest_timestamp", "source_file")])
    days = pickup_days(delivered) if layout.by_day else None
    existing = refresh.stored_silver_with_reason(spark, layout, days)
    staged = (existing.select("*", F.lit(False).alias(ARRIVES), F.lit(False).alias(STAYS))
              .unionByName(inserted.select("*", F.lit(True).alias(ARRIVES), F.lit(True).alias(STAYS))))
    stage = layout.work("merge")
    touched = spark.createDataFrame([(day,) for day in touched_days(spark, layout, delivered)], "pickup_date date")
    # The merge works out duration and ratios anew, so they are not staged.
    run_concurrently(lambda: write_table(staged.drop(*trips.MEASURED_COLUMNS), f"{stage}/silver", layout.fmt),
                     lambda: write_table(touched, f"{stage}/touched_days", layout.fmt))
    merge = {"run": run_id, "state": "staged", "stage": stage, "source": source, "silver_run": silver_run,
             "days": days and [d and d.isoformat() for d in days]}
    write_json_marker(spark, layout.state("merge"), merge)
    _store_merged(spark, layout, merge)
    return {"stage": stage}


def pickup_days(delivered: DataFrame) -> list[dt.date | None]:
    """The different pickup days of a delivery, at most one for each day of the calendar."""
    return [row[0] for row in delivered.select("pickup_date").distinct().collect()]


def touched_days(spark: SparkSession, layout: Layout, delivered: DataFrame) -> list[dt.date | None]:
    """Pickup days of the valid rows that a delivery inserts or removes.

    Stored trips are only looked at for days to which no valid row comes.
    """
    valid = F.col(REASON_COLUMN) == ""
    came = delivered.groupBy("pickup_date").agg(F.max(valid)).collect()  # one row for each day of the calendar
    touched, rest = ([day for day, any_valid in came if any_valid is found] for found in (True, False))
    if rest:
        stored = read_table(spark, layout.silver_valid, layout.fmt, days=rest if layout.by_day else None)
        touched += pickup_days(sharing_a_key(stored.filter(among(F.col("pickup_date"), rest)), delivered))
    return touched


def replace_silver(rows: DataFrame, layout: Layout, days: list[dt.date | None] | None) -> None:
    """Put tagged rows in the place of all stored silver rows, or of those of ``days``."""
    _replace_tables(rows.filter, layout, days)


def store_merge(staged: DataFrame, layout: Layout, days: list[dt.date | None] | None) -> None:
    """Merge staged rows by key and put them in the place of all stored silver rows, or of those of ``days``."""
    _replace_tables(lambda own: merged(staged, own), layout, days, gathered=True)


def _replace_tables(rows: Callable[[Column], DataFrame], layout: Layout, days: list[dt.date | None] | None,
                    gathered: bool = False) -> None:
    """Write the ``rows`` of either silver table, told by their reason, as all of it or as its ``days``."""
    reason = F.col(REASON_COLUMN)
    tables = ((rows(reason == "").drop(REASON_COLUMN), layout.silver_valid), (rows(reason != ""), layout.silver_rejected))
    run_concurrently(*[
        (lambda own=own, path=path: refresh.store(own, path, layout, gathered)) if days is None else
        (lambda own=own, path=path: replace_days(own, path, F.col("pickup_date"), days, layout.fmt, gathered))
        for own, path in tables])


def _store_merged(spark: SparkSession, layout: Layout, merge: dict) -> None:
    """Store a staged merge in the silver tables and record that it is done."""
    days = merge["days"] and [d and dt.date.fromisoformat(d) for d in merge["days"]]
    staged = trips.measured(read_table(spark, f"{merge['stage']}/silver", layout.fmt))
    store_merge(staged.select(*SILVER_COLUMNS, REASON_COLUMN, ARRIVES, STAYS), layout, days)
    write_json_marker(spark, layout.state("merge"), merge | {"state": "done"})


def silver_upsert_resends(spark: SparkSession, folder: str) -> DataFrame:
    """Silver from trip_records, then the later delivery merged by key; both stored tables."""
    layout = new_layout(spark, "silver_upsert_resends", by_day=True, bronze_by_day=False)
    refresh.bronze_stage(spark, table_path(folder, TRIP_RECORDS), layout, "upsert")
    refresh.silver_stage(spark, layout, "upsert")
    upsert_silver(spark, table_path(folder, TRIP_RESENDS), layout)
    stored = _with_source(refresh.stored_silver_with_reason(spark, layout))
    return stored.select(SOURCE_TABLE, *SILVER_COLUMNS_NO_LINEAGE, REASON_COLUMN)


# --------------------------------------------------------------------------- gold days

def refresh_daily_revenue(spark: SparkSession, layout: Layout, touched_days: DataFrame) -> None:
    """Recompute daily revenue only for ``touched_days`` and upsert those rows.

    Unaffected days keep their stored rows, and their files where the layout
    is by day; an affected day left without valid trips loses its row.
    """
    days = pickup_days(touched_days)
    if not layout.by_day:
        write_table(gold.daily_revenue(read_table(spark, layout.silver_valid, layout.fmt)),
                    layout.gold("daily_revenue"), layout.fmt)
    elif days:
        valid = read_table(spark, layout.silver_valid, layout.fmt, days=days)
        replace_days(gold.daily_revenue(valid), layout.gold("daily_revenue"), F.col("pickup_date"), days, layout.fmt)


def gold_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh, resend merge, then only the touched days of daily revenue; the stored table."""
    layout = new_layout(spark, "gold_incremental_refresh", by_day=True, bronze_by_day=False)
    refresh.full_refresh(spark, table_path(folder, TRIP_RECORDS), layout, run_id="base")
    info = upsert_silver(spark, table_path(folder, TRIP_RESENDS), layout)
    touched = read_table(spark, f"{info['stage']}/touched_days", layout.fmt)
    refresh_daily_revenue(spark, layout, touched)
    return read_table(spark, layout.gold("daily_revenue"), layout.fmt).orderBy("pickup_date")


# The same results stated in DuckDB SQL over the raw views.

_T_S = f"{silver_sql('trip_records', prefix='t_')}, {silver_sql('trip_resends', prefix='s_')}"
_ALL = SILVER_COLUMNS_NO_LINEAGE
_ROW_EQ = " AND ".join(f"t.{c} IS NOT DISTINCT FROM s.{c}" for c in _ALL)
_KEY_EQ = " AND ".join(f"t.{c} IS NOT DISTINCT FROM s.{c}" for c in SILVER_TRIP_KEY)

RESEND_CLASSIFICATION_SQL = f"""
WITH {_T_S}, labelled AS (
  SELECT s.*, CASE WHEN EXISTS (SELECT 1 FROM t_silver t WHERE {_ROW_EQ}) THEN 'unchanged'
                   WHEN EXISTS (SELECT 1 FROM t_silver t WHERE {_KEY_EQ}) THEN 'corrected'
                   ELSE 'new' END AS change_class
  FROM s_silver s
)
SELECT change_class, CAST(count(*) AS BIGINT) AS row_count,
       CASE WHEN change_class = 'new' THEN CAST(count(DISTINCT pickup_date) AS BIGINT) END AS new_days
FROM labelled GROUP BY change_class ORDER BY change_class
"""

SILVER_UPSERT_RESENDS_SQL = f"""
WITH {_T_S}
SELECT 'trip_records' AS source_table, {", ".join(_ALL)}, {trips.reason_sql()} AS rejection_reason
FROM t_silver t WHERE NOT EXISTS (SELECT 1 FROM s_silver s WHERE {_KEY_EQ})
UNION ALL
SELECT DISTINCT 'trip_resends', {", ".join(_ALL)}, {trips.reason_sql()} FROM s_silver
"""

GOLD_INCREMENTAL_REFRESH_SQL = f"""
WITH merged AS ({SILVER_UPSERT_RESENDS_SQL})
SELECT pickup_date, CAST(count(*) AS BIGINT) AS trip_count,
       {trips.round_sql("sum(total_amount)")} AS total_revenue,
       {trips.round_sql("avg(total_amount)")} AS avg_total_amount,
       {trips.round_sql("avg(trip_distance)")} AS avg_trip_distance
FROM merged WHERE rejection_reason = '' GROUP BY pickup_date ORDER BY pickup_date
"""
