"""The layered refresh: bronze, silver, quality report and gold, on one session.

Each stage reads what the previous one stored and replaces its own outputs.
Row counts are taken while tables are written (``DataFrame.observe``), never
by a second pass over the source. The stages can run alone, in order
(:func:`full_refresh`), behind the optional quality gate, or be resumed
after a stop (:func:`resume_refresh`).

Resuming relies on two facts. Spark's committer writes ``_SUCCESS`` only
when a whole table has landed, and every stage records its run id in a small
state file under ``_state/`` when it starts and again when it finishes.
A stage is reused only if it finished, its tables are complete and it
belongs to the same run as the stages before it; otherwise it and every
later stage run again. No stage overwrites a table it reads.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, LongType, StringType, StructField,
                               StructType)

from tablegate.operators import quality
from tablegate.operators.rules import REASON_COLUMN, any_fires, tag
from tablegate.plans import gold, trips
from tablegate.sources.files import read_with_lineage
from tablegate.sources.tables import (DEFAULT_FORMAT, is_complete, read_json_marker, read_table,
                                      run_concurrently, write_by_day, write_json_marker, write_table)

STAGES = ("bronze", "silver", "quality", "gold")

CHECK_RESULT = StructType([
    StructField("check_name", StringType()),
    StructField("status", StringType()),
    StructField("failed_count", LongType()),
    StructField("total_count", LongType()),
    StructField("failure_rate", DoubleType()),
])

REPORT_SCHEMA = StructType([
    StructField("report_generated_at", StringType()),
    StructField("dataset", StringType()),
    StructField("layer", StringType()),
    StructField("summary", StructType([
        StructField("silver_rows", LongType()),
        StructField("rejected_rows", LongType()),
        StructField("total_checks", LongType()),
        StructField("failed_checks", LongType()),
        StructField("quality_status", StringType()),
    ])),
    StructField("checks", ArrayType(CHECK_RESULT)),
])


class QualityGateError(RuntimeError):
    """Raised after the report is stored when the gate is on and the report fails."""


@dataclass(frozen=True)
class Layout:
    """Where each stored table lives under one root folder, and how.

    With ``by_day`` the trip and gold tables have a folder per pickup day, so
    that merges and republished months write only the days they change. Merges
    leave bronze alone: without ``bronze_by_day`` it is stored as delivered.
    """

    root: str
    fmt: str = DEFAULT_FORMAT
    by_day: bool = False
    bronze_by_day: bool = True

    def _p(self, rel: str) -> str:
        return f"{self.root.rstrip('/')}/{rel}"

    @property
    def bronze(self) -> str:
        return self._p("bronze/trips")

    @property
    def silver_valid(self) -> str:
        return self._p("silver/trips_clean")

    @property
    def silver_rejected(self) -> str:
        return self._p("silver/trips_rejected")

    @property
    def report(self) -> str:
        return self._p("reports/silver_data_quality_report")

    @property
    def quality_table(self) -> str:
        return self._p("gold/quality_summary")

    def gold(self, name: str) -> str:
        return self._p(f"gold/{name}")

    def work(self, name: str) -> str:
        return self._p(f"_work/{name}")

    def state(self, stage: str) -> str:
        return self._p(f"_state/{stage}.json")

    def outputs(self, stage: str) -> list[str]:
        if stage == "bronze":
            return [self.bronze]
        if stage == "silver":
            return [self.silver_valid, self.silver_rejected]
        if stage == "quality":
            return [self.report]
        return [self.gold(n) for n in gold.GOLD_TABLES]


def _start(spark: SparkSession, layout: Layout, stage: str, run_id: str) -> None:
    write_json_marker(spark, layout.state(stage), {"run": run_id, "state": "started"})


def _finish(spark: SparkSession, layout: Layout, stage: str, run_id: str, counts: dict) -> None:
    write_json_marker(spark, layout.state(stage), {"run": run_id, "state": "done", "counts": counts})


def store(df: DataFrame, path: str, layout: Layout, gathered: bool = False) -> None:
    """Write a silver or gold table as the layout says; ``gathered`` rows are together by day already."""
    if layout.by_day:
        write_by_day(df, path, F.col("pickup_date"), layout.fmt, gathered=gathered)
    else:
        write_table(df, path, layout.fmt)


def store_bronze(bronze: DataFrame, layout: Layout, mode: str = "overwrite") -> None:
    """Write raw trips with lineage to bronze as the layout says."""
    if layout.by_day and layout.bronze_by_day:
        write_by_day(bronze, layout.bronze, trips.raw_pickup_day(bronze), layout.fmt, mode)
    else:
        write_table(bronze, layout.bronze, layout.fmt, mode=mode)


def by_day(silver: DataFrame, layout: Layout) -> DataFrame:
    """Silver trips brought together by pickup day if the layout asks for it; in order of time, which compresses best."""
    def gathered(rows: DataFrame) -> DataFrame:
        return rows.hint("rebalance", "pickup_date").sortWithinPartitions("pickup_date", "pickup_ts")
    return trips.moved(silver, gathered) if layout.by_day else silver


def _observed_count(obs: Observation, name: str = "rows") -> int:
    return int(obs.get.get(name) or 0)


# --------------------------------------------------------------------------- stages

def bronze_stage(spark: SparkSession, source: str, layout: Layout, run_id: str) -> dict:
    """Raw file plus lineage replaces the bronze table; returns the rows written."""
    _start(spark, layout, "bronze", run_id)
    obs = Observation("bronze")
    bronze = read_with_lineage(spark, source).observe(obs, F.count(F.lit(1)).alias("rows"))
    store_bronze(bronze, layout)
    counts = {"bronze": _observed_count(obs)}
    _finish(spark, layout, "bronze", run_id, counts)
    return counts


def silver_stage(spark: SparkSession, layout: Layout, run_id: str) -> dict:
    """Conform and tag bronze; write the valid and the rejected table.

    The valid write observes both counts on the tagged rows before the
    filter, so the two tables are counted without an extra pass.
    """
    _start(spark, layout, "silver", run_id)
    silver = trips.to_silver(read_table(spark, layout.bronze, layout.fmt), lineage=True)
    broken = any_fires(trips.RULES)
    obs = Observation("silver")
    observed = silver.observe(obs, F.count_if(~broken).alias("valid"), F.count_if(broken).alias("rejected"))
    run_concurrently(
        lambda: store(by_day(observed.filter(~broken), layout), layout.silver_valid, layout, gathered=True),
        lambda: store(by_day(tag(silver.filter(broken), trips.RULES), layout), layout.silver_rejected, layout, gathered=True))
    counts = {"silver_valid": _observed_count(obs, "valid"), "silver_rejected": _observed_count(obs, "rejected")}
    _finish(spark, layout, "silver", run_id, counts)
    return counts


def quality_report(valid: DataFrame, rejected: DataFrame, generated_at: str | None = None) -> DataFrame:
    """One-row report: run metadata, the summary and the 16 check results in order.

    Valid and rejected rows are stacked with a flag and counted in a single
    aggregate (only the columns the checks read are scanned).
    """
    generated_at = generated_at or dt.datetime.now(dt.timezone.utc).isoformat()
    cols = [c for c in valid.columns]
    both = (valid.select(*cols, F.lit(True).alias("_valid"))
            .unionByName(rejected.select(*cols, F.lit(False).alias("_valid"))))
    counters = both.agg(*quality.check_counters(trips.SILVER_CHECKS, where=F.col("_valid")),
                        F.count_if(~F.col("_valid")).alias("rejected_rows"))
    checks = quality.results_array(trips.SILVER_CHECKS)
    failed = F.aggregate(checks, F.lit(0).cast("bigint"),
                         lambda acc, c: acc + F.when(c["status"] == "FAIL", 1).otherwise(0).cast("bigint"))
    return counters.select(
        F.lit(generated_at).alias("report_generated_at"),
        F.lit(trips.REPORT_DATASET).alias("dataset"),
        F.lit(trips.REPORT_LAYER).alias("layer"),
        F.struct(F.col("total").cast("bigint").alias("silver_rows"),
                 F.col("rejected_rows").cast("bigint").alias("rejected_rows"),
                 F.lit(len(trips.SILVER_CHECKS)).cast("bigint").alias("total_checks"),
                 failed.alias("failed_checks"),
                 F.when(failed == 0, "PASS").otherwise("FAIL").alias("quality_status")).alias("summary"),
        checks.alias("checks"))


def checks_with_summary(valid: DataFrame, rejected: DataFrame) -> DataFrame:
    """The 16 check results over valid rows, each row carrying the run summary.

    One aggregate over the stacked valid and rejected rows, as in
    :func:`quality_report`, laid out flat: ordinal, the result columns,
    then silver_rows, rejected_rows and quality_status.
    """
    cols = list(valid.columns)
    both = (valid.select(*cols, F.lit(True).alias("_valid"))
            .unionByName(rejected.select(*cols, F.lit(False).alias("_valid"))))
    counters = both.agg(*quality.check_counters(trips.SILVER_CHECKS, where=F.col("_valid")),
                        F.count_if(~F.col("_valid")).cast("bigint").alias("rejected_rows"))
    checks = quality.results_array(trips.SILVER_CHECKS)
    failed = F.aggregate(checks, F.lit(0), lambda acc, c: acc + F.when(c["status"] == "FAIL", 1).otherwise(0))
    with_status = counters.withColumn("quality_status", F.when(failed == 0, "PASS").otherwise("FAIL"))
    rows = quality.results_from_counters(with_status, trips.SILVER_CHECKS)
    return rows.select("ordinal", "check_name", "status", "failed_count", "total_count", "failure_rate",
                       F.col("total_count").alias("silver_rows"), "rejected_rows", "quality_status")


def quality_stage(spark: SparkSession, layout: Layout, run_id: str, results_table: bool = False) -> dict:
    """Write the JSON report (and optionally the results table); return its summary.

    A failing report is stored and the stage ends normally.
    """
    _start(spark, layout, "quality", run_id)
    valid = read_table(spark, layout.silver_valid, layout.fmt)
    rejected = read_table(spark, layout.silver_rejected, layout.fmt)
    report = quality_report(valid, rejected)
    write_table(report.coalesce(1), layout.report, "json")
    stored = read_table(spark, layout.report, "json", schema=REPORT_SCHEMA)
    if results_table:
        write_table(results_rows(stored), layout.quality_table, layout.fmt)
    summary = stored.select("summary.*").first().asDict()
    _finish(spark, layout, "quality", run_id, {"quality_report": 1, "summary": summary})
    return summary


def results_rows(report: DataFrame) -> DataFrame:
    """The report's checks as one row per check with its 1-based ordinal."""
    return report.select(F.posexplode("checks").alias("pos", "c")).select(
        (F.col("pos") + 1).cast("int").alias("ordinal"), "c.*")


def gold_stage(spark: SparkSession, layout: Layout, run_id: str, preview: bool = True) -> dict:
    """Build the three KPI tables from one hourly aggregate of valid silver."""
    _start(spark, layout, "gold", run_id)
    valid = read_table(spark, layout.silver_valid, layout.fmt)
    # The hourly partials are tiny (days x 24 rows). Writing them once under
    # the root cuts the lineage, so the three gold writes share one scan.
    write_table(gold.hourly_partials(valid), layout.work("gold_hourly_partials"), layout.fmt)
    parts = read_table(spark, layout.work("gold_hourly_partials"), layout.fmt)
    observations = {name: Observation(name) for name in gold.GOLD_TABLES}

    def writer(name: str, table: DataFrame):
        return lambda: store(table.observe(observations[name], F.count(F.lit(1)).alias("rows")),
                             layout.gold(name), layout)
    run_concurrently(*[writer(name, table) for name, table in gold.gold_from_partials(parts).items()])
    counts = {name: _observed_count(obs) for name, obs in observations.items()}
    if preview:
        for name, (keys, _) in gold.GOLD_TABLES.items():
            read_table(spark, layout.gold(name), layout.fmt).orderBy(*keys).show(10, truncate=False)
    _finish(spark, layout, "gold", run_id, counts)
    return counts


# --------------------------------------------------------------------------- runs

def _check_gate(summary: dict) -> None:
    if summary["quality_status"] != "PASS":
        raise QualityGateError(
            f"silver quality report failed {summary['failed_checks']} of {summary['total_checks']} checks")


def _run_stage(spark, stage, source, layout, run_id, results_table, gate):
    if stage == "bronze":
        return bronze_stage(spark, source, layout, run_id)
    if stage == "silver":
        return silver_stage(spark, layout, run_id)
    if stage == "quality":
        summary = quality_stage(spark, layout, run_id, results_table=results_table)
        if gate:
            _check_gate(summary)
        return {"quality_report": 1, "summary": summary}
    return gold_stage(spark, layout, run_id)


def _flatten(counts_by_stage: dict) -> list[tuple[str, int]]:
    order = ["bronze", "silver_valid", "silver_rejected", "quality_report",
             "daily_revenue", "hourly_demand", "revenue_efficiency"]
    flat = {}
    for counts in counts_by_stage.values():
        flat.update({k: v for k, v in counts.items() if k != "summary"})
    return [(name, int(flat[name])) for name in order if name in flat]


def full_refresh(spark: SparkSession, source: str, layout: Layout, run_id: str | None = None,
                 fail_on_quality: bool = False, results_table: bool = False,
                 start_at: str = "bronze", stop_after: str = "gold") -> list[tuple[str, int]]:
    """Run the stages from ``start_at`` through ``stop_after``; return ``(table, rows stored)`` pairs.

    Each stage reads what the previous one stored, so a later stage can be
    started alone on the stored output of the one before.
    """
    run_id = run_id or uuid.uuid4().hex
    write_json_marker(spark, layout.state("options"), {"gate": fail_on_quality})
    done = {}
    for stage in STAGES[STAGES.index(start_at):STAGES.index(stop_after) + 1]:
        done[stage] = _run_stage(spark, stage, source, layout, run_id, results_table, fail_on_quality)
    return _flatten(done)


def stage_states(spark: SparkSession, layout: Layout) -> dict[str, dict | None]:
    """The recorded state of every stage (None where a stage never started)."""
    return {s: read_json_marker(spark, layout.state(s)) for s in STAGES}


def first_stage_to_run(spark: SparkSession, layout: Layout) -> tuple[str | None, str | None]:
    """The earliest stage that must run again, and the run id the kept stages share.

    Returns ``(None, run_id)`` when every stage finished in one run.
    """
    states = stage_states(spark, layout)
    run_id = None
    for stage in STAGES:
        st = states[stage]
        complete = (st is not None and st.get("state") == "done"
                    and all(is_complete(spark, p) for p in layout.outputs(stage)))
        if not complete or (run_id is not None and st.get("run") != run_id):
            return stage, run_id
        run_id = st["run"]
    return None, run_id


def resume_refresh(spark: SparkSession, source: str, layout: Layout,
                   results_table: bool = False) -> list[tuple[str, int]]:
    """Finish an interrupted refresh so the stored tables equal an uninterrupted run.

    Finished stages of the interrupted run are kept; the first unfinished
    stage and every later one run again under that run's id. A quality gate
    that the refresh was started with still holds.
    """
    gate = (read_json_marker(spark, layout.state("options")) or {}).get("gate", False)
    start, run_id = first_stage_to_run(spark, layout)
    states = stage_states(spark, layout)
    run_id = run_id or uuid.uuid4().hex
    done = {}
    for stage in STAGES:
        if start is not None and STAGES.index(stage) >= STAGES.index(start):
            done[stage] = _run_stage(spark, stage, source, layout, run_id, results_table, gate)
        else:
            done[stage] = states[stage]["counts"]
            if gate and stage == "quality":
                _check_gate(done[stage]["summary"])
    return _flatten(done)


def refresh_counts_frame(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    """``(table_name, row_count)`` pairs as a DataFrame."""
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def stored_silver_with_reason(spark: SparkSession, layout: Layout, days: list | None = None) -> DataFrame:
    """Both silver tables, or some days of them, as one frame, valid rows carrying an empty reason."""
    valid = read_table(spark, layout.silver_valid, layout.fmt, days=days).withColumn(REASON_COLUMN, F.lit(""))
    return valid.unionByName(read_table(spark, layout.silver_rejected, layout.fmt, days=days))
