"""Plan shapes: pruned scans, pushed filters, one scan per suite, no Python on the data path."""

from __future__ import annotations

from tablegate.operators.quality import run_checks
from tablegate.plans import gold, silver, trips, zones
from tablegate.plans.inputs import raw_trips, silver_trips


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_is_map_only_and_prunes_columns(spark, sf_small):
    valid = trips.valid(silver_trips(spark, sf_small, lineage=False)).select("pickup_date", "total_amount")
    plan = physical(valid)
    assert "Exchange" not in plan
    assert "store_and_fwd_flag" not in plan and "congestion_surcharge" not in plan
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime)" in plan


def test_check_suite_is_one_scan_and_one_aggregate(spark, sf_small):
    plan = physical(run_checks(silver_trips(spark, sf_small, lineage=False), trips.SILVER_CHECKS))
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Exchange") <= 1


def test_no_python_evaluation_in_core_jobs(spark, sf_small):
    jobs = [gold.daily_revenue_report, gold.hourly_demand_report, silver.rule_hit_counts,
            zones.zone_daily_demand, zones.top_routes_daily, zones.silver_zone_enriched]
    for job in jobs:
        plan = physical(job(spark, sf_small))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_zone_lookup_joins_after_aggregation(spark, sf_small):
    plan = physical(zones.zone_daily_demand(spark, sf_small))
    assert "BroadcastHashJoin" in plan
    # The trip scan feeds a partial aggregate before any join.
    trip_scan = plan.index("trip_records")
    assert plan.rfind("HashAggregate", 0, trip_scan) != -1


def test_raw_scan_reads_only_needed_columns(spark, sf_small):
    plan = physical(raw_trips(spark, sf_small).groupBy("PULocationID").count())
    assert "ReadSchema: struct<PULocationID:int>" in plan


def test_quality_report_reads_only_check_columns(spark, sf_small, scratch_dir):
    import os

    from tablegate.plans import refresh
    from tablegate.sources.tables import read_table

    layout = refresh.Layout(os.path.join(scratch_dir, "lake"))
    refresh.bronze_stage(spark, os.path.join(sf_small, "trip_records.parquet"), layout, "plan")
    refresh.silver_stage(spark, layout, "plan")
    report = refresh.quality_report(read_table(spark, layout.silver_valid), read_table(spark, layout.silver_rejected))
    plan = physical(report)
    assert "ReadSchema: struct<>" in plan          # rejected rows are only counted
    assert "rate_code_id" not in plan and "source_file" not in plan and "tip_amount" not in plan
