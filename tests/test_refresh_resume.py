"""An interrupted refresh, stopped at different points, resumes to the uninterrupted result."""

from __future__ import annotations

import os

from tablegate.plans import refresh
from tablegate.sources.tables import read_table, write_json_marker


def _run(spark, sf_small, scratch_dir, name):
    layout = refresh.Layout(os.path.join(scratch_dir, name))
    source = os.path.join(sf_small, "trip_records.parquet")
    return layout, source


def _counts(rows):
    return dict(rows)


def test_resume_after_bronze_and_during_gold(spark, sf_small, scratch_dir):
    layout, source = _run(spark, sf_small, scratch_dir, "a")
    clean = _counts(refresh.full_refresh(spark, source, layout, run_id="one"))

    # Stop right after bronze was rewritten by a second run.
    refresh.bronze_stage(spark, source, layout, "two")
    write_json_marker(spark, layout.state("silver"), {"run": "two", "state": "started"})
    assert refresh.first_stage_to_run(spark, layout) == ("silver", "two")
    assert _counts(refresh.resume_refresh(spark, source, layout)) == clean
    states = refresh.stage_states(spark, layout)
    assert {s["run"] for s in states.values()} == {"two"}

    # Stop while gold was being written.
    write_json_marker(spark, layout.state("gold"), {"run": "two", "state": "started"})
    assert refresh.first_stage_to_run(spark, layout) == ("gold", "two")
    assert _counts(refresh.resume_refresh(spark, source, layout)) == clean

    # Nothing to do when every stage finished in one run.
    assert refresh.first_stage_to_run(spark, layout) == (None, "two")
    assert _counts(refresh.resume_refresh(spark, source, layout)) == clean


def test_resume_after_a_partial_write(spark, sf_small, scratch_dir):
    layout, source = _run(spark, sf_small, scratch_dir, "b")
    clean = _counts(refresh.full_refresh(spark, source, layout, run_id="one"))
    # A silver write that stopped part way leaves files but no commit marker.
    os.remove(os.path.join(layout.silver_rejected, "_SUCCESS"))
    assert refresh.first_stage_to_run(spark, layout)[0] == "silver"
    assert _counts(refresh.resume_refresh(spark, source, layout)) == clean
    assert read_table(spark, layout.silver_valid).count() == clean["silver_valid"]


def test_quality_gate_blocks_gold_on_failure(spark, sf_small, scratch_dir):
    layout, source = _run(spark, sf_small, scratch_dir, "c")
    try:
        refresh.full_refresh(spark, source, layout, fail_on_quality=True)
        gated = False
    except refresh.QualityGateError:
        gated = True
    report = read_table(spark, layout.report, "json", schema=refresh.REPORT_SCHEMA).first()
    assert gated == (report.summary.quality_status == "FAIL")
    assert os.path.exists(os.path.join(layout.gold("daily_revenue"), "_SUCCESS")) == (not gated)


def test_second_run_stores_the_same_tables(spark, sf_small, scratch_dir):
    layout, source = _run(spark, sf_small, scratch_dir, "d")

    def snapshot():
        tables = {"valid": layout.silver_valid, "rejected": layout.silver_rejected,
                  **{name: layout.gold(name) for name in ("daily_revenue", "hourly_demand", "revenue_efficiency")}}
        out = {name: sorted(map(repr, read_table(spark, path).drop("ingest_timestamp").collect()))
               for name, path in tables.items()}
        report = read_table(spark, layout.report, "json", schema=refresh.REPORT_SCHEMA).first()
        out["report"] = (report.summary, report.checks)
        return out

    refresh.full_refresh(spark, source, layout)
    first = snapshot()
    refresh.full_refresh(spark, source, layout)
    assert snapshot() == first
