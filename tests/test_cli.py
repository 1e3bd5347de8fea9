"""The command line runs the refresh and single stages on the current session."""

from __future__ import annotations

import os

from tablegate.__main__ import main
from tablegate.sources.tables import is_complete


def test_refresh_then_one_stage_alone(spark, sf_small, scratch_dir, capsys):
    source = os.path.join(sf_small, "trip_records.parquet")
    root = os.path.join(scratch_dir, "lake")
    assert main(["refresh", "--source", source, "--root", root]) == 0
    printed = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines()
                   if "\t" in line)
    assert int(printed["bronze"]) == 4022 and printed["quality_report"] == "1"
    assert main(["stage", "gold", "--source", source, "--root", root]) == 0
    out = capsys.readouterr().out
    assert "daily_revenue\t" in out and "bronze\t" not in out
    assert is_complete(spark, os.path.join(root, "gold", "daily_revenue"))


def test_gate_exit_status_follows_the_report(spark, sf_small, scratch_dir, capsys):
    from tablegate.plans import refresh
    from tablegate.sources.tables import read_table

    source = os.path.join(sf_small, "trip_records.parquet")
    root = os.path.join(scratch_dir, "gated")
    status = main(["refresh", "--source", source, "--root", root, "--gate"])
    report = read_table(spark, os.path.join(root, "reports", "silver_data_quality_report"), "json",
                        schema=refresh.REPORT_SCHEMA).first()
    passed = report.summary.quality_status == "PASS"
    assert status == (0 if passed else 2)
    assert is_complete(spark, os.path.join(root, "gold", "daily_revenue")) == passed
