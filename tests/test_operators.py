"""Generic operators on small frames built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql.types import StructType

from tablegate.operators import kpi
from tablegate.operators.conform import match_by_name, schema_check
from tablegate.operators.lookup import attach, missing_keys
from tablegate.plans import gold


def test_ratio_of_rounded_zero_denominator_is_null(spark):
    day = dt.date(2024, 1, 1)
    df = spark.createDataFrame([(day, 0.004, 12.0, 15.0)],
                               "pickup_date date, trip_distance double, total_amount double, "
                               "trip_duration_minutes double")
    r = gold.revenue_efficiency(df).first()
    assert r.total_miles == 0.0 and r.revenue_per_mile is None
    assert r.revenue_per_hour == 48.0


def test_mean_skips_nulls_and_all_null_gives_null(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", 1.0), ("b", None), ("b", 2.0)], "k string, x double")
    rows = {r.k: r for r in kpi.kpi_table(df, ["k"], [kpi.count("n"), kpi.mean("m", "x")]).collect()}
    assert rows["a"].n == 2 and rows["a"].m is None
    assert rows["b"].n == 3 and rows["b"].m == 1.5


def test_lookup_with_repeated_keys_never_repeats_rows(spark):
    facts = spark.createDataFrame([(1,), (2,), (None,), (9,)], "loc int")
    dim = spark.createDataFrame([(1, "B"), (1, "A"), (2, "C")], "LocationID bigint, Borough string")
    out = attach(facts, "loc", dim, "LocationID", {"Borough": "borough"}).collect()
    got = sorted((r.loc if r.loc is not None else -1, r.borough) for r in out)
    assert got == [(-1, None), (1, "A"), (2, "C"), (9, None)]
    orphans = missing_keys(facts, "loc", dim, "LocationID").collect()
    assert [r.loc for r in orphans] == [9]


def test_match_by_name_casts_and_requires_every_column(spark):
    older = spark.createDataFrame([(1, 2.0, 0.5)], "vendorid bigint, passenger_count double, airport_fee double")
    target = StructType.fromDDL("VendorID int, passenger_count bigint, Airport_fee double")
    r = match_by_name(older, target)
    assert r.schema == target and tuple(r.first()) == (1, 2, 0.5)
    with pytest.raises(ValueError):
        match_by_name(older.drop("airport_fee"), target)


def test_schema_check_statuses():
    schema = StructType.fromDDL("a int, b string, extra double")
    assert schema_check(schema, ["a", "b", "missing"]) == [
        ("a", "int", "required"), ("b", "string", "required"), ("missing", None, "missing"),
        ("extra", "double", "dropped")]


def test_one_row_per_key_prefers_latest(spark):
    from tablegate.operators.dedup import one_row_per_key
    df = spark.createDataFrame([(1, 10, "old"), (1, 30, "new"), (1, 20, "mid"), (2, 5, "only"), (None, 1, "n1"),
                                (None, 2, "n2")], "k int, ts int, v string")
    latest = {r.k: r.v for r in one_row_per_key(df, ["k"], prefer_highest=["ts"]).collect()}
    assert latest == {1: "new", 2: "only", None: "n2"}
    smallest = {r.k: r.v for r in one_row_per_key(df, ["k"]).collect()}
    assert smallest == {1: "old", 2: "only", None: "n1"}


def test_distinct_rows_matches_distinct(spark):
    from tablegate.operators.dedup import distinct_rows
    rows = [(1, None, 0.0), (1, None, 0.0), (None, 1, -0.0), (None, 1, 0.0), (2, 2, 1.5), (2, 2, 1.5), (2, 2, 1.5),
            (3, None, None)]
    df = spark.createDataFrame(rows, "a int, b int, c double")
    assert sorted(map(repr, distinct_rows(df).collect())) == sorted(map(repr, df.distinct().collect()))


@pytest.mark.parametrize("most_inside", [3, 1_000_000])
def test_exact_quantiles_match_brute_force(spark, most_inside, monkeypatch):
    import random
    import statistics

    from pyspark.sql import functions as F

    from tablegate.operators import quantiles
    monkeypatch.setattr(quantiles, "SKETCH_VALUES", 30)  # coarse, so that brackets miss and must be widened
    own = random.Random(3)
    columns = {"ties": [float((i * 37) % 101) for i in range(1000)] + [5.0] * 3000, "spread": [own.gauss(0, 1e6) for _ in range(4000)],
               "one": [1.0] + [None] * 3999, "none": [None] * 4000, "two": [0.0, 9.0] * 2000}
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} double" for c in columns))
    found = quantiles.exact_quantiles(df, {c: F.col(c) for c in columns}, [0.25, 0.5, 0.75], most_inside)
    got = {(r.column_name, r.q): r.quantile for r in found.collect()}
    assert {c for c, _ in got} == columns.keys() - {"none"} and got["one", 0.5] == 1.0
    for c in ("ties", "spread", "two"):
        for q, expected in zip([0.25, 0.5, 0.75], statistics.quantiles(columns[c], n=4, method="inclusive")):
            assert got[c, q] == pytest.approx(expected, rel=1e-12)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_file_statistics_skips_missing_paths(spark, sf_small, scratch_dir):
    import os

    from tablegate.sources.files import file_statistics
    stats = file_statistics(spark, [os.path.join(sf_small, "taxi_zones.parquet"),
                                    os.path.join(scratch_dir, "no_such_table.parquet")]).collect()
    assert [(r.file_name, r.row_count) for r in stats] == [("taxi_zones.parquet", 265)]
    assert file_statistics(spark, [os.path.join(scratch_dir, "nothing")]).count() == 0
