"""Profiles match SQL statements, exact rank bounds or brute-force counts."""

from __future__ import annotations

import pytest

from tablegate.plans import profiling
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("job,sql,ordered", [
    (profiling.profile_describe, profiling.PROFILE_DESCRIBE_SQL, False),
    (profiling.profile_missing, profiling.PROFILE_MISSING_SQL, True),
    (profiling.profile_timestamp_stats, profiling.PROFILE_TIMESTAMP_STATS_SQL, False),
    (profiling.profile_duplicate_rows, profiling.PROFILE_DUPLICATE_ROWS_SQL, False),
], ids=lambda x: getattr(x, "__name__", None))
def test_profile_matches_sql(spark, sf_mid, job, sql, ordered):
    # Timestamp means and quartiles are rounded to the microsecond; 1 us either way is accepted.
    assert_same_rows(job(spark, sf_mid).collect(), duck(sf_mid, sql), ordered=ordered, abs_tol=1e-6, ts_tol_us=1)


def test_describe_on_odd_rows(spark):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same_rows(profiling.profile_describe(spark, odd).collect(), duck(odd, profiling.PROFILE_DESCRIBE_SQL),
                     abs_tol=1e-6)


def test_describe_approx_rank_bounds(spark, sf_mid):
    got = {r.column_name: r for r in profiling.profile_describe_approx(spark, sf_mid).collect()}
    exact = {r[0]: r for r in duck(sf_mid, profiling.PROFILE_DESCRIBE_SQL)}
    assert set(got) == set(exact)
    for name, row in got.items():
        n = row["count"]
        assert n == exact[name][1]
        values = [v for (v,) in duck(sf_mid, f"SELECT CAST({name} AS DOUBLE) FROM trip_records "
                                             f"WHERE {name} IS NOT NULL ORDER BY 1")]
        for q, got_v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got_v]
            assert ranks and any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks), (name, q)


def test_approx_distinct_within_bound(spark, sf_mid):
    got = profiling.approx_distinct_profile(spark, sf_mid).collect()
    assert len(got) == 19
    for r in got:
        (exact, nn), = duck(sf_mid, f'SELECT count(DISTINCT "{r.column_name}"), count("{r.column_name}") '
                                    f'FROM trip_records')
        assert r.non_null_count == nn
        assert abs(r.approx_distinct - exact) <= 0.05 * exact and r.approx_distinct <= nn


def test_heavy_zones(spark, sf_mid):
    got = {r.pickup_location_id: r.approx_count for r in profiling.approx_heavy_pickup_zones(spark, sf_mid).collect()}
    counts = dict(duck(sf_mid, "SELECT PULocationID, count(*) FROM trip_records "
                               "WHERE PULocationID IS NOT NULL GROUP BY 1"))
    n = sum(counts.values())
    for zone, c in counts.items():
        if c >= 0.01 * n:
            assert zone in got and abs(got[zone] - c) <= 0.001 * n
        if c < 0.005 * n:
            assert zone not in got
    assert got[187] > 0.05 * n


def test_blank_strings_and_source_files(spark, sf_mid):
    blanks = {(r.table_name, r.column_name): r.blank_count
              for r in profiling.profile_blank_strings(spark, sf_mid).collect()}
    (expected,), = duck(sf_mid, "SELECT count(*) FROM trip_records WHERE trim(store_and_fwd_flag) = ''")
    assert blanks[("trip_records", "store_and_fwd_flag")] == expected
    files = {r.file_name: r for r in profiling.profile_source_files(spark, sf_mid).collect()}
    assert files["trip_records.parquet"].row_count == 40220
    assert files["taxi_zones.parquet"].row_count == 265
    import os
    assert files["trip_records.parquet"].size_bytes == os.path.getsize(os.path.join(sf_mid, "trip_records.parquet"))


def test_inspections(spark, sf_small):
    raw = profiling.inspect_raw_trips(spark, sf_small).collect()
    figures = {(r.section, r.item, r.metric): r.value for r in raw}
    assert figures[("shape", None, "rows")] == 4022.0
    assert figures[("shape", None, "columns")] == 19.0
    valid = {(r.section, r.item, r.metric): r.value for r in profiling.inspect_silver_valid(spark, sf_small).collect()}
    assert valid[("shape", None, "columns")] == 19.0
    rejected = profiling.inspect_silver_rejected(spark, sf_small).collect()
    rows = [r.value for r in rejected if r.section == "shape" and r.metric == "rows"][0]
    assert sum(r.value for r in rejected if r.section == "reason") == rows
    shape = {r.table_name: r for r in profiling.profile_shape(spark, sf_small).collect()}
    assert shape["silver_valid"].column_count == 19 and shape["silver_rejected"].column_count == 20
    assert shape["silver_valid"].row_count + shape["silver_rejected"].row_count == shape["trip_records"].row_count


def test_blank_strings_agree_with_python_strip_on_odd_tables(spark):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    got = {(r.table_name, r.column_name): r.blank_count for r in profiling.profile_blank_strings(spark, odd).collect()}
    expected = {}
    for table in ("trip_records", "trip_resends", "taxi_zones"):
        cols = [name for name, typ, *_ in duck(odd, f"DESCRIBE SELECT * FROM {table}") if typ == "VARCHAR"]
        for col in cols:
            values = [v for (v,) in duck(odd, f'SELECT "{col}" FROM {table}')]
            n = sum(1 for v in values if v is not None and v.strip() == "")
            if n:
                expected[(table, col)] = n
    assert got == expected
