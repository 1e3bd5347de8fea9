"""Generic checks, key dedup, schema check and the later-delivery jobs."""

from __future__ import annotations

import pytest

from tablegate.plans import checks, resends
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("job,sql", [
    (checks.trip_key_duplicate_check, checks.TRIP_KEY_DUPLICATE_CHECK_SQL),
    (checks.lineitem_key_duplicates, checks.LINEITEM_KEY_DUPLICATES_SQL),
    (checks.document_text_duplicates, checks.DOCUMENT_TEXT_DUPLICATES_SQL),
    (checks.events_value_checks, checks.EVENTS_VALUE_CHECKS_SQL),
    (checks.shipdate_after_orderdate_check, checks.SHIPDATE_AFTER_ORDERDATE_CHECK_SQL),
    (resends.resend_classification, resends.RESEND_CLASSIFICATION_SQL),
], ids=lambda x: getattr(x, "__name__", None))
def test_matches_sql(spark, sf_mid, job, sql):
    assert_same_rows(job(spark, sf_mid).collect(), duck(sf_mid, sql), abs_tol=1e-12)


def test_known_answers(spark, sf_mid):
    line = checks.lineitem_key_duplicates(spark, sf_mid).first()
    assert (line.total_count, line.failed_count) == (60000, 14168)
    docs = checks.document_text_duplicates(spark, sf_mid).first()
    assert (docs.total_count, docs.distinct_count, docs.failed_count) == (1000, 927, 73)


def test_dedup_by_key_is_one_input_row_per_key(spark, sf_small):
    first = checks.dedup_trips_by_key(spark, sf_small)
    (expected,), = duck(sf_small, checks.DEDUP_TRIPS_BY_KEY_COUNT_SQL)
    rows = first.collect()
    assert len(rows) == expected
    raw = {tuple(r) for r in duck(sf_small, "SELECT * FROM trip_records")}
    assert all(tuple(r) in raw for r in rows)
    again = checks.dedup_trips_by_key(spark, sf_small).collect()
    assert sorted(map(repr, rows)) == sorted(map(repr, again))


def test_raw_schema_check(spark, sf_small):
    got = {(r.table_name, r.column_name): (r.found_type, r.status)
           for r in checks.raw_schema_check(spark, sf_small).collect()}
    assert got[("trip_records", "VendorID")] == ("int", "required")
    assert got[("trip_resends", "VendorID")] == ("bigint", "required")
    assert got[("trip_records", "Airport_fee")] == ("double", "dropped")
    assert got[("trip_resends", "airport_fee")] == ("double", "dropped")
    assert got[("trip_records", "tpep_pickup_datetime")] == ("timestamp_ntz", "required")


def test_bronze_append_adds_each_file_once(spark, sf_small):
    bronze = resends.bronze_append_resends(spark, sf_small)
    assert bronze.count() == 4022 + 123
    assert len(bronze.columns) == 21
    names = {r[0].rsplit("/", 1)[-1]: r[1] for r in bronze.groupBy("source_file").count().collect()}
    assert names == {"trip_records.parquet": 4022, "trip_resends.parquet": 123}


def test_silver_upsert_matches_sql(spark, sf_small):
    got = resends.silver_upsert_resends(spark, sf_small).collect()
    assert_same_rows(got, duck(sf_small, resends.SILVER_UPSERT_RESENDS_SQL), abs_tol=1e-12)


def test_incremental_gold_equals_full_recompute(spark, sf_small):
    got = resends.gold_incremental_refresh(spark, sf_small).collect()
    merged = resends.silver_upsert_resends(spark, sf_small).filter("rejection_reason = ''")
    from tablegate.plans.gold import daily_revenue
    assert_same_rows(got, daily_revenue(merged).collect(), ordered=True)


def test_source_tables_are_named_by_the_first_parquet_name_of_a_path(spark):
    # Made-up paths: files, folders of part files, nested and odd names.
    names = {
        "file:/data/trip_records.parquet": "trip_records",
        "file:///data/trip_records.parquet/part-0.snappy.parquet": "trip_records",
        "trips.parquet": "trips",
        "s3://lake/a.parquet/b.parquet/part-0": "a",
        "file:/data/a.parquet.parquet": "a.parquet",
        "file:/data/old.parquet_2023/trips.parquet": "trips",
        "file:/data/.parquet/trips.parquet": "trips",
        "file:/data/trips.parquet.gz": "trips.parquet.gz",
        "file:/data/trips": "trips",
        "file:/data/trips/": "",
        "": "",
        None: None,
    }
    rows = resends._with_source(spark.createDataFrame([(path,) for path in names], "source_file string")).collect()
    assert {row["source_file"]: row[resends.SOURCE_TABLE] for row in rows} == names
    assert rows[0].__fields__ == ["source_file", "source_table"]
