"""Rules, derived metrics and checks on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tablegate.functions.columns import round_half_up
from tablegate.operators import profile, quality
from tablegate.plans import gold, refresh, trips

RAW_SCHEMA = ("VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
              "passenger_count double, trip_distance double, RatecodeID double, PULocationID bigint, "
              "DOLocationID bigint, payment_type bigint, fare_amount double, tip_amount double, "
              "total_amount double, ingest_timestamp timestamp, source_file string")

T0 = dt.datetime(2024, 2, 14, 17, 20, 0)


def trip(**changes):
    """A valid trip (17:20 to 17:45, 5 miles, fare 22.50, total 31) with ``changes`` applied."""
    row = dict(VendorID=1, tpep_pickup_datetime=T0, tpep_dropoff_datetime=T0 + dt.timedelta(minutes=25),
               passenger_count=2.0, trip_distance=5.0, RatecodeID=1.0, PULocationID=74, DOLocationID=187,
               payment_type=1, fare_amount=22.5, tip_amount=4.5, total_amount=31.0,
               ingest_timestamp=dt.datetime(2024, 2, 15, 3, 0), source_file="february.parquet")
    row.update(changes)
    return row


def silver_of(spark, rows):
    cols = [c.split()[0] for c in RAW_SCHEMA.split(", ")]
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], RAW_SCHEMA)
    return trips.tagged(trips.to_silver(df, lineage=True))


def reasons(spark, **changes):
    return silver_of(spark, [trip(**changes)]).first()


def test_valid_trip_derivations(spark):
    r = reasons(spark)
    assert r.rejection_reason == ""
    assert r.vendor_id == 1 and r.pickup_hour == 17 and r.pickup_date == dt.date(2024, 2, 14)
    assert r.trip_duration_minutes == 25.0
    assert r.avg_speed_mph == pytest.approx(12.0)
    assert r.fare_per_mile == pytest.approx(4.5)
    assert r.pickup_location_id == 74


def test_passenger_rule_and_several_reasons(spark):
    r = reasons(spark, passenger_count=0.0, VendorID=2)
    assert r.rejection_reason == "passenger count outside 1-6"
    r = reasons(spark, tpep_dropoff_datetime=T0 - dt.timedelta(hours=1), passenger_count=0.0, trip_distance=-1.0)
    assert r.rejection_reason == ("dropoff before or equal to pickup; trip duration below 1 minute; "
                                  "trip distance is not positive; passenger count outside 1-6")


@pytest.mark.parametrize("changes", [
    dict(trip_distance=1.0, tpep_dropoff_datetime=T0 + dt.timedelta(seconds=60)),
    dict(trip_distance=100.0, tpep_dropoff_datetime=T0 + dt.timedelta(minutes=240)),
    dict(trip_distance=100.0, tpep_dropoff_datetime=T0 + dt.timedelta(minutes=60)),
    dict(passenger_count=2.5),
    dict(passenger_count=6.0),
    dict(trip_distance=None),
    dict(total_amount=float("nan")),
    dict(trip_distance=5e-7),
], ids=str)
def test_bounds_are_inclusive_and_gaps_pass(spark, changes):
    assert reasons(spark, **changes).rejection_reason == ""


def test_every_rule_gives_its_reason(spark):
    hours = dt.timedelta(hours=1)
    cases = [
        (dict(tpep_pickup_datetime=None), "pickup timestamp is null; trip duration is null"),
        (dict(tpep_dropoff_datetime=None), "dropoff timestamp is null; trip duration is null"),
        (dict(tpep_dropoff_datetime=T0 - hours), "dropoff before or equal to pickup; trip duration below 1 minute"),
        (dict(tpep_dropoff_datetime=T0 + dt.timedelta(seconds=59), trip_distance=0.5), "trip duration below 1 minute"),
        (dict(tpep_dropoff_datetime=T0 + 4 * hours + dt.timedelta(seconds=1)), "trip duration above 240 minutes"),
        (dict(trip_distance=0.0), "trip distance is not positive"),
        (dict(trip_distance=100.01, tpep_dropoff_datetime=T0 + 2 * hours), "trip distance above 100 miles"),
        (dict(passenger_count=None), "passenger count is null"),
        (dict(passenger_count=6.5), "passenger count outside 1-6"),
        (dict(fare_amount=None), "fare amount is null"),
        (dict(fare_amount=0.0), "fare amount is not positive"),
        (dict(total_amount=None), "total amount is null"),
        (dict(total_amount=-0.01), "total amount is not positive"),
        (dict(trip_distance=42.0), "average speed above 100 mph"),
        (dict(PULocationID=None), "pickup location id is null"),
        (dict(DOLocationID=None), "dropoff location id is null"),
    ]
    rows = [trip(**changes, source_file=str(k)) for k, (changes, _) in enumerate(cases)]
    found = {int(r.source_file): r.rejection_reason for r in silver_of(spark, rows).collect()}
    assert [found[k] for k in range(len(cases))] == [reason for _, reason in cases]


def test_duration_cuts_each_end_to_whole_seconds(spark):
    start = dt.datetime(2024, 1, 1, 10, 0, 0, 900000)
    r = reasons(spark, tpep_pickup_datetime=start, tpep_dropoff_datetime=dt.datetime(2024, 1, 1, 10, 1, 0, 100000),
                trip_distance=1.0)
    assert r.trip_duration_minutes == 1.0 and r.rejection_reason == ""


def test_equal_times_and_bad_distances(spark):
    r = reasons(spark, tpep_dropoff_datetime=T0)
    assert r.rejection_reason == "dropoff before or equal to pickup; trip duration below 1 minute"
    assert r.avg_speed_mph is None
    r = reasons(spark, trip_distance=0.0)
    assert r.rejection_reason == "trip distance is not positive" and r.fare_per_mile is None
    r = reasons(spark, trip_distance=float("nan"))
    assert r.rejection_reason == "trip distance above 100 miles; average speed above 100 mph"


def test_null_times_bring_null_duration(spark):
    r = reasons(spark, tpep_pickup_datetime=None)
    assert r.rejection_reason == "pickup timestamp is null; trip duration is null"


def test_nan_total_makes_the_day_nan(spark):
    silver = silver_of(spark, [trip(total_amount=float("nan")), trip()])
    day = gold.daily_revenue(trips.valid(silver)).first()
    assert day.trip_count == 2 and math.isnan(day.total_revenue)


def test_session_zone_does_not_change_results(spark):
    rows = [trip(tpep_pickup_datetime=dt.datetime(2024, 3, 10, 2, 30, 0, 500000),
                 tpep_dropoff_datetime=dt.datetime(2024, 3, 10, 3, 10, 0)),
            trip(tpep_pickup_datetime=dt.datetime(2024, 3, 10, 1, 50),
                 tpep_dropoff_datetime=dt.datetime(2024, 3, 10, 3, 10))]
    cols = ["pickup_date", "pickup_hour", "trip_duration_minutes"]
    utc = [tuple(r) for r in silver_of(spark, rows).select(*cols, F.unix_micros("pickup_ts")).collect()]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ny = [tuple(r) for r in silver_of(spark, rows).select(*cols, F.unix_micros("pickup_ts")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == ny
    assert [r[2] for r in utc] == [40.0, 80.0]
    assert utc[0][0] == dt.date(2024, 3, 10) and utc[0][1] == 2


def test_checks_count_nulls_and_bounds(spark):
    df = spark.createDataFrame([(6, 0.01), (7, None), (0, -0.01), (None, 0.0), (1, 55.0)],
                               "passenger_count bigint, total_amount double")
    checks = [quality.not_null("passenger_count"), quality.positive("total_amount"),
              quality.in_range("passenger_count", 1, 6)]
    got = [(r.status, r.failed_count, r.total_count) for r in quality.run_checks(df, checks).collect()]
    assert got == [("FAIL", 1, 5), ("FAIL", 2, 5), ("FAIL", 2, 5)]


def test_check_names_format_numbers_like_python(spark):
    names = [c.check_name for c in trips.SILVER_CHECKS]
    assert "Range check for trip_distance (1e-06 to 100)" in names
    assert "Maximum value check for trip_distance <= 110" in names
    assert names[2] == "Timestamp order check: dropoff_ts > pickup_ts"


def test_tiny_distance_is_valid_but_fails_range_check(spark):
    silver = silver_of(spark, [trip(trip_distance=5e-7), trip()])
    results = {r.check_name: r for r in quality.run_checks(trips.valid(silver), trips.SILVER_CHECKS).collect()}
    assert results["Range check for trip_distance (1e-06 to 100)"].failed_count == 1


def test_empty_input(spark):
    silver = silver_of(spark, [trip()]).limit(0)
    results = quality.run_checks(silver, trips.SILVER_CHECKS).collect()
    assert all((r.status, r.failed_count, r.total_count, r.failure_rate) == ("PASS", 0, 0, 0.0) for r in results)
    assert gold.daily_revenue(trips.valid(silver)).count() == 0
    report = refresh.quality_report(silver.drop("rejection_reason"), silver).first()
    assert report.summary.quality_status == "PASS" and report.summary.silver_rows == 0


def test_duplicate_keys_with_nulls(spark):
    df = spark.createDataFrame([(1, None), (1, None), (None, None), (2, 2)], "a int, b int")
    r = quality.duplicate_check(df, ["a", "b"]).first()
    assert (r.failed_count, r.total_count, r.status) == (1, 4, "FAIL")


def test_same_trip_twice_reaches_both_layers(spark):
    silver = silver_of(spark, [trip(), trip()])
    assert gold.daily_revenue(trips.valid(silver)).first().trip_count == 2


def test_blank_and_missing_strings(spark):
    # Made-up text values covering each blank form.
    df = spark.createDataFrame([("",), ("  ",), ("\t",), (" ",), (None,), ("N",), (" N",)], "note string")
    assert profile.blank_counts(df).first().blank_count == 4
    assert profile.missing_counts(df).first().missing_count == 1


def test_round_half_up_on_binary_ties(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (-1.005,), (float("nan"),), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_up("x")).collect()]
    assert got[:3] == [1.01, 2.68, -1.01] and math.isnan(got[3]) and got[4] is None


def test_malformed_vendor_raises(spark):
    df = spark.createDataFrame([("x",)], "VendorID string")
    with pytest.raises(Exception):
        df.select(F.col("VendorID").cast("int")).collect()


def test_hashed_distinct_counts_are_exact(spark):
    from tablegate.operators.dedup import row_counts
    # (1, NULL) and (NULL, 1) hash alike; they must still count as two values.
    df = spark.createDataFrame([(1, None), (None, 1), (1, None), (None, None), (None, None), (2, 3)],
                               "a int, b int")
    r = row_counts(df, ["a", "b"]).first()
    assert (r.total, r.distinct_count) == (6, 4)
    zeros = spark.createDataFrame([(0.0,), (-0.0,), (1.5,)], "x double")
    assert row_counts(zeros, ["x"]).first().distinct_count == 2
    empty = row_counts(df.limit(0), ["a", "b"]).first()
    assert (empty.total, empty.distinct_count) == (0, 0)
