"""The comparison of a delivery with the stored trips."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablegate.plans import drift
from tablegate.plans.inputs import silver_trips
from tests.oracle import assert_same_rows, duck


def test_drift_equals_the_distance_of_the_distributions(spark, sf_small):
    found = drift.delivery_drift_report(spark, sf_small).collect()
    assert_same_rows(found, duck(sf_small, drift.DELIVERY_DRIFT_SQL), abs_tol=1e-9)


def test_alike_sides_shifted_values_and_missing_ones(spark, sf_small):
    stored = silver_trips(spark, sf_small, lineage=False)
    delivery = stored.withColumns({
        "trip_distance": F.when(F.col("trip_distance") < 50, F.col("trip_distance") * 1.609).otherwise(float("nan")),
        "payment_type": F.lit(9).cast("bigint"), "passenger_count": F.lit(None).cast("double")})
    there, back = ({r["column_name"]: r for r in drift.drift(*sides).collect()} for sides in ((stored, delivery), (delivery, stored)))
    assert {name: r["drift"] for name, r in there.items()} == {name: r["drift"] for name, r in back.items()}
    assert there["passenger_count"]["drift"] is None and there["passenger_count"]["delivery_null_share"] == 1
    assert there["payment_type"]["drift"] == 1 and 0.1 < there["trip_distance"]["drift"] < 1
    assert all(r["drift"] == 0 for name, r in there.items() if name not in ("passenger_count", "payment_type", "trip_distance"))
    nothing = drift.drift(stored, stored.limit(0)).collect()
    assert len(nothing) == 13 and all(r["drift"] is None and r["delivery_null_share"] is None for r in nothing)
