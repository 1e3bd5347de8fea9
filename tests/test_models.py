"""Held-out accuracy of the fare model and the hourly forecast against simple baselines."""

from __future__ import annotations

import datetime as dt

import pytest

from tablegate.plans import models
from tablegate.plans.trips import silver_sql
from tests.oracle import duck


@pytest.mark.parametrize("scale", ["sf_small", "sf_mid"])
def test_fare_model_halves_median_error(spark, scale, request):
    folder = request.getfixturevalue(scale)
    rows = models.fare_estimate_model(spark, folder).collect()
    (expected_rows,), = duck(folder, f"WITH {silver_sql()} SELECT count(*) FROM valid "
                                     "WHERE pickup_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'")
    assert len(rows) == expected_rows
    assert all(r.predicted_fare is not None for r in rows)
    (median,), = duck(folder, f"WITH {silver_sql()} SELECT median(fare_amount) FROM valid "
                              "WHERE pickup_date < DATE '2024-03-01'")
    model_mae = sum(abs(r.predicted_fare - r.fare_amount) for r in rows) / len(rows)
    base_mae = sum(abs(median - r.fare_amount) for r in rows) / len(rows)
    assert model_mae <= 0.5 * base_mae, (model_mae, base_mae)


@pytest.mark.parametrize("scale", ["sf_small", "sf_mid"])
def test_forecast_beats_same_hour_last_week(spark, scale, request):
    folder = request.getfixturevalue(scale)
    rows = models.hourly_demand_forecast(spark, folder).collect()
    assert len(rows) == 336
    assert all(r.forecast_count is not None and r.forecast_count >= 0 for r in rows)
    counts = {(d, h): n for d, h, n in duck(folder, f"WITH {silver_sql()} SELECT pickup_date, pickup_hour, "
                                                    "count(*) FROM valid GROUP BY 1, 2")}
    for r in rows:
        assert r.actual_count == counts.get((r.pickup_date, r.pickup_hour), 0)
    naive = [counts.get((r.pickup_date - dt.timedelta(days=7), r.pickup_hour), 0) for r in rows]
    mae = sum(abs(r.forecast_count - r.actual_count) for r in rows) / 336
    naive_mae = sum(abs(n - r.actual_count) for n, r in zip(naive, rows)) / 336
    assert mae <= 0.9 * naive_mae, (mae, naive_mae)
