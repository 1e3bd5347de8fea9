"""Payment mix, tip share and store-and-forward share match their SQL statements."""

from __future__ import annotations

import pytest

from tablegate.plans import gold, payments
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("job,sql", [
    (payments.payment_mix_daily, payments.PAYMENT_MIX_DAILY_SQL),
    (payments.tip_share_by_pickup_zone, payments.TIP_SHARE_BY_PICKUP_ZONE_SQL),
    (payments.store_and_forward_share, payments.STORE_AND_FORWARD_SHARE_SQL),
], ids=lambda x: getattr(x, "__name__", None))
def test_matches_sql(spark, sf_mid, job, sql):
    assert_same_rows(job(spark, sf_mid).collect(), duck(sf_mid, sql), ordered=True, abs_tol=0.010001)


def test_payment_mix_adds_up_to_daily(spark, sf_small):
    daily = {r.pickup_date: r.trip_count for r in gold.daily_revenue_report(spark, sf_small).collect()}
    mix: dict = {}
    for r in payments.payment_mix_daily(spark, sf_small).collect():
        mix[r.pickup_date] = mix.get(r.pickup_date, 0) + r.trip_count
    assert mix == daily


def test_shares_add_up(spark, sf_small):
    days: dict = {}
    for r in payments.payment_mix_daily(spark, sf_small).collect():
        days[r.pickup_date] = days.get(r.pickup_date, 0.0) + r.trip_share
    assert all(abs(total - 1.0) <= 0.0005 * 6 for total in days.values())
    for r in payments.store_and_forward_share(spark, sf_small).collect():
        assert r.held_count + r.unknown_count <= r.trip_count
        assert 0.0 <= r.held_share <= 1.0
