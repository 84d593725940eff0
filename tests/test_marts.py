"""Marts over the landed rides agree with their SQL statements."""

from __future__ import annotations

import pytest

from ridelake.plans import marts as P
from tests.oracle import assert_same_rows, duck

ORDERED = [
    (P.ride_per_month, P.RIDE_PER_MONTH_SQL),
    (P.ride_amount_per_hour, P.RIDE_AMOUNT_PER_HOUR_SQL),
    (P.taxi_ride_local, P.TAXI_RIDE_LOCAL_SQL),
    (P.taxi_ride_local_per_hour, P.TAXI_RIDE_LOCAL_PER_HOUR_SQL),
    (P.taxi_ride_local_ranking, P.TAXI_RIDE_LOCAL_RANKING_SQL),
    (P.order_by_rides, P.ORDER_BY_RIDES_SQL),
    (P.monthly_ride_trend, P.MONTHLY_RIDE_TREND_SQL),
]
UNORDERED = [
    (P.rides_per_day, P.RIDES_PER_DAY_SQL),
    (P.rides_per_hour_of_day, P.RIDES_PER_HOUR_OF_DAY_SQL),
    (P.pickup_location_per_month, P.PICKUP_LOCATION_PER_MONTH_SQL),
    (P.top_routes_per_month, P.TOP_ROUTES_PER_MONTH_SQL),
    (P.route_ranking_overall, P.ROUTE_RANKING_OVERALL_SQL),
    (P.passenger_count_mix, P.PASSENGER_COUNT_MIX_SQL),
    (P.ride_fare_totals, P.RIDE_FARE_TOTALS_SQL),
    (P.pickup_location_hour_profile, P.PICKUP_LOCATION_HOUR_PROFILE_SQL),
    (P.write_partitioned_month_mart, P.RIDE_PER_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", ORDERED, ids=[j.__name__ for j, _ in ORDERED])
def test_ordered_mart_matches_sql(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), duck(sf01, sql), ordered=True)


@pytest.mark.parametrize("job,sql", UNORDERED, ids=[j.__name__ for j, _ in UNORDERED])
def test_mart_matches_sql(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), duck(sf01, sql))


def test_marts_on_odd_rows(spark, data_root):
    odd = f"{data_root}/odd"
    for job, sql in ORDERED + UNORDERED:
        assert_same_rows(job(spark, odd), duck(odd, sql))


def test_rollups_equal_direct_marts(spark, sf01):
    from ridelake.operators import marts as M

    clean = P.clean_landing(spark, sf01)
    cube = M.fare_cube(clean, M.GRAINS["taxi_ride_local_per_hour"])
    for name in ("ride_per_month", "ride_amount_per_hour", "taxi_ride_local", "taxi_ride_local_per_hour", "rides_per_hour_of_day"):
        direct = M.mart_for(clean, name)
        rolled = M.rollup(cube, M.GRAINS[name]).select(*direct.columns)
        assert direct.exceptAll(rolled).count() == 0 and rolled.exceptAll(direct).count() == 0


def test_route_fare_drift_medians_within_rank_tolerance(spark, sf01):
    import math

    from tests.oracle import duck

    got = P.route_fare_drift(spark, sf01).collect()
    fares = duck(sf01, f"SELECT pickup_year_month, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, CAST({P.FARE_SQL} AS DOUBLE) AS fare FROM ({P.CLEAN_ROWS_SQL})")
    groups = {k: sorted(v for v in g["fare"] if not math.isnan(v)) for k, g in fares.groupby(["pickup_year_month", "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"])}
    medians = {}
    for r in got:
        key = (r.pickup_year_month, r.pickup_longitude, r.pickup_latitude, r.dropoff_longitude, r.dropoff_latitude)
        values = groups[key]
        assert r.fares == len(values)
        if not values:
            assert r.median_fare is None
            continue
        target = math.ceil(0.5 * len(values))
        positions = [i + 1 for i, x in enumerate(values) if x == r.median_fare]
        assert positions and min(abs(p - target) for p in positions) <= max(1, 0.01 * len(values))
        medians[key] = r.median_fare
    for r in got:
        if r.prev_median_fare is not None:
            assert r.median_change == r.median_fare - r.prev_median_fare
    assert len(got) == len(groups)
