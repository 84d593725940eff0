"""Validation reports, profiles and estimates, checked against exact answers."""

from __future__ import annotations

import json
import math
import os

import pytest
from pyspark.sql import functions as F
from ridelake.plans import analytics as A
from ridelake.plans.marts import CLEAN_ROWS_SQL
from tests.oracle import duck


@pytest.mark.parametrize(
    "job,sql,col",
    [
        (A.approx_distinct_routes_per_month, A.EXACT_DISTINCT_ROUTES_SQL, "approx_routes"),
        (A.approx_distinct_keys_per_month, A.EXACT_DISTINCT_KEYS_SQL, "approx_keys"),
    ],
)
def test_distinct_estimates_within_five_percent(spark, sf01, job, sql, col):
    got = {(r.pickup_year, r.pickup_year_month): r[col] for r in job(spark, sf01).collect()}
    exact = {(r.pickup_year, r.pickup_year_month): r.exact for r in duck(sf01, sql).itertuples()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_fare_quantiles_within_rank_tolerance(spark, sf01):
    got = {(r.pickup_year, r.pickup_year_month): r for r in A.approx_fare_quantiles_per_month(spark, sf01).collect()}
    fares = duck(sf01, A.MONTH_FARES_SQL)
    for (y, m), grp in fares.groupby(["pickup_year", "pickup_year_month"]):
        values = sorted(v for v in grp["fare"] if not math.isnan(v))
        n = len(values)
        for q, name in [(0.5, "fare_p50"), (0.9, "fare_p90"), (0.99, "fare_p99")]:
            v = got[(y, m)][name]
            if n == 0:
                assert v is None
                continue
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_frequent_routes_bounds(spark, sf01):
    got = {tuple(r[:4]): r.approx_rides for r in A.frequent_routes(spark, sf01).collect()}
    exact = duck(sf01, A.ROUTE_COUNTS_SQL)
    total = int(exact["total"].iloc[0])
    for r in exact.itertuples(index=False):
        route = tuple(r[:4])
        if r.exact >= 0.01 * total:
            assert route in got
        if r.exact < 0.009 * total:
            assert route not in got
        if route in got:
            assert abs(got[route] - r.exact) <= 0.001 * total


def test_frequent_routes_small_summary_is_still_bounded(spark, sf01):
    from ridelake.operators.sketches import frequent_routes
    from ridelake.plans.marts import clean_landing

    clean = clean_landing(spark, sf01).repartition(16)
    got = {tuple(r[:4]): r.approx_rides for r in frequent_routes(clean, 0.01, counters=1000).collect()}
    exact = duck(sf01, A.ROUTE_COUNTS_SQL)
    total = int(exact["total"].iloc[0])
    for r in exact.itertuples(index=False):
        if r.exact >= 0.01 * total:
            assert abs(got[tuple(r[:4])] - r.exact) <= 0.001 * total


def test_hotspots_cover_all_valid_pickups(spark, sf01):
    spots = A.pickup_hotspots(spark, sf01).collect()
    assert 1 <= len(spots) <= 8
    assert abs(sum(r.share for r in spots) - 1.0) < 1e-9
    from ridelake.operators.models import pickup_points
    from ridelake.plans.marts import clean_landing

    assert sum(r.rides for r in spots) == pickup_points(clean_landing(spark, sf01)).count()


def test_fare_model_beats_mean_on_held_out_rides(spark, sf01):
    from ridelake.operators import models
    from ridelake.plans.marts import clean_landing

    features = models.fare_features(clean_landing(spark, sf01)).where(F.col("fare").isNotNull())
    train, test = features.randomSplit([0.8, 0.2], seed=11)
    model = models.train_fare_model(train)
    scored = models.score_fares(model, test)
    mean = train.agg(F.avg("fare")).first()[0]
    errs = scored.agg(
        F.avg(F.pow(F.col("fare") - F.col("predicted_fare"), 2)).alias("model"),
        F.avg(F.pow(F.col("fare") - F.lit(mean), 2)).alias("mean"),
    ).first()
    assert errs.model < errs.mean


def test_anomaly_scores_match_group_statistics(spark, sf01):
    out = A.fare_anomaly_scores(spark, sf01)
    pdf = out.toPandas()
    for _, grp in pdf.groupby(["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude", "pickup_hour"]):
        n = len(grp)
        assert (grp["group_rides"] == n).all()
        if n > 1 and grp["fare"].std() > 0:
            z = (grp["fare"] - grp["fare"].mean()) / grp["fare"].std()
            assert ((z - grp["fare_zscore"]).abs() < 1e-6).all()


def test_fare_per_km_against_python(spark, sf01):
    from decimal import ROUND_HALF_UP, Decimal

    got = {(r.pickup_year, r.pickup_year_month): r for r in A.fare_per_km_per_month(spark, sf01).collect()}
    clean = duck(sf01, CLEAN_ROWS_SQL)
    plain = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
    import re

    def num(t):
        t = t.strip(" ")
        return float(t) if re.match(plain, t) else None

    want: dict = {}
    for r in clean.itertuples(index=False):
        fare_t = r.fare_amount.strip(" ")
        if not re.match(plain, fare_t):
            continue
        pts = [num(r.pickup_longitude), num(r.pickup_latitude), num(r.dropoff_longitude), num(r.dropoff_latitude)]
        if any(p is None for p in pts):
            continue
        lon1, lat1, lon2, lat2 = pts
        if not all(-180 <= lo <= 180 and -90 <= la <= 90 and not (lo == 0 and la == 0) for lo, la in [(lon1, lat1), (lon2, lat2)]):
            continue
        p1, p2 = math.radians(lat1), math.radians(lat2)
        a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((math.radians(lon2) - math.radians(lon1)) / 2) ** 2
        km = 2 * 6371.0088 * math.asin(math.sqrt(min(1.0, a)))
        if km <= 0:
            continue
        w = want.setdefault((r.pickup_year, r.pickup_year_month), [0, 0.0, Decimal(0)])
        w[0] += 1
        w[1] += km
        w[2] += Decimal(fare_t).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    assert set(got) == set(want)
    for k, (n, km, fare) in want.items():
        assert got[k].rides == n
        assert got[k].total_km == pytest.approx(km, rel=1e-9)
        assert got[k].total_fare_amount == float(fare)
        assert got[k].fare_per_km == pytest.approx(float(fare) / km, rel=1e-9)
