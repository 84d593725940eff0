"""Figures that change over time, and datasets that are replaced. All rides are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from ridelake.operators.history import month_mart_history
from ridelake.operators.marts import ride_mart
from ridelake.operators.shift import value_shift
from ridelake.plans import messages, publish
from ridelake.schema import MONTH
from ridelake.sources.tables import write_partitioned
from tests.test_ride_jobs import rides


def test_month_mart_history(spark):
    march, april = "2014-03-02 10:15:00 UTC", "2014-04-02 10:15:00 UTC"
    at = {"a": "2014-03-31T23:59:59", "b": "2014-04-01T00:00:00", "c": "2014-06-05T00:00:00", "d": "2014-04-03T00:00:00"}
    rows = rides(spark, [("a", "5", march), ("b", "abc", march), ("c", "7", march), ("d", "x", april), ("a", "5", march), (None, "5", march)])
    times = F.create_map(*[F.lit(x) for key, time in at.items() for x in (key, f"{time}Z")])
    arrivals = rows.withColumn("timestamp", F.to_timestamp(times[F.col("key")]))
    later = arrivals.withColumn("timestamp", F.col("timestamp") + F.expr("INTERVAL 90 DAYS"))
    got = sorted(tuple(row)[1:] for row in month_mart_history(arrivals.unionByName(later)).collect())
    assert got == [
        ("2014-03", "2014-03", 1, 1, 5.0, 5.0),
        ("2014-03", "2014-04", 1, 2, 5.0, 5.0),
        ("2014-03", "2014-06", 1, 3, 6.0, 12.0),
        ("2014-04", "2014-04", 1, 1, None, None),
    ]


def test_the_last_state_of_each_month_is_its_mart(spark, sf001):
    found = messages.month_mart_history(spark, sf001).collect()
    last = {row.pickup_year_month: row for row in sorted(found, key=lambda row: row.arrival_month)}
    topics = spark.read.parquet(os.path.join(sf001, "ride_messages.parquet")).where("topic LIKE 'transactions%'")
    mart = ride_mart(messages.parse_records(topics).drop("partition", "offset").dropna().distinct(), MONTH).collect()
    assert {m: (r.total_ride, r.average_fare_amount, r.total_fare_amount) for m, r in last.items()} == {
        r.pickup_year_month: (r.total_ride, r.average_fare_amount, r.total_fare_amount) for r in mart
    }


def test_value_shift_is_the_largest_difference_of_shares(spark):
    pick = random.Random(4)
    fares = {month: [str(round(pick.gauss(10 + month, 2), 2)) for _ in range(3000)] for month in (11, 12, 13, 15)}
    rows = [
        (str(i), fare, f"{2014 + (month - 1) // 12}-{(month - 1) % 12 + 1:02} 10:00:00 UTC", "1", "2", "3", "x" if month == 12 else "4", str(month % 2 + 1))
        for month, texts in fares.items()
        for i, fare in enumerate([*texts, "abc"])
    ]
    clean = rides(spark, rows).withColumn("pickup_year_month", F.substring("pickup_datetime", 1, 7)).dropna(subset=["key"])
    got = {(r.pickup_year_month, r.column_name): r for r in value_shift(clean).collect()}

    def share(values, x):
        return sum(value <= x for value in values) / len(values)

    for month, name in ((12, "2014-12"), (13, "2015-01")):
        now, then = (list(map(float, fares[m])) for m in (month, month - 1))
        want = max(abs(share(now, x) - share(then, x)) for x in (now + then)[::5])
        row = got[name, "fare_amount"]
        assert (row.numbers, row.unread) == (3000, 1) and abs(row.shift - want) < 0.01
        assert got[name, "passenger_count"].shift == 1 and got[name, "pickup_longitude"].shift == 0
        assert got[name, "dropoff_latitude"].shift is None
    assert got["2014-11", "fare_amount"].shift is None and got["2015-03", "fare_amount"].shift is None


def test_a_failed_write_leaves_table_and_marts(spark, scratch, monkeypatch):
    targets = publish.PublishTargets.under(scratch, "RIDES_OF_A_FAILED_WRITE")

    def published(rows):
        path = os.path.join(scratch, f"snapshot-{rows.count()}")
        rows.write.parquet(path)
        publish.publish_all(spark.read.parquet(path), path, targets, scratch)

    def state():
        marts = [spark.read.parquet(f"{targets.marts_root}/{name}").count() for name in ("taxi_fare_amount", "taxi_ride_local_ranking")]
        return spark.table(targets.table_name).count(), *marts

    one = ("a", "5", "2014-03-02 10:15:00 UTC")
    published(rides(spark, [one]))
    assert state() == (1, 1, 1)
    written = []

    def fails(df, path, *args, **options):
        if len(written) == 3:
            raise OSError("the store is full")
        written.append(path)
        write_partitioned(df, path, *args, **options)

    monkeypatch.setattr(publish, "write_partitioned", fails)
    two = [one, ("b", "5", "2014-04-02 10:15:00 UTC")]
    with pytest.raises(OSError, match="full"):
        published(rides(spark, two))
    assert state() == (1, 1, 1)
    monkeypatch.undo()
    published(rides(spark, [*two, ("c", "5", "2014-05-02 10:15:00 UTC")]))
    assert state() == (3, 3, 3)


def test_a_payload_followed_by_a_unicode_line_end_does_not_decode(spark):
    from ridelake.functions.codec import json_string_content

    texts = ['"a"', '"a"\n', '"a"\u2028', '"a"\x85', '"a"\r\n']
    rows = spark.createDataFrame([(text,) for text in texts], "t string")
    assert [row[0] for row in rows.select(json_string_content(F.col("t"))).collect()] == ["a", "a", None, None, "a"]
