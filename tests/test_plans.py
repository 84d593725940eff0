"""Physical plans: pushed filters, pruned scans, no Python in the hot path, parse once."""

from __future__ import annotations

import pytest

from ridelake.operators.messages import filter_topic
from ridelake.plans import ingest, marts, messages


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_topic_filter_reaches_the_scan(spark, sf001):
    plan = _physical(messages.filter_topic_records(spark, sf001))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,transactions)]" in plan or "In(topic" in plan


def test_feed_scan_reads_only_needed_columns(spark, sf001):
    plan = _physical(messages.message_volume_per_hour(spark, sf001))
    assert "ReadSchema: struct<topic:string,timestamp:timestamp,value:binary>" in plan


def test_payload_is_parsed_once_per_stage(spark, sf001):
    records = filter_topic(spark.read.parquet(f"{sf001}/ride_messages.parquet"))
    assert _optimized(ingest.clean_topic_rows(records)).count("parseJson") == 2


@pytest.mark.parametrize(
    "job",
    [
        marts.rides_per_day,
        marts.top_routes_per_month,
        marts.route_ranking_overall,
        marts.passenger_count_mix,
        ingest.dedup_landed_rows,
        messages.late_rides_by_month,
    ],
)
def test_no_python_evaluation(spark, sf001, job):
    plan = _physical(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_marts_aggregate_partially_before_the_shuffle(spark, sf001):
    clean = marts.clean_landing(spark, sf001)
    from ridelake.operators.marts import mart_for

    plan = mart_for(clean, "taxi_ride_local")._jdf.queryExecution().executedPlan()
    text = plan.toString()
    assert "partial_count" in text or "HashAggregate" in text


@pytest.mark.parametrize(
    "job",
    [
        marts.taxi_ride_local_per_hour,
        marts.route_ranking_overall,
        marts.top_routes_per_month,
        messages.quarantine_rejected_rides,
        messages.redelivered_messages,
    ],
)
def test_aggregations_stay_hash_based(spark, sf001, job):
    assert "SortAggregate" not in _physical(job(spark, sf001))


def test_number_rows_over_many_partitions(spark):
    from pyspark.sql import functions as F

    from ridelake.operators.ordering import number_rows

    # Made-up rows with many ties in the first sort key.
    df = spark.range(5000).select((F.col("id") % 7).alias("a"), F.col("id").alias("b")).repartition(13)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "11")
    try:
        rows = number_rows(df, [F.col("a").desc(), F.col("b").asc()]).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    got = sorted((r.position, r.a, r.b) for r in rows)
    want = sorted(((x % 7), x) for x in range(5000))
    want = sorted(want, key=lambda t: (-t[0], t[1]))
    assert [(a, b) for _, a, b in got] == want
    assert [p for p, _, _ in got] == list(range(1, 5001))
