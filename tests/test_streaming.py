"""Streams agree with the batch jobs; restarts add nothing; the gate publishes only on pass."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from ridelake.plans import ingest as I
from ridelake.plans import publish as P
from ridelake.plans import streams as S
from ridelake.plans.marts import RIDE_PER_MONTH_SQL
from ridelake.schema import MONTH, mart_schema
from ridelake.sources.tables import read_dataset
from tests.oracle import assert_same_rows, duck


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_parse_equals_batch(spark, sf01):
    from ridelake.operators.messages import filter_topic
    from ridelake.streaming.ingest import parse_records

    streamed = S.stream_parse(spark, sf01)
    batch = parse_records(filter_topic(spark.read.parquet(f"{sf01}/ride_messages.parquet")))
    _same(streamed, batch)


def test_stream_source_reads_listed_topics_once(spark, sf01):
    got = S.stream_source(spark, sf01, "transactions,transactions_backfill", maxFilesPerTrigger="1")
    want = duck(
        sf01,
        'SELECT topic, "partition", "offset", "timestamp", value FROM ride_messages '
        "WHERE topic IN ('transactions', 'transactions_backfill')",
    )
    assert_same_rows(got, want)


def test_snapshot_and_dedup_equal_consume(spark, sf01):
    want = duck(sf01, I.CONSUME_RIDE_TOPIC_SQL)
    assert_same_rows(S.stream_snapshot(spark, sf01), want)
    assert_same_rows(S.stream_dedup_rides(spark, sf01), want)


def test_stream_rides_per_month_equals_batch_mart(spark, sf01):
    got = S.stream_rides_per_month(spark, sf01)
    want = duck(sf01, RIDE_PER_MONTH_SQL.replace("FROM ride_landing", f"FROM ({I.CONSUME_RIDE_TOPIC_SQL})"))
    assert_same_rows(got, want)


def test_stream_month_state_survives_restart(spark, sf01, scratch):
    import pyarrow.parquet as pq

    from ridelake.plans.ingest import ride_messages_source
    from ridelake.streaming import stateful
    from ridelake.streaming.ingest import drain, parse_records

    # Split the topic into two files; the second arrives after a restart.
    table = pq.read_table(f"{sf01}/ride_messages.parquet")
    half = table.num_rows // 2
    topic = os.path.join(scratch, "topic")
    os.makedirs(topic)
    pq.write_table(table.slice(0, half), os.path.join(topic, "part-0.parquet"))
    source = ride_messages_source(topic).__class__.parquet_folder(topic)
    mart, ckpt = os.path.join(scratch, "mart"), os.path.join(scratch, "ckpt")
    drain(stateful.write_month_totals(stateful.month_totals(parse_records(source.stream(spark))), mart, ckpt))
    pq.write_table(table.slice(half), os.path.join(topic, "part-1.parquet"))
    drain(stateful.write_month_totals(stateful.month_totals(parse_records(source.stream(spark))), mart, ckpt))
    got = read_dataset(spark, mart, mart_schema(MONTH))
    want = duck(sf01, RIDE_PER_MONTH_SQL.replace("FROM ride_landing", f"FROM ({I.CONSUME_RIDE_TOPIC_SQL})"))
    assert_same_rows(got, want)


def test_hourly_windows_never_overcount(spark, sf01):
    windows = S.stream_hourly_windows_watermark(spark, sf01)
    rows = windows.collect()
    assert rows, "at least one window is finalised"
    from ridelake.functions.rides import utc_instant
    from ridelake.plans.ingest import clean_topic_rows
    from ridelake.operators.messages import filter_topic

    clean = clean_topic_rows(filter_topic(spark.read.parquet(f"{sf01}/ride_messages.parquet")))
    exact = (
        clean.withColumn("ts", utc_instant(F.col("pickup_datetime")))
        .where("ts IS NOT NULL")
        .groupBy(F.window("ts", "1 hour").start.alias("window_start"))
        .count()
    )
    got = windows.join(exact, "window_start")
    assert got.count() == len(rows)
    assert got.where(F.col("rides") > F.col("count")).count() == 0
    assert windows.where(F.col("window_end") != F.col("window_start") + F.expr("INTERVAL 1 HOUR")).count() == 0


def test_quality_per_batch_routes_batches(spark, sf01):
    reports = S.stream_quality_per_batch(spark, sf01)
    rows = reports.collect()
    assert rows and len({r.batch_id for r in rows}) >= 1
    assert {r.passed for r in rows} <= {True, False}
    for b in {r.batch_id for r in rows}:
        batch_rows = [r for r in rows if r.batch_id == b]
        assert batch_rows[0].passed == all(r.success for r in batch_rows)


def test_ride_job_rerun_is_idempotent(spark, sf001, scratch):
    suites = spark.read.parquet(f"{sf001}/expectation_suites.parquet")
    source = I.ride_messages_source(sf001)
    work = os.path.join(scratch, "job")
    first = P.run_ride_job(spark, source, suites, work).collect()
    second = P.run_ride_job(spark, source, suites, work).collect()
    assert first == second
    assert len(first) == 15


def test_gated_publish_report_columns(spark, sf01):
    report = P.gated_mart_publish(spark, sf01)
    assert [f.name for f in report.schema.fields] == [
        "suite_id", "expectation_index", "expectation_type", "column_name", "success",
        "element_count", "unexpected_count", "unexpected_percent", "sample", "error",
    ]
    assert report.count() == 15


def test_file_stream_reads_each_file_once_across_restarts(spark, scratch):
    from ridelake.operators.rides import ride_rows
    from ridelake.streaming.files import ingest_files, read_file_rows
    from ridelake.streaming.ingest import drain

    folder, out, ckpt = (os.path.join(scratch, d) for d in ("in", "rows", "ckpt"))
    os.makedirs(os.path.join(folder, "incoming"))
    # Made-up ride files; the header and a short line are parsed like any line.
    files = {
        f"incoming/t-{i}.csv": ["key,fare_amount,pickup_datetime"]
        + [f"k{i}-{j},{j}.5,2024-0{1 + j % 9}-01 0{j % 10}:00:00 UTC,-73.9,40.7,-73.8,40.6,1" for j in range(50)]
        + ["short,1"]
        for i in range(5)
    }

    def put(names):
        for n in names:
            with open(os.path.join(folder, n), "w", encoding="utf-8", newline="") as fh:
                fh.write("\n".join(files[n]))

    names = sorted(files)
    put(names[:2])
    drain(ingest_files(spark, folder, out, ckpt, max_files_per_trigger=1))
    put(names[2:4])
    drain(ingest_files(spark, folder, out, ckpt))
    drain(ingest_files(spark, folder, out, ckpt))
    put(names[4:])
    drain(ingest_files(spark, folder, out, ckpt))
    got = read_file_rows(spark, out)
    lines = spark.createDataFrame(
        [(n, i + 1, line) for n, ls in files.items() for i, line in enumerate(ls)], "file_name string, line_no long, line string"
    )
    want = ride_rows(lines, keep=["file_name", "line_no"])
    _same(got, want)


def test_quality_per_batch_quarantines_only_failing_batches(spark, sf001, scratch):
    import pyarrow as pa
    import pyarrow.parquet as pq

    import json

    from ridelake.sources.topics import TopicSource
    from ridelake.streaming.ingest import drain, parse_records
    from ridelake.streaming.quality import validate_batches

    table = pq.read_table(f"{sf001}/ride_messages.parquet").filter(pa.compute.equal(pa.compute.field("topic"), "transactions"))
    good = table.to_pylist()
    topic = os.path.join(scratch, "topic")
    os.makedirs(topic)
    # Two batches: the first as recorded, the second with a made-up second version of one ride.
    pq.write_table(table, os.path.join(topic, "b0.parquet"))

    line = "kx,1.0,2024-03-09 08:15:00 UTC,-73.90,40.70,-73.80,40.60,2"
    twin = "kx,2.0,2024-03-09 08:15:00 UTC,-73.90,40.70,-73.80,40.60,2"
    extra = [dict(good[0], offset=10_000_000 + i, value=json.dumps(json.dumps(x + "\n")).encode()) for i, x in enumerate([line, twin])]
    pq.write_table(pa.Table.from_pylist(extra, schema=table.schema), os.path.join(topic, "b1.parquet"))
    suites = spark.read.parquet(f"{sf001}/expectation_suites.parquet")
    parsed = parse_records(TopicSource.parquet_folder(topic, maxFilesPerTrigger="1").stream(spark))
    paths = [os.path.join(scratch, p) for p in ("ok", "bad", "reports", "ckpt")]
    drain(validate_batches(parsed, suites, "rides_default", *paths))
    reports = spark.read.parquet(paths[2])
    verdicts = {r.batch_id: r.passed for r in reports.select("batch_id", "passed").distinct().collect()}
    assert len(verdicts) == 2
    failing = [b for b, ok in verdicts.items() if not ok]
    assert len(failing) == 1
    bad = spark.read.parquet(paths[1])
    assert {r.key for r in bad.select("key").distinct().collect()} == {"kx"}


def test_merge_adds_missing_rows_once(spark, sf001, scratch):
    from ridelake.operators.rides import clean_rides
    from ridelake.plans.incremental import merge_new_rides
    from ridelake.schema import RIDE_SCHEMA
    from ridelake.sources.tables import BatchedTable

    landing = clean_rides(spark.read.parquet(f"{sf001}/ride_landing.parquet"))
    table = BatchedTable(spark, "MERGE_CHECK", os.path.join(scratch, "t"), RIDE_SCHEMA)
    table.add_batch(landing)
    arrivals = I.consume(spark, I.ride_messages_source(sf001), os.path.join(scratch, "c"))
    assert merge_new_rides(table, arrivals)
    merged = table.read()
    _same(merged, landing.unionByName(arrivals).distinct())
    files = sorted(os.listdir(os.path.join(scratch, "t")))
    assert not merge_new_rides(table, arrivals)
    assert sorted(os.listdir(os.path.join(scratch, "t"))) == files
    _same(table.read(), merged)


def test_month_refresh_touches_only_new_months(spark, sf001, scratch):
    from ridelake.operators.marts import mart_for
    from ridelake.operators.rides import clean_rides
    from ridelake.plans.incremental import read_month_mart, refresh_month_mart, write_ride_store
    from ridelake.sources.tables import write_partitioned

    landing = clean_rides(spark.read.parquet(f"{sf001}/ride_landing.parquet"))
    store, mart = os.path.join(scratch, "rides"), os.path.join(scratch, "mart")
    old = landing.where(F.col("pickup_year") == "2023")
    write_ride_store(old, store)
    write_partitioned(mart_for(old, "ride_per_month"), mart)
    # Arrivals: the 2024 rows plus rows already in the store.
    arrivals = landing.where(F.col("pickup_year_month") >= "2023-12")
    untouched = os.path.join(mart, "pickup_year=2023", "pickup_year_month=2023-05")
    stamp = {f: os.path.getmtime(os.path.join(untouched, f)) for f in os.listdir(untouched)}
    touched = refresh_month_mart(spark, store, mart, arrivals)
    assert {r.pickup_year for r in touched.collect()} == {"2024"}
    assert {f: os.path.getmtime(os.path.join(untouched, f)) for f in os.listdir(untouched)} == stamp
    _same(read_month_mart(spark, mart), mart_for(landing, "ride_per_month"))
    assert refresh_month_mart(spark, store, mart, arrivals).count() == 0
    _same(read_month_mart(spark, mart), mart_for(landing, "ride_per_month"))


def test_stateful_streams_run_on_rocksdb_state(spark, sf001):
    from ridelake.config import cluster_conf

    key = "spark.sql.streaming.stateStore.providerClass"
    previous = spark.conf.get(key)
    spark.conf.set(key, cluster_conf()[key])
    try:
        got = S.stream_dedup_rides(spark, sf001)
        assert_same_rows(got, duck(sf001, I.CONSUME_RIDE_TOPIC_SQL))
        month = S.stream_rides_per_month(spark, sf001)
        want = duck(sf001, RIDE_PER_MONTH_SQL.replace("FROM ride_landing", f"FROM ({I.CONSUME_RIDE_TOPIC_SQL})"))
        assert_same_rows(month, want)
    finally:
        spark.conf.set(key, previous)


def test_gate_refuses_a_missing_suite(spark, sf001, scratch):
    import pytest

    from ridelake.operators.rides import clean_rides

    suites = spark.read.parquet(f"{sf001}/expectation_suites.parquet")
    clean = clean_rides(spark.read.parquet(f"{sf001}/ride_landing.parquet"))
    targets = P.PublishTargets.under(os.path.join(scratch, "out"), "GATE_MISSING")
    with pytest.raises(ValueError):
        P.gate(spark, clean, suites, "no_such_suite", targets, os.path.join(scratch, "w"))
    assert not os.path.exists(os.path.join(scratch, "out"))


def test_empty_suite_passes_and_publishes(spark, sf001, scratch):
    from ridelake.operators.rides import clean_rides

    suites = spark.read.parquet(f"{sf001}/expectation_suites.parquet")
    clean = clean_rides(spark.read.parquet(f"{sf001}/ride_landing.parquet"))
    targets = P.PublishTargets.under(os.path.join(scratch, "out"), "GATE_EMPTY")
    report = P.gate(spark, clean, suites, "rides_empty", targets, os.path.join(scratch, "w"))
    assert report.count() == 0
    assert spark.table("GATE_EMPTY").count() == clean.count()


def test_late_records_per_batch_add_up_to_the_batch_totals(spark, sf01, scratch):
    import pyarrow.parquet as pq

    from ridelake.plans.messages import late_rides_by_month
    from ridelake.sources.topics import TopicSource
    from ridelake.streaming.feed import LATE_BATCH_SCHEMA, watch_late_records
    from ridelake.streaming.ingest import drain

    table = pq.read_table(f"{sf01}/ride_messages.parquet")
    topic = os.path.join(scratch, "topic")
    os.makedirs(topic)
    third = table.num_rows // 3
    for i, (start, length) in enumerate([(0, third), (third, third), (2 * third, table.num_rows - 2 * third)]):
        pq.write_table(table.slice(start, length), os.path.join(topic, f"part-{i}.parquet"))
    src = TopicSource.parquet_folder(topic, maxFilesPerTrigger="1")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    drain(watch_late_records(src.stream(spark, "transactions,transactions_backfill"), out, ckpt))
    batches = spark.read.schema(LATE_BATCH_SCHEMA).parquet(out).collect()
    assert len(batches) == 3
    months = late_rides_by_month(spark, sf01).collect()
    assert sum(b.records for b in batches) == sum(m.records for m in months)
    assert sum(b.late_records for b in batches) == sum(m.late_records for m in months)
    assert max(b.max_delay_hours for b in batches) == max(m.max_delay_hours for m in months)


def test_file_stream_keeps_the_text_of_a_batch_in_place(spark, scratch, monkeypatch):
    from ridelake.streaming import files
    from ridelake.streaming.ingest import drain

    plans = []

    def number_lines(raw, **options):
        numbered = files_number_lines(raw, **options)
        plans.append(numbered._jdf.queryExecution().executedPlan().toString())
        return numbered

    files_number_lines = files.number_lines
    monkeypatch.setattr(files, "number_lines", number_lines)
    folder, out, ckpt = (os.path.join(scratch, d) for d in ("in", "rows", "ckpt"))
    os.makedirs(folder)
    for i in range(2):
        with open(os.path.join(folder, f"t-{i}.csv"), "w", encoding="utf-8") as fh:
            fh.write(f"k{i},1.5\nk{i},2.5")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        drain(files.ingest_files(spark, folder, out, ckpt, max_files_per_trigger=1))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(plans) == 2
    assert all("BroadcastHashJoin" in plan and "SortMergeJoin" not in plan for plan in plans)
    assert files.read_file_rows(spark, out).count() == 4
