"""Line scans, topic options and partitioned datasets."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ridelake.operators import marts as M
from ridelake.schema import MONTH, mart_schema
from ridelake.sources.lines import most_blocks, raw_lines, scan_lines
from ridelake.sources.tables import read_dataset, write_partitioned
from ridelake.sources.topics import TopicSink, TopicSource

# Made-up file contents with awkward lines: CR before LF, blank lines, a
# trailing blank line, accents, quotes and a long field.
FILES = {
    "incoming/a.csv": ["key,fare", "k1,7.5\r", "", "k'é,\"x\"", ""],
    "incoming/b.csv": ["key,fare", "k2," + "z" * 5000, "k3,1"],
    "other/c.csv": [""] + ["x"] * 3,
    "d.csv": ["only"],
}


def _write(folder):
    for name, lines in FILES.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines))


def _expected():
    return sorted((name, i + 1, line) for name, lines in FILES.items() for i, line in enumerate(lines))


def test_scan_lines_numbers_every_line(spark, scratch):
    _write(scratch)
    got = sorted(tuple(r) for r in scan_lines(spark, scratch).collect())
    assert got == _expected()


def test_scan_lines_across_many_blocks(spark, scratch):
    # Small blocks split each file over several scan tasks.
    big = [f"k{i},{i % 97}.5,2024-01-01 00:00:00 UTC" + ("\r" if i % 7 == 0 else "") for i in range(20000)]
    FILES_BIG = {"big/one.csv": big + [""], "big/two.csv": [""] + big[:3000]}
    for name, lines in FILES_BIG.items():
        path = os.path.join(scratch, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(64 * 1024))
    try:
        df = scan_lines(spark, scratch)
        got = sorted(tuple(r) for r in df.collect())
        raw = raw_lines(spark, scratch)
        assert raw.select("file_path", "block_start").distinct().count() <= most_blocks(raw)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = sorted((n, i + 1, line) for n, lines in FILES_BIG.items() for i, line in enumerate(lines))
    assert got == want


def test_numbering_lines_leaves_the_text_in_place(spark, scratch):
    with open(os.path.join(scratch, "a.csv"), "w") as file:
        file.write("one\ntwo")
    plan = scan_lines(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    exchanges = [row for row in plan.splitlines() if "Exchange" in row]
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert all("hashpartitioning(file_path" in row or "Broadcast" in row for row in exchanges)


def test_kafka_reader_options():
    src = TopicSource.kafka("broker:9092", minPartitions="12", maxOffsetsPerTrigger="1000")
    opts = src.reader_options(["transactions", "transactions_backfill"], streaming=True)
    assert opts == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "transactions,transactions_backfill",
        "startingOffsets": "earliest",
        "minPartitions": "12",
        "maxOffsetsPerTrigger": "1000",
    }
    batch = src.reader_options(["transactions"], streaming=False)
    assert batch["endingOffsets"] == "latest"


def test_folder_topic_filters_like_the_subscription(spark, sf001):
    src = TopicSource.parquet_folder(sf001, file_glob="ride_messages.parquet")
    topics = {r.topic for r in src.batch(spark, "transactions,fare_audit").select("topic").distinct().collect()}
    assert topics == {"transactions", "fare_audit"}
    assert src.batch(spark, []).count() == 0


def test_offline_publish_appends(spark, sf001, scratch):
    sink = TopicSink.parquet_folder(os.path.join(scratch, "topic"))
    msgs = spark.read.parquet(f"{sf001}/ride_messages.parquet").where("value IS NOT NULL").select("topic", "value")
    sink.publish(msgs)
    sink.publish(msgs)
    back = sink.read_back(spark)
    assert back.count() == 2 * msgs.count()
    assert back.exceptAll(msgs.unionAll(msgs)).count() == 0


def test_write_partitioned_replaces_whole_dataset(spark, sf001, scratch):
    from ridelake.plans.marts import clean_landing

    path = os.path.join(scratch, "mart")
    clean = clean_landing(spark, sf001)
    write_partitioned(M.mart_for(clean, "ride_per_month"), path)
    one_month = clean.where(F.col("pickup_year_month") == "2024-01")
    write_partitioned(M.mart_for(one_month, "ride_per_month"), path)
    back = read_dataset(spark, path, mart_schema(MONTH))
    assert [tuple(r[:2]) for r in back.collect()] == [("2024", "2024-01")]
    assert dict(back.dtypes)["pickup_year"] == "string"
    # Empty input leaves a readable, empty dataset.
    write_partitioned(M.mart_for(clean.where(F.lit(False)), "ride_per_month"), path)
    empty = read_dataset(spark, path, mart_schema(MONTH))
    assert empty.count() == 0 and empty.columns == list(mart_schema(MONTH).fieldNames())


def test_dynamic_write_keeps_other_months(spark, sf001, scratch):
    from ridelake.plans.marts import clean_landing

    path = os.path.join(scratch, "mart")
    clean = clean_landing(spark, sf001)
    write_partitioned(M.mart_for(clean, "ride_per_month"), path)
    other = os.path.join(path, "pickup_year=2023", "pickup_year_month=2023-05")
    before = {f: os.path.getmtime(os.path.join(other, f)) for f in os.listdir(other)}
    write_partitioned(M.mart_for(clean.where(F.col("pickup_year_month") == "2024-01"), "ride_per_month"), path, dynamic=True)
    after = {f: os.path.getmtime(os.path.join(other, f)) for f in os.listdir(other)}
    assert before == after
    assert read_dataset(spark, path, mart_schema(MONTH)).count() == M.mart_for(clean, "ride_per_month").count()


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_edge_lines_under_both_ansi_modes(spark, ansi):
    from ridelake.operators.rides import clean_rides, ride_rows

    base = "k1,7.5,2024-03-09 08:15:00 UTC,-73.90,40.70,-73.80,40.60,2"
    # Made-up ride lines, one per rule of the parser and the cleaning.
    lines = [
        base,
        base,
        "k1,8.5,2024-03-09 08:15:00 UTC,-73.90,40.70,-73.80,40.60,2",
        "key,fare_amount,pickup_datetime,pickup_longitude,pickup_latitude,dropoff_longitude,dropoff_latitude,passenger_count",
        "",
        "k2,7.5,2024-03-09 08:15:00 UTC,-73.90,40.70,-73.80,40.60",
        "k3,7.5,2024-03-09,-73.90,40.70,-73.80,40.60,2",
        "k4,7.5,2024-03-09T08:15:00Z,-73.90,40.70,-73.80,40.60,2",
        "k5,7.5,2024-03-09 08:15:00 UTC,-73.90,40.70,-73.80,40.60,2,extra",
        "k6,,2024-03-09 08:15:00 UTC,-73.90,40.70,,,2",
        "k7,abc,2024-03-09 08:15:00 UTC,-73.90,40.7,-73.80,40.60,2",
        "k8,-2.5,2024-03-09 08:15:00 UTC,-73.90,40.70,-73.80,40.60,2",
        "k9,1.23456789,2024-03-09 08:15:00 UTC,-73.90,40.70,-73.80,40.60,2",
    ]
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(x,) for x in lines], "line string")
        clean = clean_rides(ride_rows(df))
        keys = sorted(r.key for r in clean.collect())
        assert keys == ["k1", "k1", "k5", "k6", "k7", "k8", "k9"]
        first = clean.where("key = 'k1' AND fare_amount = '7.5'").first()
        assert (first.passenger_count, first.hour, first.pickup_hour) == ("2", "2024-03-09 08", "08")
        mart = M.mart_for(clean, "taxi_ride_local").collect()
        routes = {(r.pickup_latitude, r.dropoff_longitude): r for r in mart}
        assert routes[("40.70", "")].total_ride == 1 and routes[("40.70", "")].total_fare_amount is None
        assert routes[("40.7", "-73.80")].total_ride == 1 and routes[("40.7", "-73.80")].average_fare_amount is None
        main = routes[("40.70", "-73.80")]
        assert main.total_ride == 5
        assert main.total_fare_amount == pytest.approx(7.5 + 8.5 + 7.5 - 2.5 + 1.234568)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


def test_fare_rounding_half_away_from_zero(spark):
    from ridelake.functions.rides import fare_value

    # Made-up fare texts covering the accepted and rejected forms.
    texts = ["1.0000005", "-1.0000005", " 9.5", "abc", "N/A", "$12.50", "NaN", "", "1e5", "+3", ".5", "5.", "0"]
    got = [r.f for r in spark.createDataFrame([(t,) for t in texts], "t string").select(fare_value(F.col("t")).cast("string").alias("f")).collect()]
    assert got == ["1.000001", "-1.000001", "9.500000", None, None, None, None, None, None, "3.000000", "0.500000", "5.000000", "0.000000"]


def test_scan_lines_reads_compressed_files(spark, scratch):
    import gzip

    # Made-up lines in a compressed file.
    lines = ["key,fare", "k1,7.5\r", "k2,8"]
    with gzip.open(os.path.join(scratch, "a.csv.gz"), "wt", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(lines))
    got = sorted(tuple(r) for r in scan_lines(spark, scratch).collect())
    assert got == [("a.csv.gz", i + 1, line) for i, line in enumerate(lines)]
