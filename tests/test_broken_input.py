"""Input that is damaged, misplaced or implausible is reported, never lost in silence."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ridelake.functions.codec import encode_line
from ridelake.functions.rides import fare_value
from ridelake.plans.ingest import ride_messages_source
from ridelake.sources.lines import scan_lines
from ridelake.sources.topics import SOURCE_COLUMNS
from ridelake.streaming.ingest import POSITION, drain, land, parse_records
from ridelake.streaming.stateful import hourly_windows, pickups_after_arrival


def test_topic_table_stored_as_a_folder_is_read(spark, sf001, scratch):
    whole = spark.read.parquet(f"{sf001}/ride_messages.parquet")
    whole.repartition(3).write.parquet(f"{scratch}/ride_messages.parquet")
    for folder in (scratch, f"file://{scratch}", sf001):
        assert ride_messages_source(folder).batch(spark).count() == whole.where("topic = 'transactions'").count()
    drain(land(parse_records(ride_messages_source(f"file://{scratch}").stream(spark)), f"{scratch}/out", f"{scratch}/c"))
    assert spark.read.parquet(f"{scratch}/out").count() == whole.where("topic = 'transactions'").count()


def test_missing_topic_table_is_an_error(spark, scratch):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        ride_messages_source(scratch).stream(spark)


UNREADABLE = [None, "", "null", "[]", '{"expectations": [', '{"expectations": null}', "{}", '{"expectations": []} x']


def test_fare_text_must_end_with_the_number(spark):
    rows = spark.createDataFrame([("7.5",), (" 7.5 ",), ("7.5\n",), ("7.5\r",)], "fare string")
    assert [r[0] is not None for r in rows.select(fare_value(F.col("fare"))).collect()] == [True, True, False, False]


def test_file_names_and_blank_lines_are_kept(spark, scratch):
    files = {"a+b.csv": "x\ny", "c d%41.csv": "z", "newline.csv": "\n"}
    for name, text in files.items():
        with open(os.path.join(scratch, name), "w") as file:
            file.write(text)
    got = {(r.file_name, r.line_no, r.line) for r in scan_lines(spark, scratch).collect()}
    assert got == {(name, i + 1, line) for name, text in files.items() for i, line in enumerate(text.split("\n"))}


def test_a_pickup_in_the_future_does_not_drop_later_rides(spark, scratch):
    # Made-up rides in four batches, one per day. The second batch holds one ride dated 2099.
    start, offset = datetime(2024, 1, 1, 12), 0
    for batch in range(4):
        rows = []
        for ride in range(10):
            pickup = start + timedelta(days=batch, minutes=ride)
            arrival = pickup + timedelta(minutes=5)
            pickup = pickup.replace(year=2099) if (batch, ride) == (1, 0) else pickup
            rows.append((offset, arrival.isoformat() + "Z", f"{offset},7.5,{pickup:%Y-%m-%d %H:%M:%S} UTC,1.5,2.5,3.5,4.5,1"))
            offset += 1
        frame = spark.createDataFrame(rows, "offset long, arrived string, line string")
        columns = {
            "topic": F.lit("transactions"),
            "partition": F.lit(0),
            "timestamp": F.to_timestamp("arrived"),
            "timestampType": F.lit(0),
            "key": F.lit(None).cast("binary"),
            "value": encode_line(F.col("line")),
        }
        frame.withColumns(columns).select(*SOURCE_COLUMNS).coalesce(1).write.mode("append").parquet(
            f"{scratch}/ride_messages.parquet"
        )
    source = ride_messages_source(scratch, maxFilesPerTrigger="1")
    parsed = parse_records(source.stream(spark), (*POSITION, "timestamp"))
    drain(land(hourly_windows(parsed), f"{scratch}/windows", f"{scratch}/c1"))
    drain(land(pickups_after_arrival(parsed), f"{scratch}/wrong", f"{scratch}/c2"))
    windows = spark.read.parquet(f"{scratch}/windows")
    # The last day's hour is still open when the stream ends.
    assert [r.rides for r in windows.orderBy("window_start").collect()] == [10, 9, 10]
    assert spark.read.parquet(f"{scratch}/wrong").count() == 1
