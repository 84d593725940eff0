"""Landed rides keep all their rows while small files are merged and the stream goes on."""

from __future__ import annotations

import json
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridelake.schema import MESSAGE_SCHEMA, RIDE_COLUMNS
from ridelake.sources.topics import TopicSource
from ridelake.streaming import landing
from ridelake.streaming.ingest import drain, parse_records


def _payload(key: str, pickup: str) -> bytes:
    # Rides made up for the test.
    line = f"{key},7.5,{pickup},-73.9,40.7,-73.8,40.8,1\n"
    return json.dumps(json.dumps(line)).encode()


def _publish(spark, topic: str, payloads: list[bytes | None], first: int) -> None:
    """One more topic file, with made-up records from offset ``first`` on."""
    rows = [(value, first + i) for i, value in enumerate(payloads)]
    records = spark.createDataFrame(rows, "value binary, offset bigint").coalesce(1)
    given = {"topic": F.lit("transactions"), "partition": F.lit(0), "value": F.col("value"), "offset": F.col("offset")}
    columns = [given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in spark.createDataFrame([], MESSAGE_SCHEMA).schema]
    records.select(*columns).write.mode("append").parquet(topic)


class _Feed:
    """A topic of several files and the rides landed from it."""

    def __init__(self, spark, folder: str):
        self.spark, self.topic, self.sent = spark, f"{folder}/topic", 0
        self.rides = landing.LandedRides(spark, f"landed_{uuid.uuid4().hex}", f"{folder}/it's landed")

    def arrive(self, *batches: list[bytes | None]) -> None:
        for payloads in batches:
            _publish(self.spark, self.topic, payloads, self.sent)
            self.sent += len(payloads)
        source = TopicSource.parquet_folder(self.topic, maxFilesPerTrigger="1")
        drain(self.rides.land(parse_records(source.stream(self.spark))))

    def rows(self) -> Counter:
        return Counter(map(tuple, self.rides.read().select(*landing.COLUMNS).collect()))

    def expected(self) -> Counter:
        parsed = parse_records(TopicSource.parquet_folder(self.topic).batch(self.spark))
        return Counter(map(tuple, parsed.select(*landing.COLUMNS).collect()))

    def files(self) -> dict:
        found = self.rides.read().select("pickup_year_month", "stored.file").distinct().collect()
        months = {row.pickup_year_month for row in found}
        return {month: {row.file for row in found if row.pickup_year_month == month} for month in months}


BATCH = [
    _payload("a", "2014-05-01 10:00:00 UTC"),
    _payload("a", "2014-05-01 10:00:00 UTC"),  # the same payload again
    _payload("b", "2014-06-01 10:00:00 UTC"),
    _payload("c", ""),  # an empty month
    _payload("d", "it's/%"),  # a month that is no month
    b"not json",  # no month at all
    None,
]


@pytest.fixture()
def feed(spark, scratch) -> _Feed:
    return _Feed(spark, scratch)


def test_merging_keeps_every_row_and_the_stream_goes_on(feed):
    feed.arrive(BATCH, BATCH, BATCH)
    before = feed.rides.read()  # planned on the old files
    assert feed.rides.last_batch() == 2 and feed.rows() == feed.expected()
    assert feed.rides.compact()
    assert feed.rows() == feed.expected() and before.count() == 21
    months = {row.pickup_year_month: row for row in feed.rides.months().collect()}
    assert {month: row.row_count for month, row in months.items()} == {"2014-05": 6, "2014-06": 3, "": 3, "it's/%": 3, None: 6}
    assert all(row.file_count == 1 for row in months.values())

    feed.arrive([_payload("e", "2014-06-02 10:00:00 UTC")])
    assert feed.rows() == feed.expected() and sum(feed.rows().values()) == 22
    old = feed.files()
    assert feed.rides.compact()
    new = feed.files()
    assert {month for month in new if new[month] != old[month]} == {"2014-06"}
    assert feed.rows() == feed.expected()

    assert not feed.rides.compact()
    assert feed.files() == new


def test_large_months_get_several_files(feed):
    # Keys that hardly compress, so that the bytes are spread over files.
    many = [[_payload(uuid.uuid4().hex, "2014-05-01 10:00:00 UTC") for _ in range(2000)] for _ in range(4)]
    feed.arrive(*many, BATCH, BATCH)
    target = 60_000
    feed.rides.compact(target)
    months = {row.pickup_year_month: row for row in feed.rides.months().collect()}
    assert months["2014-05"].file_count > 1
    assert all(row.file_count <= 1 + 2 * row.total_bytes / target for row in months.values())
    assert feed.rows() == feed.expected()


def test_files_that_shrink_are_merged_again(feed):
    feed.arrive(*[BATCH] * 6)
    target = 3_000  # less than one small file, most of which is its footer
    feed.rides.compact(target)
    assert all(row.file_count <= 1 + 2 * row.total_bytes / target for row in feed.rides.months().collect())
    assert feed.rows() == feed.expected()


def test_a_failure_before_the_switch_changes_nothing(feed, monkeypatch):
    feed.arrive(BATCH, BATCH)
    files = feed.files()

    def fail(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as broken:
        broken.setattr(feed.rides, "_switch", fail)
        with pytest.raises(OSError):
            feed.rides.compact()
    assert feed.files() == files and feed.rows() == feed.expected()
    assert feed.rides.compact() and feed.rows() == feed.expected()


def test_a_repeated_batch_adds_nothing(feed):
    feed.arrive(BATCH, BATCH)
    feed.rides.compact()
    again = parse_records(TopicSource.parquet_folder(feed.topic).batch(feed.spark)).select("partition", "offset", *RIDE_COLUMNS)
    feed.rides._add(again, 1)
    assert feed.rows() == feed.expected()


def test_an_empty_topic_has_no_months(feed):
    feed.arrive([])
    assert feed.rides.months().count() == 0 and not feed.rides.compact()
