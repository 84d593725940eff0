"""Ingest jobs agree with their SQL statements; the table is replaced, not appended."""

from __future__ import annotations

import os

import pytest

from ridelake.plans import ingest as P
from ridelake.plans.messages import decode_all_messages
from tests.oracle import assert_same_rows, duck

CASES = [
    (P.consume_ride_topic, P.CONSUME_RIDE_TOPIC_SQL),
    (P.clean_ride_files, P.CLEAN_RIDE_FILES_SQL),
    (P.drop_incomplete_rows, P.DROP_INCOMPLETE_SQL),
    (P.dedup_landed_rows, P.DEDUP_ROWS_SQL),
    (P.save_clean_table, P.SAVE_TABLE_SQL),
    (P.scan_clean_table, P.SAVE_TABLE_SQL),
    (decode_all_messages, P.DECODED_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), duck(sf01, sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    odd = os.path.join(data_root, "odd")
    assert_same_rows(job(spark, odd), duck(odd, sql))


def test_save_table_replaces_leftovers(spark, sf001, scratch):
    from ridelake.operators.rides import clean_rides
    from ridelake.sources.tables import save_table, scan_table

    path = os.path.join(scratch, "table")
    landing = spark.read.parquet(f"{sf001}/ride_landing.parquet")
    # Leftover files at the location and an older table of the same name.
    landing.limit(5).write.parquet(path)
    save_table(landing.limit(3), "LEFTOVER_CHECK", path)
    clean = clean_rides(landing)
    save_table(clean, "LEFTOVER_CHECK", path)
    back = scan_table(spark, "LEFTOVER_CHECK")
    assert back.count() == clean.count()
    assert back.exceptAll(clean).count() == 0 and clean.exceptAll(back).count() == 0


def test_consume_rerun_on_same_checkpoint_adds_nothing(spark, sf001, scratch):
    source = P.ride_messages_source(sf001)
    first = P.consume(spark, source, scratch).count()
    landed = spark.read.parquet(os.path.join(scratch, "landing")).count()
    second = P.consume(spark, source, scratch).count()
    assert first == second
    assert spark.read.parquet(os.path.join(scratch, "landing")).count() == landed


def test_topic_table_stored_as_a_folder(spark, sf001, scratch):
    tables = os.path.join(scratch, "tables")
    spark.read.parquet(f"{sf001}/ride_messages.parquet").repartition(3).write.parquet(
        os.path.join(tables, "ride_messages.parquet")
    )
    src = P.ride_messages_source(tables)
    got = P.consume(spark, src, os.path.join(scratch, "work"))
    assert_same_rows(got, duck(sf001, P.CONSUME_RIDE_TOPIC_SQL))
