"""Typed rides, areas, forecasts, corrections, held-back conflicts and the submitted program."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal
from math import floor

import pytest
from pyspark.sql import functions as F

from ridelake import submit
from ridelake.functions.rides import calendar_keys
from ridelake.operators import marts as M
from ridelake.operators.areas import area_balance, hundredths
from ridelake.operators.forecast import hourly_forecast
from ridelake.operators.typed import typed_rides
from ridelake.plans import corrections, ingest, publish
from ridelake.schema import RAW_FIELDS, RIDE_COLUMNS
from tests.oracle import assert_same_rows, duck


def rides(spark, rows):
    """Made-up rides: tuples of leading raw fields; the others get plain defaults."""
    defaults = ("k", "7.5", "2014-03-02 10:15:00 UTC", "-73.98", "40.75", "-73.97", "40.76", "1")
    full = [tuple(row) + defaults[len(row) :] for row in rows]
    df = spark.createDataFrame(full, ", ".join(f"{name} string" for name in RAW_FIELDS))
    return df.withColumns(calendar_keys(F.col("pickup_datetime"))).select(*RIDE_COLUMNS)


def test_hundredths_round_down_exactly(spark):
    texts = ["-73.78", "-73.781", " 40.7 ", "40.70", "0", "-0.001", "-0", "180", "180.001", "-180", "-180.0000000001",
             "0000000000000000000000000000000000000000000012.345", "-1." + "0" * 60 + "1", ".5", "5.", "+1.999"]
    wanted = [floor(Decimal(t.strip()) * 100) if abs(Decimal(t.strip())) <= 180 else None for t in texts]
    wanted[12] = -101  # more digits than Decimal's default precision
    odd = ["", "abc", "1e2", "1.2.3", "NaN", "40.7\n", None, "9" * 50]
    df = spark.createDataFrame([(t,) for t in texts + odd], "t string")
    assert [r[0] for r in df.select(hundredths(F.col("t"), 180)).collect()] == wanted + [None] * len(odd)


def test_area_balance_counts_both_ends(spark):
    rows = rides(spark, [
        ("a", "1", "2014-03-02 10:15:00 UTC", "0", "0", "0.005", "0.009"),
        ("b", "1", "2014-03-02 10:15:00 UTC", "0.00", "0.0", "", "40"),
        ("c", "1", "2014-03-02 11:15:00 UTC", "x", "0.0", "-0.001", "0"),
    ])
    got = {tuple(r) for r in area_balance(rows).collect()}
    assert got == {("10", 0, 0, 2, 1, -1), ("11", -1, 0, 0, 1, 1)}


def test_typed_rides_name_what_they_cannot_read(spark):
    rows = rides(spark, [
        ("a", " 1.0000005 ", "2014-03-02 23:59:59 UTC", "-500", "40", "1", "2", "+3"),
        ("b", "$5", "2014-02-30 10:00:00 UTC", "1e3", "", "1", "2", "1.0"),
        ("c", "9" * 30, "2014-03-02 24:00:00 UTC"),
    ])
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = typed_rides(rows).withColumn("at", F.unix_seconds("pickup_at")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    first, second, third = got
    assert (first.fare_amount, first.pickup_longitude, first.passenger_count) == (1.000001, -500.0, 3)
    assert first.at == dt.datetime(2014, 3, 2, 23, 59, 59, tzinfo=dt.timezone.utc).timestamp()
    assert first.unread_columns is None
    assert second.unread_columns == "fare_amount,pickup_at,pickup_longitude,pickup_latitude,passenger_count"
    assert (third.fare_amount, third.unread_columns) == (1e30, "pickup_at")


def test_typed_table_keeps_every_clean_ride(spark, data_root):
    for folder in ("sf0.001", "odd"):
        path = os.path.join(data_root, folder)
        clean = duck(path, ingest.SAVE_TABLE_SQL)
        got = ingest.typed_ride_table(spark, path)
        assert got.count() == len(clean)
        assert got.where("pickup_year_month IS NULL").isEmpty()


def test_fares_of_any_length_count(spark):
    rows = rides(spark, [("a", "9" * 30), ("b", "1.5"), ("c", "none")])
    got = M.ride_mart(rows, ["pickup_year"]).first()
    assert (got.total_ride, got.total_fare_amount, got.average_fare_amount) == (3, 1e30, 5e29)
    rolled = M.rollup(M.fare_cube(rows, ["pickup_year", "key"]), ["pickup_year"]).first()
    assert rolled == got


def test_forecast_uses_earlier_rides_only(spark):
    # Made-up demand: busy at 08, twice as busy on Saturdays, nothing at night.
    start = dt.date(2014, 1, 1)
    days = [start + dt.timedelta(days=n) for n in range(120)]
    rows = [(f"{day}-{i}", "5", f"{day} 08:00:00 UTC") for day in days for i in range(20 if day.weekday() == 5 else 10)]
    full = hourly_forecast(rides(spark, rows)).collect()
    assert len(full) == 672
    assert sum(r.actual_rides for r in full) == 4 * (6 * 10 + 20)
    busy = [r for r in full if r.pickup_hour == "08"]
    assert all(r.predicted_rides == 0 for r in full if r.pickup_hour != "08")
    mean = sum(20 if d.weekday() == 5 else 10 for d in days[:92]) / 92
    assert sum((r.actual_rides - r.predicted_rides) ** 2 for r in busy) < 0.5 * sum((r.actual_rides - mean) ** 2 for r in busy)
    last = str(days[-1])
    fewer = [row for row in rows if row[2][:10] <= str(days[91]) or row[2][:10] == last]
    again = {(r.pickup_date, r.pickup_hour): r.predicted_rides for r in hourly_forecast(rides(spark, fewer)).collect()}
    assert again == {(r.pickup_date, r.pickup_hour): r.predicted_rides for r in full}
    assert hourly_forecast(rides(spark, rows[:5])).agg(F.sum("predicted_rides")).first()[0] == 0
    assert hourly_forecast(rides(spark, rows).limit(0)).isEmpty()


def test_forecast_is_no_worse_than_the_hourly_mean(spark, data_root):
    from ridelake.plans.marts import clean_landing

    for folder in ("sf0.001", "sf0.01"):
        clean = clean_landing(spark, os.path.join(data_root, folder))
        got = hourly_forecast(clean).collect()
        first_test = min(r.pickup_date for r in got)
        past = clean.where((F.col("pickup_date") < first_test) & F.col("pickup_date").rlike(r"^\d{4}-\d\d-\d\d$"))
        first = past.agg(F.min("pickup_date")).first()[0]
        days = (dt.date.fromisoformat(first_test) - dt.date.fromisoformat(first)).days
        mean = {r.pickup_hour: r["count"] / days for r in past.groupBy("pickup_hour").count().collect()}
        plain = sum((r.actual_rides - mean.get(r.pickup_hour, 0)) ** 2 for r in got)
        assert sum((r.actual_rides - r.predicted_rides) ** 2 for r in got) <= 1.02 * plain


def test_corrections_do_not_depend_on_the_order_of_files(spark, scratch):
    # Made-up lines: key a is corrected in the same file and in the next one, b by an incomplete line only.
    line = "{},{},2014-03-02 10:15:00 UTC,1,2,3,4,1"
    files = {
        "f1.csv": [line.format("a", 1), line.format("a", 2), line.format("b", 1), line.format("", 9)],
        "f2.csv": [line.format("a", 3), "b,7", line.format("A", 4)],
    }
    frames = {
        name: spark.createDataFrame([(name, i + 1, text) for i, text in enumerate(lines)], "file_name string, line_no long, line string")
        for name, lines in files.items()
    }
    results = []
    for n, order in enumerate([["f1.csv", "f2.csv"], ["f2.csv", "f1.csv", "f2.csv"]]):
        for name in order:
            got = corrections.apply_corrections(spark, frames[name], f"CORRECTED_{n}", os.path.join(scratch, str(n)))
        results.append({(r.key, r.fare_amount, r.file_name, r.line_no) for r in got.collect()})
    assert results[0] == results[1] == {("a", "3", "f2.csv", 1), ("b", "1", "f1.csv", 3), ("", "9", "f1.csv", 4), ("A", "4", "f2.csv", 3)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_current_rides_match_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    assert_same_rows(corrections.apply_ride_corrections(spark, path), duck(path, corrections.APPLY_RIDE_CORRECTIONS_SQL))


def test_conflicting_rides_are_held_back(spark, scratch):
    rows = rides(spark, [("a", "1"), ("a", "2"), ("b",), ("c", "1", "2014-04-02 10:15:00 UTC"), ("c", "2", "2014-04-02 10:15:00 UTC")])
    rows.write.parquet(os.path.join(scratch, "ride_landing.parquet"))
    suites = {
        "unique_key": {"expectations": [{"expectation_type": "expect_column_values_to_be_unique", "kwargs": {"column": "key"}}]},
        "impossible": {"expectations": [{"expectation_type": "no such check", "kwargs": {}}]},
    }
    spark.createDataFrame(
        [(i, name, json.dumps(suite)) for i, (name, suite) in enumerate(suites.items())],
        "suite_id long, suite_name string, suite_json string",
    ).write.parquet(os.path.join(scratch, "expectation_suites.parquet"))
    got = {tuple(r)[1:] for r in publish.publish_without_conflicts(spark, scratch, "unique_key").collect()}
    assert got == {("2014-03", 1, 2), ("2014-04", 0, 2)}
    assert [r.key for r in spark.table("TAXI_TRANSACTIONS").collect()] == ["b"]
    got = {tuple(r)[1:] for r in publish.publish_without_conflicts(spark, scratch, "impossible").collect()}
    assert got == {("2014-03", 0, 2), ("2014-04", 0, 2)}


def test_submitted_program(spark, sf001, scratch):
    folder = ingest.ride_messages_source(sf001).folder
    got = submit.run(spark, [scratch, folder, "transactions"])
    assert_same_rows(got, duck(sf001, ingest.CONSUME_RIDE_TOPIC_SQL))
    both = submit.submit_ride_job(spark, sf001)
    sql = ingest.CONSUME_RIDE_TOPIC_SQL.replace("topic = 'transactions'", "topic IN ('transactions', 'transactions_backfill')")
    assert_same_rows(both, duck(sf001, sql))
    with pytest.raises(SystemExit):
        submit.run(spark, [scratch])


def test_empty_month_key_is_read_back_as_text(spark, scratch):
    from ridelake.schema import MONTH, mart_schema
    from ridelake.sources.tables import read_dataset, write_partitioned

    mart = M.ride_mart(rides(spark, [("a", "1", ""), ("b",)]), MONTH)
    write_partitioned(mart, os.path.join(scratch, "mart"))
    got = read_dataset(spark, os.path.join(scratch, "mart"), mart_schema(MONTH))
    assert {r.pickup_year_month for r in got.collect()} == {"", "2014-03"}


def test_store_scan_is_limited_to_the_arrivals_months(spark, scratch):
    from ridelake.plans.incremental import rows_of_months, write_ride_store
    from ridelake.schema import MONTH, RIDE_SCHEMA
    from ridelake.sources.tables import read_dataset

    store = os.path.join(scratch, "store")
    write_ride_store(rides(spark, [(str(m), "1", f"2014-{m:02}-02 10:15:00 UTC") for m in range(1, 8)]), store)
    months = rides(spark, [("x",)]).select(*MONTH)
    got = rows_of_months(read_dataset(spark, store, RIDE_SCHEMA), months)
    assert [r.key for r in got.collect()] == ["3"]
    scan = [line for line in got._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line]
    limits = [line.split("PartitionFilters: ")[1].split("PushedFilters")[0] for line in scan]
    assert limits and all("2014-03" in limit for limit in limits)
