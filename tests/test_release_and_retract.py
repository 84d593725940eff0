"""Figures for release and ride files taken back, compared with plain computations of the same results."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from math import floor

import pytest

from ridelake.operators.marts import DATASETS, GRAINS, rank_routes, ride_mart
from ridelake.operators.release import anonymous_groups, rides_with_places
from ridelake.operators.rides import clean_rides, ride_rows
from ridelake.plans import analytics, ingest, retract
from ridelake.plans.publish import MART_NAMES
from ridelake.schema import MONTH, RANKING_SCHEMA, RIDE_COLUMNS, RIDE_TABLE, ROUTE, mart_schema
from ridelake.sources.tables import read_dataset, scan_table
from ridelake.workspace import read_table
from tests.oracle import duck
from tests.test_ride_jobs import rides


def number(text):
    text = text.strip(" ")
    plain = text.lstrip("+-").replace(".", "", 1)
    return Decimal(text) if plain.isascii() and plain.isdigit() and len(text) - len(text.lstrip("+-")) < 2 else None


def released(rows, least):
    """Groups of clean rows (dicts) formed one level after the other."""
    versions = Counter(row["key"] for row in rows)
    left = []
    for row in rows:
        place = [number(row[name]) for name in ROUTE]
        valid = all(p is not None and abs(p) <= limit for p, limit in zip(place, (180, 90, 180, 90)))
        if versions[row["key"]] == 1 and valid:
            left.append((row["pickup_year_month"], place, number(row["fare_amount"])))
    found = {}
    for decimals in (2, 1, 0):
        groups = defaultdict(list)
        for ride in left:
            groups[ride[0], decimals, *[floor(p * 10**decimals) for p in ride[1]]].append(ride)
        for key, group in groups.items():
            if len(group) >= least:
                fares = [Fraction(fare) for *_, fare in group if fare is not None]
                found[key] = (len(group), float(sum(fares) / len(fares)) if len(fares) >= least else None)
        left = [ride for group in groups.values() if len(group) < least for ride in group]
    return found


@pytest.mark.parametrize("folder, least", [("sf0.001", 2), ("sf0.01", 10), ("odd", 2)])
def test_released_groups(spark, data_root, folder, least):
    path = os.path.join(data_root, folder)
    want = released(duck(path, ingest.SAVE_TABLE_SQL).to_dict("records"), least)
    got = {tuple(row)[:6]: tuple(row)[6:] for row in analytics.anonymous_ride_release(spark, path, least).collect()}
    assert got.keys() == want.keys() and want
    for key, (count, fare) in want.items():
        assert got[key] == (count, fare if fare is None else pytest.approx(fare, abs=1e-6)), key


def test_small_groups_are_merged_or_withheld(spark):
    at = "2014-03-02 10:15:00 UTC"
    near = [(f"n{i}", "2" if i else "none", at, f"-73.9{i}", "40.7", "-73.95", "40.70") for i in range(3)]
    far = [("f", "9", at, "10", "10", "10", "10"), ("none", "9", at, "", "10", "10", "10")]
    twice = [("t", str(i), at, "-73.95", "40.7", "-73.95", "40.7") for i in range(5)]
    got = anonymous_groups(rides_with_places(rides(spark, near + far + twice)), 3).collect()
    # -73.90 and -73.9x lie in different tenths, so the three rides only meet at whole degrees.
    assert [tuple(row) for row in got] == [("2014-03", 0, -74, 40, -74, 40, 3, None)]


def table_and_marts(spark, root):
    """All rows of the clean table and of every mart."""
    found = {"table": sorted(tuple(row) for row in scan_table(spark, RIDE_TABLE).select(*RIDE_COLUMNS).collect())}
    for name in MART_NAMES:
        rows = read_dataset(spark, f"{root}/{DATASETS[name]}", mart_schema(GRAINS[name])).collect()
        found[name] = sorted(map(str, rows))
    ranking = read_dataset(spark, f"{root}/{DATASETS['taxi_ride_local_ranking']}", RANKING_SCHEMA).collect()
    return found | {"ranking": sorted(map(str, ranking))}


def expected(clean):
    found = {"table": sorted(tuple(row) for row in clean.select(*RIDE_COLUMNS).collect())}
    found |= {name: sorted(map(str, ride_mart(clean, GRAINS[name]).collect())) for name in MART_NAMES}
    return found | {"ranking": sorted(map(str, rank_routes(clean, MONTH).collect()))}


def data_files(root):
    return {
        os.path.join(folder, name)
        for folder, _, names in os.walk(root)
        for name in names
        if name.endswith(".parquet") and "/cube-" not in folder and "/." not in folder and ".old-" not in folder
    }


def test_a_file_taken_back_leaves_no_trace(spark, scratch):
    def line(key, time, fare="5"):
        return f"{key},{fare},{time},-73.98,40.75,-73.97,40.76,1"

    march, april, may, odd = "2014-03-02 10:15:00 UTC", "2014-04-02 10:15:00 UTC", "2014-05-02 10:15:00 UTC", "1/2 : 3%+"
    files = {
        "a.csv": [line("a", march), line("both", march), line("may", may)],
        "b.csv": [line("both", march), line("b", march), line("b", march), line("april", april), line("odd", odd), "short,1"],
    }
    lines = spark.createDataFrame([(name, text) for name, rows in files.items() for text in rows], "file_name string, line string")
    retract.load_rides(clean_rides(ride_rows(lines)), scratch)
    loaded, files_before = table_and_marts(spark, scratch), data_files(scratch)
    assert loaded == expected(clean_rides(ride_rows(lines)))

    unknown = retract.retract_file(spark, lines, "B.csv", scratch).collect()
    assert {row.removed_rides for row in unknown} == {0} and data_files(scratch) == files_before

    got = {row.pickup_year_month: tuple(row)[2:] for row in retract.retract_file(spark, lines, "b.csv", scratch).collect()}
    assert got == {
        "2014-03": (3, 1, 2, 5.0, 10.0),
        "2014-04": (1, 1, 0, None, None),
        "2014-05": (1, 0, 1, 5.0, 5.0),
        odd[:7]: (1, 1, 0, None, None),
    }
    rest = clean_rides(ride_rows(lines.where("file_name = 'a.csv'")))
    assert table_and_marts(spark, scratch) == expected(rest)
    files_after = data_files(scratch)
    assert {name for name in files_before if "2014-05" in name} <= files_after

    again = retract.retract_file(spark, lines, "b.csv", scratch).collect()
    assert {row.removed_rides for row in again} == {0} and data_files(scratch) == files_after
    retract.load_rides(clean_rides(ride_rows(lines)), scratch)
    assert table_and_marts(spark, scratch) == loaded


def test_retracting_from_the_tables(spark, data_root):
    path = os.path.join(data_root, "odd")
    got = retract.retract_ride_file(spark, path).collect()
    lines = read_table(spark, path, "ride_file_lines")
    last = max(row.file_name for row in lines.select("file_name").distinct().collect())
    rest = clean_rides(ride_rows(lines.where(lines.file_name != last)))
    assert sorted(map(tuple, scan_table(spark, RIDE_TABLE).select(*RIDE_COLUMNS).collect())) == sorted(map(tuple, rest.collect()))
    assert sum(row.total_ride for row in got) == rest.count()
    # Jobs that store the table as one folder still replace it.
    assert ingest.save_clean_table(spark, path).columns == list(RIDE_COLUMNS)
