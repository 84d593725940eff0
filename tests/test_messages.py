"""Topic records and file lines: filters, codec, parsing and feed health."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from ridelake.functions.codec import encode_line, plain_line
from ridelake.operators.messages import with_line
from ridelake.operators.quarantine import rejected_records
from ridelake.plans import messages as P
from tests.oracle import assert_same_rows, duck

CASES = [
    (P.filter_topic_records, P.FILTER_TOPIC_SQL),
    (P.cast_payload_text, P.CAST_PAYLOAD_SQL),
    (P.parse_file_lines, P.PARSE_RIDES_SQL),
    (P.calendar_keys_of_lines, P.CALENDAR_KEYS_SQL),
    (P.message_volume_per_hour, P.MESSAGE_VOLUME_PER_HOUR_SQL),
    (P.redelivered_messages, P.REDELIVERED_MESSAGES_SQL),
    (P.publish_topic_messages, P.PUBLISH_MESSAGES_SQL),
    (P.quarantine_rejected_rides, P.QUARANTINE_REJECTED_RIDES_SQL),
    (P.late_rides_by_month, P.LATE_RIDES_BY_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), duck(sf01, sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same_rows(job(spark, odd), duck(odd, sql))


# Made-up ride lines for the codec tests, including awkward characters.
LINES = [
    "k1,7.5,2024-03-09 08:15:00 UTC,-73.90,40.70,-73.80,40.60,2",
    "k'1,7.5,2024-03-09 08:15:00 UTC,-73.90,40.70,-73.80,40.60,2",
    "k\\1,7.5,2024-03-09 08:15:00 UTC,-73.90,40.70,-73.80,40.60,2",
    "kaé,7.5,2024-03-09 08:15:00 UTC,-73.90,40.70,-73.80,40.60,2\r",
    'say "hi",,,',
    "",
    "tab\there\u0001",
]


def test_decode_inverts_encode(spark):
    df = spark.createDataFrame([(x,) for x in LINES], "line string")
    back = with_line(df.select("line", encode_line(F.col("line")).alias("value")), line="back").collect()
    for r in back:
        assert r.back == r.line


def test_decode_reads_python_encoding(spark):
    payloads = [json.dumps(json.dumps(x + "\n")).encode("utf-8") for x in LINES]
    df = spark.createDataFrame([(p,) for p in payloads], "value binary")
    got = [r.line for r in with_line(df).collect()]
    assert got == LINES


def test_plain_and_escaped_payloads_decode_alike(spark):
    # Made-up payloads at the edge between lines that are cut out and lines that are parsed.
    lines = ["", " ", "~[]!#", "a,b\x7f", "a,é", "a\n", "n", 'a"', "a\\", "a\\n", "a\r"]
    texts = [json.dumps(json.dumps(x + "\n")) for x in lines]
    texts += [f" {texts[2]}\n", json.dumps(json.dumps("no newline")), json.dumps(json.dumps("a\n") + " ")]
    df = spark.createDataFrame([(t.encode("utf-8"),) for t in texts], "value binary")
    assert [r.line for r in with_line(df).collect()] == [json.loads(json.loads(t)).removesuffix("\n") for t in texts]


def test_plain_line_needs_no_json_parser(spark):
    payloads = [json.dumps(json.dumps(x + "\n")) for x in (LINES[0], LINES[2])]
    df = spark.createDataFrame([(p,) for p in payloads], "text string")
    assert [r[0] for r in df.select(plain_line(F.col("text"))).collect()] == [LINES[0], None]


def test_encoded_value_decodes_twice_in_python(spark):
    df = spark.createDataFrame([(x,) for x in LINES], "line string")
    values = [bytes(r.v) for r in df.select(encode_line(F.col("line")).alias("v")).collect()]
    for line, value in zip(LINES, values):
        assert json.loads(json.loads(value.decode("utf-8"))) == line + "\n"


def test_bad_payloads_decode_to_null(spark):
    once = json.dumps("k1,7.5,x\n")
    bad = [None, "k1,7.5,2024-03-09 08:15:00 UTC", once, '"\\"k1,7.5', '"\\"123\\""' + " trailing", json.dumps("123")]
    df = spark.createDataFrame([(b,) for b in bad], "v string").select(F.col("v").cast("binary").alias("value"))
    got = [r.line for r in with_line(df).collect()]
    assert got == [None] * len(bad)


def test_encode_matches_sql_oracle_bytes(spark, sf01):
    got = P.encode_file_lines(spark, sf01).orderBy("file_name", "line_no").collect()
    lines = duck(sf01, "SELECT file_name, line_no, line FROM ride_file_lines ORDER BY file_name, line_no")
    assert len(got) == len(lines)
    for r, line in zip(got, lines["line"]):
        assert json.loads(json.loads(bytes(r.value).decode("utf-8"))) == line + "\n"


def test_decode_messages_law(spark, sf01):
    decoded = P.decode_all_messages(spark, sf01)
    assert decoded.count() == duck(sf01, "SELECT count(*) AS n FROM ride_messages")["n"][0]
    raw = spark.read.parquet(f"{sf01}/ride_messages.parquet").select("topic", "partition", "offset", "value")
    rows = raw.join(decoded, ["topic", "partition", "offset"]).collect()
    for r in rows:
        expected = None
        if r.value is not None:
            try:
                inner = json.loads(bytes(r.value).decode("utf-8"))
                outer = json.loads(inner) if isinstance(inner, str) else None
                if isinstance(outer, str):
                    expected = outer[:-1] if outer.endswith("\n") else outer
            except (ValueError, UnicodeDecodeError):
                expected = None
        assert r.line == expected, (r.value, r.line)


def test_late_rides_by_month_against_python(spark, sf01):
    import datetime as dt

    got = {r.pickup_year_month: r for r in P.late_rides_by_month(spark, sf01).collect()}
    raw = spark.read.parquet(f"{sf01}/ride_messages.parquet").where(
        F.col("topic").isin("transactions", "transactions_backfill")
    ).select(F.unix_micros("timestamp").alias("ts"), "value").collect()
    want: dict[str, list] = {}
    for r in raw:
        if r.value is None:
            continue
        try:
            line = json.loads(json.loads(bytes(r.value).decode("utf-8")))
        except (ValueError, TypeError, UnicodeDecodeError):
            continue
        if not isinstance(line, str):
            continue
        line = line[:-1] if line.endswith("\n") else line
        parts = line.split(",")
        if len(parts) < 3:
            continue
        p = parts[2]
        try:
            if len(p) != 23 or not p.endswith(" UTC"):
                raise ValueError
            t = dt.datetime.strptime(p[:19], "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
        except ValueError:
            continue
        y, m = t.year, t.month
        nxt = dt.datetime(y + (m == 12), m % 12 + 1, 1, tzinfo=dt.timezone.utc)
        pickup_us = int(t.timestamp()) * 1_000_000
        late = r.ts >= int(nxt.timestamp()) * 1_000_000
        w = want.setdefault(p[:7], [0, 0, None])
        w[0] += 1
        w[1] += int(late)
        d = (r.ts - pickup_us) / 3.6e9
        w[2] = d if w[2] is None else max(w[2], d)
    assert set(got) == set(want)
    for k, (n, late, mx) in want.items():
        assert got[k].records == n and got[k].late_records == late
        assert abs(got[k].max_delay_hours - mx) < 1e-9


def test_quarantine_law(spark, sf01):
    from ridelake.operators.messages import filter_topic
    from ridelake.plans.ingest import clean_topic_rows

    records = filter_topic(spark.read.parquet(f"{sf01}/ride_messages.parquet"))
    rejected = rejected_records(records)
    clean = clean_topic_rows(records)
    assert rejected.count() + clean.count() == records.count()
    assert rejected.select("partition", "offset").distinct().count() == rejected.count()
    reasons = {r.reason for r in rejected.select("reason").distinct().collect()}
    assert reasons <= {"undecodable", "missing_field", "no_pickup_hour", "duplicate"}


def test_position_key_orders_like_the_pair(spark):
    from ridelake.operators.quarantine import position_key

    pairs = [(-(2**31), -(2**63)), (-(2**31), 2**63 - 1), (-1, 0), (0, -5), (0, 0), (0, 1), (1, -(2**63)), (2**31 - 1, 2**63 - 1)]
    df = spark.createDataFrame(pairs, "partition int, offset bigint")
    keys = [r.k for r in df.select(position_key(F.col("partition"), F.col("offset")).alias("k")).collect()]
    assert keys == sorted(keys) and len(set(keys)) == len(keys)


def test_quarantine_plan_uses_hash_aggregation(spark, sf001):
    from ridelake.operators.messages import filter_topic

    rejected = rejected_records(filter_topic(spark.read.parquet(f"{sf001}/ride_messages.parquet")))
    assert "SortAggregate" not in rejected._jdf.queryExecution().executedPlan().toString()
