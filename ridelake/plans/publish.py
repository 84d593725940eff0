"""The quality gate and the end-to-end ride job.

One clean snapshot is written first; the suite is evaluated on it, and only
when every expectation passes does the clean table become that snapshot and
are the five marts written from it. On a failing verdict nothing is
published, and the report is returned either way.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators import marts as M
from ridelake.operators import quality as Q
from ridelake.operators.rides import clean_rides
from ridelake.plans.ingest import ride_messages_source
from ridelake.plans.streams import drain_topics
from ridelake.schema import DEFAULT_TOPIC, MONTH, REPORT_SCHEMA, RIDE_TABLE, ROUTE
from ridelake.sources.tables import new_version, register_table, switch_datasets, write_partitioned
from ridelake.sources.topics import TopicSource
from ridelake.workspace import job_folder, read_table, stored

DEFAULT_SUITE = "rides_default"
MART_NAMES = ("ride_per_month", "ride_amount_per_hour", "taxi_ride_local", "taxi_ride_local_per_hour")


@dataclass(frozen=True)
class PublishTargets:
    """Where a passing run publishes: the mart datasets and the name of the clean table."""

    marts_root: str
    table_name: str = RIDE_TABLE

    @staticmethod
    def under(root: str, table_name: str = RIDE_TABLE) -> "PublishTargets":
        return PublishTargets(f"{root}/analytics", table_name)


def marts_of(clean: DataFrame, work: str) -> dict[str, DataFrame]:
    """The five marts of stored clean rides, by the names of their datasets.

    The rides are aggregated once, at the finest mart grain, into a cube of
    exact fare sums and counts under ``work``. All marts roll up from that
    cube, so only one aggregation reads every ride.
    """
    finest = M.GRAINS["taxi_ride_local_per_hour"]
    cube_path = f"{work}/cube-{uuid.uuid4().hex}"
    M.fare_cube(clean, finest).write.mode("errorifexists").parquet(cube_path)
    cube = clean.sparkSession.read.parquet(cube_path)
    route_month = M.rollup(cube, M.GRAINS["taxi_ride_local"]).select(*MONTH, *ROUTE, "total_ride")
    marts = {name: M.rollup(cube, M.GRAINS[name]) for name in MART_NAMES}
    marts["taxi_ride_local_ranking"] = M.rank_counts(route_month, MONTH)
    return {M.DATASETS[name]: mart for name, mart in marts.items()}


def publish_all(snapshot: DataFrame, snapshot_path: str, targets: PublishTargets, work: str) -> None:
    """Register the stored snapshot as the clean table and write the five marts from it.

    The clean table is the snapshot's own files, so publishing it copies
    nothing. Table and marts change over once all marts are written, so a failed
    write leaves the old ones.
    """
    versions = {}
    for name, mart in marts_of(snapshot, work).items():
        path = f"{targets.marts_root}/{name}"
        versions[path] = new_version(path)
        write_partitioned(mart, versions[path])
    register_table(snapshot.sparkSession, targets.table_name, snapshot_path)
    switch_datasets(snapshot.sparkSession, versions)


def gate(
    spark: SparkSession,
    clean: DataFrame,
    suites: DataFrame,
    suite_name: str,
    targets: PublishTargets,
    work: str,
) -> DataFrame:
    """Validate ``clean`` with ``suite_name``; publish only on a passing verdict.

    The clean rows are written once, to a new snapshot folder under ``work``;
    validation and every mart read that snapshot, and on a pass the clean
    table is pointed at it. On a fail nothing outside ``work`` changes. The
    report is written under ``work`` and returned read back.
    """
    if suites.where(F.col("suite_name") == suite_name).isEmpty():
        # A missing suite is an error, not an empty suite: nothing would guard the publish.
        raise ValueError(f"no expectation suite named {suite_name!r}")
    snapshot_path = f"{work}/snapshot-{uuid.uuid4().hex}"
    clean.write.mode("errorifexists").parquet(snapshot_path)
    snapshot = spark.read.schema(clean.schema).parquet(snapshot_path)
    report = Q.validate(snapshot, suites, suite_name)
    report_path = f"{work}/report"
    report.write.mode("overwrite").parquet(report_path)
    stored = spark.read.schema(REPORT_SCHEMA).parquet(report_path)
    if Q.verdict(stored):
        publish_all(snapshot, snapshot_path, targets, work)
    return Q.report_order(stored)


def gated_mart_publish(spark: SparkSession, tables_dir: str, suite_name: str = DEFAULT_SUITE) -> DataFrame:
    """Validate the clean landed rows and publish table and marts only if the suite passes."""
    work = job_folder(spark, "gated_publish")
    clean = clean_rides(read_table(spark, tables_dir, "ride_landing"))
    suites = read_table(spark, tables_dir, "expectation_suites")
    return gate(spark, clean, suites, suite_name, PublishTargets.under(work), work)


def publish_without_conflicts(spark: SparkSession, tables_dir: str, suite_name: str = DEFAULT_SUITE) -> DataFrame:
    """Hold back the clean rides whose key has several versions, then validate and publish the others.

    The held-back rides are written to a dataset of their own. Returns, per
    month, the rides published (0 when the suite fails) and held back.
    """
    work = job_folder(spark, "publish_without_conflicts")
    clean = stored(clean_rides(read_table(spark, tables_dir, "ride_landing")), "clean-rides")
    conflicts = stored(Q.repeated_values(clean, "key").select(F.col("v").alias("key")), "conflicting-keys")
    held_path = f"{work}/held_back"
    clean.join(conflicts, "key", "left_semi").select(*clean.columns).write.parquet(held_path)
    others = clean.join(conflicts, "key", "left_anti").select(*clean.columns)
    report = gate(
        spark, others, read_table(spark, tables_dir, "expectation_suites"), suite_name, PublishTargets.under(work), work
    )
    passed = int(Q.verdict(report))
    months = others.select(*MONTH, F.lit(passed).alias("published"), F.lit(0).alias("held")).unionByName(
        spark.read.schema(clean.schema).parquet(held_path).select(*MONTH, F.lit(0).alias("published"), F.lit(1).alias("held"))
    )
    return months.groupBy(*MONTH).agg(
        F.sum("published").alias("published_rides"), F.sum("held").alias("held_back_rides")
    )


def run_ride_job(
    spark: SparkSession,
    source: TopicSource,
    suites: DataFrame,
    work: str,
    topics: Iterable[str] = (DEFAULT_TOPIC,),
    suite_name: str = DEFAULT_SUITE,
    targets: PublishTargets | None = None,
) -> DataFrame:
    """Topic to marts in one job: land, snapshot, validate, gate, publish; returns the report.

    Landing uses a checkpoint under ``work``, so a rerun on the same ``work``
    lands nothing twice and recomputes the same snapshot, report and outputs.
    """
    landed = drain_topics(spark, source, work, topics)
    clean = clean_rides(landed)
    return gate(spark, clean, suites, suite_name, targets or PublishTargets.under(work), work)


def ride_end_to_end(spark: SparkSession, tables_dir: str, suite_name: str = DEFAULT_SUITE) -> DataFrame:
    """The end-to-end ride job over ``ride_messages`` with a stored suite."""
    suites = read_table(spark, tables_dir, "expectation_suites")
    return run_ride_job(spark, ride_messages_source(tables_dir), suites, job_folder(spark, "ride_job"), suite_name=suite_name)


# --- SQL statement of the report, over views of the tables ---


def _report_sql() -> str:
    from ridelake.plans.ingest import CONSUME_RIDE_TOPIC_SQL
    from ridelake.plans.quality import report_sql

    return report_sql(CONSUME_RIDE_TOPIC_SQL, DEFAULT_SUITE)


RIDE_END_TO_END_SQL = _report_sql()
