"""Stateful ride streams: deduplication, running month totals, hourly windows.

State lives in Spark's state store under the query checkpoint, so a restart
resumes with it. For large inputs run these with the RocksDB state store
provider, which keeps state on local disk instead of executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


from ridelake.functions.rides import utc_instant
from ridelake.operators.marts import fare_sums, fare_total
from ridelake.operators.rides import drop_incomplete
from ridelake.schema import MONTH, RIDE_COLUMNS
from ridelake.sources.tables import write_partitioned


def distinct_complete_rows(parsed: DataFrame) -> DataFrame:
    """Each distinct complete ride row once, at its first arrival.

    The state holds one entry per distinct row seen. Repeats are dropped
    however far apart they arrive, which is why no watermark bounds it.
    """
    return drop_incomplete(parsed.select(*RIDE_COLUMNS)).dropDuplicates(list(RIDE_COLUMNS))


def month_totals(parsed: DataFrame) -> DataFrame:
    """Running rides and exact fare sums per pickup month over distinct complete rows."""
    return distinct_complete_rows(parsed).groupBy(*MONTH).agg(F.count(F.lit(1)).alias("total_ride"), *fare_sums())


def month_mart_columns(totals: DataFrame) -> DataFrame:
    total = fare_total(F.col("_fare_sum"), F.col("_vast_sum"))
    return totals.select(
        *MONTH,
        "total_ride",
        F.try_divide(total, F.col("_fares")).alias("average_fare_amount"),
        total.alias("total_fare_amount"),
    )


def write_month_totals(totals: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Keep a month mart at ``path`` up to date: each batch rewrites the months it changed.

    Update mode emits only months whose totals changed; they replace their own
    partition directories. Re-running a batch after a failure writes the same
    values again, so the mart is exact after any restart.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_partitioned(month_mart_columns(batch), path, dynamic=True)

    return (
        totals.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _timed(parsed: DataFrame) -> DataFrame:
    rows = drop_incomplete(parsed.select("timestamp", *RIDE_COLUMNS))
    return rows.withColumn("pickup_ts", utc_instant(F.col("pickup_datetime"))).where(F.col("pickup_ts").isNotNull())


def pickups_after_arrival(parsed: DataFrame) -> DataFrame:
    """Complete rides whose record arrived before they were picked up: their pickup time is wrong."""
    return _timed(parsed).where(F.col("pickup_ts") > F.col("timestamp")).select("timestamp", *RIDE_COLUMNS)


def hourly_windows(parsed: DataFrame, lateness: str = "6 hours") -> DataFrame:
    """Rides per one-hour event-time window of the pickup instant.

    Event time is the pickup time text read as a UTC instant; rows without one
    cannot be placed and are left out. So are those of
    :func:`pickups_after_arrival`: one of them would move the watermark past
    every ride still to come. ``parsed`` needs the records' ``timestamp``. Redelivered copies within the lateness
    allowance are dropped, and a window is emitted once the watermark (latest
    pickup seen minus ``lateness``) passes its end; later rows for it are
    dropped by design.
    """
    timed = _timed(parsed).where(F.col("pickup_ts") <= F.col("timestamp"))
    watermarked = timed.withWatermark("pickup_ts", lateness).dropDuplicatesWithinWatermark(list(RIDE_COLUMNS))
    total = fare_total(F.col("_fare_sum"), F.col("_vast_sum"))
    return (
        watermarked.groupBy(F.window("pickup_ts", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("rides"), *fare_sums())
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "rides",
            total.alias("total_fare_amount"),
            F.try_divide(total, F.col("_fares")).alias("average_fare_amount"),
        )
    )
