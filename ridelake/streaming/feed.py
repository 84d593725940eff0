"""Live feed health: how many ride records of each micro-batch arrive late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelake.operators.feed import arrival_delays, late_metrics


def watch_late_records(records: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Per micro-batch: ride records with an exact pickup time, late ones, longest delay.

    Each batch's single summary row goes to its own batch directory, which a
    replayed batch replaces, so the summaries stay exact across restarts.
    """

    def summarize(batch: DataFrame, batch_id: int) -> None:
        summary = arrival_delays(batch).agg(*late_metrics()).withColumn("batch_id", F.lit(batch_id).cast("long"))
        (
            summary.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(output)
        )

    return (
        records.writeStream.foreachBatch(summarize)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


LATE_BATCH_SCHEMA = "records bigint, late_records bigint, max_delay_hours double, batch_id bigint"
