"""Validate every micro-batch of landed rides and set failing batches aside.

Each batch's clean rows (complete rows, each once within the batch) are
checked with a suite. A passing batch is appended to the accepted rows, a
failing one to the quarantine, and the batch's report is kept next to them.
All three are written into per-batch directories that a replayed batch
replaces, so a restart never duplicates a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


from ridelake.operators.quality import evaluate, expectations, verdict
from ridelake.operators.rides import clean_rides
from ridelake.schema import RIDE_COLUMNS


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def validate_batches(
    parsed: DataFrame,
    suites: DataFrame,
    suite_name: str,
    accepted: str,
    quarantine: str,
    reports: str,
    checkpoint: str,
) -> StreamingQuery:
    """Start the per-batch validation stream; it stops when all input is processed."""
    checks = expectations(suites.where(F.col("suite_name") == suite_name)).persist()

    def check_batch(batch: DataFrame, batch_id: int) -> None:
        rows = clean_rides(batch.select(*RIDE_COLUMNS)).persist()
        try:
            report = evaluate(rows, checks).persist()
            passed = verdict(report)
            _write_batch(report.withColumn("passed", F.lit(passed)), reports, batch_id)
            _write_batch(rows, accepted if passed else quarantine, batch_id)
            report.unpersist()
        finally:
            rows.unpersist()

    return (
        parsed.writeStream.foreachBatch(check_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
