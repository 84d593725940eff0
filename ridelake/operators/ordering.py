"""Global row numbering of a sorted DataFrame without a single-partition window.

``row_number()`` over an unpartitioned window moves every row to one task.
Instead the rows are range-partitioned and sorted by Spark, each row's place
inside its partition is read from its generated id, and a tiny table of
partition sizes turns that into a global position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def number_rows(df: DataFrame, order: Sequence[Column], position: str = "position") -> DataFrame:
    """``df`` sorted by ``order`` with a 1-based ``position`` column in that order.

    The order must be total (break ties on unique keys) for the positions to
    be deterministic. The sorted, tagged rows are checkpointed to the session's
    checkpoint folder, so the sizes and the rows come from one materialised
    copy and a lost executor cannot make them disagree. The offsets table has
    one row per partition, so broadcasting it is bounded by the partition
    count; the joined rows keep the sorted partitions in position order.
    """
    tagged = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS))
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), on="_part")
    return numbered.select(
        (F.col("_offset") + F.col("_row") + 1).cast("long").alias(position), *df.columns
    )
