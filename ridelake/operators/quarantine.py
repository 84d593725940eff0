"""Keep every topic record the ride cleaning drops, with the reason."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.operators.messages import with_line
from ridelake.operators.rides import ride_rows
from ridelake.schema import RAW_FIELDS, RIDE_COLUMNS

UNDECODABLE = "undecodable"
MISSING_FIELD = "missing_field"
NO_PICKUP_HOUR = "no_pickup_hour"
DUPLICATE = "duplicate"


def rejected_records(records: DataFrame) -> DataFrame:
    """One row per record that yields no clean row: partition, offset, line, reason.

    The reason is the first that applies: the payload does not decode, a ride
    field is missing, the pickup time has no hour, or the complete row equals
    that of a record with a smaller (partition, offset). The first record of
    each distinct row is found with a ``min`` aggregation, which is partially
    aggregated map-side, so a row copied many times costs one row per
    partition before the shuffle; the other copies are then an anti-join on
    the record position.
    """
    decoded = with_line(records.select("partition", "offset", "value")).select("partition", "offset", "line")
    rows = ride_rows(decoded, keep=["partition", "offset", "line"])
    missing = F.greatest(*[F.col(c).isNull() for c in RAW_FIELDS])
    reason = (
        F.when(F.col("line").isNull(), F.lit(UNDECODABLE))
        .when(missing, F.lit(MISSING_FIELD))
        .when(F.col("pickup_hour").isNull(), F.lit(NO_PICKUP_HOUR))
    )
    # Decode once: the three uses below read the checkpointed rows.
    tagged = rows.withColumn("reason", reason).checkpoint(eager=True)
    dropped = tagged.where(F.col("reason").isNotNull()).select("partition", "offset", "line", "reason")
    complete = tagged.where(F.col("reason").isNull()).withColumn("_pos", position_key(F.col("partition"), F.col("offset")))
    firsts = complete.groupBy(*RIDE_COLUMNS).agg(F.min("_pos").alias("_pos")).select("_pos")
    duplicates = complete.join(firsts, on="_pos", how="left_anti").select(
        "partition", "offset", "line", F.lit(DUPLICATE).alias("reason")
    )
    return dropped.unionByName(duplicates)


# Every int partition and bigint offset, shifted to be non-negative, fits in
# these many digits; the pair becomes one 30-digit decimal.
_INT_SHIFT = Decimal(2**31)
_LONG_SHIFT = Decimal(2**63)
_OFFSET_SPAN = Decimal(10**20)


def position_key(partition: Column, offset: Column) -> Column:
    """(partition, offset) as one exact decimal that orders like the pair.

    A decimal minimum runs in Spark's hash aggregation, where a minimum over a
    struct would fall back to sorting every row.
    """
    p = partition.cast("decimal(30,0)") + F.lit(_INT_SHIFT)
    o = offset.cast("decimal(30,0)") + F.lit(_LONG_SHIFT)
    return (p * F.lit(_OFFSET_SPAN) + o).cast("decimal(30,0)")
