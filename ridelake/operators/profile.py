"""Column profile of a text table: NULLs, empty strings, distinct values, lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_profile(table: DataFrame) -> DataFrame:
    """One row per column of ``table`` with rows, NULL and empty counts, exact
    distinct non-NULL values and the shortest and longest text in characters.

    The table is unpivoted to (column, value) and counted per distinct pair
    first, with map-side partial aggregation, so a value held by many rows
    costs one row per partition; the per-column figures then come from that
    much smaller table. Columns are joined to the list of names so an empty
    table still gives a row per column.
    """
    spark = table.sparkSession
    names = list(table.columns)
    long = table.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in names]))
    )
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    per_column = per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.coalesce(F.sum(F.when(F.col("value") == "", F.col("n"))), F.lit(0)).alias("empty_count"),
        F.count("value").alias("distinct_count"),
        F.min(F.char_length("value")).alias("min_length"),
        F.max(F.char_length("value")).alias("max_length"),
    )
    all_columns = spark.createDataFrame([(c,) for c in names], "column_name string")
    return all_columns.join(per_column, on="column_name", how="left").select(
        "column_name",
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.col("null_count"), F.lit(0)).cast("long").alias("null_count"),
        F.coalesce(F.col("empty_count"), F.lit(0)).cast("long").alias("empty_count"),
        F.coalesce(F.col("distinct_count"), F.lit(0)).cast("long").alias("distinct_count"),
        F.col("min_length").cast("int").alias("min_length"),
        F.col("max_length").cast("int").alias("max_length"),
    )


def suspicious_rides_per_month(clean: DataFrame) -> DataFrame:
    """Per pickup month, clean rides that pass the suite but look wrong.

    ``odd_passenger_count``: the count text is not one of 1 to 6.
    ``invalid_points``: a pickup or drop-off coordinate is not a plain number,
    is out of range, or the point is (0, 0). ``same_point``: the drop-off texts
    equal the pickup texts. ``suspicious`` counts rides with any of these, and
    ``suspicious_share`` is its share of the month. One aggregation with
    map-side partial counts.
    """
    from ridelake.operators.models import coordinate, valid_point

    plon, plat = coordinate(F.col("pickup_longitude")), coordinate(F.col("pickup_latitude"))
    dlon, dlat = coordinate(F.col("dropoff_longitude")), coordinate(F.col("dropoff_latitude"))
    odd_count = ~F.col("passenger_count").isin("1", "2", "3", "4", "5", "6")
    bad_points = ~F.coalesce(valid_point(plon, plat) & valid_point(dlon, dlat), F.lit(False))
    same = (F.col("pickup_longitude") == F.col("dropoff_longitude")) & (
        F.col("pickup_latitude") == F.col("dropoff_latitude")
    )
    flags = clean.select("pickup_year", "pickup_year_month", odd_count.alias("c"), bad_points.alias("p"), same.alias("s"))
    agg = flags.groupBy("pickup_year", "pickup_year_month").agg(
        F.count(F.lit(1)).alias("rides"),
        F.count_if("c").alias("odd_passenger_count"),
        F.count_if("p").alias("invalid_points"),
        F.count_if("s").alias("same_point"),
        F.count_if(F.col("c") | F.col("p") | F.col("s")).alias("suspicious"),
    )
    return agg.withColumn("suspicious_share", F.col("suspicious") / F.col("rides"))
