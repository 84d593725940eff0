"""How far the distribution of each ride value moved from one month to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.rides import plain_number
from ridelake.schema import MONTH, ROUTE
from ridelake.workspace import stored

VALUES = ("fare_amount", *ROUTE, "passenger_count", "pickup_hour")
#: Accuracy of the quantile sketches (their ranks are off by about 0.0013), and points at which months are compared.
SKETCH_SIZE, POINTS = 4000, 500


def value_shift(clean: DataFrame, values: tuple[str, ...] = VALUES) -> DataFrame:
    """For each month and ride value: numbers, unread texts, and the shift from the calendar month before.

    The shift is the largest difference between the two months' shares of
    numbers up to any x (the two-sample Kolmogorov-Smirnov statistic). It comes
    from one quantile sketch per month and value. Sketches merge, so a month
    that holds most rides is spread over all tasks. It is NULL if either month
    has no number, or the month key is no month.
    """
    named = F.explode(F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(name).alias("text")) for name in values]))
    numbers = clean.select(*MONTH, named.alias("v")).select(*MONTH, "v.column_name", plain_number(F.col("v.text")).alias("x"))
    months = numbers.groupBy(*MONTH, "column_name").agg(
        F.count("x").alias("numbers"),
        F.count_if(F.col("x").isNull()).alias("unread"),
        F.kll_sketch_agg_double("x", F.lit(SKETCH_SIZE)).alias("sketch"),
    )
    number = F.when(
        F.col(MONTH[1]).rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])\z"),
        F.substring(MONTH[1], 1, 4).cast("int") * 12 + F.substring(MONTH[1], 6, 2).cast("int"),
    )
    months = stored(months.withColumn("month_number", number), "value-sketches")
    # Each month's numbers stand for themselves, and for what came before the next month.
    ranks = F.array(*[F.lit((i + 0.5) / POINTS) for i in range(POINTS)])
    known = months.where("numbers > 0 AND month_number IS NOT NULL")
    points = known.select("column_name", "month_number", F.explode(F.kll_sketch_get_quantile_double("sketch", ranks)).alias("x"))
    both = points.select("*", F.lit(1).alias("now"), F.lit(0).alias("then")).unionByName(
        points.select("column_name", F.col("month_number") + 1, "x", F.lit(0), F.lit(1)).toDF("column_name", "month_number", "x", "now", "then")
    )
    up_to_x = Window.partitionBy("column_name", "month_number").orderBy("x")
    shares = both.select("*", F.sum("now").over(up_to_x).alias("a"), F.sum("then").over(up_to_x).alias("b"))
    shifts = shares.groupBy("column_name", "month_number").agg(
        F.when((F.sum("now") > 0) & (F.sum("then") > 0), F.max(F.abs(F.col("a") - F.col("b"))) / POINTS).alias("shift")
    )
    return months.join(shifts, ["column_name", "month_number"], "left").select(*MONTH, "column_name", "numbers", "unread", "shift")
