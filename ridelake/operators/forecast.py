"""Hourly demand forecast, tested on the latest days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.workspace import stored

TEST_DAYS = 28
#: A weekday's demand is taken for average until it rests on more rides than this.
PRIOR_RIDES = 200


def hourly_forecast(clean: DataFrame, test_days: int = TEST_DAYS, prior: float = PRIOR_RIDES) -> DataFrame:
    """Actual and forecast rides for every hour of the last ``test_days`` days.

    The forecast is the mean number of rides in that hour of the day, times how
    busy that weekday is compared with the average day. Both come from the
    rides before the test days. Days count from the first ride on, whether they
    have rides or not. Rides without a real date and hour are left out. Without
    earlier rides the forecast is 0.
    """
    date = F.when(F.col("pickup_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date("pickup_date", "yyyy-MM-dd"))
    hour = F.when(F.col("pickup_hour").rlike(r"^([01][0-9]|2[0-3])\z"), F.col("pickup_hour"))
    rides = clean.select(date.alias("day"), hour.alias("pickup_hour")).dropna()
    # At most 24 rows a day from here on.
    counts = stored(rides.groupBy("day", "pickup_hour").agg(F.count(F.lit(1)).alias("rides")), "hourly-rides")

    start = F.date_sub("last", test_days - 1)
    span = counts.agg(F.min("day").alias("first"), F.max("day").alias("last")).select("first", "last", start.alias("start"))
    past = counts.join(F.broadcast(span), F.col("day") < F.col("start"))
    days = F.greatest(F.datediff("start", "first"), F.lit(1))
    hours = past.groupBy("pickup_hour").agg(F.sum("rides").alias("hour_rides"))
    weekdays = past.groupBy(F.weekday("day").alias("weekday")).agg(F.sum("rides").alias("weekday_rides"))

    tested = span.select("*", days.alias("days"), F.explode(F.sequence("start", "last")).alias("day"))
    tested = tested.select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")).select(
        "*", F.lpad(F.col("hour").cast("string"), 2, "0").alias("pickup_hour"), F.weekday("day").alias("weekday")
    )
    # How many of the earlier days fall on the same weekday.
    since = F.pmod(F.col("weekday") - F.weekday("first"), F.lit(7))
    same = F.floor(F.col("days") / 7) + (since < F.col("days") % 7).cast("int")
    total = past.agg(F.sum("rides").alias("all_rides"))
    expected = F.col("all_rides") * same / F.col("days")
    busy = (F.coalesce("weekday_rides", F.lit(0)) + prior) / (expected + prior)
    forecast = F.col("hour_rides") / F.col("days") * busy
    return (
        tested.join(counts, ["day", "pickup_hour"], "left")
        .join(hours, "pickup_hour", "left")
        .join(weekdays, "weekday", "left")
        .join(F.broadcast(total))
        .select(
            F.date_format("day", "yyyy-MM-dd").alias("pickup_date"),
            "pickup_hour",
            F.coalesce("rides", F.lit(0)).cast("long").alias("actual_rides"),
            F.coalesce(forecast, F.lit(0.0)).alias("predicted_rides"),
        )
    )
