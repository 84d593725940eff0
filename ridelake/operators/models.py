"""Learned views of the clean rides: pickup hotspots, a fare model, fare anomalies.

Coordinates and fares are text in the ride table; these operators read them
as numbers where they parse and leave the other rows out of the fit. Training
uses Spark MLlib, so it is distributed over the same partitions as the data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from ridelake.functions.rides import fare_number, fare_value, plain_number as coordinate
from ridelake.schema import ROUTE
from ridelake.workspace import stored

EARTH_RADIUS_KM = 6371.0088


def valid_point(lon: Column, lat: Column) -> Column:
    """A real position: longitude within 180, latitude within 90 degrees, and not (0, 0)."""
    return lon.between(-180.0, 180.0) & lat.between(-90.0, 90.0) & ~((lon == 0) & (lat == 0))


def haversine_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance in kilometres between two points in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def pickup_points(clean: DataFrame) -> DataFrame:
    """Pickup positions that read as a real point on Earth."""
    pts = clean.select(
        coordinate(F.col("pickup_longitude")).alias("lon"), coordinate(F.col("pickup_latitude")).alias("lat")
    )
    return pts.where(F.col("lon").isNotNull() & F.col("lat").isNotNull() & valid_point(F.col("lon"), F.col("lat")))


def pickup_hotspots(clean: DataFrame, k: int = 8, max_iter: int = 20, seed: int = 7) -> DataFrame:
    """Cluster pickup points into ``k`` hotspots with k-means (Lloyd iterations).

    Each iteration assigns every point to its nearest centre and moves each
    centre to the mean of its points; only the ``k`` centres travel to the
    executors. Output: one row per hotspot with its centre, rides and share.
    """
    points = pickup_points(clean)
    features = VectorAssembler(inputCols=["lon", "lat"], outputCol="features").transform(points)
    # The iterations rescan the points; keep them instead of re-cleaning the rides each time.
    features = features.persist(StorageLevel.MEMORY_AND_DISK)
    model = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="features", predictionCol="hotspot").fit(features)
    assigned = model.transform(features)
    centres = model.clusterCenters()
    centre_rows = [(i, float(c[0]), float(c[1])) for i, c in enumerate(centres)]
    centre_df = clean.sparkSession.createDataFrame(
        centre_rows, "hotspot int, center_longitude double, center_latitude double"
    )
    counts = assigned.groupBy("hotspot").agg(F.count(F.lit(1)).alias("rides"))
    total = assigned.agg(F.count(F.lit(1))).scalar()
    hotspots = centre_df.join(counts, on="hotspot", how="left").select(
        "hotspot",
        "center_longitude",
        "center_latitude",
        F.coalesce(F.col("rides"), F.lit(0)).cast("long").alias("rides"),
        F.try_divide(F.coalesce(F.col("rides"), F.lit(0)).cast("double"), total.cast("double")).alias("share"),
    )
    # k rows: materialise them so the kept points can be released.
    hotspots = hotspots.checkpoint(eager=True)
    features.unpersist()
    return hotspots


def fare_features(clean: DataFrame) -> DataFrame:
    """Numeric features of each clean ride and its fare, where all of them parse.

    Features: pickup hour and month (from the calendar keys), day of week (from
    the pickup date), the four coordinates, passenger count and the
    great-circle trip distance.
    """
    plon, plat = coordinate(F.col("pickup_longitude")), coordinate(F.col("pickup_latitude"))
    dlon, dlat = coordinate(F.col("dropoff_longitude")), coordinate(F.col("dropoff_latitude"))
    rows = clean.select(
        "key",
        "fare_amount",
        fare_number(F.col("fare_amount")).alias("fare"),
        F.col("pickup_hour").try_cast("int").alias("hour"),
        F.substring("pickup_year_month", 6, 2).try_cast("int").alias("month"),
        F.dayofweek(F.try_to_date(F.col("pickup_date"), "yyyy-MM-dd")).alias("weekday"),
        plon.alias("plon"),
        plat.alias("plat"),
        dlon.alias("dlon"),
        dlat.alias("dlat"),
        F.trim(F.col("passenger_count")).try_cast("bigint").alias("passengers"),
    )
    rows = rows.withColumn("distance_km", haversine_km(F.col("plon"), F.col("plat"), F.col("dlon"), F.col("dlat")))
    ok = (
        F.col("hour").between(0, 23)
        & F.col("month").between(1, 12)
        & F.col("weekday").isNotNull()
        & (F.col("passengers") >= 0)
        & valid_point(F.col("plon"), F.col("plat"))
        & valid_point(F.col("dlon"), F.col("dlat"))
        & F.col("distance_km").isNotNull()
    )
    return rows.where(ok)


FEATURE_COLUMNS = ["plon", "plat", "dlon", "dlat", "passengers", "distance_km"]


def fare_estimator() -> Pipeline:
    """One-hot calendar features plus numeric ones into a regularised linear model."""
    encoder = OneHotEncoder(
        inputCols=["hour", "month", "weekday"], outputCols=["hour_v", "month_v", "weekday_v"], handleInvalid="keep"
    )
    assembler = VectorAssembler(
        inputCols=["hour_v", "month_v", "weekday_v", *FEATURE_COLUMNS], outputCol="features", handleInvalid="skip"
    )
    model = LinearRegression(featuresCol="features", labelCol="fare", predictionCol="predicted_fare", regParam=0.01)
    return Pipeline(stages=[encoder, assembler, model])


def train_fare_model(features: DataFrame) -> PipelineModel:
    """Fit the fare estimator on rides that have a fare.

    The optimiser passes over the training rows many times, so they are kept
    (memory, spilling to disk) for the fit and released afterwards.
    """
    train = features.where(F.col("fare").isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return fare_estimator().fit(train)
    finally:
        train.unpersist()


def score_fares(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``key``, ``fare_amount``, the fare as a number and the predicted fare."""
    return model.transform(features).select("key", "fare_amount", "fare", "predicted_fare")


def fare_anomaly_scores(clean: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Score each clean ride with a fare by how far it sits from its route and hour of day.

    Group statistics (mean, standard deviation, count) come from one
    aggregation with map-side partial sums, so a route holding a large share
    of the rides costs one partial row per partition. They are joined back on
    (route, hour). They are stored first, so that adaptive execution can split
    a route that holds a large share of the rides. The score
    is the z-score of the fare; groups of one ride or without spread get none.
    """
    rides = clean.select(*ROUTE, "pickup_hour", "key", "fare_amount", fare_number(F.col("fare_amount")).alias("fare"))
    rides = rides.where(F.col("fare").isNotNull())
    groups = [*ROUTE, "pickup_hour"]
    stats = rides.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("group_rides"),
        F.avg("fare").alias("group_mean_fare"),
        F.stddev_samp("fare").alias("group_stddev_fare"),
    )
    scored = rides.join(stored(stats, "fare-groups"), on=groups)
    z = F.when(F.col("group_stddev_fare") > 0, (F.col("fare") - F.col("group_mean_fare")) / F.col("group_stddev_fare"))
    return scored.select(
        "key",
        *groups,
        "fare_amount",
        "fare",
        "group_rides",
        "group_mean_fare",
        "group_stddev_fare",
        z.alias("fare_zscore"),
        F.coalesce(F.abs(z) > threshold, F.lit(False)).alias("is_anomaly"),
    )


def fare_per_km(clean: DataFrame, keys=("pickup_year", "pickup_year_month")) -> DataFrame:
    """Fare per kilometre of great-circle trip distance per ``keys`` group.

    Only rides whose fare and four coordinates parse, whose points are real
    positions and whose distance is positive count. ``total_fare_amount`` is the
    exact decimal sum as a double; ``fare_per_km`` divides it by the summed
    distance, so long trips weigh in proportion to their length.
    """
    plon, plat = coordinate(F.col("pickup_longitude")), coordinate(F.col("pickup_latitude"))
    dlon, dlat = coordinate(F.col("dropoff_longitude")), coordinate(F.col("dropoff_latitude"))
    rides = clean.select(
        *keys,
        fare_value(F.col("fare_amount")).alias("fare"),
        haversine_km(plon, plat, dlon, dlat).alias("km"),
        valid_point(plon, plat).alias("p_ok"),
        valid_point(dlon, dlat).alias("d_ok"),
    ).where(F.col("fare").isNotNull() & F.col("p_ok") & F.col("d_ok") & (F.col("km") > 0))
    total = F.sum("fare").cast("double")
    return rides.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rides"),
        F.sum("km").alias("total_km"),
        total.alias("total_fare_amount"),
        F.try_divide(total, F.sum("km")).alias("fare_per_km"),
    )
