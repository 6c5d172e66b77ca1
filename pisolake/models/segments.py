"""Market segmentation: k-means clustering of homes by size, price level and room count."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    get,
    isnotnull,
    lit,
    log,
    sqrt,
    stddev_pop,
)

from pisolake.models.regression import assemble_features
from pisolake.operators.listings import MIN_PLAUSIBLE_PRICE, MIN_PLAUSIBLE_AREA
from pisolake.sources.scratch import checkpoint

NUM_SEGMENTS = 6

_FEATURE_COLUMNS = ("size", "price_level", "rooms")


def assign_market_segments(
    listings: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 1
) -> DataFrame:
    """Return each home's `segment` and its `distance` from the segment mean in standard deviations.

    Centroids are fitted on the exact feature values of all homes. Outliers are not clipped or
    dropped, so a few that dominate a feature form their own segment.
    """
    features = _standardize_features(listings)
    centroids = _fit_centroids(features, num_segments, seed)
    distances = array(*(_squared_distance(centroid) for centroid in centroids))
    nearest = array_position(distances, array_min(distances)) - 1
    assigned = features.withColumn("segment", nearest.cast("int"))
    for segment, *mean in assigned.groupBy("segment").avg(*_FEATURE_COLUMNS).collect():
        centroids[segment] = mean
    segment_mean = [
        get(lit(list(means)), "segment") for means in zip(*centroids, strict=True)
    ]
    return assigned.select(
        "p_id", "segment", sqrt(_squared_distance(segment_mean)).alias("distance")
    )


def _standardize_features(listings: DataFrame) -> DataFrame:
    price, area = col("precio"), col("metros")
    features = listings.filter(
        (price >= MIN_PLAUSIBLE_PRICE)
        & (area >= MIN_PLAUSIBLE_AREA)
        & isnotnull("habitaciones")
    ).select(
        "p_id",
        log(area).alias("size"),
        log(price / area).alias("price_level"),
        col("habitaciones").cast("double").alias("rooms"),
    )
    stats = features.agg(
        *(array(avg(name), stddev_pop(name)) for name in _FEATURE_COLUMNS)
    ).first()
    return features.withColumns(
        {
            name: (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, (mean, stddev) in zip(_FEATURE_COLUMNS, stats, strict=True)
        }
    )


def _fit_centroids(
    features: DataFrame, num_segments: int, seed: int
) -> list[list[float]]:
    vectors = checkpoint(
        assemble_features(features, list(_FEATURE_COLUMNS)).select("features")
    )
    if vectors.isEmpty():
        return [[0.0] * len(_FEATURE_COLUMNS)]
    model = KMeans(k=num_segments, seed=seed, maxIter=40, tol=5e-3, solver="row").fit(
        vectors
    )
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _squared_distance(centroid: list[float] | list[Column]) -> Column:
    diffs = [
        col(name) - value
        for name, value in zip(_FEATURE_COLUMNS, centroid, strict=True)
    ]
    return sum(diff * diff for diff in diffs)
