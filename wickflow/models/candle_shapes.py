"""K-means clustering of candle shapes, using body and shadows as fractions of the price range.

The feature space is bounded, so a coarse histogram stays small regardless of the number of bars.
K-means is restarted many times on that histogram, and the best result then needs only one or two
iterations of Lloyd's algorithm over all bars.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData, Row
from pyspark.sql import functions as F

from wickflow.functions.candles import candle_features
from wickflow.operators.bars import current_bars
from wickflow.workspace import cached

SHAPE_FEATURES = ("body", "upper_shadow", "lower_shadow")

# The three fractions sum to 1 in magnitude, which limits the histogram to a few thousand cells.
_CELLS_PER_UNIT = 32
_NUM_RESTARTS = 24
_HISTOGRAM_STEPS = 40
_MAX_ITERATIONS = 200


def candle_shapes(history: DataFrame) -> DataFrame:
    """Return the signed body and both shadows as fractions of the range, for each current bar that is a valid candle."""
    bars = current_bars(history).withColumns(
        {**candle_features(), "body": F.col("close") - F.col("open")}
    )
    valid_bars = bars.where(
        (F.col("price_range") > 0) & (F.least("upper_shadow", "lower_shadow") >= 0)
    )
    return valid_bars.select(
        *(
            (F.col(feature) / F.col("price_range")).alias(feature)
            for feature in SHAPE_FEATURES
        )
    ).dropna()


def cluster_shapes(
    history: DataFrame, num_clusters: int = 8, tolerance: float = 0.005
) -> DataFrame:
    """Return the cluster centres, most bearish first, with the number of bars assigned to each.

    Every centre is within ``tolerance`` of the mean of its bars. Fewer than ``num_clusters`` are
    returned only if there are fewer distinct shapes.
    """
    with cached(candle_shapes(history)) as shapes:
        centres, counts = _refine_centres(
            shapes, _initialise_centres(shapes, num_clusters), num_clusters, tolerance
        )
    rows = [
        (cluster_no, *centre, count)
        for cluster_no, (centre, count) in enumerate(zip(centres.tolist(), counts), 1)
    ]
    feature_schema = ", ".join(f"{feature} double" for feature in SHAPE_FEATURES)
    return history.sparkSession.createDataFrame(
        rows, f"cluster_no int, {feature_schema}, bar_count long"
    )


def _refine_centres(
    shapes: DataFrame, centres: np.ndarray, num_clusters: int, tolerance: float
) -> tuple[np.ndarray, list[int]]:
    """Run Lloyd's algorithm on all bars and return the centres with their bar counts."""
    if not len(centres):
        return centres, []
    for _ in range(_MAX_ITERATIONS):
        centres = np.unique(centres, axis=0)
        by_cluster = _group_by_nearest_centre(shapes, centres)
        cluster_ids, counts, means = zip(
            *sorted(
                by_cluster.agg(
                    F.count("*"), F.array(*map(F.avg, SHAPE_FEATURES))
                ).collect()
            )
        )
        active_centres = centres[list(cluster_ids)]
        needs_update = (
            np.linalg.norm(active_centres - means, axis=1, keepdims=True) > tolerance
        )
        if needs_update.any():
            centres = np.where(needs_update, means, active_centres)
        elif len(cluster_ids) < num_clusters and (
            splittable := _find_splittable_cluster(by_cluster)
        ):
            centres = np.vstack(
                [
                    np.delete(
                        active_centres, cluster_ids.index(splittable.cluster), axis=0
                    ),
                    splittable.least,
                    splittable.greatest,
                ]
            )
        else:
            return active_centres, list(counts)
    raise RuntimeError(f"the clusters did not settle within {_MAX_ITERATIONS} passes")


def _group_by_nearest_centre(shapes: DataFrame, centres: np.ndarray) -> GroupedData:
    """Group shapes by the index of their nearest centre, breaking ties by lowest index."""

    def squared_distance(centre: list[float]) -> Column:
        deltas = [
            F.col(feature) - value for feature, value in zip(SHAPE_FEATURES, centre)
        ]
        return sum(delta * delta for delta in deltas)

    with_distances = shapes.withColumn(
        "distances", F.array(*map(squared_distance, centres.tolist()))
    )
    return with_distances.groupBy(
        (F.array_position("distances", F.array_min("distances")) - 1).alias("cluster")
    )


def _find_splittable_cluster(by_cluster: GroupedData) -> Row | None:
    """Return the first splittable cluster along with two of its distinct shapes, or None if there is none."""
    extremes = by_cluster.agg(
        F.min(F.array(*SHAPE_FEATURES)).alias("least"),
        F.max(F.array(*SHAPE_FEATURES)).alias("greatest"),
    )
    return (
        extremes.where(F.col("least") != F.col("greatest")).orderBy("cluster").first()
    )


def _initialise_centres(shapes: DataFrame, num_clusters: int) -> np.ndarray:
    cells = shapes.groupBy(
        *(F.floor(F.col(feature) * _CELLS_PER_UNIT) for feature in SHAPE_FEATURES)
    )
    histogram = np.array(
        sorted(cells.agg(*map(F.avg, SHAPE_FEATURES), F.count("*")).collect())
    )
    if not len(histogram):
        return histogram
    points = histogram[:, len(SHAPE_FEATURES) : -1]
    weights = histogram[:, -1]
    rng = np.random.default_rng(0)
    fits = [
        _weighted_k_means(points, weights, min(num_clusters, len(points)), rng)
        for _ in range(_NUM_RESTARTS)
    ]
    return min(fits, key=lambda fit: fit[0])[1]


def _weighted_k_means(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means once with k-means++ initialisation and return the cost and centres."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return sum(
            np.subtract.outer(points[:, axis], centres[:, axis]) ** 2
            for axis in range(len(SHAPE_FEATURES))
        )

    centres, sample_weights = np.empty((0, len(SHAPE_FEATURES))), weights
    for _ in range(num_clusters):
        centres = np.vstack(
            [centres, rng.choice(points, p=sample_weights / sample_weights.sum())]
        )
        sample_weights = weights * squared_distances(centres).min(axis=1)
    for _ in range(_HISTOGRAM_STEPS):
        membership = (
            np.eye(len(centres))[squared_distances(centres).argmin(axis=1)].T * weights
        )
        membership = membership[membership.any(axis=1)]
        centres = membership @ points / membership.sum(axis=1, keepdims=True)
    return weights @ squared_distances(centres).min(axis=1), centres
