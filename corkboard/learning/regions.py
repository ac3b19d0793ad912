"""K-means clustering of post coordinates into regions, using Euclidean distance in degrees."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkboard.functions.numbers import is_valid_location
from corkboard.model import KEY
from corkboard.operators.relational import collect_scalar
from corkboard.session import materialize
from corkboard.sources.stored import StoredTable

# Grid cells per standard deviation of the points. The quantization error is negligible at the scale of a cluster.
GRID_RESOLUTION = 64

Centres = list[tuple[float, float]]


def _assign_nearest_centre(points: DataFrame, centres: Centres) -> DataFrame:
    """Add the ``cluster_id`` of each point's nearest centre, and the squared ``distance`` to it."""
    deltas = [
        (F.col("latitude") - latitude, F.col("longitude") - longitude)
        for latitude, longitude in centres
    ]
    with_distances = points.withColumn(
        "distances", F.array(*[dlat * dlat + dlon * dlon for dlat, dlon in deltas])
    )
    min_distance = F.array_min("distances")
    cluster_id = (F.array_position("distances", min_distance) - 1).cast("int")
    return with_distances.select(
        *points.columns, cluster_id.alias("cluster_id"), min_distance.alias("distance")
    )


def _fit_grid_centres(points: DataFrame, num_clusters: int, seed: int) -> Centres:
    """Run k-means on the non-empty cells of a fine grid, weighted by post count, instead of on every post."""
    variance = collect_scalar(points, F.var_pop("latitude") + F.var_pop("longitude"))
    if variance is None:
        return [(0.0, 0.0)]
    cell_size = max(math.sqrt(variance) / GRID_RESOLUTION, 1e-12)
    cells = points.groupBy(
        F.floor(F.col("latitude") / cell_size), F.floor(F.col("longitude") / cell_size)
    ).agg(
        array_to_vector(F.array(F.avg("latitude"), F.avg("longitude"))).alias(
            "features"
        ),
        F.count("*").alias("posts"),
    )
    model = KMeans(k=num_clusters, weightCol="posts", seed=seed, tol=cell_size).fit(
        materialize(cells)
    )
    return [
        (float(latitude), float(longitude))
        for latitude, longitude in model.clusterCenters()
    ]


def fit_centres(
    points: DataFrame, num_clusters: int = 20, tolerance: float = 0.005, seed: int = 1
) -> Centres:
    """Fit up to ``num_clusters`` centres, iterating until the relative cost reduction is within ``tolerance``.

    K-means first runs on points pre-aggregated into a grid. The full data is then scanned only to check
    convergence or refine the centres, which usually takes one pass.
    """
    centres = _fit_grid_centres(points, num_clusters, seed)
    previous_cost = math.inf
    while True:
        grouped = _assign_nearest_centre(points, centres).groupBy("cluster_id")
        clusters = grouped.agg(
            F.count("*").alias("points"),
            F.sum("distance").alias("cost"),
            F.struct(F.avg("latitude"), F.avg("longitude")).alias("mean"),
        ).take(num_clusters)
        cost = sum(cluster.cost for cluster in clusters)
        gain = sum(
            cluster.points * math.dist(cluster.mean, centres[cluster.cluster_id]) ** 2
            for cluster in clusters
        )
        if gain <= tolerance * cost or cost >= previous_cost:
            return centres
        centres, previous_cost = (
            sorted(tuple(cluster.mean) for cluster in clusters),
            cost,
        )


def cluster_locations(
    geo: DataFrame, centre_table: StoredTable, num_clusters: int = 20
) -> DataFrame:
    """Cluster the valid cleaned locations, write the centres to ``centre_table`` and return each post's cluster."""
    coordinates = F.col("coordinates")
    valid_geo = geo.filter(is_valid_location(coordinates))
    points = materialize(
        valid_geo.select(
            KEY, coordinates[0].alias("latitude"), coordinates[1].alias("longitude")
        )
    )
    centres = fit_centres(points, num_clusters)

    centre_coords = dict(
        zip(["centre_latitude", "centre_longitude"], map(list, zip(*centres)))
    )
    cluster_ids = pa.array(range(len(centres)), pa.int32())
    centre_table.replace(
        geo.sparkSession.createDataFrame(
            pa.table({"cluster_id": cluster_ids} | centre_coords)
        )
    )
    centre_cols = [
        F.get(F.lit(degrees), "cluster_id").alias(name)
        for name, degrees in centre_coords.items()
    ]
    return _assign_nearest_centre(points, centres).select(
        KEY, "cluster_id", *centre_cols
    )
