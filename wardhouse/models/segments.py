"""Patient segmentation by hospital utilization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.catalog import job
from wardhouse.concurrency import map_concurrently
from wardhouse.datasets import EMERGENCY
from wardhouse.functions.clinical import is_billable, has_billable_cost
from wardhouse.layers.records import CleanedRecords
from wardhouse.sources.scratch import Snapshot

MEASURES = ("encounters", "emergencies", "billed")
# Initial width, in standard deviations, of the grid cells used to bin points before clustering.
CELL_WIDTH = 0.05
# The grid is refined until the within-cell sum of squares is at most this fraction of the within-cluster sum.
NEGLIGIBLE_SHARE = 0.02
NUM_RESTARTS = 6


def compute_utilization(records: CleanedRecords) -> DataFrame:
    """Return the encounter count, emergency count and billed cost for every patient."""
    billed = F.sum(F.when(is_billable() & has_billable_cost(), F.col("cost")))
    totals = (
        records.with_treatment_totals("patient_id", "encounter_type", billed=billed)
        .groupBy("patient_id")
        .agg(
            F.count("*").alias("encounters"),
            F.count_if(F.col("encounter_type") == EMERGENCY).alias("emergencies"),
            F.sum("billed").alias("billed"),
        )
    )
    return (
        records.patients("patient_id")
        .join(totals, "patient_id", "left")
        .fillna(0, MEASURES)
    )


def assign_segments(
    df: DataFrame, measures: Sequence[str], segments: int, seed: int
) -> DataFrame:
    """Add a k-means ``segment`` from the standardized logs of non-negative measures, numbered by increasing utilization.

    K-means runs on weighted grid cells rather than individual rows, so the cost of its iterations and restarts does
    not depend on the row count. Rows are scanned only to build the grid and assign segments. The grid is refined until
    the quantization error is negligible, so that binning does not determine which points share a segment.
    """
    snapshot = Snapshot(
        df, **{measure: F.stddev_pop(F.log1p(measure)) for measure in measures}
    )
    features = [
        F.log1p(measure) / (snapshot.metrics[measure] or 1.0) for measure in measures
    ]
    cell_width = CELL_WIDTH
    while True:
        grid = snapshot.rows.groupBy(
            [F.floor(feature / cell_width) for feature in features]
        ).agg(
            F.array(*map(F.avg, features)).alias("features"),
            F.count("*").alias("weight"),
            (F.count("*") * sum(map(F.var_pop, features))).alias("blur"),
        )
        cells = Snapshot(
            grid.select("features", "weight", "blur"),
            count=F.count("*"),
            blur=F.sum("blur"),
        )
        cost, centroids = _fit_centroids(
            cells, segments, seed, tolerance=cell_width / 50
        )
        cells.release()
        if (cells.metrics["blur"] or 0) <= NEGLIGIBLE_SHARE * cost:
            return snapshot.rows.withColumn(
                "segment", _nearest_centroid(features, sorted(centroids, key=sum))
            )
        cell_width /= 32


def _fit_centroids(
    cells: Snapshot, segments: int, seed: int, tolerance: float
) -> tuple[float, list[list[float]]]:
    """Return the cost and centroids of the best k-means run. With at most ``segments`` cells, each is a centroid."""
    if cells.metrics["count"] <= segments:
        return 0.0, [cell.features for cell in cells.rows.collect()]
    points = cells.rows.withColumn("features", array_to_vector("features"))

    def fit(restart: int) -> tuple[float, list[list[float]]]:
        model = KMeans(
            k=segments,
            weightCol="weight",
            seed=seed + restart,
            maxIter=100,
            tol=tolerance,
        ).fit(points)
        return model.summary.trainingCost, [
            centroid.tolist() for centroid in model.clusterCenters()
        ]

    return min(map_concurrently(points.sparkSession, fit, range(NUM_RESTARTS)))


def _nearest_centroid(
    features: Sequence[Column], centroids: Sequence[Sequence[float]]
) -> Column:
    squared_distances = [
        sum((x - c) * (x - c) for x, c in zip(features, centroid))
        for centroid in centroids
    ]
    distances = F.array(*squared_distances).cast("array<double>")
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


@job
def patient_segments(
    spark: SparkSession, data_dir: str, *, segments: int = 5, seed: int = 42
) -> DataFrame:
    """Segment patients by encounters, emergencies and billed cost; segment 0 has the lowest utilization."""
    return assign_segments(
        compute_utilization(CleanedRecords.open(spark, data_dir)),
        MEASURES,
        segments,
        seed,
    )
