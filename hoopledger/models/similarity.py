"""Stint similarity: nearest-neighbour search and clustering by playing style."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopledger.analytics.views import REGULAR_MIN_GAMES, REGULAR_MIN_MINUTES, STINT_KEY
from hoopledger.functions.nulls import all_not_null
from hoopledger.models.examples import repartition_deterministically
from hoopledger.models.salary import FEATURES
from hoopledger.operators.neighbours import find_nearest_neighbours
from hoopledger.scratch import materialize
from hoopledger.session import run_concurrently

STYLE_STATS = (
    "points",
    "total_rebounds",
    "assists",
    "steals",
    "blocks",
    "fg3_attempted",
)
# K-means stops once no centroid moves further than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.01


def standardise_features(df: DataFrame, features: Sequence[str]) -> Column:
    """Return the features as an array of z-scores over ``df``. Nulls are mean-imputed; constant features become 0."""
    summary_exprs = [
        f"if(min({name}) < max({name}), array(avg({name}), sqrt(var_pop({name}) * count({name}) / count(*))), NULL)"
        for name in features
    ]
    z_score_exprs = [
        (
            f"coalesce(({name} - ({summary[0]:.13e}D)) / {summary[1]:.13e}D, 0D)"
            if summary
            else "0D"
        )
        for name, summary in zip(features, df.selectExpr(*summary_exprs).first())
    ]
    return F.expr(f"array({', '.join(z_score_exprs)})")


def find_comparable_stints(df: DataFrame, k: int = 5) -> DataFrame:
    """Find each stint's ``k`` nearest neighbours among other players by standardised features, with their salaries."""
    stints_df = materialize(df.withColumn("id", F.monotonically_increasing_id()))
    points_df = stints_df.select(
        "id",
        F.col("player_name").alias("owner"),
        standardise_features(stints_df, FEATURES).alias("vector"),
    )
    neighbour_cols = ("other_player", "other_season", "other_team", "other_salary")
    return (
        find_nearest_neighbours(points_df, k)
        .join(stints_df.select("id", *STINT_KEY), "id")
        .join(
            stints_df.select("id", *STINT_KEY, "salary").toDF(
                "neighbour", *neighbour_cols
            ),
            "neighbour",
        )
        .select(*STINT_KEY, "place", *neighbour_cols, "distance")
    )


def cluster_archetypes(
    stats: DataFrame, num_clusters: int = 6, restarts: int = 6
) -> DataFrame:
    """Cluster regular players' stints by standardised per-minute statistics, adding the distance to the centroid."""
    is_regular = (F.col("games_played") >= REGULAR_MIN_GAMES) & (
        F.col("minutes_played") >= REGULAR_MIN_MINUTES
    )
    per_minute_cols = [
        (F.col(name) / F.col("minutes_played")).alias(name) for name in STYLE_STATS
    ]
    rates_df = materialize(
        stats.filter(is_regular & all_not_null(*STYLE_STATS)).select(
            *STINT_KEY, *per_minute_cols
        )
    )
    row_count = rates_df.count()
    if not row_count:
        return rates_df.select(
            *STINT_KEY, F.lit(0).alias("archetype"), F.lit(0.0).alias("distance")
        )

    rates_df = materialize(
        repartition_deterministically(rates_df, STINT_KEY, row_count)
    )
    points_df = rates_df.select(
        *STINT_KEY, standardise_features(rates_df, STYLE_STATS).alias("point")
    )
    points_df = points_df.withColumn("features", array_to_vector(F.col("point")))

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=100,
            tol=_CONVERGENCE_TOLERANCE,
            predictionCol="archetype",
        ).fit(points_df)

    models = run_concurrently(stats.sparkSession, fit_kmeans, range(restarts))
    # Round the costs to ignore floating-point noise, so that the same restart is selected on every run.
    clustered_df = min(
        models, key=lambda model: round(model.summary.trainingCost / row_count, 9)
    ).transform(points_df)
    return _fill_empty_clusters(clustered_df, num_clusters).select(
        *STINT_KEY, "archetype", "distance"
    )


def _fill_empty_clusters(clustered_df: DataFrame, num_clusters: int) -> DataFrame:
    """Reassign the furthest outlier to each empty cluster, then add each point's ``distance`` to its centroid."""
    axes = range(len(STYLE_STATS))
    while True:
        centroids_df = materialize(
            clustered_df.groupBy("archetype").agg(
                F.array(*[F.avg(F.col("point")[axis]) for axis in axes]).alias(
                    "centre"
                ),
                (F.min(F.xxhash64("point")) < F.max(F.xxhash64("point"))).alias(
                    "divisible"
                ),
            )
        )
        distance = F.expr(
            f"sqrt({' + '.join(f'pow(point[{axis}] - centre[{axis}], 2)' for axis in axes)})"
        )
        distances_df = clustered_df.join(
            F.broadcast(centroids_df), "archetype"
        ).withColumn("distance", distance)
        empty_clusters = set(range(num_clusters)) - {
            centroid.archetype for centroid in centroids_df.collect()
        }
        outlier = (
            empty_clusters
            and distances_df.filter("divisible")
            .orderBy(F.desc("distance"), "point")
            .first()
        )
        if not outlier:
            return distances_df
        new_assignment = F.when(
            F.col("point") == F.lit(outlier.point), min(empty_clusters)
        ).otherwise(F.col("archetype"))
        clustered_df = clustered_df.withColumn("archetype", new_assignment)
