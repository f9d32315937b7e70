"""Player similarity and style clustering based on per-90 statistics."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    lit,
    posexplode,
    stddev_pop,
    struct,
)

from touchline.analysis.players import filter_by_min_minutes
from touchline.functions.columns import sum_columns
from touchline.functions.football import per_90
from touchline.operators.neighbours import nearest_neighbours
from touchline.sources.scratch import materialize
from touchline.sources.tables import PLAYER, SEASON_PLAYERS
from touchline.sources.warehouse import Warehouse

STYLE_FEATURES = ("xg", "xa", "shots", "key_passes", "xg_chain")
NUM_STYLES = 6
NUM_SIMILAR_PLAYERS = 5


def build_profiles(players: DataFrame) -> DataFrame:
    rates = (per_90(name).alias(name) for name in STYLE_FEATURES)
    return SEASON_PLAYERS.distinct(filter_by_min_minutes(players), *rates)


def compute_scaling_stats(profiles: DataFrame) -> DataFrame:
    """Return a single row with each feature's mean and population standard deviation."""
    return profiles.agg(
        lit(list(STYLE_FEATURES)).alias("features"),
        array(*map(avg, STYLE_FEATURES)).alias("means"),
        array(*map(stddev_pop, STYLE_FEATURES)).alias("deviations"),
    )


def standardised(scaling_stats: DataFrame) -> Column:
    """Return the features as an array of z-scores, using 0 for a constant feature."""
    return array(
        *(
            (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, mean, stddev in zip(*scaling_stats.first())
        )
    )


def similar_players(players: DataFrame, k: int = NUM_SIMILAR_PLAYERS) -> DataFrame:
    """Return each regular player's ``k`` nearest profiles of other players, across all leagues."""
    profiles = build_profiles(players)
    points = profiles.select(
        struct(*PLAYER).alias("id"),
        col("player_id").alias("owner"),
        standardised(compute_scaling_stats(profiles)).alias("vector"),
    )
    neighbour_columns = (col("other")[name].alias(f"other_{name}") for name in PLAYER)
    return nearest_neighbours(points, k).select(
        "id.*", "place", *neighbour_columns, "distance"
    )


def cluster_styles(
    players: DataFrame, warehouse: Warehouse, num_styles: int = NUM_STYLES
) -> DataFrame:
    """Fit k-means, store ``style_scaling`` and ``style_centres``, and assign players to styles."""
    profiles = materialize(build_profiles(players))
    scaling_stats = warehouse.table("style_scaling").replace(
        compute_scaling_stats(profiles)
    )
    centres = []
    if not profiles.isEmpty():
        vectors = profiles.select(
            array_to_vector(standardised(scaling_stats)).alias("features")
        )
        model = KMeans(k=num_styles, seed=0, initSteps=3, maxIter=50, tol=0.01).fit(
            vectors
        )
        centres = sorted(centre.tolist() for centre in model.clusterCenters())
    indexed_centres = posexplode(lit(centres).cast("array<array<double>>")).alias(
        "style_id", "centre"
    )
    warehouse.table("style_centres").replace(scaling_stats.select(indexed_centres))
    return assign_styles(profiles, warehouse)


def assign_styles(profiles: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Assign each profile, including unseen ones, to the stored style with the nearest centre."""

    def squared_distance_to(centre: Sequence[float]) -> Column:
        return sum_columns(
            (col("vector")[axis] - value) ** 2 for axis, value in enumerate(centre)
        )

    centres = sorted(warehouse.table("style_centres").read().collect())
    distances = array(*(squared_distance_to(row.centre) for row in centres)).cast(
        "array<double>"
    )
    nearest = array_position("distances", array_min("distances")) - 1
    return (
        profiles.withColumn(
            "vector", standardised(warehouse.table("style_scaling").read())
        )
        .withColumn("distances", distances)
        .select(*PLAYER, nearest.cast("int").alias("style_id"))
    )
