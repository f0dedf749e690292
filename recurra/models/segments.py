"""K-means segmentation of accounts by feature usage.

Unlike MLlib's k-means, this starts from an interpretable assignment, which it can only improve, and is deterministic.
Each account's sparse usage profile is materialized once, and each iteration of Lloyd's algorithm is a single pass over
the profiles with the centroids broadcast. Feature names are free text, so their cardinality is checked first: if the
centroids are too large to send to every task, they stay in a DataFrame that is joined on each iteration instead.
"""

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from recurra.business import UNSPECIFIED_FEATURE
from recurra.functions.numbers import ratio
from recurra.primitives.joins import join_parent
from recurra.session import materialize_as_parquet

logger = logging.getLogger(__name__)

# Distances within floating-point error of each other are treated as equal.
_TIE_TOLERANCE = 1e-14


@dataclass(frozen=True)
class Segmentation:
    """K-means result: each customer's segment and squared distance, and each centroid's mean share per feature."""

    members: DataFrame
    centres: DataFrame


def segment_accounts(
    usage: DataFrame,
    customers: DataFrame,
    segments: int = 5,
    tolerance: float = 0.005,
    max_held_features: int = 2000,
) -> Segmentation:
    """Cluster accounts into at most `segments` groups by each feature's share of their usage events.

    Iterates until the fraction of accounts closer to another centroid than to their own is at most `tolerance`.
    Every iteration lowers the total distance, so it always converges. Centroids are the exact means of the returned
    members. They are broadcast if there are at most `max_held_features` features, which doesn't affect the result.
    """
    feature_usage = usage.where(F.col("feature_used") != UNSPECIFIED_FEATURE)
    counts = materialize_as_parquet(
        feature_usage.groupBy("customer_id", "feature_used").count(), "feature-counts"
    )
    members = _init_segments_by_top_feature(counts, customers, segments)
    features = materialize_as_parquet(
        counts.select("feature_used").distinct(), "features"
    )
    if features.count() <= max_held_features:
        members, centroids = _run_kmeans_with_broadcast(
            counts, members, features, segments, tolerance
        )
    else:
        members, centroids = _run_kmeans_with_joins(
            counts, materialize_as_parquet(members, "members"), segments, tolerance
        )

    shares = centroids.select(
        "feature_used", F.posexplode("centre").alias("segment", "mean_share")
    )
    return Segmentation(
        members,
        shares.where(F.col("mean_share") > 0).select(
            "segment", "feature_used", "mean_share"
        ),
    )


def _run_kmeans_with_broadcast(
    counts: DataFrame,
    members: DataFrame,
    features: DataFrame,
    segments: int,
    tolerance: float,
) -> tuple[DataFrame, DataFrame]:
    """Run k-means with the centroids sent to every task as literals.

    Assignments are recomputed from the previous centroids, so an iteration materializes nothing and shuffles only sums.
    """
    feature_index = F.row_number().over(Window.orderBy("feature_used")) - 1
    indexed_features = materialize_as_parquet(
        features.withColumn("feature", feature_index), "features"
    )
    by_customer = join_parent(counts, indexed_features, "feature_used").groupBy(
        "customer_id"
    )
    profiles = by_customer.agg(
        F.sort_array(F.collect_list(F.struct("feature", "count"))).alias("uses")
    )
    profiles = materialize_as_parquet(members.join(profiles, "customer_id"), "profiles")
    num_features = features.count()

    def update_centroids(df: DataFrame) -> tuple[np.ndarray, bool]:
        """Return the centroids of the `nearest` assignment and whether the reassignment rate is within tolerance."""
        is_first_feature = F.col("place") == 0
        totals = (
            df.select(
                "segment",
                "nearest",
                "readings",
                F.posexplode("uses").alias("place", "use"),
            )
            .groupBy("segment", "nearest", "use.feature")
            .agg(
                F.sum(F.col("use.count") / F.col("readings")).alias("shares"),
                F.count_if(is_first_feature).alias("size"),
            )
        )
        sums = np.zeros((segments, num_features))
        transitions = np.zeros((segments, segments), int)
        for row in sorted(totals.collect()):
            sums[row.nearest, row.feature] += row.shares
            transitions[row.segment, row.nearest] += row.size
        # An empty segment gets a sentinel centroid that is far from every profile.
        sizes = transitions.sum(axis=0)[:, None]
        means = np.divide(sums, sizes, out=np.full_like(sums, -9.0), where=sizes > 0)
        return means, _has_converged(
            int(transitions.sum() - transitions.trace()),
            int(transitions.sum()),
            tolerance,
        )

    def with_distances(df: DataFrame, centroids: np.ndarray) -> DataFrame:
        def squared_distance(centroid: np.ndarray) -> Column:
            def add_term(acc: Column, feature_count: Column) -> Column:
                share = feature_count["count"] / F.col("readings")
                return acc + share * (
                    share - 2 * F.lit(centroid)[feature_count["feature"]]
                )

            return F.abs(
                F.aggregate("uses", F.lit(float(centroid @ centroid)), add_term)
            )

        nearest = (F.array_position("distances", F.array_min("distances")) - 1).cast(
            "int"
        )
        return df.withColumn(
            "distances", F.array(*map(squared_distance, centroids))
        ).withColumn("nearest", nearest)

    assignments = profiles
    current_distance = F.col("distances")[F.col("segment")]
    centroids, _ = update_centroids(profiles.withColumn("nearest", F.col("segment")))
    while True:
        distances = with_distances(assignments, centroids)
        is_tie = current_distance <= F.array_min("distances") + _TIE_TOLERANCE
        ties_resolved = distances.withColumn(
            "segment", F.when(is_tie, F.col("nearest")).otherwise(F.col("segment"))
        )
        new_centroids, converged = update_centroids(ties_resolved)
        if converged:
            centroid_shares = F.array(
                *(F.lit(shares)[F.col("feature")] for shares in centroids)
            )
            final_members = distances.select(
                *members.columns, current_distance.alias("squared_distance")
            )
            return final_members, indexed_features.withColumn("centre", centroid_shares)
        assignments, centroids = (
            with_distances(profiles, centroids).withColumn("segment", F.col("nearest")),
            new_centroids,
        )


def _run_kmeans_with_joins(
    counts: DataFrame, members: DataFrame, segments: int, tolerance: float
) -> tuple[DataFrame, DataFrame]:
    sizes = _get_segment_sizes(
        members.groupBy("segment").count().collect(), "segment", segments
    )
    while True:
        centroids = materialize_as_parquet(
            _compute_centroids(counts, members, sizes), "centres"
        )
        distances = materialize_as_parquet(
            _compute_centroid_distances(counts, members, centroids, sizes), "members"
        )
        transitions = distances.groupBy("segment", "nearest").count().collect()
        if _has_converged(
            sum(row["count"] for row in transitions if row.segment != row.nearest),
            sum(sizes),
            tolerance,
        ):
            return distances.drop("nearest"), centroids
        members = distances.select(
            "customer_id", "readings", F.col("nearest").alias("segment")
        )
        sizes = _get_segment_sizes(transitions, "nearest", segments)


def _has_converged(num_reassigned: int, num_accounts: int, tolerance: float) -> bool:
    logger.info(
        "%d of %d accounts are nearer to another centre.", num_reassigned, num_accounts
    )
    return num_reassigned <= tolerance * num_accounts


def _get_segment_sizes(
    count_rows: list[Row], segment_col: str, segments: int
) -> list[int]:
    return [
        sum(row["count"] for row in count_rows if row[segment_col] == segment)
        for segment in range(segments)
    ]


def _init_segments_by_top_feature(
    counts: DataFrame, customers: DataFrame, segments: int
) -> DataFrame:
    """Assign initial segments by each account's most used feature: one per most common value, and one for the rest."""
    top_features = (
        counts.groupBy("customer_id")
        .agg(
            F.sum("count").alias("readings"),
            F.min(F.struct(-F.col("count"), "feature_used"))["feature_used"].alias(
                "favourite"
            ),
        )
        .join(customers, "customer_id", "left_semi")
    )
    most_common = (
        top_features.groupBy("favourite")
        .count()
        .orderBy(F.desc("count"), "favourite")
        .head(segments - 1)
    )
    segment = F.array_position(
        F.lit([row.favourite for row in most_common]).cast("array<string>"),
        F.col("favourite"),
    )
    return top_features.select(
        "customer_id", "readings", segment.cast("int").alias("segment")
    )


def _compute_centroids(
    counts: DataFrame, members: DataFrame, sizes: list[int]
) -> DataFrame:
    """Return one row per feature with a `centre` array of its mean share in each segment (null for empty segments)."""

    def mean_share(segment: int, size: int) -> Column:
        share = F.when(
            F.col("segment") == segment, F.col("count") / F.col("readings")
        ).otherwise(0)
        return ratio(F.sum(share), F.lit(size))

    centroid_shares = F.array(
        *(mean_share(segment, size) for segment, size in enumerate(sizes))
    )
    return (
        join_parent(counts, members, "customer_id")
        .groupBy("feature_used")
        .agg(centroid_shares.alias("centre"))
    )


def _compute_centroid_distances(
    counts: DataFrame, members: DataFrame, centroids: DataFrame, sizes: list[int]
) -> DataFrame:
    """Add each member's `squared_distance` to its centroid and its `nearest` segment. Ties keep the current segment.

    The distance is expanded as |profile|^2 - 2 * dot(profile, centroid) + |centroid|^2, which only needs
    the features a customer used.
    """
    count = F.col("count").cast("double")
    event_count = F.col("readings")
    shares = [F.col("centre")[segment] for segment in range(len(sizes))]
    squared_norms = centroids.agg(*(F.sum(share * share) for share in shares)).first()
    dot_products = (
        join_parent(counts, centroids, "feature_used")
        .groupBy("customer_id")
        .agg(
            F.sum(count * count).alias("square"),
            F.array(*(F.sum(count * share) for share in shares)).alias("dots"),
        )
    )

    def squared_distance(dot: Column, squared_norm: Column) -> Column:
        return F.abs(
            (F.col("square") / event_count - 2 * dot) / event_count + squared_norm
        )

    current_distance = F.col("distances")[F.col("segment")]
    min_distance = F.array_min("distances")
    nearest = F.when(
        current_distance <= min_distance + _TIE_TOLERANCE, F.col("segment")
    ).otherwise(F.array_position("distances", min_distance) - 1)
    return (
        members.join(dot_products, "customer_id")
        .withColumn(
            "distances",
            F.zip_with(
                "dots",
                F.lit(list(squared_norms)).cast("array<double>"),
                squared_distance,
            ),
        )
        .select(
            *members.columns,
            current_distance.alias("squared_distance"),
            nearest.cast("int").alias("nearest")
        )
    )
