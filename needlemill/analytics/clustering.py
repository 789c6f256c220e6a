"""K-means on match profiles, the L2-normalized vectors of each text's pattern counts.

Spark ML's k-means does not accept initial centroids, may leave clusters empty, and broadcasts dense
centroids. This implementation initializes from an existing grouping, so the result is never worse
than that grouping, and seeds the remaining clusters by k-means++ sampling. Centroids are stored in
a sparse table joined on the pattern, so the number of patterns is unbounded. Fixed-point sums and
hash-based sampling make the result deterministic.
"""

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    desc,
    first,
    greatest,
    inline,
    lit,
    log,
    md5,
    pmod,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from needlemill.plans.joins import hint_join_by_size, hint_sort_merge
from needlemill.plans.storage import checkpointed

FIXED_POINT = 2.0**52
LEAST_GAIN = 1e-7
NEARER_BY = 0.0005
SETTLED_SHARE = 0.98


def cluster_profiles(
    match_counts: DataFrame, key: str, group_col: str, k: int
) -> DataFrame:
    """Return ``(key, cluster, distance)``: each text's cluster and its distance to the centroid.

    All ``k`` clusters are used if there are at least ``k`` distinct profiles. The algorithm has
    converged when, for 98% of the texts, no other centroid is closer by more than ``NEARER_BY``.

    Args:
        match_counts: ``(key, group_col, pattern, n_matches)``, one row per text and pattern.
        group_col: the column whose ``k`` most frequent values define the initial clusters.

    Raises:
        ArithmeticError: if the sum of squared distances stops decreasing before convergence, which
            can only be caused by rounding error.
    """
    texts = checkpointed(_build_text_profiles(match_counts, key, group_col))
    agg_exprs = (
        first("entries").alias("entries"),
        F.count("*").alias("n"),
        lit(0).alias("cluster"),
    )
    profiles = checkpointed(texts.groupBy("profile").agg(*agg_exprs))
    n_clusters = min(k, profiles.count())
    if n_clusters:
        profiles = _run_kmeans(
            _with_centroid_distances(profiles, _init_clusters(texts, group_col, k), k),
            k,
            n_clusters,
        )
    distance = col("distances")[col("cluster")] if n_clusters else lit(0.0)
    assignments = profiles.select("profile", "cluster", distance.alias("distance"))
    return texts.join(hint_join_by_size(assignments), "profile").select(
        key, "cluster", "distance"
    )


def _build_text_profiles(
    match_counts: DataFrame, key: str, group_col: str
) -> DataFrame:
    """Return each text's ``entries`` of ``(pattern, weight)``, with their hash as ``profile``."""
    squared_count = (col("n_matches").cast("double") ** 2).alias("square")

    # Taking the square root of an integer ratio gives identical weights for proportional counts.
    def normalize_entry(entry: Column) -> Column:
        weight = sqrt(entry["square"] / col("total"))
        return struct(entry["pattern"].alias("pattern"), weight.alias("weight"))

    entries = sort_array(collect_list(struct("pattern", squared_count)))
    return (
        match_counts.groupBy(key, group_col)
        .agg(entries.alias("entries"), F.sum(squared_count).alias("total"))
        .withColumn("entries", transform("entries", normalize_entry))
        .withColumn("profile", unhex(md5(to_json("entries"))))
    )


def _init_clusters(texts: DataFrame, group_col: str, k: int) -> DataFrame:
    """Initialize cluster assignments from the ``k`` largest groups."""
    top_groups = texts.groupBy(group_col).count().sort(desc("count"), group_col).take(k)
    cluster_ids = (
        when(col(group_col).eqNullSafe(row[group_col]), i)
        for i, row in enumerate(top_groups)
    )
    seeds = texts.select(
        "entries", lit(1).alias("n"), coalesce(*cluster_ids).alias("cluster")
    )
    return seeds.dropna()


def _run_kmeans(profiles: DataFrame, k: int, n_clusters: int) -> DataFrame:
    """Run Lloyd's algorithm to convergence on profiles that already have a ``distances`` column."""
    current_dist = col("distances")[col("cluster")]
    min_dist = array_min("distances")
    nearest = (array_position("distances", min_dist) - 1).cast("int")
    new_cluster = when(current_dist - min_dist <= LEAST_GAIN, col("cluster")).otherwise(
        nearest
    )
    previous_cost = math.inf
    for iteration in count():
        assignments = _reseed_empty_clusters(
            profiles.withColumn("cluster", new_cluster), k, n_clusters, iteration
        )
        profiles = _with_centroid_distances(assignments, assignments, k)
        n_texts, n_converged, cost = profiles.agg(
            F.sum("n"),
            F.sum(when(current_dist - min_dist <= NEARER_BY, col("n")).otherwise(0)),
            _exact_weighted_sum(current_dist**2),
        ).first()
        if n_converged >= SETTLED_SHARE * n_texts:
            return profiles
        if cost >= previous_cost:
            raise ArithmeticError(
                f"Clustering stalled with {n_converged} of {n_texts} texts settled"
            )
        previous_cost = cost


def _reseed_empty_clusters(
    assignments: DataFrame, k: int, n_clusters: int, iteration: int
) -> DataFrame:
    """Reseed each empty cluster with a profile sampled in proportion to its squared distance."""
    pinned_profiles = dict(
        assignments.groupBy("cluster").agg(F.min("profile")).collect()
    )
    empty_clusters = [c for c in range(k) if c not in pinned_profiles][
        : n_clusters - len(pinned_profiles)
    ]
    if not empty_clusters:
        return assignments
    uniform = (pmod(xxhash64("profile", lit(iteration)), 2**52) + 0.5) / 2**52
    priority = col("n") * array_min("distances") ** 2 / -log(uniform)
    candidates = assignments.where(~col("profile").isin(*pinned_profiles.values()))
    seeds = (
        candidates.sort(priority.desc(), "profile")
        .select("profile")
        .take(len(empty_clusters))
    )
    reassignments = (
        when(col("profile") == row[0], c) for row, c in zip(seeds, empty_clusters)
    )
    return assignments.withColumn("cluster", coalesce(*reassignments, "cluster"))


def _with_centroid_distances(
    profiles: DataFrame, assignments: DataFrame, k: int
) -> DataFrame:
    """Add each profile's ``distances`` to the centroids computed from ``assignments``.

    The distance to an empty cluster is null.
    """
    totals = assignments.groupBy("cluster").agg(F.sum("n"), F.count("*")).collect()
    sizes = {c: n for c, n, _ in totals}
    singletons = [c for c, _, n_rows in totals if n_rows == 1]
    cluster = col("cluster")
    means = (
        (_exact_weighted_sum(when(cluster == c, col("weight")).otherwise(0)) / n).alias(
            f"mean{c}"
        )
        for c, n in sizes.items()
    )
    centroids = checkpointed(
        assignments.select("*", inline("entries")).groupBy("pattern").agg(*means)
    )
    squared_norms = centroids.agg(
        *(_exact_unit_sum(col(f"mean{c}") ** 2) for c in sizes)
    ).first()

    def compute_distance(c: int, squared_norm: float) -> Column:
        dot_product = _exact_unit_sum(col("weight") * coalesce(f"mean{c}", lit(0.0)))
        return sqrt(greatest(1 - 2 * dot_product + squared_norm, lit(0.0)))

    distances = {
        c: compute_distance(c, squared_norm)
        for c, squared_norm in zip(sizes, squared_norms)
    }
    # The only profile in a singleton cluster is its centroid, so force 0 to avoid rounding error.
    if assignments is profiles:
        distances |= {
            c: when(cluster == c, 0.0).otherwise(distances[c]) for c in singletons
        }
    profile_distances = (
        profiles.select("profile", cluster, inline("entries"))
        .join(hint_join_by_size(centroids), "pattern", "left")
        .groupBy("profile", cluster)
        .agg(array(*(distances.get(c, lit(None)) for c in range(k))).alias("distances"))
    )
    return checkpointed(
        profiles.drop("cluster", "distances").join(
            hint_sort_merge(profile_distances), "profile"
        )
    )


def _exact_unit_sum(value: Column) -> Column:
    """Return an order-independent fixed-point sum, for totals of at most 1."""
    return F.sum((value * FIXED_POINT).cast("long")) / FIXED_POINT


def _exact_weighted_sum(value: Column) -> Column:
    """Return an order-independent fixed-point sum weighted by ``n``, for totals of any size."""
    term = (value * FIXED_POINT).cast("long").cast("decimal(17,0)")
    return F.sum(term * col("n").cast("decimal(13,0)")).cast("double") / FIXED_POINT
