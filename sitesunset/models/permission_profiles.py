"""Cluster the permission sets of site roles into a few standard profiles."""

from __future__ import annotations

from math import ceil

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_set,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
)

from sitesunset.algorithms.joins import skew_join
from sitesunset.execution import materialize
from sitesunset.operators.realms import join_own_realms
from sitesunset.sources.schemas import Tables

SEED = 20240201
PERMISSION_SETS_PER_TASK = 10_000
# Feature hashing keeps the dimension fixed without dropping any function keys.
NUM_HASH_FEATURES = 2**14


def cluster_roles(tables: Tables, sites: DataFrame, num_profiles: int = 8) -> DataFrame:
    """Assign each role in `sites` to a `profile` based on its granted functions.

    Most roles are copies of a few templates, so k-means runs on the distinct permission sets,
    weighted by role count. `distance` is the squared distance from the profile's centroid.
    """
    functions = sort_array(collect_set("function_key")).alias("functions")
    grants = tables["realm_grant"].groupBy("realm_key", "role_key").agg(functions)
    roles = materialize(join_own_realms(grants, tables["realm"], sites))
    permission_sets = roles.groupBy("functions").agg(count("*").alias("copies"))
    assignments = _assign_profiles(permission_sets, num_profiles)
    assignments = materialize(
        assignments.withColumn("setup", monotonically_increasing_id())
    )
    return skew_join(roles, _with_distances(assignments), "functions").selectExpr(
        "site_id",
        "role_key",
        "CAST(size(functions) AS BIGINT) AS function_count",
        "profile",
        "distance",
    )


def _assign_profiles(permission_sets: DataFrame, num_profiles: int) -> DataFrame:
    num_sets = permission_sets.count()
    if min(num_sets, num_profiles) < 2:
        return permission_sets.withColumn("profile", lit(0))
    # K-means init samples each partition in order, so the layout must depend only on the data.
    partitioned = permission_sets.repartition(
        ceil(num_sets / PERMISSION_SETS_PER_TASK), "functions"
    )
    hashing_tf = HashingTF(
        numFeatures=NUM_HASH_FEATURES, inputCol="functions", outputCol="features"
    )
    vectors = hashing_tf.transform(partitioned.sortWithinPartitions("functions"))
    kmeans = KMeans(
        k=num_profiles, seed=SEED, weightCol="copies", predictionCol="profile"
    )
    return (
        kmeans.fit(vectors)
        .transform(vectors)
        .select(*permission_sets.columns, "profile")
    )


def _with_distances(assignments: DataFrame) -> DataFrame:
    """Compute each permission set's squared distance from its profile's centroid.

    Uses |x - m|² = |x| - 2 x·m + |m|², with exact counts over the unhashed function keys.
    """
    exploded = assignments.selectExpr(
        "setup", "profile", "copies", "explode(functions) AS function_key"
    )
    grant_counts = exploded.groupBy("profile", "function_key").agg(
        F.sum("copies").alias("holders")
    )
    squared_norms = grant_counts.groupBy("profile").agg(
        expr("CAST(sum(CAST(holders AS DECIMAL(18)) * holders) AS DOUBLE) AS squares")
    )
    profile_sizes = assignments.groupBy("profile").agg(F.sum("copies").alias("size"))
    distance = "size(functions) - 2 * overlap / size + squares / size / size"
    return (
        skew_join(exploded, grant_counts, ["profile", "function_key"])
        .groupBy("setup")
        .agg(F.sum("holders").alias("overlap"))
        .join(assignments, "setup")
        .join(broadcast(profile_sizes.join(squared_norms, "profile")), "profile")
        .selectExpr("functions", "profile", f"greatest({distance}, 0D) AS distance")
    )
