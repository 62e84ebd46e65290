"""Peer groups of funds with similar returns, clustered by k-means to avoid pairwise comparisons."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    get,
    lit,
    pmod,
    sqrt,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from betaline.operators.series import join_calendar
from betaline.session import materialize

log = logging.getLogger(__name__)

PEER_GROUPS = 24

# Clustering has converged once at most this fraction of funds is closer to another group.
_REASSIGNMENT_THRESHOLD = 0.1
_MAX_ITERATIONS = 12


def assign_peer_groups(
    residuals: DataFrame, residual: Column, num_groups: int = PEER_GROUPS
) -> DataFrame:
    """Assign each symbol a `peer_group` in [0, `num_groups`). `residuals` should be materialized.

    Groups are initialised by hashing the symbol. Each iteration reassigns a fund to the group
    whose other members' daily `residual` is most similar to its own. About a quarter of the funds
    are skipped per iteration, so that two similar funds do not swap groups indefinitely.
    Residuals should be net of the market and on a common scale.
    """
    features = residuals.select("symbol", "date", residual.alias("move"))
    initial_group = pmod(F.hash("symbol"), lit(num_groups)).alias("peer_group")
    assignments = materialize(
        features.select("symbol").distinct().select("symbol", initial_group)
    )
    for iteration in range(_MAX_ITERATIONS):
        can_reassign = xxhash64("symbol", lit(iteration)) % 4 != 0
        closest_groups = _find_closest_groups(
            features.join(assignments.drop("restless"), "symbol"), num_groups
        )
        updates = {
            "peer_group": when(can_reassign, col("closest")).otherwise(
                col("peer_group")
            ),
            "restless": (col("closest") != col("peer_group")).cast("double"),
        }
        assignments = materialize(closest_groups.withColumns(updates).drop("closest"))
        reassignment_rate = assignments.agg(zeroifnull(avg("restless"))).first()[0]
        if reassignment_rate <= _REASSIGNMENT_THRESHOLD:
            break
    else:
        log.warning(
            "The peer groups have not settled: %.0f%% of funds would move.",
            100 * reassignment_rate,
        )
    return assignments.drop("restless")


def _find_closest_groups(members: DataFrame, num_groups: int) -> DataFrame:
    """Find each fund's `closest` group by cosine similarity, excluding it from its own centroid."""
    group_residuals = [
        when(col("peer_group") == group_id, col("move"))
        for group_id in range(num_groups)
    ]
    centroids = members.groupBy("date").agg(
        array(*map(F.sum, group_residuals)).alias("centres")
    )

    def compute_similarity(group_id: int) -> Column:
        peer_sum = get("centres", group_id) - zeroifnull(group_residuals[group_id])
        return try_divide(
            F.sum(col("move") * peer_sum), sqrt(F.sum(peer_sum * peer_sum))
        )

    closest = array_position("likeness", array_max("likeness")).cast("int") - 1
    return (
        join_calendar(members, centroids)
        .groupBy("symbol", "peer_group")
        .agg(array(*map(compute_similarity, range(num_groups))).alias("likeness"))
        .select(
            "symbol", "peer_group", coalesce(closest, "peer_group").alias("closest")
        )
    )
