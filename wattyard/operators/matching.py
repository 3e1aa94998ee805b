"""Distributed greedy matching with a maximum degree per node (b-matching).

The result is equivalent to scanning all links by ascending cost and accepting each one whose
nodes both have remaining capacity. Nodes are partitioned into regions, and each task resolves all
links that do not depend on another region, regardless of the length of the dependency chain.
Decisions are then merged across regions, and the few unresolved links go into the next pass.
"""

import math
import sys
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattyard.functions.numbers import coalesce_zero
from wattyard.operators.ranking import top_per_key
from wattyard.operators.sets import union_by_name
from wattyard.operators.skew import join_lookup
from wattyard.plans.lineage import checkpoint

# Pickle the task function by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of links held in memory per task.
LINKS_PER_REGION = 25_000

# Each pass takes at most this many of a node's cheapest pending links, which limits skew from
# high-degree nodes. Once a node reaches capacity, a join filters out its remaining links.
LINKS_PER_NODE = 100

# Flags set per link by a pass: each node has guaranteed capacity, or one is known to be full.
_DECISION_COLUMNS = ["room_a", "room_b", "refused"]


def match_links_greedily(
    links: DataFrame, max_degree: int, links_per_region: int = LINKS_PER_REGION
) -> DataFrame:
    """Greedily select from distinct ``links``, ordered by ``cost``, then ``a``, then ``b``.

    ``place_a`` and ``place_b`` are the nodes' range partitioning keys and should be close for
    linked nodes. They affect only the number of passes, never the result.
    """
    is_accepted = F.col("room_a") & F.col("room_b")
    endpoints = F.expr("stack(2, place_a, a, place_b, b) AS (place, node)")
    capacity_columns = dict.fromkeys(["spare_a", "spare_b"], F.lit(max_degree))
    pending_links = checkpoint(
        links.withColumns(
            capacity_columns | dict.fromkeys(_DECISION_COLUMNS, F.lit(False))
        )
    )
    accepted_dfs = [pending_links.limit(0)]
    while pending_count := pending_links.count():
        region_decisions = (
            top_per_key(
                pending_links.select("*", endpoints),
                ["node"],
                ["cost", "a", "b"],
                LINKS_PER_NODE,
            )
            .repartitionByRange(
                math.ceil(pending_count / links_per_region), "place", "node"
            )
            .mapInPandas(_evaluate_region_links, pending_links.schema)
        )
        merged_decisions = checkpoint(
            region_decisions.union(pending_links)
            .groupBy(*links.columns, *capacity_columns)
            .agg(*(F.bool_or(flag).alias(flag) for flag in _DECISION_COLUMNS))
            .where(~F.col("refused"))
        )
        accepted_dfs.append(merged_decisions.where(is_accepted))
        pending_links = merged_decisions.where(~is_accepted)
        if not pending_links.isEmpty():
            pending_links = checkpoint(
                _update_remaining_capacity(pending_links, accepted_dfs[-1])
            )
    return union_by_name(accepted_dfs).select(*links.columns)


def _update_remaining_capacity(
    pending_links: DataFrame, accepted_links: DataFrame
) -> DataFrame:
    """Subtract newly accepted links from node capacities and drop the links of full nodes."""
    degrees = (
        accepted_links.select(F.explode(F.array("a", "b")).alias("node"))
        .groupBy("node")
        .count()
    )
    links = pending_links
    for side in ("a", "b"):
        joined_df = join_lookup(
            links, degrees.toDF(side, f"_used_{side}"), side, "left"
        )
        links = joined_df.withColumn(
            f"spare_{side}", F.col(f"spare_{side}") - coalesce_zero(f"_used_{side}")
        )
    return links.where("spare_a > 0 AND spare_b > 0").select(*pending_links.columns)


def _evaluate_region_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Evaluate a region's links by cost. Each endpoint comes with all cheaper links of its node."""
    batch_dfs = list(batches)
    if not batch_dfs:
        return
    endpoints = pd.concat(batch_dfs)
    local_endpoints = set(zip(endpoints["node"], endpoints["a"], endpoints["b"]))
    links = endpoints.drop(columns=["place", "node", "rn"]).drop_duplicates(["a", "b"])
    links = links.sort_values(["cost", "a", "b"], ignore_index=True)
    capacity = dict(zip(links["a"], links["spare_a"])) | dict(
        zip(links["b"], links["spare_b"])
    )

    accepted_counts = Counter()
    pending_counts = Counter()

    def has_capacity(node: int, *link: int) -> bool:
        return (node, *link) in local_endpoints and accepted_counts[
            node
        ] + pending_counts[node] < capacity[node]

    decisions = []
    for a, b, a_has_capacity, b_has_capacity in zip(
        links["a"], links["b"], links["room_a"], links["room_b"]
    ):
        a_has_capacity = a_has_capacity or has_capacity(a, a, b)
        b_has_capacity = b_has_capacity or has_capacity(b, a, b)
        is_rejected = (
            accepted_counts[a] >= capacity[a] or accepted_counts[b] >= capacity[b]
        )
        if not is_rejected:
            (
                accepted_counts if a_has_capacity and b_has_capacity else pending_counts
            ).update((a, b))
        decisions.append((a_has_capacity, b_has_capacity, is_rejected))

    links[_DECISION_COLUMNS] = pd.DataFrame(decisions)
    yield links
