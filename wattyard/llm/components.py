"""Connected components using union-find within partitions and pointer jumping across them."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattyard.operators.skew import join_lookup
from wattyard.plans.lineage import materialize

# Approximate number of edges that a task merges in memory at a time.
LINKS_PER_TASK = 500_000


def find_component_roots(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has two non-null integer columns. The first pass runs union-find without a shuffle.
    Each later pass points every edge at its root's own root, which halves long chains, and reruns
    union-find within each partition. Edges are partitioned by their larger endpoint, so the root
    of a very large component does not become a hot key.
    """
    id_cols = [F.col(name).cast("bigint") for name in edges.columns]
    forest = materialize(
        edges.select(F.greatest(*id_cols), F.least(*id_cols)).toDF("node", "root")
    )
    forest = forest.coalesce(forest.count() // links_per_task + 1)
    while True:
        forest = materialize(
            forest.mapInArrow(partial(_union_find, links_per_task), forest.schema)
        )
        if _is_flat(forest):
            return forest
        remapped = remap_roots(forest, forest.groupBy("node").agg(F.min("root")))
        forest = remapped.repartition("node").sortWithinPartitions("node", "root")


def remap_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Map each ``root`` in ``df`` through the ``roots`` lookup, keeping unmatched values."""
    joined = join_lookup(df, roots.toDF("root", "_above"), "root", "left")
    return joined.withColumn("root", F.coalesce("_above", "root")).select(*df.columns)


def _is_flat(forest: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    nodes = forest.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "end")
    )
    degrees = nodes.groupBy("end").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("links")
    )
    return degrees.filter("has_root = 1 AND links > 1").count() == 0


def _union_find(
    most_links: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace edges with star graphs of the same connectivity, about ``most_links`` at a time.

    When edges are sorted by node, the largest node so far may have more edges in the next batch,
    so it is carried over.
    """
    parents: dict[int, int] = {}

    def find(node: int) -> int:
        while node in parents:
            parent = parents[node]
            parents[node] = node = parents.get(parent, parent)
        return node

    def build_star_edges() -> pa.RecordBatch:
        nodes = sorted(parents)
        columns = [
            pa.array(column, pa.int64()) for column in (nodes, list(map(find, nodes)))
        ]
        return pa.record_batch(columns, ["node", "root"])

    for batch in batches:
        for edge in zip(batch["node"].to_pylist(), batch["root"].to_pylist()):
            low, high = sorted(map(find, edge))
            if low != high:
                parents[high] = low
        if len(parents) > most_links:
            yield build_star_edges()[:-1]
            parents = {max(parents): find(max(parents))}
    yield build_star_edges()
