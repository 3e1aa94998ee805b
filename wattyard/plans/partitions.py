"""Size shuffle partitions by row count.

Spark sizes partitions by compressed bytes. Regular time series compress so well that a partition
of the usual size can expand to gigabytes when sorted or hashed.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

ROWS_PER_TASK = 1_000_000


def repartition_by_size(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition ``row_count`` rows by ``keys``, targeting at most ``ROWS_PER_TASK`` per task."""
    if row_count <= ROWS_PER_TASK:
        return df.repartition(*keys)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        math.ceil(row_count / ROWS_PER_TASK / parallelism) * parallelism, *keys
    )
