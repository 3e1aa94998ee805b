from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support import settings


@pytest.fixture
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to three rows to exercise logic across batch boundaries."""
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        yield
