"""Data quality checks that fail the job on invalid data."""

from pyspark.sql import DataFrame

from wattyard.errors import DataError

MAX_ERROR_EXAMPLES = 5


def require_empty(invalid_df: DataFrame, message: str) -> None:
    """Raise a :class:`DataError` with example rows if ``invalid_df`` is not empty."""
    # A top-k takes one pass, whereas a plain limit launches ever larger jobs on an empty result.
    examples = (
        invalid_df.orderBy(*invalid_df.columns).limit(MAX_ERROR_EXAMPLES).collect()
    )
    if examples:
        raise DataError(f"{message}, for example: {[row.asDict() for row in examples]}")
