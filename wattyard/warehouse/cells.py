"""Unpivot dashboard tables with different schemas into one long-format table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from wattyard.operators.sets import union_by_name


def unpivot_numeric_cells(
    sections: Mapping[str, tuple[DataFrame, Sequence[str]]],
) -> DataFrame:
    """Unpivot numeric non-key columns into ``section``, ``item``, ``metric`` and ``value``.

    ``sections`` maps a name to a table and its key columns; ``item`` is the key joined by ``|``.
    """
    return union_by_name(
        _unpivot_section(section, df, key_columns)
        for section, (df, key_columns) in sections.items()
    )


def _unpivot_section(
    section: str, df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    metrics = [
        F.struct(
            F.lit(field.name).alias("metric"),
            F.col(field.name).cast("double").alias("value"),
        )
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in key_columns
    ]
    return df.select(
        F.lit(section).alias("section"),
        F.concat_ws("|", *key_columns).alias("item"),
        F.inline(F.array(*metrics)),
    )
