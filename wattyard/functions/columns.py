"""Small helpers for building column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``default`` if none match."""
    (label, condition), *remaining = conditions.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels of all true conditions, in the given order."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.array_compact(F.array(*labels))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns like ``withColumns``, evaluating each expensive expression once per row.

    Predicate pushdown inlines projected expressions into the filter, re-evaluating them for every
    condition. Wrapping them in a generator blocks the pushdown. Each call also gets its own
    codegen method, which keeps the generated methods small enough for the JVM to compile.
    """
    computed_struct = F.struct(
        *(expr.alias(f"_{name}") for name, expr in columns.items())
    )
    output_names = dict.fromkeys([*df.columns, *columns])
    return df.select("*", F.inline(F.array(computed_struct))).selectExpr(
        *(
            f"_{name} AS {name}" if name in columns else f"`{name}`"
            for name in output_names
        )
    )
