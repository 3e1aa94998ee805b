"""Data contracts and cell-level validation for raw tables delivered as strings."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from wattyard.functions.columns import first_matching_label, with_columns_evaluated_once
from wattyard.functions.numbers import coalesce_zero
from wattyard.functions.parsing import NUMBER, parse_decimal
from wattyard.operators.sets import union_by_name

_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}
_VARCHAR_PATTERN = re.compile(r"varchar\((\d+)\)")
_DECIMAL_PATTERN = re.compile(r"decimal\((\d+),(\d+)\)")

# Numeric cells are compared in this type, which is wide enough for every supported numeric type.
_NUMERIC_VALUE_TYPE = DecimalType(38, 19)


@dataclass(frozen=True)
class ColumnContract:
    """A column's type (``varchar(n)``, ``decimal(p,s)`` or an integer), range and nullability."""

    name: str
    type: str
    lowest: int | None = None
    highest: int | None = None
    nullable: bool = False

    def __post_init__(self) -> None:
        if not self.name.isidentifier():
            raise ValueError(f"{self.name!r} is not a plain column name")
        self._type_limits()

    @property
    def spark_type(self) -> str:
        return "string" if _VARCHAR_PATTERN.fullmatch(self.type) else self.type

    def cell(self) -> Column:
        """Build a struct of the column's name, trimmed text, constraints and fast-path result."""
        max_length, scale, bound = self._type_limits()
        constraints = {
            "required": (not self.nullable, "boolean"),
            "max_length": (max_length, "int"),
            "scale": (scale, "int"),
            "is_integer": (self.type in _INTEGER_BITS, "boolean"),
            "bound": (bound, "decimal(19,0)"),
            "lowest": (self.lowest, "bigint"),
            "highest": (self.highest, "bigint"),
        }
        fields_sql = ", ".join(
            f"CAST({'NULL' if value is None else value} AS {sql_type}) AS {field}"
            for field, (value, sql_type) in constraints.items()
        )
        text_sql = f"trim(`{self.name}`)"
        return F.expr(
            f"struct('{self.name}' AS column_name, {text_sql} AS text, struct({fields_sql}) AS declared,"
            f" ({self._plainly_good(text_sql)}) IS TRUE AS plainly_good)"
        )

    def _plainly_good(self, text_sql: str) -> str:
        """Build a fast-path SQL predicate that accepts valid text or simply formatted numbers.

        Most valid cells pass; the rest go through full validation.
        """
        max_length, scale, bound = self._type_limits()
        if max_length is not None:
            return f"length({text_sql}) BETWEEN 1 AND {max_length} AND NOT contains({text_sql}, chr(0))"
        # Allow at most 15 digits, so that comparing as a double is exact.
        fraction_digits = min(scale, 4)
        integer_digits = min(len(str(bound)) - 1, 15 - fraction_digits)
        integer_pattern = (
            rf"(?:0|[1-9]\d{{0,{integer_digits - 1}}})" if integer_digits else "0"
        )
        fraction_pattern = (
            rf"(?:\.\d{{0,{fraction_digits - 1}}}[1-9])?" if fraction_digits else ""
        )
        limits = {">=": self.lowest, "<=": self.highest}
        number_sql = f"try_cast({text_sql} AS double)"
        range_checks = (
            f"{number_sql} {op} {limit}"
            for op, limit in limits.items()
            if limit is not None
        )
        return " AND ".join(
            [
                rf"{text_sql} RLIKE r'^{integer_pattern}{fraction_pattern}\z'",
                *range_checks,
            ]
        )

    def _type_limits(self) -> tuple[int | None, int | None, int | None]:
        """Return the type's max length, scale and exclusive upper bound (``None`` if unused)."""
        if self.type in _INTEGER_BITS:
            return None, 0, 2 ** (_INTEGER_BITS[self.type] - 1)
        if match := _VARCHAR_PATTERN.fullmatch(self.type):
            return int(match[1]), None, None
        if match := _DECIMAL_PATTERN.fullmatch(self.type):
            precision, scale = int(match[1]), int(match[2])
            if scale <= 18 and 0 <= precision - scale <= 18:
                return None, scale, 10 ** (precision - scale)
        raise ValueError(f"column {self.name} has the unsupported type {self.type}")


@dataclass(frozen=True)
class TableContract:
    columns: Sequence[ColumnContract]
    key: Sequence[str] = ()
    min_rows: int = 0
    max_rows: int | None = None

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    def allows_rows(self, row_count: int) -> bool:
        return self.min_rows <= row_count and (
            self.max_rows is None or row_count <= self.max_rows
        )

    def typed(self, raw_df: DataFrame) -> DataFrame:
        """Cast string columns to their declared types; values that fail to cast become null."""
        casts = (
            f"try_cast(`{c.name}` AS {c.spark_type}) AS `{c.name}`"
            for c in self.columns
        )
        return raw_df.selectExpr(*casts)


def cell_violations(
    tables: Mapping[str, DataFrame], contracts: Mapping[str, TableContract]
) -> DataFrame:
    """Count the ``violations`` in raw tables by ``table_name``, ``column_name`` and ``rule``.

    Only a cell's first violation counts, in the order ``missing``, ``bad_text``, ``not_number``,
    ``overflow``, ``scale``, ``range``. Keys are compared by value, so ``007`` duplicates ``7``;
    each extra occurrence of an otherwise valid key is a ``duplicate_key``.

    Constraints are embedded in each cell struct, so one expression validates any number of tables.
    """
    cells_df = union_by_name(
        _build_contract_cells(name, df, contracts[name]) for name, df in tables.items()
    )
    candidates_df = (
        cells_df.select("table_name", F.explode("cells").alias("cell"))
        .filter("NOT cell.plainly_good")
        .withColumn("value", _value(F.col("cell")))
    )
    violations_df = (
        with_columns_evaluated_once(
            candidates_df, {"rule": _first_violated_rule(F.col("cell"), F.col("value"))}
        )
        .filter(F.isnotnull("rule"))
        .groupBy("table_name", "cell.column_name", "rule")
        .agg(F.count("*").alias("violations"))
    )
    return violations_df.unionByName(_find_duplicate_keys(cells_df))


def _build_contract_cells(
    table_name: str, df: DataFrame, contract: TableContract
) -> DataFrame:
    cells = {column.name: column.cell() for column in contract.columns}
    return df.select(
        F.lit(table_name).alias("table_name"),
        F.array(*cells.values()).alias("cells"),
        F.lit(",".join(contract.key)).alias("key_name"),
        F.array(*(cells[column] for column in contract.key or contract.names)).alias(
            "key_cells"
        ),
    )


def _find_duplicate_keys(cells_df: DataFrame) -> DataFrame:
    def normalize_key_cell(cell: Column) -> Column:
        number_text = F.regexp_replace(_value(cell).cast("string"), r"\.?0+\z", "")
        normalized = F.when(_value(cell) == 0, "0").otherwise(
            F.coalesce(number_text, cell.text)
        )
        return F.when(cell.plainly_good, cell.text).when(
            _first_violated_rule(cell, _value(cell)).isNull(), normalized
        )

    return (
        cells_df.filter("key_name != ''")
        .withColumn("key", F.transform("key_cells", normalize_key_cell))
        .groupBy("table_name", F.col("key_name").alias("column_name"), "key")
        .agg(F.when(F.forall("key", F.isnotnull), F.count("*") - 1).alias("repeats"))
        .filter("repeats > 0")
        .groupBy("table_name", "column_name")
        .agg(F.lit("duplicate_key").alias("rule"), F.sum("repeats").alias("violations"))
    )


def _value(cell: Column) -> Column:
    return F.when(
        cell.declared.max_length.isNull(), parse_decimal(cell.text, _NUMERIC_VALUE_TYPE)
    )


def _first_violated_rule(cell: Column, value: Column) -> Column:
    text, constraints = cell.text, cell.declared
    bound = constraints.bound
    text_violation = F.when(
        (F.length(text) > constraints.max_length) | text.contains("\0"), "bad_text"
    )
    below_type_min = F.when(constraints.is_integer, value < -bound).otherwise(
        value <= -bound
    )
    numeric_violation = first_matching_label(
        {
            "not_number": ~text.rlike(NUMBER),
            "overflow": value.isNull() | (value >= bound) | below_type_min,
            "scale": _required_scale(text) > constraints.scale,
            "range": (value < constraints.lowest) | (value > constraints.highest),
        }
    )
    return (
        F.when(text.isNull() | (text == ""), F.when(constraints.required, "missing"))
        .when(constraints.max_length.isNotNull(), text_violation)
        .otherwise(numeric_violation)
    )


def _required_scale(number_text: Column) -> Column:
    """Return the decimal scale needed to represent a numeric string of any length exactly."""
    parts = F.split(F.translate(number_text, "E", "e"), "e")
    mantissa = F.translate(parts[0], "+-", "")
    exponent = coalesce_zero(F.get(parts, 1).try_cast("double"))
    last_nonzero_pos = F.length(
        F.regexp_extract(F.translate(mantissa, ".", ""), r"^\d*[1-9]", 0)
    )
    integer_digits = F.length(F.substring_index(mantissa, ".", 1))
    return F.when(
        last_nonzero_pos > 0, last_nonzero_pos - integer_digits - exponent
    ).otherwise(0)
