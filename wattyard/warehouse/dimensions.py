"""User, pile and station dimension tables and their validation rules."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattyard.functions.columns import all_matching_labels
from wattyard.functions.parsing import parse_id
from wattyard.functions.text import area_name, trimmed_or_null
from wattyard.operators.sets import union_by_name
from wattyard.operators.skew import join_lookup

# Maximum string lengths supported by the dashboard tables.
MAX_NAME_LENGTH = 100
MAX_AREA_LENGTH = 50
MAX_TYPE_LENGTH = 20


@dataclass(frozen=True)
class Dimensions:
    users: DataFrame
    piles: DataFrame
    stations: DataFrame

    @classmethod
    def conform(
        cls, users: DataFrame, piles: DataFrame, stations: DataFrame
    ) -> "Dimensions":
        """Conform typed business tables, or their text extracts, to the warehouse schema."""
        return cls(
            users.select(_id(users, "id").alias("user_id")),
            piles.select(
                _id(piles, "id").alias("pile_id"),
                _id(piles, "station_id").alias("station_id"),
                F.trim("type").alias("station_type"),
            ),
            stations.select(
                _id(stations, "id").alias("station_id"),
                F.trim("name").alias("station_name"),
                area_name("city").alias("station_area"),
                "address",
            ),
        )

    def placed_piles(self) -> DataFrame:
        """Join piles to their stations, dropping piles with no matching station."""
        return join_lookup(self.piles, self.stations, "station_id")

    def violations(self) -> DataFrame:
        """Return ``table_name``, ``id`` and ``rule`` for each violation that must fail a build."""
        orphans = self.piles.join(self.stations, "station_id", "left_anti")
        pile_rules = {
            "bad_type": _is_blank_or_too_long("station_type", MAX_TYPE_LENGTH)
        }
        station_rules = {
            "bad_name": _is_blank_or_too_long("station_name", MAX_NAME_LENGTH),
            "bad_area": _is_blank_or_too_long("station_area", MAX_AREA_LENGTH),
        }
        return union_by_name(
            [
                _rule_violations("users", self.users, "user_id", {}),
                _rule_violations("piles", self.piles, "pile_id", pile_rules),
                _rule_violations(
                    "stations", self.stations, "station_id", station_rules
                ),
                orphans.selectExpr(
                    "'piles' table_name", "pile_id id", "'unknown_station' rule"
                ),
            ]
        )


def _id(df: DataFrame, column: str) -> Column:
    return (
        parse_id(F.trim(column))
        if dict(df.dtypes)[column] == "string"
        else F.col(column)
    )


def _is_blank_or_too_long(column: str, max_length: int) -> Column:
    return trimmed_or_null(column).isNull() | (F.length(column) > max_length)


def _rule_violations(
    table_name: str, df: DataFrame, key_column: str, rules: dict[str, Column]
) -> DataFrame:
    checks = {
        "bad_id": F.coalesce(F.col("id") < 1, F.lit(True)),
        "repeated_id": F.count("id") > 1,
        **{rule: F.bool_or(condition) for rule, condition in rules.items()},
    }
    violations_by_id = (
        df.withColumnRenamed(key_column, "id")
        .groupBy("id")
        .agg(all_matching_labels(checks).alias("rules"))
    )
    return violations_by_id.select(
        F.lit(table_name).alias("table_name"), "id", F.explode("rules").alias("rule")
    )
