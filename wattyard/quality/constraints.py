"""Validate a copy of the business database against its expected integrity constraints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattyard.functions.columns import all_matching_labels
from wattyard.functions.orders import (
    ends_before_start,
    has_negative_measure,
    is_active,
    is_finished,
)
from wattyard.functions.sphere import has_valid_coordinates
from wattyard.operators.sets import union_by_name
from wattyard.operators.skew import find_duplicate_key_rows
from wattyard.sources.tables import Business
from wattyard.warehouse.dimensions import MAX_AREA_LENGTH, MAX_NAME_LENGTH

# Matches a mainland China mobile number.
PHONE_PATTERN = r"^1[3-9]\d{9}\z"


def constraint_violations(business: Business, recharges: DataFrame) -> DataFrame:
    """Return one row per constraint violation, with ``table_name``, ``id`` and ``rule``."""
    violations_by_table = {
        "app_users": _user_violations(business),
        "charging_stations": _station_violations(business),
        "charging_piles": _pile_violations(business),
        "charging_orders": _order_violations(business),
        "recharge_records": [
            _rule_violations(recharges, bad_amount=F.col("amount") <= 0),
            _foreign_key_violations(
                recharges, "user_id", business.users, "unknown_user"
            ),
        ],
    }
    return union_by_name(
        union_by_name(violation_dfs).select(
            F.lit(table_name).alias("table_name"), "id", "rule"
        )
        for table_name, violation_dfs in violations_by_table.items()
    )


def _user_violations(business: Business) -> list[DataFrame]:
    return [
        _rule_violations(
            business.users,
            bad_phone=~F.col("phone").rlike(PHONE_PATTERN),
            negative_value=F.col("wallet_balance") < 0,
        ),
        _uniqueness_violations(business.users, "phone", "repeated_phone"),
    ]


def _station_violations(business: Business) -> list[DataFrame]:
    return [
        _rule_violations(
            business.stations,
            bad_name=~F.length(F.trim("name")).between(1, MAX_NAME_LENGTH),
            bad_city=F.length(F.trim("city")) > MAX_AREA_LENGTH,
            bad_coordinate=~has_valid_coordinates(),
            negative_value=F.col("price_per_kwh") < 0,
        )
    ]


def _pile_violations(business: Business) -> list[DataFrame]:
    return [
        _rule_violations(business.piles, bad_power=F.col("power_kw") <= 0),
        _foreign_key_violations(
            business.piles, "station_id", business.stations, "unknown_station"
        ),
        _uniqueness_violations(business.piles, "code", "repeated_code"),
    ]


def _order_violations(business: Business) -> list[DataFrame]:
    orders = business.orders
    return [
        _rule_violations(
            orders,
            negative_value=has_negative_measure(),
            end_before_start=ends_before_start(),
            missing_time=is_finished()
            & F.expr("started_at IS NULL OR ended_at IS NULL"),
        ),
        _foreign_key_violations(orders, "user_id", business.users, "unknown_user"),
        _foreign_key_violations(orders, "pile_id", business.piles, "unknown_pile"),
        _uniqueness_violations(orders.filter(is_active()), "user_id", "user_conflict"),
        _uniqueness_violations(orders.filter(is_active()), "pile_id", "pile_conflict"),
    ]


def _rule_violations(df: DataFrame, **violation_conditions: Column) -> DataFrame:
    return df.select(
        "id", F.explode(all_matching_labels(violation_conditions)).alias("rule")
    )


def _foreign_key_violations(
    df: DataFrame, foreign_key: str, parent_df: DataFrame, rule: str
) -> DataFrame:
    parent_keys_df = parent_df.select(F.col("id").alias(foreign_key))
    return df.join(parent_keys_df, foreign_key, "left_anti").select(
        "id", F.lit(rule).alias("rule")
    )


def _uniqueness_violations(df: DataFrame, column: str, rule: str) -> DataFrame:
    return find_duplicate_key_rows(df, column, "id").select(
        "id", F.lit(rule).alias("rule")
    )
