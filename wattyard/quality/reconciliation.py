"""Reconcile the cleaned warehouse data against the business database."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattyard.functions.columns import all_matching_labels, first_matching_label
from wattyard.functions.numbers import KWH, to_money, coalesce_zero

# Timestamps are excluded because the two systems store them in different time zones.
COMPARED_COLUMNS = ("user_id", "pile_id", "status", "kwh", "amount", "occupancy_fee")


def order_differences(detail_df: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per order that is missing from either side or has mismatched values.

    ``amount_gap`` sums to the difference between the warehouse and database totals.
    """
    rounded_df = orders.withColumns(
        {
            "kwh": F.col("energy_kwh").cast(KWH),
            "amount": to_money("amount"),
            "occupancy_fee": to_money("occupancy_fee"),
        }
    )
    joined_df = detail_df.select(
        "id", F.struct(*COMPARED_COLUMNS).alias("warehouse")
    ).join(
        rounded_df.select("id", F.struct(*COMPARED_COLUMNS).alias("database")),
        "id",
        "full",
    )
    warehouse = F.col("warehouse")
    database = F.col("database")
    diff_type = first_matching_label(
        {"only_database": warehouse.isNull(), "only_warehouse": database.isNull()},
        "differs",
    )
    mismatched_columns = all_matching_labels(
        {name: warehouse[name] != database[name] for name in COMPARED_COLUMNS}
    )
    return joined_df.filter(~warehouse.eqNullSafe(database)).select(
        "id",
        diff_type.alias("finding"),
        F.when(diff_type == "differs", F.array_join(mismatched_columns, ",")).alias(
            "differing"
        ),
        to_money(
            coalesce_zero(warehouse["amount"]) - coalesce_zero(database["amount"])
        ).alias("amount_gap"),
    )
