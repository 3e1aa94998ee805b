"""Named billing queries over a data directory. Any writes go to a scratch directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattyard.billing import books, occupancy, prices
from wattyard.plans.lineage import materialize, scratch_folder
from wattyard.sources.tables import SNAPSHOT_TIME, Business, read_table, save_table


def reservation_expiry(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Cancel expired reservations in a copy of the orders table."""
    orders = read_table(spark, data_dir, "charging_orders")
    ledger = books.open_ledger(spark, scratch_folder(spark, "books"), orders)
    return books.expire_reservations(ledger, now)
