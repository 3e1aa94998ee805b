"""Named data quality queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wattyard.quality import constraints, reconciliation, wallets
from wattyard.quality.contracts import ColumnContract, TableContract, cell_violations
from wattyard.sources.tables import Business, read_table
from wattyard.warehouse.cleaning import charge_detail
from wattyard.warehouse.queries import read_inputs

# Data contract agreed with the supplier of the order extract.
EXTRACT_CONTRACT = TableContract(
    [
        ColumnContract("id", "bigint"),
        ColumnContract("user_id", "bigint"),
        ColumnContract("pile_id", "bigint"),
        ColumnContract("status", "varchar(20)"),
        ColumnContract("energy_kwh", "decimal(18,3)", lowest=0),
        ColumnContract("amount", "decimal(18,2)", lowest=0),
        ColumnContract("occupancy_fee", "decimal(18,2)", lowest=0),
        ColumnContract("platform", "varchar(20)", nullable=True),
        ColumnContract("soc", "decimal(8,3)", lowest=0, highest=100, nullable=True),
    ],
    key=["id"],
)


def contract_cell_check(
    spark: SparkSession, data_dir: str, contract: TableContract = EXTRACT_CONTRACT
) -> DataFrame:
    """Count contract violations in the order extract by column and rule."""
    table_name = "order_extract"
    violations_df = cell_violations(
        {table_name: read_table(spark, data_dir, table_name)}, {table_name: contract}
    )
    return violations_df.drop("table_name")


def source_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report business rows that violate a key, range, format or single-active-order constraint."""
    recharges = read_table(spark, data_dir, "recharge_records")
    return constraints.constraint_violations(Business.read(spark, data_dir), recharges)


def extract_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that differ between the cleaned extract and the business database."""
    detail_df = charge_detail(*read_inputs(spark, data_dir))
    return reconciliation.order_differences(
        detail_df, read_table(spark, data_dir, "charging_orders")
    )


def recharge_ledger_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each wallet top-up."""
    return wallets.check_top_ups(read_table(spark, data_dir, "recharge_records"))


def wallet_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each wallet balance against its top-ups and payments."""
    table_names = ("app_users", "recharge_records", "order_events")
    return wallets.replay_wallets(
        *(read_table(spark, data_dir, name) for name in table_names)
    )
