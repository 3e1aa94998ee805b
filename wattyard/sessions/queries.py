"""Named queries on the historical sessions in a data directory. Jobs write to scratch folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattyard.delivery.layout import CONTRACTS
from wattyard.functions.times import timestamp_literal
from wattyard.plans.lineage import materialize, scratch_folder
from wattyard.sessions import cleaning, risk
from wattyard.sessions.battery import audit_readings
from wattyard.sessions.dashboard import history_dashboard
from wattyard.sessions.detail import History, charge_detail
from wattyard.sources.store import TableStore
from wattyard.sources.tables import read_table, save_table, save_tables
from wattyard.warehouse.cells import unpivot_numeric_cells


def read_history(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw historical sessions and stations tables."""
    sessions = read_table(spark, data_dir, "history_sessions")
    return sessions, read_table(spark, data_dir, "history_stations")


def sessions_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned sessions, quarantine and audit tables, and return the cleaned sessions."""
    store = TableStore(spark, scratch_folder(spark, "sessions"))
    cleaned = cleaning.load_sessions(store, *read_history(spark, data_dir))
    store.commit()
    return cleaned.drop("source_weekday")


def sessions_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct source rows rejected during cleaning, with the rejection reason."""
    history = read_history(spark, data_dir)
    return cleaning.rejected_sessions(*history, cleaning.clean_sessions(*history))


def session_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts, date range and anomalies for the historical sessions."""
    sessions, stations = read_history(spark, data_dir)
    return cleaning.audit(sessions, cleaning.clean_sessions(sessions, stations))


def battery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count battery readings by validation outcome, and the sessions they cover."""
    cleaned = cleaning.clean_sessions(*read_history(spark, data_dir))
    return audit_readings(read_table(spark, data_dir, "battery_readings"), cleaned)


def history_charge_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned sessions with their station, user, platform, fee and first battery level."""
    detail = charge_detail(History.read(spark, data_dir))
    return save_table(detail, scratch_folder(spark, "history_charge_detail"))


def history_profile_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ten historical dashboard tables and return their row counts and numeric values."""
    tables = history_dashboard(History.read(spark, data_dir)).tables
    stored = save_tables(tables, scratch_folder(spark, "history_dashboard"))
    row_count = F.count("*").alias("row_count")
    row_counts = {name: (table.agg(row_count), ()) for name, table in stored.items()}
    metrics = {name: (table, CONTRACTS[name].key) for name, table in stored.items()}
    return unpivot_numeric_cells(row_counts).unionByName(unpivot_numeric_cells(metrics))


def _materialize_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = cleaning.clean_sessions(*read_history(spark, data_dir))
    return materialize(
        cleaned.select("station_id", "capacity", "created", "ended", "kwh_total")
    )
