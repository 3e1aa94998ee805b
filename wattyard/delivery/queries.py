"""Named delivery queries over a data directory. Builds and exports use scratch directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from wattyard.delivery.history import export_history
from wattyard.delivery.layout import BUSINESS_PROFILE, METRIC_DEFINITIONS
from wattyard.plans.lineage import materialize, scratch_folder
from wattyard.sessions.detail import History
from wattyard.sources.tables import save_tables
from wattyard.warehouse import cleaning, marts
from wattyard.warehouse.queries import read_inputs
from wattyard.warehouse.summaries import Summaries, filter_sessions
