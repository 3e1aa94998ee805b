"""Export the historical sessions dashboard in the standard format, using the history profile."""

import uuid
from decimal import Decimal

from wattyard.delivery.export import Delivery, stage_delivery
from wattyard.delivery.layout import HISTORY_PROFILE
from wattyard.plans.lineage import scratch_folder
from wattyard.sessions import battery, cleaning, dashboard, detail
from wattyard.sources.tables import save_tables
from wattyard.warehouse import marts, summaries
from wattyard.warehouse.build import logic_checksum


def export_history(
    history: detail.History,
    source: str,
    output_dir: str,
    cost_per_kwh: Decimal = marts.DEFAULT_COST_PER_KWH,
) -> Delivery:
    """Build, write and validate a batch. If validation fails, the previous delivery stays current."""
    spark = history.sessions.sparkSession
    dashboard_result = dashboard.history_dashboard(history, cost_per_kwh)
    quality_report = dashboard_result.counters.first().asDict() | {
        "cost_per_kwh": float(cost_per_kwh),
        "analysis_id": uuid.uuid4().hex,
        "raw_source": source,
        "logic_sha256": logic_checksum(
            (cleaning, battery, detail, dashboard, summaries, marts)
        ),
    }
    tables = save_tables(
        dashboard_result.tables, scratch_folder(spark, "history_dashboard")
    )
    delivery = stage_delivery(
        spark, tables, quality_report, output_dir, HISTORY_PROFILE
    )
    delivery.validate()
    delivery.make_current()
    return delivery
