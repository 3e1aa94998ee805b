"""Data contracts for the ten dashboard tables: schemas, display order and metric definitions."""

from functools import partial

from wattyard.quality.contracts import ColumnContract, TableContract

CONTRACT_VERSION = 1

_count_column = partial(ColumnContract, type="bigint", lowest=0)
_energy_column = partial(ColumnContract, type="decimal(18,3)", lowest=0)
_money_column = partial(ColumnContract, type="decimal(18,2)", lowest=0)
_percent_column = partial(ColumnContract, type="decimal(8,3)", lowest=0, highest=100)
# Dashboards cannot render more rows than this. Larger tables are rejected, never truncated.
_table_contract = partial(TableContract, max_rows=100_000)


def _text(name: str, length: int) -> ColumnContract:
    return ColumnContract(name, f"varchar({length})")


# Columns in export order, with their types, value ranges, keys and row count limits.
CONTRACTS = {
    "ads_kpi_overview": _table_contract(
        [
            _count_column("sessions"),
            _energy_column("total_kwh"),
            _money_column("total_fee"),
            _count_column("station_count"),
            _percent_column("abnormal_rate"),
        ],
        min_rows=1,
        max_rows=1,
    ),
    "ads_user_level_dist": _table_contract(
        [_text("user_level", 20), _count_column("user_count")], ["user_level"]
    ),
    "ads_user_radar": _table_contract(
        [
            _text("user_level", 20),
            _text("dim_name", 20),
            _percent_column("dim_value", nullable=True),
        ],
        ["user_level", "dim_name"],
    ),
    "ads_platform_dist": _table_contract(
        [_text("phone_type", 20), _count_column("user_count")], ["phone_type"]
    ),
    "ads_hour_trend": _table_contract(
        [
            ColumnContract("hour", "int", lowest=0, highest=23),
            _count_column("sessions"),
            _energy_column("total_kwh"),
            ColumnContract("is_peak", "int", lowest=0, highest=1),
        ],
        ["hour"],
        min_rows=24,
        max_rows=24,
    ),
    "ads_station_type_eff": _table_contract(
        [
            _text("gun_type", 20),
            _percent_column("utilization_rate"),
            _energy_column("daily_kwh", nullable=True),
            ColumnContract("avg_fee_per_kwh", "decimal(18,4)", lowest=0, nullable=True),
        ],
        ["gun_type"],
    ),
    "ads_week_compare": _table_contract(
        [
            _text("day_type", 10),
            _count_column("sessions"),
            _energy_column("total_kwh"),
            _percent_column("pct"),
        ],
        ["day_type"],
        min_rows=2,
        max_rows=2,
    ),
    "ads_battery_health": _table_contract(
        [
            _text("health_level", 30),
            _count_column("sess_count"),
            _percent_column("ratio"),
        ],
        ["health_level"],
    ),
    "ads_area_cost": _table_contract(
        [
            _text("station_area", 50),
            _money_column("revenue"),
            _money_column("cost"),
            ColumnContract("profit", "decimal(18,2)"),
            ColumnContract("profit_rate", "decimal(8,3)", nullable=True),
        ],
        ["station_area"],
    ),
    "ads_station_topn": _table_contract(
        [
            ColumnContract("rn", "int", lowest=1),
            _text("station_name", 100),
            _text("station_area", 50),
            _count_column("total_sessions"),
            _energy_column("total_kwh"),
            _money_column("total_fee"),
            _percent_column("utilization_rate"),
        ],
        ["rn"],
        max_rows=10,
    ),
}

# These tables are displayed in descending order of the given column. All others are sorted by key.
DISPLAY_RANKING = {
    "ads_user_level_dist": "user_count",
    "ads_platform_dist": "user_count",
    "ads_area_cost": "revenue",
}

BUSINESS_PROFILE = "business"
HISTORY_PROFILE = "history"

_BUSINESS_METRICS = {
    "sessions": "Orders that are charging, awaiting payment or completed.",
    "total_fee": "Energy charge plus occupancy fee of completed orders; unpaid ones earn nothing.",
    "abnormal_rate": "Share of raw order rows dropped as invalid, repeated or unplaceable.",
    "utilization_rate": "Sessions relative to the busiest of the group; not time in use.",
    "daily_kwh": "Energy of a pile type per pile and observed day.",
    "battery_health": "Sessions by charge level at their start; says nothing about wear.",
    "platforms": "Distinct users per ordering platform; a user may count under several.",
    "area_costs": "Cost is energy times a configured price, not a measured expense.",
    "user_radar": "Level means scaled from 0 to 100; null where the levels don't differ.",
    "week_compare": "Saturday and Sunday on the local clock against other days; no holidays.",
}
METRIC_DEFINITIONS = {
    BUSINESS_PROFILE: _BUSINESS_METRICS,
    HISTORY_PROFILE: {
        **_BUSINESS_METRICS,
        "sessions": "All historical sessions that survive cleaning.",
        "total_fee": "The fees as recorded, zeros included; null if the source has none.",
        "abnormal_rate": "Share of clean sessions without a battery reading.",
        "daily_kwh": "Energy of a station type per device over the whole period, not per day.",
        "platforms": "Sessions, not users, per ordering platform.",
        "week_compare": "By the weekday that the source recorded; no holidays.",
    },
}
