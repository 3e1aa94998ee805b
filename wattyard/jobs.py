"""Scheduler entry points. Jobs take directory paths and plain values, and write to directories.

``data`` is always a directory of source tables. Each job writes to its own subdirectories of
``output`` and leaves the rest untouched. Timestamps are UTC for the business tables, and in the
source data's own time for historical sessions and zone readings.
"""

import json
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattyard.billing import bills, books, tariffs
from wattyard.catalog import discover_queries
from wattyard.delivery import export, serving
from wattyard.delivery.history import export_history
from wattyard.geo import coordinates
from wattyard.operations import overview
from wattyard.operators.guards import require_empty
from wattyard.sessions import cleaning, dashboard, replay
from wattyard.sessions import training as session_training
from wattyard.sessions.detail import History, charge_detail
from wattyard.sessions.periods import HORIZON_HOURS, Periods
from wattyard.sessions.queries import read_history
from wattyard.sessions.requests import serve_forecast_requests
from wattyard.sources.store import TableStore
from wattyard.sources.tables import (
    Business,
    read_table,
    save_table,
    save_tables,
    table_path,
)
from wattyard.streaming import conflicts, feeds, ingest, lifecycle, timeouts, totals
from wattyard.warehouse import build, extracts, legacy, live
from wattyard.warehouse.cleaning import rejected_orders
from wattyard.warehouse.databases import Databases
from wattyard.warehouse.marts import DEFAULT_COST_PER_KWH
from wattyard.warehouse.queries import read_dimensions, read_inputs
from wattyard.zones import forecasting, risk, sheets, station_hours, what_if
from wattyard.zones import training as zone_training
from wattyard.zones.features import WindowShape, ZoneData
from wattyard.zones.grid import TRAIN_SHARE, VALIDATION_SHARE, Grid
from wattyard.zones.quantiles import QUANTILES
from wattyard.zones.queries import read_zone_inputs

Job = Callable[..., None]

JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    JOBS[function.__name__.replace("_", "-")] = function
    return function


@job
def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a named query and write the result as Parquet, or show its first rows."""
    queries = discover_queries()
    if name not in queries:
        raise ValueError(f"there is no query named {name}; see the command list")
    result = queries[name](spark, data)
    if output:
        save_tables({name: result}, output)
    else:
        result.show(truncate=40)


@job
def export_business(spark: SparkSession, data: str, raw: str) -> None:
    """Export the business tables as four anonymised CSV datasets."""
    extracts.export_business(spark, data, raw)


@job
def build_warehouse(
    spark: SparkSession,
    raw: str,
    warehouse: str,
    cost_per_kwh: Decimal = DEFAULT_COST_PER_KWH,
    single_line_records: bool = False,
    databases: str | None = None,
) -> None:
    """Rebuild all warehouse layers from the raw CSV datasets.

    --single-line-records makes very large files splittable, but fields cannot contain newlines.
    --databases NAME also registers the tables in the catalog under NAME_ods, _dwd, _dws and _ads.
    """
    multiline = not single_line_records
    catalog_dbs = Databases(databases) if databases else None
    dwh = build.build_warehouse(
        spark, raw, warehouse, cost_per_kwh, multiline, catalog_dbs
    )
    _print_json(dwh.finished_quality())


@job
def quarantine_orders(spark: SparkSession, data: str, output: str) -> None:
    """Write the extract rows rejected during cleaning, with their raw text and rejection reason."""
    save_tables({"rejected_orders": rejected_orders(*read_inputs(spark, data))}, output)


@job
def changed_inputs(spark: SparkSession, warehouse: str) -> None:
    """Fail if any raw file has changed since the warehouse was built."""
    dwh = build.Warehouse(spark, warehouse)
    dwh.require_unchanged_inputs(dwh.finished_quality()["raw_source"])


@job
def export_dashboard(
    spark: SparkSession,
    warehouse: str,
    output: str,
    rebuild_from: str | None = None,
    cost_per_kwh: Decimal = DEFAULT_COST_PER_KWH,
    single_line_records: bool = False,
) -> None:
    """Export the dashboard tables as validated files, rebuilding first if --rebuild-from is set."""
    if rebuild_from:
        build.build_warehouse(
            spark, rebuild_from, warehouse, cost_per_kwh, not single_line_records
        )
    _print_json(
        export.export_dashboard(build.Warehouse(spark, warehouse), output).manifest
    )


@job
def export_history_dashboard(
    spark: SparkSession,
    data: str,
    output: str,
    cost_per_kwh: Decimal = DEFAULT_COST_PER_KWH,
) -> None:
    """Export the historical sessions dashboard as validated files, ready to publish."""
    _print_json(
        export_history(History.read(spark, data), data, output, cost_per_kwh).manifest
    )


@job
def publish(
    spark: SparkSession,
    delivery: str,
    store: str | None = None,
    validate_only: bool = False,
    take_over: bool = False,
) -> None:
    """Validate a delivery and publish it to the serving store.

    Use --take-over after a publisher was killed, instead of waiting for its lease to expire.
    """
    if validate_only:
        export.Delivery.current(spark, delivery).validate()
    elif store is None:
        raise ValueError("give --store or --validate-only")
    else:
        lease = timedelta(0) if take_over else serving.PUBLISH_LEASE
        _print_json({"batch_id": serving.publish(spark, delivery, store, lease)})


@job
def reconcile(spark: SparkSession, delivery: str, store: str) -> None:
    """Fail unless the serving store exactly matches the current delivery."""
    comparison = serving.reconcile(
        export.Delivery.current(spark, delivery),
        serving.ServedBatch.current(spark, store),
    )
    require_empty(
        comparison.filter("NOT matches"), "served tables differ from the delivery"
    )


@job
def legacy_reports(
    spark: SparkSession, raw: str, output: str, single_line_records: bool = False
) -> None:
    """Write the legacy batch job's ten reports from the raw CSV datasets."""
    legacy.run_legacy_reports(spark, raw, output, not single_line_records)


@job
def live_dashboard(
    spark: SparkSession,
    data: str,
    output: str,
    cost_per_kwh: Decimal | None = None,
    strict: bool = False,
) -> None:
    """Write the live dashboard metrics, computed directly from the business tables."""
    metrics = live.live_dashboard(Business.read(spark, data), cost_per_kwh, strict)
    save_tables({"live_dashboard": metrics}, output)


@job
def operator_pages(
    spark: SparkSession,
    data: str,
    output: str,
    today: date,
    trend_days: int = overview.LONGEST_TREND_DAYS,
) -> None:
    """Write the operator dashboard tables: summary, revenue trend and top stations."""
    tables = overview.build_operator_dashboard(
        Business.read(spark, data), today, trend_days
    )
    save_tables(tables, output)


@job
def merge_tariffs(spark: SparkSession, data: str, tariff_store: str) -> None:
    """Merge tariff updates from the data directory into the stored tariffs."""
    updates = read_table(spark, data, "tariff_saves")
    tariffs.merge_saves(
        spark, updates, read_table(spark, data, "charging_stations"), tariff_store
    )


@job
def bill(spark: SparkSession, data: str, tariff_store: str, output: str) -> None:
    """Bill every completed charging session using the stored tariffs."""
    tariff_data = tariffs.stored_tariffs(spark, tariff_store)
    save_tables(
        {"bills": bills.final_bills(Business.read(spark, data), tariff_data)}, output
    )


@job
def settle(
    spark: SparkSession, data: str, tariff_store: str, store: str, now: datetime
) -> None:
    """Refresh the ledger of orders and wallets, then settle its unpaid orders."""
    business = Business.read(spark, data)
    ledger = books.open_ledger(spark, store, business.orders, business.users)
    attempts = books.settle_orders(
        ledger, business, tariffs.stored_tariffs(spark, tariff_store), now
    )
    counts = attempts.selectExpr("count(*) AS tried", "count_if(settled) AS settled")
    _print_json(counts.first().asDict())


@job
def expire_reservations(
    spark: SparkSession, data: str, store: str, now: datetime
) -> None:
    """Refresh the order ledger, then cancel its overdue reservations."""
    ledger = books.open_ledger(spark, store, read_table(spark, data, "charging_orders"))
    _print_json(
        dict(books.expire_reservations(ledger, now).groupBy("status").count().collect())
    )


@job
def clean_sessions(
    spark: SparkSession, data: str, store: str, strict: bool = False
) -> None:
    """Validate the historical sessions and store them with the quarantine and audit tables."""
    session_store = TableStore(spark, store)
    cleaning.load_sessions(session_store, *read_history(spark, data), strict)
    session_store.commit()
    _print_json(session_store.read(cleaning.AUDIT).first().asDict())


@job
def history_dashboard(
    spark: SparkSession,
    data: str,
    output: str,
    cost_per_kwh: Decimal = DEFAULT_COST_PER_KWH,
) -> None:
    """Write the ten dashboard tables for the historical sessions."""
    save_tables(
        dashboard.history_dashboard(History.read(spark, data), cost_per_kwh).tables,
        output,
    )


@job
def history_detail(spark: SparkSession, data: str, output: str) -> None:
    """Write each cleaned historical session with its station, bill and initial battery level."""
    save_tables(
        {"history_charge_detail": charge_detail(History.read(spark, data))}, output
    )


@job
def train_sessions(
    spark: SparkSession,
    artifacts: str,
    data: str | None = None,
    cleaned: str | None = None,
    periods: Sequence[datetime] | None = None,
) -> None:
    """Train the station forecaster on raw or already cleaned sessions.

    --periods takes the four midnight boundaries of the train, validation and test splits.
    """
    if (data is None) == (cleaned is None):
        raise ValueError("give either --data or --cleaned")
    if periods is not None and len(periods) != 4:
        raise ValueError("--periods takes four dates")
    store = TableStore(spark, artifacts)
    split_bounds = Periods(*periods or ())
    if data:
        cleaning.load_sessions(store, *read_history(spark, data))
    else:
        session_training.adopt_sessions(store, TableStore(spark, cleaned))
    session_training.train(store, split_bounds)
    _print_json(store.properties)


@job
def replay_sessions(
    spark: SparkSession,
    artifacts: str,
    output: str,
    origin: datetime | None = None,
    stations: Sequence[int] | None = None,
    hours: int = HORIZON_HOURS,
) -> None:
    """Forecast station load and idle piles from saved artifacts."""
    predictions = replay.replay(TableStore(spark, artifacts), origin, stations, hours)
    save_tables({"station_forecast": predictions}, output)


@job
def answer_sessions(
    spark: SparkSession, artifacts: str, requests: str, output: str
) -> None:
    """Serve a Parquet table of requests (station_id, origin, horizons) from saved artifacts."""
    responses = serve_forecast_requests(
        TableStore(spark, artifacts), spark.read.parquet(requests)
    )
    save_tables({"station_answers": responses}, output)


@job
def import_sheets(spark: SparkSession, folders: str, data: str) -> None:
    """Import directories of wide-format CSV files into the data directory's zone readings table."""
    save_table(sheets.read_sheet_files(spark, folders), table_path(data, "zone_sheets"))


@job
def export_station_hours(
    spark: SparkSession,
    data: str,
    output: str,
    now: datetime,
    weather_csv: str | None = None,
) -> None:
    """Convert business orders into a data directory for the zone forecaster."""
    station_hours.export_station_hours(
        Business.read(spark, data), output, now, weather_csv
    )


@job
def train_zones(
    spark: SparkSession,
    data: str,
    artifacts: str,
    past: int = 24,
    future: int = 24,
    stride: int = 1,
    quantiles: Sequence[float] = QUANTILES,
    train_share: Fraction = TRAIN_SHARE,
    validation_share: Fraction = VALIDATION_SHARE,
    sample_zones: int | None = None,
) -> None:
    """Train the zone forecaster and show its test metrics.

    --sample-zones limits training to that many evenly spaced zones for a quick trial run.
    """
    shape = WindowShape(past, future, stride)
    settings = zone_training.TrainingSettings(
        shape, tuple(quantiles), train_share, validation_share, sample_zones
    )
    store = TableStore(spark, artifacts)
    zone_training.train(
        settings.prepare(*read_zone_inputs(spark, data)), store, settings
    )
    store.read(zone_training.METRICS).orderBy("target", "horizon").show()


@job
def forecast_zones(
    spark: SparkSession,
    artifacts: str,
    output: str,
    data: str | None = None,
    history: str | None = None,
    origin: datetime | None = None,
    zones: Sequence[str] | None = None,
    outlook: str | None = None,
) -> None:
    """Forecast zone load and idle piles from a saved model.

    Recent readings come from the data directory or from --history, a user-supplied Parquet table.
    If both are given, busy ratios missing from the table are filled from the data directory.
    --outlook is a JSON object of expected prices and weather, such as {"rain": 2}.
    """
    if data is None and history is None:
        raise ValueError("give --data, --history or both")
    stored_series = _load_zone_series(spark, data) if data else None
    recent_series = spark.read.parquet(history) if history else stored_series
    model = zone_training.load_model(TableStore(spark, artifacts))
    scenario = json.loads(outlook) if outlook else None
    predictions = forecasting.forecast(
        model, recent_series, origin, zones, scenario, stored_series
    )
    save_tables({"zone_forecast": predictions}, output)


@job
def answer_zones(
    spark: SparkSession,
    artifacts: str,
    requests: str,
    output: str,
    data: str | None = None,
) -> None:
    """Serve a Parquet table of what-if requests, filling missing inputs from --data if given."""
    model = zone_training.load_model(TableStore(spark, artifacts))
    series = _load_zone_series(spark, data) if data else None
    responses, rejected = what_if.answer_what_ifs(
        model, spark.read.parquet(requests), series
    )
    save_tables({"zone_answers": responses, "refused_requests": rejected}, output)


@job
def station_risks(
    spark: SparkSession,
    data: str,
    artifacts: str,
    output: str,
    origin: datetime | None = None,
    unverified_capacity: bool = False,
) -> None:
    """Forecast from exported hourly station data and summarise load, idle piles and warnings."""
    model = zone_training.load_model(TableStore(spark, artifacts))
    predictions = forecasting.forecast(model, _load_zone_series(spark, data), origin)
    risk.save_risks(predictions, model.quantiles, output, not unverified_capacity)


@job
def publish_coordinates(
    spark: SparkSession,
    stations_tsv: str,
    anchors_csv: str,
    store: str | None = None,
    validate_only: bool = False,
    expected_count: int | None = None,
    strict: bool = False,
    home_city: str = coordinates.HOME_CITY,
) -> None:
    """Assign display coordinates to historical stations and publish them."""
    if store is None and not validate_only:
        raise ValueError("give --store or --validate-only")
    stations = coordinates.read_station_list(spark, stations_tsv, anchors_csv)
    target = None if validate_only else TableStore(spark, store)
    coordinates.publish_coordinates(stations, target, expected_count, strict, home_city)


@job
def stream(
    spark: SparkSession,
    kind: str,
    feed: str,
    data: str,
    store: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> None:
    """Merge new Parquet files from a feed directory, once or at the --every trigger interval.

    --kind is events, extract, hourly-sessions, weekly-revenue, area-snapshot, order-states,
    timeouts or conflicts. Each kind needs its own store and resumes where it stopped.
    """
    handlers = {
        "order-states": lifecycle.track_states,
        "timeouts": timeouts.track_timeouts,
        "conflicts": conflicts.track_conflicts,
    }
    enrichment_handlers = {
        "events": ingest.ingest_events,
        "hourly-sessions": totals.count_hourly_sessions,
        "weekly-revenue": totals.sum_weekly_revenue,
        "area-snapshot": totals.update_area_snapshot,
    }
    table = "order_events"
    if kind in handlers:
        handler = handlers[kind]
    elif kind in enrichment_handlers:
        handler = partial(
            enrichment_handlers[kind], piles=ingest.read_pile_locations(spark, data)
        )
    elif kind == "extract":
        table = "order_extract"
        handler = partial(ingest.merge_extract, dimensions=read_dimensions(spark, data))
    else:
        raise ValueError(f"there is no stream of kind {kind}")
    input_stream = feeds.read_feed(spark, feed, table, files_per_batch)
    feeds.start(input_stream, handler, store, every).awaitTermination()


def _load_zone_series(spark: SparkSession, data: str) -> DataFrame:
    lines, stations = read_zone_inputs(spark, data)
    return ZoneData.prepare(lines, stations, Grid.of(lines)).readings()


def _print_json(payload: dict) -> None:
    print(json.dumps(payload, ensure_ascii=False, indent=2, default=str))
