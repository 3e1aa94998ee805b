"""Summarize a daily forecast into load and risk metrics for operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattyard.functions.numbers import clamp_min, sum_or_zero
from wattyard.functions.risk import HIGH_LOAD, LOADS, risk_label

# Avoids division by zero in the peak ratio of an idle station.
MIN_MEAN_LOAD = 0.001


def risk_summary(forecast: DataFrame) -> DataFrame:
    """Compute cumulative loads, peak hours, free piles and a risk label for each station.

    ``forecast`` has one row per station and ``horizon``, with ``target_time``, ``capacity``
    and the three target columns.
    """
    energy = F.col("energy_kwh")
    horizon = F.col("horizon")
    utilization = F.col("avg_occupied") / F.col("capacity")
    metrics = F.struct(
        F.hour("target_time").alias("hour"),
        energy,
        utilization.alias("busy"),
        F.expr("capacity - avg_occupied AS idle"),
    )
    free_piles = F.floor(
        _round_float_noise(F.expr("capacity - occupied_at_start"))
    ).cast("int")
    station_stats = forecast.groupBy("station_id").agg(
        *(
            F.sum(F.when(horizon <= hours, energy)).alias(name)
            for name, hours in LOADS.items()
        ),
        F.avg(energy).alias("mean_load"),
        F.max_by(metrics, F.struct(_round_float_noise(energy), -horizon)).alias(
            "heaviest"
        ),
        F.max_by(metrics, F.struct(_round_float_noise(utilization), -horizon)).alias(
            "busiest"
        ),
        F.min_by(free_piles, horizon).alias("free_piles"),
    )
    peak_utilization = _round_float_noise(F.col("busiest.busy"))
    risk = risk_label(
        F.col("free_piles"), peak_utilization, F.col("busiest.hour"), verified=False
    )
    return station_stats.select(
        "station_id",
        *LOADS,
        F.col("heaviest.hour").alias("load_peak_hour"),
        (F.col("heaviest.energy_kwh") / clamp_min("mean_load", MIN_MEAN_LOAD)).alias(
            "peak_ratio"
        ),
        F.col("heaviest.idle").alias("idle_at_load_peak"),
        F.col("busiest.busy").alias("busy_peak"),
        F.col("busiest.hour").alias("busy_peak_hour"),
        "free_piles",
        risk.alias("risk"),
    )


def network_loads(summary: DataFrame) -> DataFrame:
    """Aggregate :func:`risk_summary` into one row of total loads, station and high-load counts."""
    return summary.agg(
        F.count("*").alias("stations"),
        F.count_if(F.col("risk") == HIGH_LOAD).alias("high_load_stations"),
        *(sum_or_zero(name).alias(name) for name in LOADS),
    )


def _round_float_noise(value: Column) -> Column:
    """Round ``value`` to remove floating-point error that depends on summation order."""
    return F.round(value, 9)
