"""Battery state-of-charge (SOC) readings reported by vehicles during historical sessions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattyard.functions.columns import first_matching_label
from wattyard.functions.numbers import sum_or_zero
from wattyard.operators.sets import union_by_name

_READING_CATEGORIES = ("untimed_rows", "bad_soc_rows", "usable_rows")


def get_initial_soc(readings: DataFrame) -> DataFrame:
    """Return each session's earliest valid ``soc``, breaking ties by the lowest value."""
    initial_soc = F.min(F.struct("record_time", "soc"))["soc"].alias("soc")
    return (
        readings.filter(_classify_reading() == "usable_rows")
        .groupBy("session_id")
        .agg(initial_soc)
    )


def audit_readings(readings: DataFrame, clean_sessions_df: DataFrame) -> DataFrame:
    """Return a single row with reading counts by category and their coverage of clean sessions.

    Readings are matched to sessions by aggregation rather than a join, so a session with very
    many readings is reduced to a single row and does not cause skew.
    """
    distinct_readings_df = readings.groupBy("session_id", "record_time", "soc").count()
    clean_ids_df = clean_sessions_df.select("session_id", F.lit(True).alias("is_clean"))
    session_counts_df = (
        union_by_name(
            [
                distinct_readings_df.withColumn("verdict", _classify_reading()),
                clean_ids_df,
            ]
        )
        .groupBy("session_id")
        .agg(
            (F.count("is_clean") > 0).alias("is_clean"),
            F.sum("count").alias("rows"),
            F.count("verdict").alias("distinct_rows"),
            *(
                F.count_if(F.col("verdict") == name).alias(name)
                for name in _READING_CATEGORIES
            ),
        )
    )
    is_clean = F.col("is_clean")
    is_covered = F.col("usable_rows") > 0
    return union_by_name(
        [session_counts_df, readings.select("record_time").distinct()]
    ).agg(
        sum_or_zero("rows").alias("raw_rows"),
        F.count("record_time").alias("record_times"),
        (sum_or_zero("rows") - sum_or_zero("distinct_rows")).alias("repeated_rows"),
        sum_or_zero(F.when(~is_clean, F.col("distinct_rows"))).alias("orphan_rows"),
        *(
            sum_or_zero(F.when(is_clean, F.col(name))).alias(name)
            for name in _READING_CATEGORIES
        ),
        F.count_if(is_clean & is_covered).alias("covered_sessions"),
        F.count_if(is_clean & ~is_covered).alias("uncovered_sessions"),
    )


def _classify_reading() -> Column:
    untimed, bad_soc, usable = _READING_CATEGORIES
    conditions = {
        untimed: F.isnull("record_time"),
        usable: F.col("soc").between(0, 100),
    }
    return first_matching_label(conditions, default=bad_soc)
