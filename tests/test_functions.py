"""Tests for column expressions. All malformed strings are synthetic."""

from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from tests.support import settings
from wattyard.functions import parsing, times
from wattyard.functions.numbers import KWH, PERCENT, to_money, rounded_ratio
from wattyard.functions.sphere import great_circle_km


def evaluate(spark, expressions) -> list:
    return list(spark.range(1).select(*expressions).first())


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(request, spark):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_parse_id_accepts_only_canonical_positive_longs(spark, either_ansi_mode):
    cases = {"7": 7, str(2**63 - 1): 2**63 - 1}
    cases |= dict.fromkeys(["0", "007", "-1", "+1", "5.0", "7\n", "７", "", str(2**63)])

    assert evaluate(spark, (parsing.parse_id(F.lit(text)) for text in cases)) == [
        *cases.values()
    ]


def test_parse_decimal_rounds_once_and_handles_extreme_exponents(
    spark, either_ansi_mode
):
    cases = {
        "1.25e+01": Decimal("12.5"),
        "-1.0005": Decimal("-1.001"),
        "1.000" + "4" + "9" * 60: Decimal("1"),
        "999999999999999.9994": Decimal("999999999999999.999"),
        "0e999999999999": Decimal(0),
        "1e-999999999": Decimal(0),
    }
    cases |= dict.fromkeys(
        ["999999999999999.9995", "1e999999999", "NaN", "5d", "1,5", ""]
    )

    parsed = evaluate(
        spark, (parsing.parse_decimal(F.lit(text), KWH) for text in cases)
    )

    assert parsed == [*cases.values()]


def test_equivalent_timestamps_parse_to_same_local_time(spark, either_ansi_mode):
    # This local time falls in a DST gap in the test session's time zone.
    timestamps = [
        "2026-03-07 18:30:00",
        "2026-03-07T18:30:00.000Z",
        "2026-03-08 00:15:00+0545",
        "2026-03-07 18:00:00-00:30",
    ]

    parsed = [
        parsing.parse_local_time(F.lit(text), timedelta(0)) for text in timestamps
    ]

    assert set(evaluate(spark, map(times.clock_text, parsed))) == {
        "2026-03-08 02:30:00"
    }


def test_hour_arithmetic_ignores_daylight_saving(spark):
    before, after = (
        times.timestamp_literal(datetime(2025, 3, 9, hour, 30)) for hour in (1, 4)
    )
    dst_gap_hour = times.hour_start(times.hour_number(before) + 1)

    assert evaluate(spark, [times.hours_between(before, after), dst_gap_hour]) == [
        3.0,
        datetime(2025, 3, 9, 2),
    ]


def test_timestamp_literal_rejects_timezone_aware_datetime(spark):
    with pytest.raises(ValueError, match="without a zone"):
        times.timestamp_literal(datetime.now(UTC))


def test_to_money_rounds_doubles_by_shortest_decimal_representation(spark):
    assert evaluate(spark, [to_money(F.lit(1.005)), to_money(F.lit(-2.675))]) == [
        Decimal("1.01"),
        Decimal("-2.68"),
    ]


def test_ratios_are_rounded_exactly_once(spark, either_ansi_mode):
    pairs = [
        (100, 6),
        (1, 2000),
        (-1, 2000),
        (10**15 - 1, 2 * 10**18),
        (999_999_994, 10_000),
    ]
    with localcontext(prec=50):
        expected = [
            (Decimal(a) / b).quantize(Decimal("0.001"), ROUND_HALF_UP) for a, b in pairs
        ]
    unrepresentable = [(1, 0), (999_999_995, 10_000), (10**15, 1)]

    ratios = (
        rounded_ratio(F.expr(f"{a}L"), F.expr(f"{b}L"), PERCENT)
        for a, b in pairs + unrepresentable
    )

    assert evaluate(spark, ratios) == [*expected, None, None, None]


def test_great_circle_distance_handles_antimeridian_and_antipodes(spark):
    point_pairs = [(0.0, 179.5, 0.0, -179.5), (10.0, 20.0, -10.0, -160.0)]

    distances = evaluate(
        spark, (great_circle_km(*map(F.lit, pair)) for pair in point_pairs)
    )

    assert distances == pytest.approx([111.19493, 20015.0868])
