"""Tests for validating cells against a data contract. All malformed values are synthetic."""

import pytest

from tests.support import collect_sorted_tuples
from wattyard.quality.contracts import ColumnContract, TableContract, cell_violations


def test_only_first_violation_is_reported_per_cell(spark):
    cases = [
        ("bigint", "9223372036854775807", None),
        ("bigint", "-9223372036854775808", None),
        ("bigint", "9223372036854775808", "overflow"),
        ("bigint", "1500e-2", None),
        ("bigint", "1550e-2", "scale"),
        ("bigint", "0.000e-999999999999", None),
        ("bigint", "1e-999999999", "scale"),
        ("bigint", "1." + "0" * 50 + "1", "scale"),
        ("tinyint", "-128", None),
        ("tinyint", "128", "overflow"),
        ("decimal(4,2)", "-100", "overflow"),
        ("decimal(4,2)", "99.990", None),
        ("decimal(4,2)", "NaN", "not_number"),
        ("decimal(2,2)", "1", "overflow"),
        ("varchar(2)", " 😀😀 ", None),
        ("varchar(2)", "abc", "bad_text"),
        ("varchar(2)", " ", "missing"),
    ]
    columns = [f"case_{index:02}" for index in range(len(cases))]
    contract = TableContract(
        [ColumnContract(name, case[0]) for name, case in zip(columns, cases)]
    )
    df = spark.createDataFrame([[text for _, text, _ in cases]], columns)

    violations_df = cell_violations({"cases": df}, {"cases": contract})

    expected = [(name, rule) for name, (_, _, rule) in zip(columns, cases) if rule]
    assert collect_sorted_tuples(violations_df, "column_name", "rule") == expected


def test_duplicate_key_check_compares_parsed_values_and_skips_invalid_keys(spark):
    contract = TableContract(
        [ColumnContract("n", "decimal(5,1)"), ColumnContract("s", "varchar(3)")],
        key=["n", "s"],
    )
    raw_numbers = ["70", "070", "7e1", "70.0", "7", "0", "-0.0", "x", "x"]
    df = spark.createDataFrame(
        [(n, " a") for n in raw_numbers] + [("70", "b")], ["n", "s"]
    )

    violations_df = cell_violations({"t": df}, {"t": contract})

    assert collect_sorted_tuples(violations_df) == [
        ("t", "n", "not_number", 2),
        ("t", "n,s", "duplicate_key", 4),
    ]


def test_column_contract_rejects_unsupported_type():
    with pytest.raises(ValueError, match="unsupported type"):
        ColumnContract("x", "float")
