"""Tests for CLI argument parsing and end-to-end pipelines."""

import json
from datetime import datetime
from fractions import Fraction

import pytest
from wattyard.cli import build_parser, main

pytestmark = pytest.mark.usefixtures("spark")


def run(command: str) -> int:
    return main(command.split())


def test_options_match_job_parameters():
    def parse(command: str):
        return build_parser().parse_args(command.split())

    train_args = parse(
        "train-zones --data d --artifacts a --quantiles .1 .5 .9 --train-share .6"
    )
    replay_args = parse(
        "replay-sessions --artifacts a --output o --origin 2025-09-03T04:00"
    )

    assert (train_args.quantiles, train_args.train_share) == (
        [0.1, 0.5, 0.9],
        Fraction(3, 5),
    )
    assert (replay_args.origin, replay_args.stations, replay_args.hours) == (
        datetime(2025, 9, 3, 4),
        None,
        24,
    )


def test_list_prints_query_descriptions(capsys):
    assert run("list") == 0
    assert "The ten busiest stations." in capsys.readouterr().out


def test_errors_print_message_and_exit_nonzero(tmp_path, capsys):
    assert run(f"publish --delivery {tmp_path} --validate-only") == 1
    assert "holds no delivery" in capsys.readouterr().err
    assert run(f"build-warehouse --raw {tmp_path} --warehouse {tmp_path}") == 1
    assert "Path does not exist" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        run("build-warehouse --raw a --warehouse b --cost-per-kwh cheap")


def test_pipeline_runs_from_business_tables_to_serving_store(small_dir, tmp_path):
    raw, warehouse, export, store = (
        tmp_path / name for name in ("raw", "tables", "export", "store")
    )

    assert run(f"export-business --data {small_dir} --raw {raw}") == 0
    assert (
        run(
            f"export-dashboard --rebuild-from {raw} --warehouse {warehouse} --output {export}"
        )
        == 0
    )
    assert run(f"publish --delivery {export} --store {store}") == 0
    assert run(f"reconcile --delivery {export} --store {store}") == 0
