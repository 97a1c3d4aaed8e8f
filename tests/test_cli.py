"""End-to-end CLI tests, from option parsing to published outputs."""

import json

import pytest

from rampwise.cli import main
from rampwise.config import ScoringConfig
from rampwise.maintenance.daily_scores import DAILY_SCORES
from rampwise.maintenance.running_totals import read_flight_master
from rampwise.schema import SCORE
from rampwise.sources.store import Store
from rampwise.sources.tables import read_table
from tests.support import assert_matches, run_named_sql


def run(command: str, **options) -> int:
    flags = (f"--{name.replace('_', '-')}={value}" for name, value in options.items())
    return main([command, *flags])


def test_query_writes_result_and_side_outputs(spark, odd_dir, tmp_path):
    assert (
        run("query", name="ingest_flight_csv", data_dir=odd_dir, out_dir=tmp_path) == 0
    )
    result_df = read_table(spark, str(tmp_path), "ingest_flight_csv")
    assert_matches(result_df, run_named_sql(odd_dir, "ingest_flight_csv"))
    assert "quarantined_lines" in Store(spark, str(tmp_path))


def test_stream_processes_all_inbox_files(spark, odd_dir, tmp_path):
    read_table(spark, odd_dir, "flight_updates").write.parquet(
        str(tmp_path / "flight_updates")
    )
    out = tmp_path / "out"
    assert (
        run(
            "stream",
            job="delay-board",
            inbox_dir=tmp_path,
            data_dir=odd_dir,
            out_dir=out,
        )
        == 0
    )
    flight_count = (
        Store(spark, str(out)).read("delay_board").groupBy().sum("flights").first()[0]
    )
    assert flight_count == len(run_named_sql(odd_dir, "upsert_flight_updates"))


def test_invalid_input_prints_error_and_exits_nonzero(spark, tmp_path, capsys):
    assert run("score", data_dir=tmp_path, cache_dir=tmp_path, out_dir=tmp_path) == 1
    assert "flight_data.csv" in capsys.readouterr().err
    assert run("query", name="unknown", data_dir=tmp_path) == 1
    assert "daily_top_difficult" in capsys.readouterr().err
    assert run("query", name="bag_rollup", data_dir=tmp_path) == 1
    assert "missing table" in capsys.readouterr().err
    assert run("publish", scored=tmp_path, out_dir=tmp_path, first_day="1.2.") == 1
    assert "YYYY-MM-DD" in capsys.readouterr().err


def test_classification_quantiles_must_be_ascending():
    with pytest.raises(ValueError, match="classification_quantiles"):
        ScoringConfig.from_json('{"classification_quantiles": [0.8, 0.2]}')
