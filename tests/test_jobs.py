"""End-to-end batch job tests, from CSV files to outputs, using a manually scored extract."""

import json
import os
import re
import subprocess
import sys
from pathlib import Path

import pytest
from rampwise.jobs.full_run import run_all
from rampwise.jobs.republish import diff_scores
from rampwise.plans.jobs import (
    formatted_score_export,
    full_run_with_restart,
    republish_outputs_job,
)
from rampwise.plans.sql import has_statement
from rampwise.schema import (
    CLASS,
    DESTINATION,
    FLIGHT_KEY,
    MINIMUM_TURN,
    RANK,
    SCORE,
    MissingColumnsError,
)
from rampwise.sources.outputs import Outputs
from tests.support import collect_column

# Runs the jobs in a process that is killed, without cleanup, between two analysis outputs.
CRASHING_RUN_SCRIPT = """
import os, signal, sys
from rampwise.jobs.full_run import run_all
from rampwise.session import build_session
from rampwise.sources.csv_files import read_extract
from rampwise.sources.outputs import Outputs

extract, out_dir, scratch = sys.argv[1:]
settings = {"spark.checkpoint.dir": scratch, "spark.sql.shuffle.partitions": "2"}
spark = build_session(master="local[4]", settings=settings | {"spark.local.dir": scratch})
run_all(lambda: read_extract(spark, extract), None, Outputs(spark, out_dir), "monday",
        progress=lambda step: step == "station_daily_summary" and os.killpg(0, signal.SIGKILL))
"""


def read_output_text(outputs: Outputs, name: str) -> str:
    return "".join(
        part.read_text() for part in sorted(Path(outputs.path(name)).glob("part-*"))
    )


def test_diff_scores_reports_first_matching_change_kind(spark):
    def create_scores_df(*rows: tuple):
        schema = f"row_id long, x double, {SCORE} double, {RANK} long, {CLASS} string"
        df = spark.createDataFrame(rows, schema)
        return df.withColumns(dict.fromkeys(FLIGHT_KEY, df.row_id))

    easy = (0.5, 0.1, 3, "Easy")
    unscored = (None, None, None, None)
    old_df = create_scores_df(
        (1, *easy), (2, *easy), (3, *easy), (4, *easy), (5, *unscored)
    )
    new_df = create_scores_df(
        (0, *easy),
        (2, None, 0.1, 2, "Easy"),
        (3, 0.5, 0.1, 4, "Easy"),
        (4, 0.5, 0.2, 3, "Easy"),
        (5, *unscored),
    )
    kinds = collect_column(
        diff_scores(old_df, new_df, ["x", "absent"]), "change_kind", DESTINATION
    )
    assert kinds == ["added", "removed", "features", "peers", "none", "none"]
