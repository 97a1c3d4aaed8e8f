"""Run the scoring, explanation and headline stages in order as a resumable pipeline."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from rampwise.config import DEFAULT_CONFIG, ScoringConfig
from rampwise.flights.features import build_feature_table
from rampwise.jobs.explain import write_explanations
from rampwise.jobs.headlines import compute_headline_metrics
from rampwise.jobs.score import SCORED_TABLE, write_scores
from rampwise.sources.outputs import Outputs, Release
from rampwise.sources.scratch import materialize, scratch_scope
from rampwise.sources.tables import Feeds

logger = logging.getLogger(__name__)

HEADLINES = "headline_numbers_job"


class RunStopped(Exception):
    """Raised when a run is stopped on request. It can be resumed with the same run ID."""


def stop_after(last_step: str) -> Callable[[str], None]:
    """Return a `progress` callback that stops the run after the named stage or output."""

    def stop_if_last_step(step: str) -> None:
        if step == last_step:
            raise RunStopped(f"stopped after {step}")

    return stop_if_last_step


def run_all(
    load_feeds: Callable[[], Feeds],
    airports: DataFrame | None,
    outputs: Outputs,
    run_id: str,
    config: ScoringConfig = DEFAULT_CONFIG,
    progress: Callable[[str], None] = lambda step: logger.info("finished %s", step),
) -> None:
    """Run the remaining stages for `run_id`. A new ID starts from the first stage.

    Each stage commits its outputs and completion marker in one atomic release, so an interrupted
    run never loses, duplicates or partially publishes data. `progress` is called for each
    published stage and each output of the explanation stage, and may raise to stop the run.
    """

    def run_scoring_stage(release: Release) -> None:
        write_scores(materialize(build_feature_table(load_feeds())), release, config)

    def run_explanation_stage(release: Release) -> None:
        write_explanations(
            outputs.read(SCORED_TABLE), airports, release, config, progress
        )

    def run_headlines_stage(release: Release) -> None:
        release.write(
            HEADLINES,
            compute_headline_metrics(outputs.read(SCORED_TABLE), config),
            "csv",
        )

    finished_stages = (
        outputs.mark("finished_stages") if outputs.mark("run_id") == run_id else []
    )
    stages = {
        "scoring": run_scoring_stage,
        "explaining": run_explanation_stage,
        "headlines": run_headlines_stage,
    }
    for name, run_stage in stages.items():
        if name in finished_stages:
            logger.info("skipping %s, which run %s has finished", name, run_id)
            continue
        finished_stages = [*finished_stages, name]
        with scratch_scope(outputs.spark), outputs.release() as release:
            run_stage(release)
            release.set_mark("run_id", run_id)
            release.set_mark("finished_stages", finished_stages)
        progress(name)
