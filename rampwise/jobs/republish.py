"""Republish outputs with a diff that tells downstream consumers which flights changed."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from rampwise.config import DEFAULT_CONFIG, ScoringConfig
from rampwise.functions.columns import column
from rampwise.jobs.explain import write_explanations
from rampwise.jobs.score import SCORED_TABLE, SCORES_FILE, write_scores
from rampwise.jobs.scored_table import read_scored
from rampwise.operators.joins import union
from rampwise.schema import CLASS, FLIGHT_KEY, FLIGHT_SORT_KEY, RANK, ROW_ID, SCORE
from rampwise.session import run_concurrently
from rampwise.sources.outputs import Outputs, Release
from rampwise.sources.scratch import materialize, scratch_scope

CHANGE_LIST = "score_changes"


def republish(
    features: DataFrame,
    airports: DataFrame | None,
    outputs: Outputs,
    config: ScoringConfig = DEFAULT_CONFIG,
    ties_by: Sequence[str] = (ROW_ID,),
) -> None:
    """Publish scores, explanations and a diff against the previous scores in a single release.

    The diff compares the CSV files of both scored tables, since downstream tools read those.
    """
    spark = outputs.spark
    feature_cols = list(config.difficulty_weights)

    def write_changes(release: Release) -> None:
        if SCORES_FILE in outputs:
            paths = (source.path(SCORES_FILE) for source in (outputs, release))
            readers = (
                partial(read_scored, spark, path, feature_cols) for path in paths
            )
            release.write(
                CHANGE_LIST,
                diff_scores(*run_concurrently(spark, *readers), feature_cols),
                "csv",
            )

    def explain_scores(release: Release) -> None:
        write_explanations(release.read(SCORED_TABLE), airports, release, config)

    with scratch_scope(spark), outputs.release() as release:
        post_write_hooks = {SCORED_TABLE: explain_scores, SCORES_FILE: write_changes}
        write_scores(materialize(features), release, config, ties_by, post_write_hooks)


def diff_scores(
    old_df: DataFrame, new_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return the old and new score, rank and class for each flight key, with a `change_kind`.

    `change_kind` is the first that applies: added, removed, features (a feature value changed),
    peers (the rank or class changed because of other flights that day) or none. Duplicate keys
    are deduplicated by keeping the row with the highest `row_id`.
    """
    common_features = [
        column(name)
        for name in features
        if name in old_df.columns and name in new_df.columns
    ]
    state = struct(
        ROW_ID, SCORE, RANK, CLASS, struct(*common_features).alias("features")
    )
    combined_df = union(
        old_df.select(*FLIGHT_KEY, state.alias("old")),
        new_df.select(*FLIGHT_KEY, state.alias("new")),
    )
    change_kind_sql = f"""CASE WHEN old IS NULL THEN 'added'
                    WHEN new IS NULL THEN 'removed'
                    WHEN NOT old.features <=> new.features THEN 'features'
                    WHEN old.{RANK} <=> new.{RANK} AND old.{CLASS} <=> new.{CLASS} THEN 'none'
                    ELSE 'peers' END AS change_kind"""
    value_exprs = (
        f"{side}.{name} AS {side}_{suffix}"
        for suffix, name in (("score", SCORE), ("rank", RANK), ("class", CLASS))
        for side in ("old", "new")
    )
    latest_states = (F.max(side).alias(side) for side in ("old", "new"))
    return (
        combined_df.groupBy(*FLIGHT_SORT_KEY)
        .agg(*latest_states)
        .selectExpr(*FLIGHT_KEY, change_kind_sql, *value_exprs)
    )
