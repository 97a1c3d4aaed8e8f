"""Export scored flights as a human-readable CSV for station managers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, lit, substring_index

from rampwise.functions.columns import alias_columns
from rampwise.schema import (
    CARRIER,
    CLASS,
    DAY,
    DESTINATION,
    FLIGHT_NUMBER,
    ORIGIN,
    RANK,
    ROW_ID,
    SCHEDULED_DEPARTURE,
    SCORE,
)
from rampwise.sources.outputs import Outputs

EXPORT = "flight_difficulty_export"


def format_scores(scored: DataFrame) -> DataFrame:
    """Format flights with readable column names and features in minutes or percentages."""
    has_departure = SCHEDULED_DEPARTURE in scored.columns
    departure = (col(SCHEDULED_DEPARTURE) if has_departure else lit(None)).cast(
        "string"
    )
    columns = {
        "flight_date": col(DAY),
        RANK: col(RANK),
        CLASS: coalesce(CLASS, lit("Unscored")),
        SCORE: F.round(SCORE, 4),
        "carrier": col(CARRIER),
        FLIGHT_NUMBER: col(FLIGHT_NUMBER),
        "origin": col(ORIGIN),
        "destination": col(DESTINATION),
        "scheduled_departure": substring_index(departure, ":", 2),
        "slack_minutes": F.round(0 - col("neg_slack_minutes"), 1),
        "transfer_bags_pct": F.round(col("transfer_bag_ratio") * 100, 1),
        "special_needs_pct": F.round(col("special_needs_ratio") * 100, 1),
        "load_factor_pct": F.round(col("pax_load_factor") * 100, 1),
    }
    return scored.select(
        *alias_columns(columns), *([ROW_ID] if ROW_ID in scored.columns else [])
    )


def export_scores(scored: DataFrame, outputs: Outputs) -> None:
    """Publish the output of `format_scores` as CSV, sorted by day and rank with nulls last."""
    sorted_df = format_scores(scored).orderBy(
        *map(asc_nulls_last, ("flight_date", RANK))
    )
    with outputs.release() as release:
        release.write(EXPORT, sorted_df, "csv")
