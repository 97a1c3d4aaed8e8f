"""Minimum departure shifts that resolve tight aircraft turns, and their impact on connections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit

from rampwise.config import DEFAULT_CONFIG, ScoringConfig
from rampwise.network.links import RISKY_CONNECTION_MINUTES
from rampwise.operators.joins import Lookup, join_on
from rampwise.operators.ordered import (
    RunningMin,
    RunningTotal,
    measure_groups,
    scan_materialized_groups,
)
from rampwise.schema import MINIMUM_TURN, ROW_ID, SCHEDULED_DEPARTURE, TAIL_NUMBER
from rampwise.sources.scratch import materialize


def compute_turn_shifts(
    rotations: DataFrame, config: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the `shift_minutes` that resolve all tight turns in `build_aircraft_rotations` output.

    A flight's shift is its inbound flight's shift plus its own turn's shortfall (or minus its
    slack), floored at zero. This recurrence equals the running total of the shortfalls minus the
    running minimum of that total, so chains of any length take three scans.
    """
    shortfall = (
        col(MINIMUM_TURN) + config.tight_turn_margin_minutes - col("gap_minutes")
    )
    passthrough_columns = [ROW_ID, "inbound_row_id", "gap_minutes"]
    turns = materialize(
        rotations.select(
            *passthrough_columns,
            TAIL_NUMBER,
            SCHEDULED_DEPARTURE,
            shortfall.alias("shortfall"),
        )
    )
    aircraft_groups = measure_groups(turns, [TAIL_NUMBER])
    # `at_most` is an upper bound on the shift. Subtracting it resets the chain at unlinked flights,
    # and capping slack at it keeps extreme values from causing precision loss in the total.
    scans = {
        "at_most": RunningTotal(greatest("shortfall", lit(0.0))),
        "total": RunningTotal(greatest("shortfall", -col("at_most"))),
        "lowest": RunningMin(col("total")),
    }
    order = [col(SCHEDULED_DEPARTURE), col(ROW_ID)]
    for name, scan in scans.items():
        turns = aircraft_groups.prepare(
            scan_materialized_groups(turns, aircraft_groups, order, {name: scan})
        )
    return turns.select(
        *passthrough_columns,
        F.round(col("total") - col("lowest"), 8).alias("shift_minutes"),
    )


def with_at_risk_connections(
    shifts: DataFrame, passenger_links: DataFrame
) -> DataFrame:
    """Add counts of the onward connections and passengers that the shifts would put at risk.

    `passenger_links` is the output of `build_passenger_links`. Flights missing from `shifts`
    because their aircraft is unknown keep their scheduled times.
    """
    safe_links = materialize(
        passenger_links.filter(col("scheduled_minutes") >= RISKY_CONNECTION_MINUTES)
    )
    endpoints = safe_links.selectExpr(
        f"explode(array(inbound_row_id, outbound_row_id)) AS {ROW_ID}"
    )
    shifts = materialize(shifts)
    shift_lookup = Lookup.of(
        join_on(endpoints.groupBy(ROW_ID).count(), shifts, [ROW_ID]), [ROW_ID], "count"
    )
    retimed = shift_lookup.attach(
        shift_lookup.attach(safe_links, "a", "inbound_row_id"), "b", "outbound_row_id"
    )
    net_shift = "coalesce(b.shift_minutes, 0) - coalesce(a.shift_minutes, 0)"
    connection_minutes = expr(f"round(scheduled_minutes + {net_shift}, 7)")
    at_risk_counts = (
        retimed.filter(connection_minutes < RISKY_CONNECTION_MINUTES)
        .groupBy(col("inbound_row_id").alias(ROW_ID))
        .agg(
            count("*").alias("endangered_connections"),
            F.sum("passengers").alias("endangered_passengers"),
        )
    )
    return join_on(shifts, at_risk_counts, [ROW_ID]).fillna(0, at_risk_counts.columns)
