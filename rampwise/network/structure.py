"""Graph analysis of the flight network: delay cascades, connected components and centrality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from rampwise.flights.bookings import booking_measures
from rampwise.flights.cleaning import clean_flights, deduplicate_flights
from rampwise.flights.features import with_delays
from rampwise.functions.columns import alias_columns, sum_columns
from rampwise.operators.graphs import component_labels, longest_paths, page_rank
from rampwise.operators.joins import Lookup, union
from rampwise.schema import (
    ARRIVAL_DELAY,
    DEPARTURE_DELAY,
    DESTINATION,
    ORIGIN,
    ROW_ID,
    SCHEDULED_DEPARTURE,
)
from rampwise.sources.scratch import materialize


def trace_delay_cascades(
    flights: DataFrame, aircraft_links: DataFrame, passenger_links: DataFrame
) -> DataFrame:
    """Trace delays back to their source flight along aircraft and passenger links.

    A link propagates delay if its inbound flight departed and arrived late, and its outbound
    flight was scheduled later and also departed late.
    """
    edges = union(
        aircraft_links.select("inbound_row_id", ROW_ID).toDF("src", "dst"),
        passenger_links.select("inbound_row_id", "outbound_row_id").toDF("src", "dst"),
    )
    late_flights = materialize(
        with_delays(clean_flights(flights))
        .filter(col(DEPARTURE_DELAY) > 0)
        .selectExpr(
            ROW_ID,
            f"{SCHEDULED_DEPARTURE} AS leaves",
            f"{ARRIVAL_DELAY} > 0 AS arrives_late",
            f"{DEPARTURE_DELAY} AS departure_delay",
        )
    )
    inbound = (
        late_flights.filter("arrives_late")
        .select(ROW_ID, "leaves")
        .toDF("src", "src_time")
    )
    outbound = late_flights.select(ROW_ID, "leaves").toDF("dst", "dst_time")
    delay_edges = materialize(
        edges.join(inbound, "src")
        .join(outbound, "dst")
        .filter("dst_time > src_time")
        .select("src", "dst")
    )
    paths = longest_paths(delay_edges).toDF(ROW_ID, "depth", "source_row_id")
    return paths.join(late_flights.select(ROW_ID, "departure_delay"), ROW_ID)


def find_connection_groups(flights: DataFrame, passenger_links: DataFrame) -> DataFrame:
    """Group flights into connected components by passenger links. Unlinked ones are singletons."""
    edges = materialize(
        passenger_links.selectExpr(
            "inbound_row_id AS src", "outbound_row_id AS dst", "at_risk"
        )
    )
    flight_attributes = union(
        deduplicate_flights(flights).select(ROW_ID),
        component_labels(edges).toDF(ROW_ID, "label"),
        edges.filter("at_risk").select(col("src").alias(ROW_ID), "at_risk"),
    )
    flight_aggs = {"label": coalesce(F.min("label"), ROW_ID), "risks": count("at_risk")}
    members = materialize(
        flight_attributes.groupBy(ROW_ID).agg(*alias_columns(flight_aggs))
    )
    group_aggs = {
        "group_id": F.min(ROW_ID),
        "group_flights": count("*"),
        "group_at_risk": F.sum("risks"),
    }
    group_lookup = Lookup.of(
        members.groupBy("label").agg(*alias_columns(group_aggs)),
        ["label"],
        "group_flights",
    )
    return (
        group_lookup.attach(members, "group", "label")
        .select(ROW_ID, "group.*")
        .drop("label")
    )


def compute_station_centrality(bookings: DataFrame) -> DataFrame:
    """Compute each station's outbound and inbound passengers and passenger-weighted PageRank."""
    flows = materialize(
        booking_measures(bookings)
        .filter(col(ORIGIN) != col(DESTINATION))
        .groupBy(col(ORIGIN).alias("src"), col(DESTINATION).alias("dst"))
        .agg(F.sum("total_pax").alias("weight"))
        .filter("weight > 0")
    )
    station_metrics = union(
        flows.select("src", "weight").toDF("station", "pax_out"),
        flows.select("dst", "weight").toDF("station", "pax_in"),
        page_rank(flows).toDF("station", "centrality"),
    )
    return station_metrics.groupBy("station").agg(
        *sum_columns(["pax_out", "pax_in", "centrality"])
    )
