"""Queries on dependencies between flights."""

from pyspark.sql import DataFrame, SparkSession

from rampwise.network import links, retiming, structure
from rampwise.sources.tables import read_table, read_tables


def aircraft_knock_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight with its aircraft's previous flight and the propagated delay."""
    return links.build_aircraft_links(read_table(spark, data_dir, "flights"))


def passenger_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connecting flight pairs with their passenger counts and connection times."""
    return links.build_passenger_links(
        *read_tables(spark, data_dir, "flights", "bookings")
    )


def transfer_bag_feeders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each flight's transfer bags back to their inbound flights."""
    return links.trace_bag_feeders(*read_tables(spark, data_dir, "flights", "bags"))


def delay_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight in a delay cascade with its depth and the root of the cascade."""
    flights, bookings = read_tables(spark, data_dir, "flights", "bookings")
    aircraft_links = links.build_aircraft_links(flights)
    passenger_links = links.build_passenger_links(flights, bookings)
    return structure.trace_delay_cascades(flights, aircraft_links, passenger_links)


def connection_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of flights that share connecting passengers and must be replanned together."""
    flights, bookings = read_tables(spark, data_dir, "flights", "bookings")
    return structure.find_connection_groups(
        flights, links.build_passenger_links(flights, bookings)
    )


def station_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's centrality in the passenger flow network."""
    return structure.compute_station_centrality(read_table(spark, data_dir, "bookings"))


def turn_buffer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum postponements that remove tight turns, and the connections put at risk."""
    flights, bookings = read_tables(spark, data_dir, "flights", "bookings")
    shifts = retiming.compute_turn_shifts(links.build_aircraft_rotations(flights))
    return retiming.with_at_risk_connections(
        shifts, links.build_passenger_links(flights, bookings)
    )
