"""Test that incremental table updates are idempotent and independent of order and batching."""

from datetime import date

import pytest
from pyspark.sql.functions import coalesce, col, hour, lit

from rampwise.flights.master import MEASURES
from rampwise.maintenance import daily_scores, flight_versions, running_totals
from rampwise.maintenance.daily_scores import DAILY_SCORES, DayRange
from rampwise.plans.maintenance import publish_scores_by_day
from rampwise.schema import DATE, FLIGHT_KEY, ROW_ID
from rampwise.sources.store import Store, open_store
from rampwise.sources.tables import read_feeds, read_table, read_tables
from tests.support import assert_matches, run_named_sql


def test_merge_handles_out_of_order_and_replayed_updates(spark, odd_dir):
    flights_df, updates_df = read_tables(spark, odd_dir, "flights", "flight_updates")
    is_newer = coalesce(hour("updated_at") >= 3, lit(False))
    store = open_store(spark)
    with store.commit() as commit:
        flight_versions.store_base(commit, flights_df)
    for batch_filter in (is_newer, ~is_newer, ~is_newer):
        with store.commit() as commit:
            flight_versions.merge_updates(commit, updates_df.filter(batch_filter))

    merged_df = flight_versions.get_current_flights(store).drop("sched_dep_hour")
    assert_matches(merged_df, run_named_sql(odd_dir, "upsert_flight_updates"))
    valid_df = updates_df.filter(
        "updated_at IS NOT NULL AND change_type IN ('upsert', 'delete')"
    )
    quarantined_df = store.read(flight_versions.INVALID_UPDATES).select(
        updates_df.columns
    )
    assert sorted(quarantined_df.collect()) == sorted(
        updates_df.subtract(valid_df).collect()
    )


def test_cancelling_entire_day_does_not_rewrite_other_partitions(spark, odd_dir):
    store, day = open_store(spark), "2024-03-04"
    daily_scores.publish_rescorable_scores(read_feeds(spark, odd_dir), store)
    other_days = [
        partition for partition in store.partitions(DAILY_SCORES) if partition != day
    ]
    original_paths = store.paths(DAILY_SCORES, other_days)

    flights_df = read_table(spark, odd_dir, "flights").filter(
        col(DATE).rlike(f"{day}($|T| 00)")
    )
    cancellations_df = flights_df.withColumnRenamed(ROW_ID, "update_id").selectExpr(
        "*", "TIMESTAMP_NTZ '2024-03-01' AS updated_at", "'delete' AS change_type"
    )
    daily_scores.rescore(cancellations_df, store)
    assert store.partitions(DAILY_SCORES) == other_days
    assert store.paths(DAILY_SCORES, other_days) == original_paths


def test_incremental_loads_handle_empty_feeds_null_keys_and_duplicates(spark, tmp_path):
    def create_feed(columns: str, *rows: tuple):
        schema = ", ".join(f"{name} string" for name in (*FLIGHT_KEY, *columns.split()))
        keyed_rows = [("XX", "012", day, None, "HUB", *values) for day, *values in rows]
        return spark.createDataFrame(keyed_rows, schema).coalesce(1)

    def load_batch(load_name: str, bookings=(), bags=(), remarks=()) -> None:
        running_totals.apply_load(
            store,
            load_name,
            create_feed("record_locator total_pax", *bookings),
            create_feed("bag_tag_unique_number bag_type", *bags),
            create_feed("record_locator special_service_request", *remarks),
        )

    # The flights, locators and tags are synthetic test data.
    friday = "2024-03-01"
    saturday = "2024-03-02"
    store = Store(spark, str(tmp_path))
    running_totals.store_flights(
        store, create_feed(ROW_ID, (friday, "1"), (saturday, "2"), (None, "3"))
    )
    load_batch(
        "first",
        bookings=[(friday, "A", "2"), (friday, "A", "2"), (friday, None, "1")],
        bags=[(None, "T", None), (saturday, None, "Origin")],
        remarks=[("TBD", None, "WCHR"), (friday, "A", None)],
    )
    load_batch("empty")
    load_batch(
        "last",
        bookings=[(None, None, "3")],
        bags=[("TBD", "T", "Transfer"), (None, None, "Transfer")],
        remarks=[(friday, "A", "UMNR")] * 2,
    )
    measures = ("total_pax", "pnr_count", "ssr_total", "total_bags", "transfer_bags")
    actual = (
        running_totals.read_flight_master(store).select(ROW_ID, *measures).collect()
    )
    assert sorted(actual) == [
        ("1", 5, 1, 2, 0, 0),
        ("2", 0, 0, 0, 0, 0),
        ("3", 3, 0, 1, 1, 2),
    ]
    assert saturday not in store.partitions(running_totals.KEY_TOTALS)
