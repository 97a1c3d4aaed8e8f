"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_if, lit, rand, spark_partition_id

from rampwise.analysis import quality
from rampwise.analysis.replay import scores_before_departure
from rampwise.flights.features import build_feature_table
from rampwise.flights.master import (
    join_flight_totals,
    build_flight_master,
    flight_totals,
    sum_per_flight,
)
from rampwise.flights.requests import join_legs_to_remarks
from rampwise.flights.scoring import score_materialized_features
from rampwise.maintenance.running_totals import (
    apply_load,
    store_flights,
    read_flight_master,
)
from rampwise.network.links import build_passenger_links
from rampwise.operators.joins import (
    fits_broadcast,
    find_skewed_groups,
    bloom_prefilter,
    salted_lookup,
)
from rampwise.operators.ordered import RunningTotal, scan_groups
from rampwise.schema import (
    CLASS,
    DATE,
    FLIGHT_KEY,
    FLIGHT_NUMBER,
    ORIGIN,
    RANK,
    ROW_ID,
    SCHEDULED_DEPARTURE,
    SCORE,
)
from rampwise.session import BROADCAST_BYTES_SETTING, TASK_ROWS_SETTING
from rampwise.sources import deliveries
from rampwise.sources.store import open_store
from rampwise.sources.tables import Feeds, read_feeds, read_tables
from rampwise.streaming.bookings import oversale_alerts, start_oversale_alerts
from rampwise.streaming.sink import read_parquet_stream
from tests.support import physical_plan, stages_during

ROWS = 60_000


def make_skewed_rows(spark):
    """Return a DataFrame in which half of the rows share one key."""
    return spark.range(0, ROWS, 1, 8).selectExpr("id", "IF(id % 2 = 0, -1, id) AS key")


def largest_task_share(df) -> float:
    partition_sizes = (
        df.select(spark_partition_id().alias("task"), "*")
        .toPandas()["task"]
        .value_counts()
    )
    return partition_sizes.max() / partition_sizes.sum()


def spread_over_many_tasks(set_conf) -> None:
    set_conf(TASK_ROWS_SETTING, 1_000)
    set_conf("spark.sql.shuffle.partitions", 32)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf(BROADCAST_BYTES_SETTING, 0)


def make_skewed_feed(spark):
    """Return a DataFrame usable as any feed, with half its rows on one booking and flight."""
    return make_skewed_rows(spark).selectExpr(
        *(
            f"'2024-01-01' AS {name}" if name == DATE else f"string(key) AS {name}"
            for name in FLIGHT_KEY
        ),
        *(
            f"string(key) AS {name}"
            for name in ("record_locator", "bag_tag_unique_number")
        ),
        *(f"'1' AS {name}" for name in ("total_pax", "total_seats", "bag_type")),
        "id AS row_id",
        "'WCHR' AS special_service_request",
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, 0, id) AS received_at",
    )


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written to Parquet during the test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plans


def test_feature_plan_avoids_python_udfs_and_prunes_columns(
    spark, sample_dir, set_conf, stored_plans
):
    set_conf("spark.sql.maxMetadataStringLength", 1_000)
    plan = physical_plan(build_feature_table(read_feeds(spark, sample_dir))) + "".join(
        stored_plans
    )
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|Window", plan)
    assert "received_at" not in plan


def test_scoring_packs_passthrough_columns_before_sorting(spark):
    column_exprs = (
        "string(id) AS `gate.name`",
        "id AS row_id",
        "id / 9 AS pax_load_factor",
    )
    features = spark.range(9).selectExpr(
        *column_exprs, "date_add(DATE '2024-01-01', int(id % 2)) AS day"
    )
    scored = score_materialized_features(features)
    assert scored.columns[:4] == features.columns
    assert sorted(row[:4] for row in scored.collect()) == features.collect()
    final_plan = physical_plan(scored).partition("== Initial Plan ==")[0]
    assert (
        "gate.name"
        not in final_plan[final_plan.index("Window") : final_plan.rindex("Window")]
    )


def test_scan_groups_distributes_skewed_group_across_tasks(spark, set_conf):
    spread_over_many_tasks(set_conf)
    scanned = scan_groups(
        make_skewed_rows(spark), ["key"], [col("id")], {"n": RunningTotal(lit(1))}
    )
    assert largest_task_share(scanned) < 0.1


def test_salted_lookup_distributes_skewed_key_across_tasks(spark, set_conf):
    spread_over_many_tasks(set_conf)
    df = make_skewed_rows(spark)
    joined = salted_lookup(
        df, df.groupBy("key").count(), ["key"], find_skewed_groups(df, ["key"])
    )
    assert largest_task_share(joined) < 0.15


def test_aqe_skew_join_splits_skewed_flight_key(spark, set_conf):
    spread_over_many_tasks(set_conf)
    set_conf("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    flights = make_skewed_rows(spark).withColumns(dict.fromkeys(FLIGHT_KEY, col("key")))
    totals = sum_per_flight(flights.withColumn("total_pax", lit(1.0)))
    master = join_flight_totals(flights.withColumn("noise", rand(1)), totals)
    assert "skew=true" in physical_plan(master)


def test_flight_master_distributes_skewed_flight_key_across_tasks(spark, set_conf):
    spread_over_many_tasks(set_conf)
    set_conf("spark.sql.adaptive.skewJoin.enabled", False)
    master = build_flight_master(
        Feeds(make_skewed_feed(spark), make_skewed_feed(spark))
    ).select("total_pax")
    assert largest_task_share(master) < 0.15
    assert dict(master.groupBy("total_pax").count().collect()) == {
        1: ROWS / 2,
        ROWS / 2: ROWS / 2,
    }


def test_broadcast_threshold_uses_bytes_not_row_count(spark, set_conf):
    set_conf(BROADCAST_BYTES_SETTING, 10_000)
    assert fits_broadcast(spark.range(1_000)) and fits_broadcast(spark.range(0))
    assert not fits_broadcast(spark.range(2).selectExpr("repeat('x', 6000) AS tag"))


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark, set_conf):
    set_conf(BROADCAST_BYTES_SETTING, 10_000)
    df = spark.range(ROWS).selectExpr("id", "string(nullif(id, 0)) AS key")
    filtered = bloom_prefilter(df, df.where("id % 50 = 0"), ["key"])
    assert filtered.where("id % 50 = 0").count() == ROWS / 50
    assert filtered.count() < ROWS / 20
    assert bloom_prefilter(df, df, ["key"]).count() == ROWS


def test_seat_blocks_and_duplicate_flights_are_limited_before_shuffle(
    spark, sample_dir
):
    plan = physical_plan(
        build_passenger_links(*read_tables(spark, sample_dir, "flights", "bookings"))
    )
    assert re.search(r"WindowGroupLimit \[record_locator.*9, Partial", plan)
    assert re.search(r"WindowGroupLimit \[company_id.*1, Partial", plan)


def test_flight_master_scans_bookings_once(spark, sample_dir, set_conf, stored_plans):
    set_conf("spark.sql.maxMetadataStringLength", 1_000)
    plan = physical_plan(build_flight_master(read_feeds(spark, sample_dir))) + "".join(
        stored_plans
    )
    assert plan.count("bookings.parquet") == 1


def test_large_feeds_are_shuffled_once_with_unchanged_totals(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    column_exprs = dict.fromkeys(FLIGHT_KEY, "'X'") | {
        FLIGHT_NUMBER: "IF(row_id % 3 = 0, '00', '') || nullif(row_id div 8 % 40, 0)",
        DATE: "IF(row_id div 8 % 7 = 0, 'TBD', '2024-01-01')",
        ORIGIN: "IF(row_id % 8 = 0, NULL, 'HUB')",
        "record_locator": "string(IF(row_id < 99, NULL, greatest(row_id div 8 * 8 + 2, row_id)))",
    }
    feed = make_skewed_feed(spark).withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    )
    feeds = Feeds(feed, feed, feed, feed.where("row_id % 5 = 0"))
    expected = set(flight_totals(feeds).collect())
    set_conf(TASK_ROWS_SETTING, 10_000)
    with stages_during(spark) as stages:
        assert set(flight_totals(feeds).collect()) == expected
    feed_row_count = 2 * ROWS + ROWS / 5
    assert sum(stage.shuffled for stage in stages) < 1.05 * feed_row_count


def test_flight_totals_distributes_skewed_flight_across_tasks(spark, set_conf):
    spread_over_many_tasks(set_conf)
    unique_id_columns = dict.fromkeys(
        ["record_locator", "bag_tag_unique_number"], F.expr("string(row_id)")
    )
    feed = make_skewed_feed(spark).withColumns(unique_id_columns)
    with stages_during(spark) as stages:
        totals = (
            flight_totals(Feeds(feed, feed, feed, feed))
            .where(f"{ORIGIN} = '-1'")
            .first()
        )
    assert totals.pnr_count == totals.ssr_total == totals.total_bags == ROWS / 2
    assert max(stage.most_received_by_a_task for stage in stages) < 0.15 * ROWS


def test_remark_join_distributes_skewed_leg_across_tasks(spark, set_conf):
    spread_over_many_tasks(set_conf)
    assert (
        largest_task_share(
            join_legs_to_remarks(make_skewed_feed(spark), make_skewed_feed(spark))
        )
        < 0.15
    )


def test_orphan_check_distributes_skewed_key_across_tasks(spark, set_conf):
    spread_over_many_tasks(set_conf)
    feeds = Feeds(
        make_skewed_feed(spark).where("row_id = 1"), *[make_skewed_feed(spark)] * 3
    )
    check, result = next(iter(quality.run_integrity_checks(feeds).items()))
    assert largest_task_share(quality.failed_rows(feeds, check, result)) < 0.15


def test_large_file_loads_across_tasks_into_fixed_bucket_count(spark, set_conf):
    spread_over_many_tasks(set_conf)
    lines = make_skewed_rows(spark).selectExpr(
        "key AS file_id",
        "IF(key < 0, id + 1, 1) AS line_no",
        f"'{','.join(FLIGHT_KEY)},\"' AS line_text",
    )
    well_formed_lines = lines.withColumn("line_text", concat("line_text", lit('"')))
    assert (
        largest_task_share(deliveries.inspect_lines(well_formed_lines).select("status"))
        < 0.15
    )
    store = open_store(spark)
    deliveries.load_deliveries(lines, store)
    assert len(store.paths(deliveries.QUARANTINED_LINES)) == deliveries.FILE_BUCKETS


def test_oversale_alerts_distribute_skewed_flight_across_tasks(
    spark, set_conf, tmp_path
):
    spread_over_many_tasks(set_conf)
    feed = make_skewed_feed(spark)
    store = open_store(spark)
    feed.write.parquet(str(tmp_path / "inbox"))
    booking_stream = read_parquet_stream(spark, str(tmp_path / "inbox"), feed.schema)
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    set_conf("spark.sql.files.maxPartitionBytes", "1m")
    with stages_during(spark) as stages:
        start_oversale_alerts(feed, booking_stream, store).awaitTermination()
    assert max(stage.most_received_by_a_task for stage in stages) < 0.15 * ROWS
    assert oversale_alerts(store).select("pax_at_alert", "final_pax").collect() == [
        (2, ROWS / 2)
    ]


def test_replay_avoids_cross_join_of_remark_times_and_routes(spark):
    # A seat block with 30,000 remark times on 30,000 routes would fan out to 900 million rows.
    seat_block = make_skewed_feed(spark).where("record_locator = '-1'")
    departure_columns = {
        ORIGIN: seat_block.row_id.cast("string"),
        SCHEDULED_DEPARTURE: seat_block.received_at,
    }
    routes = seat_block.withColumns(departure_columns)
    bookings = routes.withColumn("received_at", F.expr("TIMESTAMP_NTZ '2023-01-01'"))
    early_scores = scores_before_departure(
        Feeds(routes, bookings, seat_block, seat_block)
    )
    expected = F.expr("greatest(0, floor((row_id - 3600) / 2) + 1)")
    assert (
        early_scores.agg(count_if(col("early_ssr") == expected)).first()[0] == ROWS / 2
    )


def test_replay_does_not_shuffle_early_bookings_without_remarks(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "2k")
    constant_flight_key = dict.fromkeys(set(FLIGHT_KEY) - {DATE}, lit("1"))
    departure = {SCHEDULED_DEPARTURE: lit("2024-01-01 23:00")}
    bookings = make_skewed_feed(spark).withColumns(constant_flight_key | departure)
    single_row = bookings.where("row_id = 1")
    with stages_during(spark) as stages:
        (flight,) = scores_before_departure(
            Feeds(single_row, bookings, single_row, single_row)
        ).collect()
    assert (flight.early_pax, flight.early_bags, flight.early_ssr) == (ROWS, 1, 1)
    assert sum(stage.shuffled for stage in stages) < ROWS / 20


def test_large_incremental_load_does_not_shuffle_history(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf(BROADCAST_BYTES_SETTING, 20_000)
    history = make_skewed_feed(spark).where("row_id % 2 = 1")
    store = open_store(spark)
    batch = history.where("row_id < 2000")
    store_flights(store, history)
    apply_load(store, "history", history, history, history)
    with stages_during(spark) as stages:
        apply_load(store, "again", batch, batch, batch)
    assert sum(stage.shuffled for stage in stages) < ROWS / 3
    totals = read_flight_master(store).groupBy(
        "total_pax", "pnr_count", "ssr_total", "total_bags"
    )
    assert sorted(totals.count().collect()) == [
        (1, 1, 1, 1, 29_000),
        (2, 1, 2, 1, 1_000),
    ]


def test_load_scans_bookings_and_bags_three_times_and_remarks_once(spark):
    batch = make_skewed_feed(spark).where("row_id % 2 = 0")
    store = open_store(spark)
    apply_load(store, "history", batch, batch, batch)
    with stages_during(spark) as stages:
        apply_load(store, "again", batch, batch, batch)
    assert sum(stage.read for stage in stages) < 7.1 * ROWS
