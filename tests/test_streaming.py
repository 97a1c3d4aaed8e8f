"""Tests that streaming jobs match batch results on out-of-order input and recover on restart."""

from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, expr, isnull, lit

from rampwise.schema import BAG_TAG, FLIGHT_KEY, RECEIVED_AT, STREAM_SCHEMAS
from rampwise.session import BROADCAST_BYTES_SETTING
from rampwise.sources.store import Store
from rampwise.sources.tables import read_table
from rampwise.streaming import bags, boards, bookings
from rampwise.streaming.sink import read_parquet_stream, start_sink
from tests.support import assert_matches, assert_same_rows, run_named_sql, stages_during

FLIGHT_KEY_SQL = ", ".join(FLIGHT_KEY)
FLIGHT_KEY_VALUES = dict(zip(FLIGHT_KEY, ["XX", "1", "2024-03-10", "HUB", "AAA"]))


class StreamingJobHarness:
    """Writes input files for a streaming job and restarts the job after each delivery."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder

    @property
    def store(self) -> Store:
        return Store(self.spark, str(self.folder / "store"))

    def deliver(self, start, **feeds) -> None:
        for name, data in feeds.items():
            if isinstance(data, list):
                data = self.spark.createDataFrame(data, STREAM_SCHEMAS[name])
            data.write.parquet(str(self.folder / name), "append")
        self.resume(start, *feeds)

    def resume(self, start, *feed_names: str) -> None:
        streams = (
            read_parquet_stream(
                self.spark, f"{self.folder}/{name}", STREAM_SCHEMAS[name]
            )
            for name in feed_names
        )
        start(*streams, self.store).awaitTermination()

    def deliver_shuffled(self, start, data_dir: str, *feed_names: str) -> Store:
        tables = {name: read_table(self.spark, data_dir, name) for name in feed_names}
        splits = {name: df.randomSplit([1.0, 1.0], 7) for name, df in tables.items()}
        for split_index in range(2):
            self.deliver(
                start, **{name: splits[name][split_index] for name in feed_names}
            )
        return self.store

    def forget_last_batch(self) -> None:
        """Simulate a crash between the store commit and Spark's checkpoint commit."""
        (commit_log_dir,) = self.folder.glob("store/_streams/*/commits")
        last_batch_id = max(commit_log_dir.glob("[0-9]*")).name
        for filename in (last_batch_id, f".{last_batch_id}.crc"):
            (commit_log_dir / filename).unlink()


@pytest.fixture
def inbox(spark, tmp_path) -> StreamingJobHarness:
    return StreamingJobHarness(spark, tmp_path)


def timestamp_at(minutes: int) -> datetime:
    return datetime(2024, 3, 10, 2) + timedelta(minutes=minutes)


def test_sink_applies_each_batch_exactly_once_across_failures(inbox):
    def start(stream, store, fail=False):
        def count_rows(commit, batch):
            commit.set_mark("rows", commit.mark("rows", 0) + batch.count())
            if fail:
                raise InterruptedError("stopped inside the batch")

        return start_sink(stream, store, "counter", count_rows)

    inbox.deliver(start, bags=[FLIGHT_KEY_VALUES] * 2)
    with pytest.raises(StreamingQueryException, match="stopped inside the batch"):
        inbox.deliver(partial(start, fail=True), bags=[FLIGHT_KEY_VALUES] * 3)
    assert inbox.store.mark("rows") == 2
    inbox.resume(start, "bags")
    inbox.forget_last_batch()
    inbox.deliver(start, bags=[FLIGHT_KEY_VALUES] * 4)
    assert inbox.store.mark("rows") == 9


def test_remark_match(inbox, odd_dir):
    store = inbox.deliver_shuffled(
        bookings.start_remark_match, odd_dir, "bookings", "remarks"
    )
    flights_with_requests = run_named_sql(odd_dir, "ssr_rollup").filter("ssr_total > 0")
    expected = flights_with_requests.project("*, ssr_total > 10 AS high_ssr")
    assert_matches(bookings.read_request_counts(store), expected)


def test_late_bookings_update_and_retract_oversale_alert(spark, inbox):
    flights = spark.createDataFrame(
        [
            FLIGHT_KEY_VALUES | {"row_id": 1, "total_seats": "99"},
            FLIGHT_KEY_VALUES | {"row_id": 2, "total_seats": "5"},
        ]
    )

    def deliver_and_collect_alerts(*sales: tuple[int, int]) -> list[tuple]:
        rows = [
            FLIGHT_KEY_VALUES
            | {RECEIVED_AT: timestamp_at(minute), "total_pax": str(pax)}
            for minute, pax in sales
        ]
        inbox.deliver(partial(bookings.start_oversale_alerts, flights), bookings=rows)
        return bookings.oversale_alerts(inbox.store).drop(*FLIGHT_KEY).collect()

    assert deliver_and_collect_alerts((10, 9), (10, -4), (20, 1), (30, -3)) == [
        (5, timestamp_at(20), 6, 3)
    ]
    assert deliver_and_collect_alerts((5, 2)) == [(5, timestamp_at(10), 7, 5)]
    assert deliver_and_collect_alerts((0, -3)) == []


def test_bag_dedup(spark, inbox, odd_dir):
    store = inbox.deliver_shuffled(bags.start_bag_dedup, odd_dir, "bags")
    source_bags = run_named_sql(odd_dir, "transfer_bag_flags")
    aggregates_sql = (
        "count(*), min(received_at), max(received_at), bool_or(is_transfer)"
    )
    tagged = source_bags.filter(f"{BAG_TAG} IS NOT NULL").aggregate(
        f"{FLIGHT_KEY_SQL}, {BAG_TAG}, {aggregates_sql}"
    )
    assert_same_rows(bags.tagged_bags(store).collect(), tagged.fetchall())
    untagged = read_table(spark, odd_dir, "bags").filter(isnull(BAG_TAG))
    quarantined = store.read(bags.UNTAGGED_BAGS).drop("received_on")
    assert_same_rows(quarantined.collect(), untagged.collect())


def test_bag_windows_include_late_rows_and_preserve_state_across_restart(inbox):
    def deliver_bags(*events: tuple[int, str]) -> None:
        rows = [
            FLIGHT_KEY_VALUES
            | {RECEIVED_AT: timestamp_at(minute), "bag_type": bag_type}
            for minute, bag_type in events
        ]
        inbox.deliver(bags.start_bag_windows, bags=rows)

    deliver_bags((30, "Origin"), (44, "Origin"), (44, "Origin"), (90_000, "Origin"))
    inbox.forget_last_batch()
    deliver_bags((29, "Transfer"))
    windows = (
        bags.bag_windows(inbox.store).orderBy("window_start").drop("origin").collect()
    )
    assert len(windows) == 9
    assert windows[:5] == [
        (timestamp_at(-30), timestamp_at(30), 1, 1, True),
        *(
            (timestamp_at(start), timestamp_at(start + 60), 4, 1, False)
            for start in (-15, 0, 15)
        ),
        (timestamp_at(30), timestamp_at(90), 3, 0, False),
    ]


def test_delay_board(spark, inbox, odd_dir):
    start = partial(boards.start_delay_board, read_table(spark, odd_dir, "flights"))
    board = inbox.deliver_shuffled(start, odd_dir, "flight_updates").read(
        boards.DELAY_BOARD
    )
    delay_sql = "epoch(actual_departure_datetime_local - scheduled_departure_datetime_local) / 60"
    expected = run_named_sql(odd_dir, "upsert_flight_updates").aggregate(
        f"""scheduled_departure_date_local, scheduled_departure_station_code,
            count(*), count(update_id), avg({delay_sql}), 100 * avg(({delay_sql} > 0)::INTEGER)"""
    )
    assert_same_rows(board.collect(), expected.fetchall())


@pytest.mark.parametrize(
    "job", ["bag_dedup", "booking_rollup", "remark_match", "oversale_alerts"]
)
def test_small_batch_does_not_shuffle_or_rewrite_history(spark, inbox, set_conf, job):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    feed_names = {"bag_dedup": ["bags"], "remark_match": ["bookings", "remarks"]}.get(
        job, ["bookings"]
    )

    def make_rows(num_rows: int):
        """Generate rows for a single day, with four rows per flight."""
        column_exprs = {name: lit(value) for name, value in FLIGHT_KEY_VALUES.items()}
        column_exprs |= {
            "flight_number": expr("string(id div 4)"),
            RECEIVED_AT: lit(timestamp_at(0)),
        }
        column_exprs |= dict.fromkeys(["record_locator", BAG_TAG, "row_id"], col("id"))
        return spark.range(num_rows).withColumns(column_exprs)

    def make_feeds(num_rows: int) -> dict:
        df = make_rows(num_rows)

        def build_cast_expr(field) -> str:
            value = field.name if field.name in df.columns else 1
            return f"CAST({value} AS {field.dataType.simpleString()}) AS {field.name}"

        return {
            feed: df.selectExpr(
                *(build_cast_expr(field) for field in STREAM_SCHEMAS[feed])
            )
            for feed in feed_names
        }

    start = getattr(bags if job == "bag_dedup" else bookings, f"start_{job}")
    if job == "oversale_alerts":
        start = partial(start, make_rows(20_000).withColumn("total_seats", lit("3")))
    inbox.deliver(start, **make_feeds(20_000))
    with stages_during(spark) as stages:
        inbox.deliver(start, **make_feeds(10))
    assert 0 < sum(stage.written + stage.shuffled for stage in stages) < 300


def test_booking_rollup_uses_no_stateful_operators(inbox):
    def deliver_and_collect_totals(*locators: str | None) -> list:
        rows = [
            FLIGHT_KEY_VALUES
            | {"record_locator": locator, RECEIVED_AT: timestamp_at(0)}
            for locator in locators
        ]
        inbox.deliver(start, bookings=rows)
        return (
            bookings.booking_rollup(inbox.store)
            .select("total_pax", "pnr_count")
            .collect()
        )

    def start(stream, store):
        queries.append(bookings.start_booking_rollup(stream, store))
        return queries[-1]

    queries = []
    assert deliver_and_collect_totals("A", "A", "B", None) == [(4, 2)]
    inbox.forget_last_batch()
    assert deliver_and_collect_totals("B", "C", None) == [(7, 3)]
    assert not any(query.lastProgress["stateOperators"] for query in queries)


def test_booking_rollup_rejects_stored_totals_without_legs(spark, inbox):
    with inbox.store.commit() as commit:
        commit.write(bookings.BOOKING_TOTALS, spark.range(1))
    with pytest.raises(ValueError, match="without their legs"):
        inbox.deliver(bookings.start_booking_rollup, bookings=[FLIGHT_KEY_VALUES])


def test_remarks_above_broadcast_threshold_do_not_shuffle_stored_legs(
    spark, inbox, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf(BROADCAST_BYTES_SETTING, 10_000)
    legs = [
        FLIGHT_KEY_VALUES | {"record_locator": str(n), RECEIVED_AT: timestamp_at(0)}
        for n in range(20_000)
    ]
    remarks = [leg | {"special_service_request": "WCHR"} for leg in legs[:500]]
    inbox.deliver(bookings.start_remark_match, bookings=legs, remarks=[])
    with stages_during(spark) as stages:
        inbox.deliver(bookings.start_remark_match, bookings=[], remarks=remarks)
    assert sum(stage.shuffled for stage in stages) < 5_000
    assert bookings.read_request_counts(inbox.store).select("ssr_total").collect() == [
        (500,)
    ]
