"""Query tests on synthetic tables that are small enough to verify by hand.

Expected rows are hard-coded, so they are independent of how the SQL interprets each business rule.
"""

from datetime import date, datetime, timedelta
from math import sqrt
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from rampwise import schema
from rampwise.plans.catalog import get_named_queries
from tests.support import assert_same_rows

QUERIES = get_named_queries()
FLIGHT_DATE = date(2024, 3, 1)


def at(minutes: float) -> datetime:
    return datetime(2024, 3, 1) + timedelta(minutes=minutes)


def flight(
    number: int, route: str = "HUB AAA", times: tuple = (), day: int = 0, **cells
) -> dict:
    """Build a flight row.

    `times` holds minute offsets for the scheduled departure and arrival, then the actual ones.
    """
    key = dict(
        zip(
            schema.FLIGHT_KEY,
            ["XX", number, FLIGHT_DATE + timedelta(day), *route.split()],
        )
    )
    fields = key | dict(zip(schema.FLIGHT_TIMES, map(at, times))) | cells
    return {name: str(value) for name, value in fields.items()} | {"row_id": number}


def make_booking(
    leg: dict, locator: str, pax: int = 1, received: float = -9000
) -> dict:
    return leg | {
        schema.LOCATOR: locator,
        "total_pax": str(pax),
        "received_at": at(received),
    }


def make_bag(
    leg: dict, tag: str, bag_type: str | None = "Transfer", received: float = -9000
) -> dict:
    return leg | {
        schema.BAG_TAG: tag,
        "bag_type": bag_type,
        "received_at": at(received),
    }


def remark(leg: dict, locator: str, text: str, received: float = -9000) -> dict:
    return make_booking(leg, locator, received=received) | {schema.REQUEST_TEXT: text}


def make_turnaround_fields(ground_minutes: int, minimum_turn_minutes: int) -> dict:
    return {
        schema.GROUND_TIME: ground_minutes,
        schema.MINIMUM_TURN: minimum_turn_minutes,
    }


def write_tables(folder: Path, **tables: list[dict]) -> str:
    arrow_schemas = {
        name: to_arrow_schema(fields) for name, fields in schema.STREAM_SCHEMAS.items()
    }
    arrow_schemas["partner_bookings"] = arrow_schemas["bookings"]
    arrow_schemas["flights"] = pa.schema(
        {"row_id": pa.int64()} | dict.fromkeys(schema.FLIGHT_COLUMNS, pa.string())
    )
    for name in arrow_schemas.keys() | tables.keys():
        table = pa.Table.from_pylist(tables.get(name, []), arrow_schemas.get(name))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that runs a query on the given tables and checks the selected columns."""

    def assert_query_result(
        query: str, columns: str, expected_rows: list[tuple], **tables: list[dict]
    ) -> None:
        result = QUERIES[query](spark, write_tables(tmp_path, **tables))
        assert_same_rows(result.select(columns.split()).collect(), expected_rows)

    return assert_query_result


def test_aircraft_legs_link_when_gap_is_0_to_1440_minutes(expect):
    legs = [
        flight(1, "A B", (0, 60, 0, 75)),
        flight(2, "B C", (60, 120, 90, 125)),
        flight(3, "C D", (1560, 1600)),
        flight(4, "D E", (3041, 3100)),
        flight(5, "E F", (3099, 3200)),
        flight(6, "G H", (3300, 3400)),
        flight(7, "H A", (3500, 3600)),
    ]
    expect(
        "aircraft_knock_on",
        "row_id inbound_row_id inbound_arrival_delay departure_delay knock_on_minutes",
        [(2, 1, 15.0, 30.0, 55.0), (3, 2, 5.0, None, 0.0), (7, 6, None, None, None)],
        flights=[
            leg | {"tail_number": "N1", schema.MINIMUM_TURN: "40"} for leg in legs
        ],
    )


def test_connections_include_eight_leg_bookings_and_exclude_nine_leg_seat_blocks(
    expect,
):
    legs = [flight(1, "A B", (0, 60, 0, 60)), flight(2, "B C", (60, 120, 89, 1530))]
    legs += [flight(3, "C D", (1560, 1600, 1560, 1600)), flight(4, "D E", (3041, 3100))]
    unmatched_legs = [flight(number) for number in range(5, 10)]
    expect(
        "passenger_connections",
        "inbound_row_id outbound_row_id bookings passengers scheduled_minutes "
        "actual_minutes at_risk",
        [(1, 2, 1, 2.0, 0.0, 29.0, True), (2, 3, 1, 3.0, 1440.0, 30.0, False)],
        flights=legs,
        bookings=[
            make_booking(leg, "EIGHT", leg["row_id"])
            for leg in legs + unmatched_legs[1:]
        ]
        + [make_booking(leg, "NINE") for leg in legs + unmatched_legs],
    )


def test_transfer_bag_feeder_is_latest_arrival_within_24_hours(expect):
    outbound = flight(9, "HUB Z", (2000, 2100))
    feeders = {
        gap: flight(gap, "A HUB", (0, 2000 - gap))
        for gap in (-1, 0, 44, 45, 1440, 1441)
    }
    bags = [make_bag(leg, f"T{gap}", "Origin") for gap, leg in feeders.items()]
    bags += [make_bag(outbound, f"T{gap}") for gap in feeders] * 2 + [
        make_bag(feeders[1440], "T44", None)
    ]
    expect(
        "transfer_bag_feeders",
        "row_id transfer_tags traced_tags feeder_flights tightest_minutes rush_tags",
        [(9, 6, 4, 4, 0.0, 2)],
        flights=[outbound, *feeders.values()],
        bags=bags,
    )


def test_back_to_back_turns_do_not_overlap(expect):
    ends_and_durations = [(20, 30), (50, 30), (79, 29.5), (60, 0), (70, 1441)]
    expect(
        "peak_concurrent_turns",
        "origin day turns peak_turns peak_at",
        [("HUB", FLIGHT_DATE, 3, 2, at(49))],
        flights=[
            flight(end, times=(end,), **make_turnaround_fields(0, duration))
            for end, duration in ends_and_durations
        ],
    )


def test_predeparture_cutoff_is_inclusive(expect):
    leg = flight(1, times=(600,))
    after_cutoff = 540.01
    expect(
        "scores_before_departure",
        "row_id early_pax early_bags early_ssr",
        [(1, 2.0, 1, 3), (2, 7.0, 2, 5), (3, 0.0, 0, 0)],
        flights=[
            leg,
            flight(1, times=(601,)) | {"row_id": 2},
            flight(1) | {"row_id": 3},
        ],
        bookings=[
            make_booking(leg, "P", 2, 540),
            make_booking(leg, "Q", 5, after_cutoff),
        ],
        bags=[
            make_bag(leg, "T", received=540),
            make_bag(leg, "U", received=after_cutoff),
        ],
        remarks=[
            remark(leg, "Q", "WCHR"),
            *(remark(leg, "P", "WCHR", minute) for minute in (1, 2, 540, after_cutoff)),
        ],
    )


def test_upsert_after_delete_creates_new_version(expect):
    changes = [
        (1, 10, "delete", 0),
        (2, 20, "upsert", 120),
        (3, 20, "upsert", 130),
        (4, 30, "?", 0),
    ]
    updates = [
        flight(1, total_seats=seats)
        | {"update_id": update_id, "updated_at": at(minute), "change_type": change_type}
        for update_id, minute, change_type, seats in changes * 2
    ]
    expect(
        "flight_version_history",
        "version_no update_id valid_from valid_to is_current total_seats",
        [
            (1, None, None, at(10), False, 100.0),
            (2, 2, at(20), at(20), False, 120.0),
            (3, 3, at(20), None, True, 130.0),
        ],
        flights=[flight(1, total_seats=100)],
        flight_updates=updates,
    )


def test_rolling_window_covers_current_and_six_preceding_days(expect):
    # A flight scores 0 if it is the only one that day, or 0.25 if a second flight has more slack.
    flights = [
        flight(day, day=day, **make_turnaround_fields(0, 40)) for day in (0, 6, 7, 14)
    ]
    expect(
        "destination_rolling_trend",
        "destination day flights_7d avg_difficulty_7d prior_avg_difficulty trend",
        [
            ("AAA", FLIGHT_DATE, 1, 0.25, None, None),
            ("AAA", date(2024, 3, 7), 2, 0.125, None, None),
            ("AAA", date(2024, 3, 8), 2, 0.0, 0.25, -0.25),
            ("AAA", date(2024, 3, 15), 1, 0.0, 0.0, 0.0),
            ("BBB", FLIGHT_DATE, 1, 0.125, None, None),
        ],
        flights=[*flights, flight(99, "HUB BBB", **make_turnaround_fields(90, 40))],
    )


def test_ground_time_slack_absorbs_propagated_schedule_shift(expect, either_plan):
    # Turns need 40 minutes. The gaps are 30, 25, 60, 100 and 39; the last flight is not linked.
    times = [
        (0, 100),
        (130, 200),
        (225, 300),
        (360, 400),
        (500, 600),
        (639, 700),
        (9000, 9100),
    ]
    shared_fields = {"tail_number": "N1", **make_turnaround_fields(0, 30)}
    legs = [
        flight(n, "HUB HUB", leg_times, **shared_fields)
        for n, leg_times in enumerate(times, 1)
    ]
    outbound_flights = [
        flight(n, "HUB Z", (200 + gap, 900))
        for n, gap in ((11, 29), (12, 39), (13, 40))
    ]
    expect(
        "turn_buffer_plan",
        "row_id inbound_row_id gap_minutes shift_minutes "
        "endangered_connections endangered_passengers",
        [
            (1, None, None, 0.0, 0, 0.0),
            (2, 1, 30.0, 10.0, 1, 12.0),
            (3, 2, 25.0, 25.0, 0, 0.0),
            (4, 3, 60.0, 5.0, 0, 0.0),
            (5, 4, 100.0, 0.0, 0, 0.0),
            (6, 5, 39.0, 1.0, 0, 0.0),
            (7, None, None, 0.0, 0, 0.0),
        ],
        flights=legs + outbound_flights,
        bookings=[
            make_booking(leg, f"P{outbound['row_id']}", outbound["row_id"])
            for outbound in outbound_flights
            for leg in (legs[1], outbound)
        ],
    )


def test_drift_baseline_is_previous_seven_days(spark, tmp_path):
    neg_slack_by_day = {0: range(10), 7: range(8, 18), 15: range(1)}
    flights = [
        flight(100 * day + n, day=day, **make_turnaround_fields(0, n))
        for day in neg_slack_by_day
        for n in neg_slack_by_day[day]
    ]
    drift = QUERIES["feature_drift_monitor"](
        spark, write_tables(tmp_path, flights=flights)
    )
    assert_same_rows(
        drift.where("feature = 'neg_slack_minutes'").drop("day", "feature").collect(),
        [
            (10, 0, None, None, False),
            (10, 10, 0.8, 1.63 * sqrt(0.2), True),
            (1, 0, None, None, False),
        ],
    )


def test_bootstrap_resamples_whole_days(spark, tmp_path):
    # Destinations A to E score 1/6 on the first day, G scores 1/4 on the second, and F scores 1/24
    # and 1/8. Half of the resamples contain both days; in those, G displaces E from the top five.
    flights = [
        flight(
            n,
            f"HUB {destination}",
            **make_turnaround_fields(0, 9 * (destination < "F")),
        )
        for n, destination in enumerate("ABCDEF")
    ]
    flights += [
        flight(7, "HUB F", day=1),
        flight(8, "HUB G", day=1, **make_turnaround_fields(0, 9)),
    ]
    result = QUERIES["destination_rank_confidence"](
        spark, write_tables(tmp_path, flights=flights)
    )
    rows = sorted(result.collect())
    assert [row.top_five_chance for row in rows] == pytest.approx(
        [0.75] * 4 + [0.25, 0.25, 0.75], abs=0.04
    )
    assert [row.std_error for row in rows] == pytest.approx(
        [0] * 5 + [1 / 24 / sqrt(2), 0], abs=0.001
    )
    assert rows[5][:4] == ("F", 2, 2, pytest.approx(1 / 12))


# Three flights on one day. Their percentile ranks for slack, transfers, special needs and load,
# in units of 1/3, are (3, 3, 3, 2), (2, 1.5, 1.5, 3) and (1, 1.5, 1.5, 1).
DIFFICULT_FLIGHT = flight(
    1, "HUB AAA", (480, 540, 510, 560), total_seats=10, **make_turnaround_fields(40, 40)
)
MEDIUM_FLIGHT = flight(
    2, "HUB AAA", (540, 600, 540, 590), total_seats=10, **make_turnaround_fields(50, 40)
)
EASY_FLIGHT = flight(
    3, "OUT BBB", (480, 540, 490), total_seats=10, **make_turnaround_fields(60, 40)
)
EXPECTED_SCORES = (2.5 / 3, 1.775 / 3, 1.125 / 3)
SAMPLE_DAY_TABLES = {
    "flights": [
        DIFFICULT_FLIGHT | {schema.ACTUAL_GROUND_TIME: "70"},
        MEDIUM_FLIGHT | {schema.ACTUAL_GROUND_TIME: "35"},
        EASY_FLIGHT,
    ],
    "bookings": [
        make_booking(DIFFICULT_FLIGHT, "P", 4),
        make_booking(DIFFICULT_FLIGHT, "P", 4, received=0),
        make_booking(MEDIUM_FLIGHT, "P", 10),
    ],
    "partner_bookings": [
        make_booking(DIFFICULT_FLIGHT, "P", 2),
        make_booking(MEDIUM_FLIGHT, "Q", 1),
    ],
    "bags": [
        make_bag(DIFFICULT_FLIGHT, "T"),
        make_bag(DIFFICULT_FLIGHT, "T"),
        make_bag(DIFFICULT_FLIGHT, "T", " TRANSFER\t"),
        make_bag(MEDIUM_FLIGHT, "U", None),
    ],
    "remarks": [
        remark(DIFFICULT_FLIGHT, "P", "WCHR UMNR"),
        remark(DIFFICULT_FLIGHT, "P", "none"),
        remark(EASY_FLIGHT, "Z", "DEAF"),
    ],
    "score_weights": [
        {
            "profile_name": "reversed",
            "term_no": 1,
            "feature": "slack_minutes",
            "weight": 3.0,
        },
        {
            "profile_name": "arrivals",
            "term_no": 1,
            "feature": "arrival_delay_minutes",
            "weight": 1.0,
        },
        {"profile_name": "arrivals", "term_no": 2, "feature": "unknown", "weight": 5.0},
    ],
}
SAMPLE_DAY_EXPECTED_RESULTS = {
    "daily_class_cutoffs": (
        "flights, easy_cut, difficult_cut, easy_flights, medium_flights, difficult_flights",
        [
            (
                3,
                (EXPECTED_SCORES[1] + EXPECTED_SCORES[2]) / 2,
                (EXPECTED_SCORES[0] + EXPECTED_SCORES[1]) / 2,
                1,
                1,
                1,
            )
        ],
    ),
    "flight_main_driver": (
        "row_id, slack_part, transfer_part, special_needs_part, load_part, "
        "main_driver, main_driver_share",
        [(1, 0.25, 0.25, 0.2, 0.4 / 3, "neg_slack_minutes", 0.3)],
    ),
    "station_day_scores": (
        "row_id, station_flights, difficulty_score, station_rank, difficulty_class",
        [
            (1, 2, 0.8, 1, "Difficult"),
            (2, 2, 0.55, 2, "Easy"),
            (3, 1, 0.0, 1, "Difficult"),
        ],
    ),
    "profile_scores": (
        "profile_name, row_id, difficulty_score, daily_rank, difficulty_class",
        [
            ("reversed", 1, 1.0, 3, "Easy"),
            ("reversed", 2, 2.0, 2, "Medium"),
            ("reversed", 3, 3.0, 1, "Difficult"),
            ("arrivals", 1, 1.0, 1, "Difficult"),
            ("arrivals", 2, 0.5, 2, "Easy"),
            ("arrivals", 3, None, None, None),
        ],
    ),
    "weight_sensitivity": (
        "profile_name, base_class, profile_class, max_abs_rank_shift, kept_in_top_list",
        [
            ("reversed", "Difficult", "Easy", 2, 1),
            ("reversed", "Medium", "Medium", 0, 1),
            ("reversed", "Easy", "Difficult", 2, 1),
            ("arrivals", "Difficult", "Difficult", 0, 1),
            ("arrivals", "Medium", "Easy", 0, 1),
            ("arrivals", "Easy", None, None, 0),
        ],
    ),
    "score_delay_validation": (
        "difficulty_class, p90_delay, pct_late, pct_of_all_late, avg_arrival_delay",
        [
            ("Difficult", 30.0, 100.0, 50.0, 20.0),
            ("Medium", 0.0, 0.0, 0.0, -10.0),
            ("Easy", 10.0, 100.0, 50.0, None),
        ],
    ),
    "daily_operations_summary": (
        "* EXCEPT (day)",
        [
            ("HUB", 2, 2, 15.0, 50.0, 2, 100.0, 1.5, 0.9),
            ("OUT", 1, 1, 10.0, 100.0, 0, 0.0, None, 0.0),
        ],
    ),
    "station_hour_workload": (
        "origin, sched_dep_hour, difficult_flights, total_pax, transfer_bags, ssr_umnr, is_peak",
        [
            ("HUB", 8, 1, 8.0, 3, 1, True),
            ("HUB", 9, 0, 10.0, 0, 0, False),
            ("OUT", 8, 0, 0.0, 0, 0, True),
        ],
    ),
    "operations_cube": (
        "origin, flights, destinations, total_pax, pct_difficult, avg_departure_delay",
        [
            ("HUB", 2, 1, 18.0, 50.0, 15.0),
            ("OUT", 1, 1, 0.0, 0.0, 10.0),
            (None, 3, 2, 18.0, 100 / 3, 40 / 3),
        ]
        * 4,
    ),
    "feature_correlations": (
        "n, pearson, spearman",
        [(3, 2 / sqrt(28 / 3), 0.5)],
        "variable_a = 'neg_slack_minutes' AND variable_b = 'departure_delay_minutes'",
    ),
    "standardize_features": (
        "scope, row_id, neg_slack_minutes_z",
        [("overall", 1, sqrt(1.5)), ("overall", 2, 0.0), ("overall", 3, -sqrt(1.5))]
        + [("destination", 1, 1.0), ("destination", 2, -1.0), ("destination", 3, 0.0)],
    ),
    "repeat_inflation": (
        "flight_number, extra_booking_rows, total_pax, total_pax_once, "
        "extra_bag_rows, transfer_bags_once",
        [("1", 1, 8.0, 4.0, 1, 2)],
    ),
    "bag_type_audit": (
        "*",
        [("HUB", "transfer", True, 3, 1, 75.0), ("HUB", None, False, 1, 1, 25.0)],
    ),
    "combined_feed_load": (
        "row_id, own_pax, partner_pax, pnr_count, combined_load_factor, oversold",
        [
            (1, 8.0, 2.0, 1, 1.0, False),
            (2, 10.0, 1.0, 2, 1.0, True),
            (3, 0.0, 0.0, 0, 0.0, False),
        ],
    ),
    "ssr_rollup_by_locator": (
        "flight_number, ssr_total, ssr_wheelchair, ssr_deaf",
        [("1", 1, 1, 0), ("2", 1, 1, 0)],
    ),
    "booking_leg_remarks": (
        "flight_number, special_service_request, is_request, is_umnr",
        [
            ("1", "WCHR UMNR", True, True),
            ("1", "none", False, False),
            ("2", None, False, False),
        ],
    ),
    "minimum_turn_review": (
        "origin, turns, punctual_turns, p10_ground_minutes, p50_excess_minutes, pct_below_minimum",
        [("HUB", 2, 1, 35.0, -5.0, 100.0)],
    ),
}


@pytest.mark.parametrize("query", SAMPLE_DAY_EXPECTED_RESULTS)
def test_query_returns_expected_rows_for_sample_day(spark, tmp_path, query):
    columns, expected_rows, *condition = SAMPLE_DAY_EXPECTED_RESULTS[query]
    result = QUERIES[query](spark, write_tables(tmp_path, **SAMPLE_DAY_TABLES)).where(
        *condition or ["true"]
    )
    assert_same_rows(result.selectExpr(columns.split(", ")).collect(), expected_rows)
