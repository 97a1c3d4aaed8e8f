"""Small tables with frequent edge cases: invalid values, nulls, duplicates, ties and hot keys.

All values are synthetic, and much of the text is deliberately malformed.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rampwise.schema import (
    DATE,
    FLIGHT_COLUMNS,
    FLIGHT_FIGURES,
    FLIGHT_KEY,
    FLIGHT_NUMBER,
    FLIGHT_TIMES,
)

# Twelve days spanning New York's spring DST transition, when clocks skip from 02:00 to 03:00.
FIRST_DAY = datetime(2024, 3, 3)
NUM_DAYS = 12
SKEWED_DAY = 7

STATIONS = ["HUB"] * 8 + ["AAA"] * 4 + ["BBB"] * 2
STATIONS += ["CCC", "hub", " AAA", "ÉÉÉ", "𝒜", "ｚ", "", None]
INVALID_NUMBERS = [None, "", "unk", "NaN", "1d", "12,5"]
INVALID_NUMBERS += ["-2", ".5", "5.", " 3 ", "2e1", "1e999", "٣", "4\n"]
INVALID_TIMES = [
    None,
    "",
    "TBD",
    "2024-02-30",
    "2024-3-4",
    "2024-03-04 24:00",
    "2024-03-04Z",
]
FLAGS = ["N", "N", "N", "Y", "y", " Yes\t", "\u00a0true", "U", "", None]
BAG_TYPES = ["Origin", "Transfer", "Transfer"]
BAG_TYPES += [" Hot XFER\u2003", "non-transfer", "Tránsito", "", None]
REMARKS = [
    *(
        "WCHR",
        "wchs umnr",
        "petc/oxyg",
        "BLND,DEAF",
        "WCHR_1",
        "ÉDEAF",
        "UMNR2",
        "𝒜MEDA",
        "🐕SVAN",
    ),
    *(
        "NONE",
        " NONE",
        "nan",
        "",
        None,
        'said "later",\nsee C:\\desk\\',
        "x" * 9_000 + " STCR",
    ),
]
# Arrow types for the non-string columns.
COLUMN_TYPES = {
    "received_at": pa.timestamp("us"),
    "updated_at": pa.timestamp("us"),
    "term_no": pa.int32(),
    "weight": pa.float64(),
} | dict.fromkeys(["row_id", "update_id", "file_id", "line_no", "label_id"], pa.int64())


def write_edge_case_tables(
    output_dir: Path, seed: int = 1, rows_per_table: int | None = None
) -> None:
    for name, rows in EdgeCaseGenerator(seed).tables().items():
        schema = pa.schema(
            (column, COLUMN_TYPES.get(column, pa.string())) for column in rows[0]
        )
        table = pa.Table.from_pylist(rows[:rows_per_table], schema)
        pq.write_table(table, output_dir / f"{name}.parquet")


class EdgeCaseGenerator(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.schedule = sorted(
            (self.leg() for _ in range(260)), key=lambda leg: leg["leaves"]
        )
        self.hot_leg = self.schedule[130]

    def tables(self) -> dict[str, list[dict]]:
        legs = (
            self.schedule[10:] + self.choices(self.schedule, k=20) + [self.hot_leg] * 30
        )
        self.shuffle(legs)
        bookings = self.with_copies(self.bookings())
        return {
            "flights": [
                {"row_id": 3 * i - 9} | self.flight(leg) for i, leg in enumerate(legs)
            ],
            "bookings": bookings,
            "bags": self.with_copies(self.bags()),
            "remarks": self.with_copies(
                list(map(self.remark, self.choices(bookings, k=700)))
            ),
            "partner_bookings": self.with_copies(
                [self.partner_booking() for _ in range(150)]
            ),
            "flight_updates": self.with_copies([self.update(i) for i in range(160)]),
            "flight_csv_lines": self.csv_lines(),
            "airports": self.airports(),
            "score_weights": self.score_weights(),
            "remark_labels": self.remark_labels(),
        }

    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.06):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 10) + [rows[0]] * 40

    def leg(self) -> dict:
        day = self.mostly(self.randrange(NUM_DAYS), [SKEWED_DAY], 0.35)
        departure = FIRST_DAY + timedelta(days=day, minutes=30 * self.randrange(20))
        key = [
            self.mostly(self.choice(["XX", "YY"]), [None, "xx"]),
            self.mostly(str(self.randrange(4)), [None, "12D"]),
            self.mostly(str(departure.date()), INVALID_TIMES),
            self.choice(STATIONS),
            self.choice(STATIONS),
        ]
        return dict(zip(FLIGHT_KEY, key), leaves=departure)

    def key_of(self, leg: dict) -> dict:
        """Return the leg's flight key, randomly varying the flight number and date formats."""
        key = {name: leg[name] for name in FLIGHT_KEY}
        number, date = key[FLIGHT_NUMBER], key[DATE]
        key[FLIGHT_NUMBER] = number and self.mostly(
            number, [f"00{number}", f"{number}.0"], 0.2
        )
        key[DATE] = date and self.mostly(
            date, [f" {date}T23:59:59.5-05:00", f"{date} 00:00"], 0.2
        )
        return key

    def received(self, leg: dict) -> dict:
        offset_hours = self.choice([-900, -200, -30, -3, -2, -1.5, -1, -1, -0.5, 2, 70])
        return {"received_at": leg["leaves"] + timedelta(hours=offset_hours)}

    def number(self, *valid_values) -> str | None:
        return self.mostly(str(self.choice(valid_values)), INVALID_NUMBERS, 0.12)

    def flight(self, leg: dict) -> dict:
        departure = leg["leaves"] + timedelta(
            minutes=self.mostly(0, [-60, 30, 90], 0.3)
        )
        arrival = departure + timedelta(minutes=self.choice([-30, 0, 30, 30, 60]))
        delay = timedelta(
            seconds=self.choice([-300, 0, 90, 600.25, 1200, 2400, 40_000])
        )
        times = [
            self.mostly(
                self.choice([str(time), f"{time.isoformat()}Z"]), INVALID_TIMES, 0.04
            )
            for time in (
                departure,
                arrival,
                departure + delay,
                arrival + delay * self.choice([0, 1, 1, 2]),
            )
        ]
        numeric_values = [
            self.number(0, 4, 12, 30),
            self.number(20, 35, 40, 90),
            self.number(45),
            self.number(25, 30, 60.5, 2000),
        ]
        aircraft = {
            "fleet_type": self.choice(["Jet", "Jet", "Prop", None]),
            "tail_number": self.choice(["T1", "T1", "T1", "T2", "T3", None]),
        }
        fields = dict(zip(FLIGHT_TIMES + FLIGHT_FIGURES, times + numeric_values))
        return self.key_of(leg) | fields | aircraft

    def journeys(
        self, id_prefix: str, placeholder_id: str
    ) -> list[tuple[str | None, dict]]:
        """Generate (ID, leg) pairs, skewed toward the placeholder ID and the hot leg."""
        pairs = []
        for i in range(420):
            start = self.randrange(len(self.schedule))
            legs = self.choices(
                self.schedule[start : start + 14], k=self.choice([1, 2, 3, 4, 11])
            )
            journey_id = self.mostly(
                f"{id_prefix}{i}", [placeholder_id] * 5 + [None, ""], 0.3
            )
            pairs += [
                (journey_id, self.mostly(leg, [self.hot_leg], 0.15)) for leg in legs
            ]
        return pairs

    def bookings(self) -> list[dict]:
        return [
            {"record_locator": locator}
            | self.key_of(leg)
            | {
                "total_pax": self.number(1, 1, 2, 3),
                "lap_child_count": self.number(0, 0, 0, 1),
                "is_child": self.choice(FLAGS),
                "is_basic_economy": self.choice([*FLAGS, "1", "0", "1.0"]),
                "is_stroller_user": self.mostly(self.choice(FLAGS), ["1", "2"]),
            }
            | self.received(leg)
            for locator, leg in self.journeys("R", "BLOCK")
        ]

    def bags(self) -> list[dict]:
        return [
            {
                "bag_tag_unique_number": tag,
                **self.key_of(leg),
                "bag_type": self.choice(BAG_TYPES),
            }
            | self.received(leg)
            for tag, leg in self.journeys("B", "MANUAL")
        ]

    def remark(self, booking: dict) -> dict:
        return {
            "record_locator": self.mostly(booking["record_locator"], ["NOBODY", None]),
            FLIGHT_NUMBER: booking[FLIGHT_NUMBER],
            DATE: booking[DATE],
            "special_service_request": self.choice(REMARKS),
            "received_at": booking["received_at"]
            + timedelta(hours=self.choice([-500, 0, 1, 500])),
        }

    def partner_booking(self) -> dict:
        leg = self.choice(self.schedule)
        return {
            "pnr_id": self.mostly(f"R{self.randrange(40)}", ["BLOCK", None], 0.3),
            "pax_count": "9",
            **self.key_of(leg),
            "pax": self.choice(["0", "unk", None]),
            "lap_infants": self.number(0, 1),
            "basic_econ_pax": self.number(0, 2),
            "basic_economy_flag": self.choice(FLAGS),
            "child_flag": self.choice(["0", "1", "Y"]),
            "stroller": self.choice(FLAGS),
        } | self.received(leg)

    def update(self, update_id: int) -> dict:
        candidate_legs = self.schedule[:40] + self.schedule[100:140]
        leg = self.mostly(self.choice(candidate_legs), [self.hot_leg], 0.3)
        return {
            "update_id": update_id,
            "updated_at": self.mostly(
                FIRST_DAY + timedelta(hours=self.randrange(6)), [None]
            ),
            "change_type": self.choice(
                ["upsert"] * 6 + ["delete", "delete", "UPSERT", None]
            ),
        } | self.flight(leg)

    def csv_lines(self) -> list[dict]:
        layouts = [
            list(FLIGHT_COLUMNS),
            ["gate_note", *reversed(FLIGHT_COLUMNS), "company_id"],
            list(FLIGHT_COLUMNS[:7]),
            list(FLIGHT_COLUMNS[2:]),
        ]
        files = [
            [",".join(columns), *(self.csv_line(columns) for _ in range(40))]
            for columns in layouts
        ]
        files += [
            [header, "a,b", "a", ""]
            for header in (None, "", '"open,quote', " company_id")
        ]
        lines = [
            {"file_id": file_id, "line_no": line_no, "line_text": text}
            for file_id, file_lines in enumerate(files)
            for line_no, text in enumerate(file_lines, start=1)
        ]
        return [*lines, {"file_id": -1, "line_no": 2, "line_text": "no,header"}]

    def csv_line(self, columns: list[str]) -> str | None:
        flight = self.flight(self.choice(self.schedule))
        edge_cases = [
            "NA",
            '"#N/A"',
            '"a,""b"""',
            '""',
            " NA",
            "back\\",
            '"' + 'y""' * 9_000 + '"',
        ]
        line = ",".join(
            self.mostly(flight.get(column) or "", edge_cases) for column in columns
        )
        malformed_lines = [
            None,
            "",
            " ",
            line[:25],
            f"{line},",
            f'{line}"',
            f'"a"b{line}',
        ]
        return self.mostly(line, malformed_lines, 0.3)

    def airports(self) -> list[dict]:
        rows = [("HUB", "US"), ("AAA", "NA"), ("AAA", "NA")]
        rows += [("BBB", "CA"), ("BBB", None), (None, "XX")]
        return [
            {"airport_iata_code": code, "iso_country_code": country}
            for code, country in rows
        ]

    def score_weights(self) -> list[dict]:
        profiles = {
            "hindsight": [(2, "departure_delay_minutes", 0.0), (1, "total_bags", -0.7)],
            "tied terms": [
                (1, "row_id", 0.1),
                (1, "pet_ratio", 0.3),
                (0, "sched_dep_hour", 0.2),
            ],
            "unknown only": [
                (1, "TOTAL_PAX", 1.0),
                (2, "fleet_type", 1.0),
                (3, "a.`b", 1.0),
            ],
        }
        return [
            {
                "profile_name": name,
                "term_no": term_no,
                "feature": feature,
                "weight": weight,
            }
            for name, terms in profiles.items()
            for term_no, feature, weight in terms
        ]

    def remark_labels(self) -> list[dict]:
        labels = [
            ("needs a chair", "wheelchair"),
            ("a dog", "pet"),
            (None, "pet"),
            ("?", None),
        ]
        return [
            {
                "label_id": label_id,
                "special_service_request": text,
                "category": category,
            }
            for label_id, (text, category) in enumerate(self.choices(labels, k=40))
        ]
