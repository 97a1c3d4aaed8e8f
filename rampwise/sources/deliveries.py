"""Validate and load delivered flight files, stored as (`file_id`, `line_no`, `line_text`) rows.

Each file has its own header. Headers are reduced to a few integers per file and joined back to
the lines, so a file's lines never need to be collected into one partition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count_if,
    expr,
    lit,
    pmod,
    size,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from rampwise.flights.cleaning import cleaned
from rampwise.functions.csv_cells import raw_fields, unquoted, without_null_tokens
from rampwise.operators.joins import Lookup
from rampwise.schema import FLIGHT_COLUMNS, FLIGHT_KEY
from rampwise.session import run_concurrently
from rampwise.sources.store import Commit, Store, list_partitions

DELIVERED_FLIGHTS = "delivered_flights"
QUARANTINED_LINES = "quarantined_lines"
# Both tables are partitioned by a hash of `file_id`, so the layout is independent of data volume.
FILE_BUCKET = "file_bucket"
FILE_BUCKETS = 32


def inspect_lines(lines: DataFrame) -> DataFrame:
    """Add `fields`, `status` and the file's header metadata to each line.

    The status is header, blank, malformed (badly quoted or with too many fields), short or whole.
    """
    fields, text = col("fields"), col("line_text")
    status = (
        when(col("line_no") == 1, "header")
        .when(text.isNull() | (text == ""), "blank")
        .when(fields.isNull() | (size(fields) > col("width")), "malformed")
        .when(size(fields) < col("width"), "short")
        .otherwise("whole")
    )
    headers = _parse_headers(lines)
    file_metadata = lines.groupBy("file_id").count().join(headers, "file_id", "left")
    return (
        Lookup.of(file_metadata, ["file_id"], demand="count")
        .attach(lines, "layout", "file_id")
        .select(
            *lines.columns,
            *(f"layout.{name}" for name in headers.drop("file_id").columns),
        )
        .fillna({"width": 0, "missing_key_columns": ",".join(FLIGHT_KEY)})
        .withColumns(
            {"fields": raw_fields(text), "accepted": col("missing_key_columns") == ""}
        )
        .withColumn("status", status)
    )


def build_delivery_report(inspected_lines: DataFrame) -> DataFrame:
    """Report each file's acceptance flag, missing key columns and line counts by status."""
    error_types = ("blank", "malformed", "short")
    return inspected_lines.groupBy("file_id", "accepted", "missing_key_columns").agg(
        count_if(col("status") != "header").alias("data_lines"),
        *(
            count_if(col("status") == error).alias(f"{error}_lines")
            for error in error_types
        ),
    )


def parse_flights(inspected_lines: DataFrame) -> DataFrame:
    """Parse the valid lines of accepted files into cleaned flights. Missing columns are null."""
    valid_lines = inspected_lines.filter(
        col("accepted") & col("status").isin("whole", "short")
    )
    raw_cols = {
        name: try_element_at("fields", _position(name)) for name in FLIGHT_COLUMNS
    }
    typed_cols = {
        name: when(_position(name).isNotNull(), cleaned(name))
        for name in FLIGHT_COLUMNS
    }
    return (
        valid_lines.withColumns(raw_cols)
        .withColumns({name: unquoted(col(name)) for name in FLIGHT_COLUMNS})
        .withColumns({name: without_null_tokens(name) for name in FLIGHT_COLUMNS})
        .withColumns(typed_cols)
        .select("file_id", "line_no", *FLIGHT_COLUMNS)
    )


def get_rejected_lines(inspected_lines: DataFrame) -> DataFrame:
    """Return malformed lines and all lines of rejected files, each with a rejection reason."""
    missing_keys_reason = concat(lit("file lacks key columns: "), "missing_key_columns")
    reason = (
        when(~col("accepted"), missing_keys_reason)
        .when(col("fields").isNull(), "badly quoted")
        .otherwise("more fields than the header")
    )
    rejected_lines = inspected_lines.filter(
        ~col("accepted") | (col("status") == "malformed")
    )
    return rejected_lines.select(
        "file_id", "line_no", "line_text", reason.alias("reason")
    )


def load_deliveries(lines: DataFrame, store: Store) -> None:
    """Write parsed flights and quarantined lines. Reloading a file replaces its existing rows."""
    inspected_lines = inspect_lines(lines)
    file_lookup = Lookup.of(
        lines.groupBy("file_id").count(), ["file_id"], demand="count"
    )

    def upsert_by_file(commit: Commit, table: str, df: DataFrame) -> None:
        # Rewrite only the buckets that contain a previous version of an incoming file.
        if table in commit:
            stale_rows = file_lookup.attach(
                commit.read(table), "file", "file_id", how="semi"
            )
            if stale_buckets := list_partitions(stale_rows, FILE_BUCKET):
                retained_rows = file_lookup.attach(
                    commit.read(table, stale_buckets), "file", "file_id", how="anti"
                )
                commit.replace_partitions(
                    table, retained_rows, FILE_BUCKET, stale_buckets
                )
        bucket = pmod(xxhash64("file_id"), FILE_BUCKETS)
        commit.append(table, df.withColumn(FILE_BUCKET, bucket), FILE_BUCKET)

    with store.commit() as commit:
        run_concurrently(
            store.spark,
            lambda: upsert_by_file(
                commit, DELIVERED_FLIGHTS, parse_flights(inspected_lines)
            ),
            lambda: upsert_by_file(
                commit, QUARANTINED_LINES, get_rejected_lines(inspected_lines)
            ),
        )


def _position(name: str) -> Column:
    return col(f"{name}_position")


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each parseable header's field count, column positions and missing key columns."""
    positions = {
        f"{name}_position": expr(f"int(nullif(array_position(names, '{name}'), 0))")
        for name in FLIGHT_COLUMNS
    }
    missing = concat_ws(
        ",", *(when(_position(name).isNull(), name) for name in FLIGHT_KEY)
    )
    return (
        lines.filter("line_no = 1 AND line_text != ''")
        .select(
            "file_id", transform(raw_fields(col("line_text")), unquoted).alias("names")
        )
        .filter(col("names").isNotNull())
        .withColumns(positions)
        .withColumns({"width": size("names"), "missing_key_columns": missing})
        .drop("names")
    )
