"""Tests for CSV files, the store and the scratch directory. The malformed test data is synthetic."""

import gzip
from pathlib import Path

import pytest

from rampwise.plans.quality import orphan_records
from rampwise.schema import FLIGHT_KEY
from rampwise.sources import deliveries, scratch
from rampwise.sources import store as store_module
from rampwise.sources.outputs import Outputs
from rampwise.sources.store import NULL_PARTITION, Store, open_store
from rampwise.sources.tables import read_table
from tests.support import collect_column

EDGE_CASE_TEXTS = [
    'a "quoted", word',
    " padded\t",
    "two\nlines",
    "ends in \\",
    '\\"',
    "#1",
    "é確🐕",
]
EDGE_CASE_TEXTS += ["windows\r\nbreak", "lone\rreturn", "x" * 50_000]


def create_partitioned_df(spark, *values: int | None):
    """Create a DataFrame with a `tens` partition column computed as `value div 10`."""
    df = spark.createDataFrame([(value,) for value in values], "value int")
    return df.selectExpr("value", "value div 10 AS tens")


def read_values(store: Store, partitions=None) -> list:
    return collect_column(store.read("numbers", partitions), "value", order="value")


def test_outputs_are_overwritten_and_unmanaged_files_are_preserved(spark, tmp_path):
    def publish(num_partitions: int, stop: bool = False) -> None:
        with Outputs(spark, str(tmp_path)).release() as release:
            release.write(
                "ids", spark.range(0, num_partitions, 1, num_partitions), "csv"
            )
            release.write_text("note.md", str(num_partitions))
            if stop:
                raise InterruptedError

    def read_published_outputs() -> tuple:
        ids_df = spark.read.csv(str(tmp_path / "ids"), "id long", header=True)
        return collect_column(ids_df, "id", "id"), (tmp_path / "note.md").read_text()

    publish(3)
    (tmp_path / "ids" / "_owner.txt").write_text("someone else's")
    with pytest.raises(InterruptedError):
        publish(4, stop=True)
    assert read_published_outputs() == ([0, 1, 2], "3")
    publish(1)
    assert read_published_outputs() == ([0], "1")
    with Outputs(spark, str(tmp_path)).release() as release:
        release.withdraw("ids")
    assert read_published_outputs() == ([], "1") and Outputs(
        spark, str(tmp_path)
    ).names() == ["note.md"]
    assert (tmp_path / "ids" / "_owner.txt").read_text() == "someone else's"


def test_failed_commit_is_rolled_back(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.commit() as commit:
        commit.write("numbers", create_partitioned_df(spark, 1))
    with pytest.raises(InterruptedError), store.commit() as commit:
        commit.write("numbers", create_partitioned_df(spark, 2))
        commit.set_mark("done", True)
        assert read_values(Store(spark, str(tmp_path))) == [1]
        raise InterruptedError
    assert read_values(store) == [1] and store.mark("done") is None
    assert len(list(tmp_path.glob("commit-*"))) == 1


def test_commit_from_stale_writer_is_rejected(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    stale_writer = Store(spark, str(tmp_path))
    with first_writer.commit() as commit:
        commit.write_text("note", "first")
    with pytest.raises(FileExistsError), stale_writer.commit() as commit:
        commit.write_text("note", "second")
    assert Store(spark, str(tmp_path)).read_text("note") == "first"
    assert len(list(tmp_path.glob("commit-*"))) == 1


def test_only_specified_partitions_are_replaced(spark):
    store = open_store(spark)
    with store.commit() as commit:
        commit.replace_partitions(
            "numbers", create_partitioned_df(spark, 1, 11, 21, None), "tens"
        )
    unchanged_paths = store.paths("numbers", ["0", NULL_PARTITION])
    with store.commit() as commit:
        commit.replace_partitions(
            "numbers", create_partitioned_df(spark, 12), "tens", ["1", "2"]
        )
    assert read_values(store) == [None, 1, 12] and read_values(store, ["2"]) == []
    assert store.paths("numbers", ["0", NULL_PARTITION]) == unchanged_paths


def test_appends_are_compacted(spark, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PARTITION_FOLDERS", 2)
    store = open_store(spark)
    for value in (1, 2, 3):
        with store.commit() as commit:
            assert commit.append(
                "numbers", create_partitioned_df(spark, value), "tens"
            ).collect() == [(value, 0)]
    assert read_values(store) == [1, 2, 3] and len(store.paths("numbers")) == 1


def test_store_removes_only_its_own_superseded_versions(spark, tmp_path):
    with Store(spark, str(tmp_path)).commit() as commit:
        commit.write_text("note", "earlier run")
    store = Store(spark, str(tmp_path))
    versions = [
        ("kept", "current"),
        ("note", "old"),
        ("note", "recent"),
        ("note", "latest"),
    ]
    for name, text in versions:
        with store.commit() as commit:
            commit.write_text(name, text)
    store.remove_own_superseded(kept_versions=2)
    remaining_texts = [
        file.read_text() for file in sorted(tmp_path.glob("commit-*/[a-z]*"))
    ]
    assert remaining_texts == ["earlier run", "current", "recent", "latest"]
    assert len(store.superseded_folders()) == 2


def test_scratch_tables_use_checkpoint_dir_and_are_removed_on_scope_exit(
    spark, set_conf, tmp_path
):
    set_conf("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    set_conf(scratch.CHECKPOINT_SETTING, str(tmp_path))
    (tmp_path / "someone else's").touch()
    with scratch.scratch_scope(spark):
        files = scratch.materialize(spark.range(3)).inputFiles()
        assert all(str(tmp_path) in file for file in files)
    assert [path.name for path in Path(tmp_path).iterdir()] == ["someone else's"]


def test_redelivered_file_replaces_its_loaded_and_quarantined_rows(spark):
    header = ",".join(FLIGHT_KEY)
    line = "XX,7,2024-01-01,HUB,AAA"
    store = open_store(spark)

    def ingest_files(files: dict[int, list[str]]) -> tuple[list, list]:
        lines = [
            (file_id, *line)
            for file_id, texts in files.items()
            for line in enumerate(texts, 1)
        ]
        deliveries.load_deliveries(
            spark.createDataFrame(
                lines, "file_id long, line_no long, line_text string"
            ),
            store,
        )
        flights_df = store.read(deliveries.DELIVERED_FLIGHTS).select(
            "file_id", "line_no"
        )
        quarantine_df = store.read(deliveries.QUARANTINED_LINES).select(
            "file_id", "line_no", "reason"
        )
        return sorted(flights_df.collect()), sorted(quarantine_df.collect())

    rejection = (3, 1, "file lacks key columns: company_id")
    files = {
        1: [header, line, f"{line},", f'"{line}'],
        2: [header, line],
        3: [f"x{header}"],
    }
    assert ingest_files(files) == (
        [(1, 2), (2, 2)],
        [(1, 3, "more fields than the header"), (1, 4, "badly quoted"), rejection],
    )
    assert ingest_files({1: [header, "", line]}) == ([(1, 3), (2, 2)], [rejection])


def test_orphan_records_are_quarantined_unchanged(spark, odd_dir, tmp_path):
    counts_df = orphan_records(spark, odd_dir, str(tmp_path))
    failures_by_check = dict(
        counts_df.groupBy("check_name").sum("failed_rows").collect()
    )
    for feed in ("bookings", "bags", "remarks"):
        orphans_df = Store(spark, str(tmp_path)).read(f"orphan_{feed}")
        ((check_name, row_count),) = orphans_df.groupBy("check_name").count().collect()
        assert row_count == failures_by_check[check_name]
        assert (
            orphans_df.drop("check_name")
            .exceptAll(read_table(spark, odd_dir, feed))
            .isEmpty()
        )
