from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list

from rampwise.llm.prefix_sums import SortedTable
from rampwise.llm.sharding import shard_documents, write_shards
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import physical_plan

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_assigns_row_to_shard_containing_its_midpoint(spark):
    # Sizes 16, 20, 40, 16 and 28 give midpoints 8, 26, 56, 84 and 106; shard boundaries are 40 apart.
    rows = [(4, ""), (2, "éé"), (5, "x" * 12), (1, None), (3, "x" * 24)]
    sharded_df = shard_documents(make_documents(spark, rows), 3).select(
        "doc_id", "size", "shard", "slot"
    )
    expected = [
        (1, 16, 0, 0),
        (2, 20, 0, 1),
        (3, 40, 1, 0),
        (4, 16, 2, 0),
        (5, 28, 2, 1),
    ]
    assert sorted(sharded_df.collect()) == expected
    assert "Python" not in physical_plan(sharded_df)


def test_shards_are_contiguous_balanced_and_gapless(spark, tmp_path):
    rows = [(doc_id, prose(doc_id, doc_id % 90)) for doc_id in range(600)]
    write_shards(
        shard_documents(make_documents(spark, rows[::-1]), 11), str(tmp_path / "shards")
    )
    sharded_pdf = (
        spark.read.parquet(str(tmp_path / "shards"))
        .toPandas()
        .sort_values(["shard", "slot"])
    )
    assert sharded_pdf.doc_id.tolist() == list(range(600))
    assert (sharded_pdf.slot == sharded_pdf.groupby("shard").cumcount()).all()
    totals = sharded_pdf.groupby("shard")["size"].sum()
    assert (
        len(totals) == 11
        and (totals - totals.mean()).abs().max() <= sharded_pdf["size"].max()
    )


def test_edge_case_and_duplicate_rows_get_unique_slots(spark):
    rows = make_edge_case_rows() + [(5, "same")] * 300
    sharded_df = shard_documents(
        with_conflicting_columns(make_documents(spark, rows)), 40
    )
    result = sharded_df.select("doc_id", "text", "shard", "slot").collect()
    assert Counter(row[:2] for row in result) == Counter(rows)
    row_counts = Counter(row.shard for row in result)
    assert {row[2:] for row in result} == {
        (s, slot) for s in row_counts for slot in range(row_counts[s])
    }
    assert set(row_counts) <= set(range(40))
    assert_extra_columns_preserved(sharded_df, "size", "shard", "slot")


def test_empty_input_returns_no_shards(spark):
    assert shard_documents(make_documents(spark, []), 4).collect() == []


def test_prefix_sums_split_hot_key_across_partitions(spark):
    skewed_df = spark.range(0, 3000, 1, 12).selectExpr(
        "IF(id % 3 = 0, id % 5, NULL) AS team", "2L AS n"
    )
    table = SortedTable.of(skewed_df, ["team"])
    assert table.rows.groupBy(table.part).count().agg(F.max("count")).first()[0] < 1000
    sums_df = (
        table.prefix_sums("n", ["team"]).groupBy("team").agg(collect_list("before"))
    )
    for _, prefix_sums in sums_df.collect():
        assert sorted(prefix_sums) == list(range(0, 2 * len(prefix_sums), 2))
