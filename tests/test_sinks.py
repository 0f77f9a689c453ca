import shutil
from random import Random

import pytest

from tests.comparing import collect_sorted_rows
from tests.rows import create_df
from tillhouse.operators.picks import sum_by_key
from tillhouse.sinks.folders import BatchFolder, PartitionedBatchFolder
from tillhouse.sinks.tables import KeyedTable


def test_batch_append_is_idempotent_and_atomic(spark, tmp_path):
    folder = BatchFolder(spark, str(tmp_path), "json")
    folder.append(spark.range(2), 0)
    folder.append(spark.range(5), 0)
    with pytest.raises(Exception, match="made up"):
        folder.append(
            spark.range(9).selectExpr("IF(id = 8, raise_error('made up'), id) AS id"), 1
        )
    folder.append(spark.range(0), 2)
    assert folder.batches() == [0, 2]
    assert (
        collect_sorted_rows(folder.read())
        == collect_sorted_rows(spark.read.json(str(tmp_path)).select("id"))
        == [(0,), (1,)]
    )
    assert folder.read_newest().dtypes == [("id", "bigint")]


def test_arbitrary_partition_values_round_trip_without_path_traversal(spark, tmp_path):
    partition_values = ["", "../up", "007", "a b=%41*", "商品"]
    folder = PartitionedBatchFolder(spark, str(tmp_path / "out"), "kind")
    folder.append(
        create_df(spark, "n int, kind string", list(enumerate(partition_values))),
        0,
        always=["no rows"],
    )
    assert folder.values() == sorted([*partition_values, "no rows"])
    assert collect_sorted_rows(folder.read().drop("batch")) == list(
        enumerate(partition_values)
    )
    assert [
        collect_sorted_rows(folder.part(value).read()) for value in partition_values
    ] == [[(n,)] for n in range(5)]
    assert collect_sorted_rows(folder.part("no rows").read()) == []
    assert [path.name for path in tmp_path.iterdir()] == ["out"]


def test_upsert_keeps_latest_value_and_applies_tombstones(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"], fan_in=2)
    batches = [
        [("a", 1, False), (None, 1, False), ("b", 1, False)],
        [("a", None, True), (None, 2, False)],
        [("b", 3, False)],
    ]
    for batch_id, rows in enumerate(batches):
        table.upsert(
            create_df(spark, "k string, v int, is_deleted boolean", rows), batch_id
        )
    assert collect_sorted_rows(table.read()) == [(None, 2), ("b", 3)]


def test_compacted_sums_count_each_batch_once_without_superseded_folders(
    spark, tmp_path
):
    def open_sum_table(path):
        return KeyedTable(
            spark, str(path), ["k"], lambda df: sum_by_key(df, ["k"]), fan_in=2
        )

    rng = Random(1)
    expected = {}
    table = open_sum_table(tmp_path / "all")
    for batch_id in range(11):
        key = rng.choice("abc")
        expected[key] = expected.get(key, 0) + 2**batch_id
        table.upsert(
            create_df(spark, "k string, v int", [(key, 2**batch_id)]).selectExpr(
                "k", "DECIMAL(v) AS v"
            ),
            batch_id,
        )

    superseded = set(table.superseded())
    shutil.copytree(
        tmp_path / "all",
        tmp_path / "kept",
        ignore=lambda parent, names: [
            name for name in names if f"{parent}/{name}" in superseded
        ],
    )
    pruned_table = open_sum_table(tmp_path / "kept")
    assert len(list((tmp_path / "kept").rglob("batch=*"))) == 3
    assert (
        dict(collect_sorted_rows(pruned_table.read()))
        == dict(collect_sorted_rows(table.read()))
        == expected
    )
    assert collect_sorted_rows(pruned_table.changes(10)) == [
        (key, expected[key] - 2**10, -1),
        (key, expected[key], 1),
    ]


def test_private_table_removes_superseded_batches_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], private=True, fan_in=2)
    for batch_id in range(10):
        table.upsert(spark.range(batch_id, batch_id + 1), batch_id)
    assert table.superseded() == [] and len(list(tmp_path.glob("batch=*"))) == 2
    assert (
        table.read().count() == 10
        and table.lookup(spark.range(10), before=9).count() == 9
    )
