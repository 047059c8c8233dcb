import csv
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import (
    at,
    column,
    explain_plan,
    rows_written_since,
    parquet_row_counts,
    ticket_id,
)
from vigia.session import shared_dir
from vigia.sources.changes import MergeOnReadTable, build_ticket_range_filter
from vigia.sources.files import Folder
from vigia.sources.store import Store


def test_failed_write_preserves_existing_table(spark, store):
    store.save("numbers", spark.range(3))
    with pytest.raises(Exception, match="halfway"):
        store.save(
            "numbers",
            spark.range(100).selectExpr(
                "if(id < 99, id, raise_error('halfway')) AS id"
            ),
        )
    assert column(store.read("numbers"), "id", "id") == [0, 1, 2]
    assert column(
        store.save("numbers", store.read("numbers").selectExpr("id + 1 AS id")),
        "id",
        "id",
    ) == [1, 2, 3]


def test_overwritten_table_is_plain_parquet_at_fixed_path(spark, store):
    for size in (5, 3):
        store.save("gold/numbers", spark.range(size))
    assert (
        spark.read.parquet(f"{store.root}/gold/numbers").count()
        == sum(parquet_row_counts(store.root).values())
        == 3
    )


def test_swap_interrupted_between_renames_is_rolled_back(spark, store, monkeypatch):
    store.save("numbers", spark.range(3), origin="first")
    original_move = Folder.move

    def fail_on_final_rename(folder, name, new_name):
        if new_name == "numbers":
            raise InterruptedError
        original_move(folder, name, new_name)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move", fail_on_final_rename)
        store.save("numbers", spark.range(9), origin="second")
    assert (store.read("numbers").count(), store.notes("numbers")) == (
        3,
        {"origin": "first"},
    )


def test_store_only_deletes_data_written_by_current_process(spark, store, monkeypatch):
    store.save("numbers", spark.range(5))
    monkeypatch.setattr("vigia.sources.files._OWN_NAMES", set())
    assert (
        store.save("numbers", spark.range(3)).count() == 3
        and sum(parquet_row_counts(store.root).values()) == 8
    )
    spark.range(2).write.parquet(store.path("foreign"))
    with pytest.raises(FileExistsError):
        store.save("foreign", spark.range(3))


def test_batch_upserts_or_deletes_all_rows_per_key(spark, store):
    table = MergeOnReadTable(store, "pairs", ["key"], removal="value IS NULL")
    for rows in (
        [(1, 1), (1, 2), (2, 1), (3, 1)],
        [(1, 3), (4, 1)],
        [(2, None), (4, 2), (4, 3)],
    ):
        table.append(spark.createDataFrame(rows, "key int, value int"))
    assert sorted(table.read().collect()) == [(1, 3), (3, 1), (4, 2), (4, 3)]
    assert (
        set(table.changed_since(2).collect()) == {(2, None), (4, 2), (4, 3)}
        and table.changed_since(3).isEmpty()
    )


@pytest.mark.parametrize("size", [20, 2000])
def test_compaction_bounds_disk_usage_across_batches(spark, store, size):
    table = MergeOnReadTable(store, "numbers", ["id"])
    rows_written = 0
    table.append(spark.range(size).withColumn("batch", F.lit(0)))
    for batch_id in range(1, 21):
        counts_before = parquet_row_counts(store.root)
        table.append(
            spark.range(10, numPartitions=1).withColumn("batch", F.lit(batch_id))
        )
        table.tidy()
        rows_written += rows_written_since(counts_before, store.root)
        assert sum(parquet_row_counts(store.root).values()) <= size + 80
    assert (
        column(table.read(), "batch", "id") == [20] * 10 + [0] * (size - 10)
        and rows_written < 300
    )


def test_ticket_range_filter_skips_gap_between_distant_ids(spark, store):
    tickets_df = store.save(
        "tickets",
        spark.createDataFrame([(ticket_id(n * 10**6),) for n in range(9)], ["numero"]),
    )
    filtered_df = tickets_df.filter(
        build_ticket_range_filter(
            spark.createDataFrame(
                [(ticket_id(0),), (ticket_id(8 * 10**6),)], ["numero"]
            )
        )
    )
    assert filtered_df.count() == 2 and "GreaterThanOrEqual(numero" in explain_plan(
        filtered_df
    )


def test_reading_missing_table_raises(store):
    with pytest.raises(FileNotFoundError):
        store.read("numbers")


def test_csv_export_round_trips_arbitrary_text(spark, store):
    # Synthetic text fragments covering CSV edge cases.
    fragments = [
        "",
        "a",
        " ",
        '"',
        ",",
        ";",
        "\\",
        "\n",
        "\r",
        "\t",
        "#",
        "﻿",
        "🔥",
        "\\N",
    ]
    texts = [None, *map("".join, product(fragments, repeat=3))]
    rows = [
        (text, index, at("2025-03-09 02:30:00.000001"), text)
        for index, text in enumerate(texts)
    ]
    store.export(
        "texts",
        spark.createDataFrame(
            rows, "first string, id int, moment timestamp_ntz, last string"
        ),
    )
    assert [
        tuple(row) for row in store.read_export("texts").orderBy("id").collect()
    ] == rows


def test_export_writes_plain_csv_and_preserves_sort_order(
    spark, store, many_partitions
):
    store.export("numbers", spark.range(50).orderBy(F.desc("id")))
    files = sorted(Path(store.path("numbers")).glob("*.csv"))
    exported_ids = [
        int(row["id"])
        for file in files
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert len(files) > 1 and exported_ids == list(reversed(range(50)))


def test_export_splits_large_partition_into_ordered_files_for_parallel_reads(
    spark, store
):
    store.export("numbers", spark.range(250_000, numPartitions=1))
    files = sorted(Path(store.path("numbers")).glob("*.csv"))
    ids_per_file = [
        [int(row["id"]) for row in csv.DictReader(file.read_text().splitlines())]
        for file in files
    ]
    assert max(map(len, ids_per_file)) <= 100_000 and sum(ids_per_file, []) == list(
        range(250_000)
    )
    partition_sizes = column(
        store.read_export("numbers").groupBy(F.spark_partition_id()).count(),
        "count",
        "count",
    )
    assert len(partition_sizes) > 1 and sum(partition_sizes) == 250_000


def test_store_root_defaults_to_shared_dir(spark):
    assert Store(spark).root.startswith(shared_dir(spark))


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(cluster_session)
