from collections import defaultdict
from random import Random
from zlib import crc32

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.llm.support import documents, sorted_rows, random_text, with_clashing_columns
from vigia.llm.corpus import read_documents
from vigia.llm.queries import balanced_shards
from vigia.llm.sharding import build_shard_manifest, with_shards, write_shards


def shard_skew(sharded_df):
    """Return (max - min) / mean across shards for total size, token count and row count."""
    shard_totals = (
        sharded_df.groupBy("shard")
        .agg(F.sum("size"), F.sum("tokens"), F.count("*"))
        .drop("shard")
        .collect()
    )
    return [
        (max(totals) - min(totals)) * len(totals) / sum(totals)
        for totals in zip(*shard_totals)
    ]


def make_varied_documents(count):
    rng = Random(1)
    bodies = (
        rng.choice(["a ", "longword "]) * int(rng.paretovariate(2) * 20)
        for _ in range(count)
    )
    return [(doc_id, f"{doc_id} {body}") for doc_id, body in enumerate(bodies)]


def test_balanced_shards_assigns_each_document_once_with_low_skew(spark, medium_dir):
    texts = {
        row.doc_id: row.text.encode()
        for row in read_documents(spark, medium_dir).collect()
    }
    rows = balanced_shards(spark, medium_dir).collect()
    rows_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    assert sorted(row[:3] for row in rows) == sorted(
        (doc_id, len(text) + 16, crc32(text)) for doc_id, text in texts.items()
    )
    for row in rows:
        rows_by_shard[row.shard].append(row)
        shards_by_text[texts[row.doc_id]].add(row.shard)
    assert sorted(rows_by_shard) == list(range(40)) and all(
        len(shard_ids) == 1 for shard_ids in shards_by_text.values()
    )
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard.values()
    )
    sizes = [
        sum(row.size for row in shard_rows) for shard_rows in rows_by_shard.values()
    ]
    assert max(sizes) < 1.05 * min(sizes)


def test_multi_lane_sharding_is_balanced_and_independent_of_partitioning(
    spark, many_partitions
):
    df = documents(spark, make_varied_documents(8000))
    sharded_df = with_shards(df, shards=8, lane_groups=500)
    assert max(shard_skew(sharded_df)) < 0.03
    repartitioned_df = with_shards(df.repartition(3), shards=8, lane_groups=500)
    assert sorted(repartitioned_df.select("doc_id", "shard").collect()) == sorted(
        sharded_df.select("doc_id", "shard").collect()
    )


def test_splits_duplicate_group_larger_than_a_shard(spark):
    sharded_df = with_shards(
        documents(
            spark,
            make_varied_documents(4000)
            + [(-i, random_text(1, 40)) for i in range(1, 2001)],
        ),
        shards=8,
    )
    assert shard_skew(sharded_df)[0] < 0.02


def test_writes_edge_case_rows_in_slot_order(spark, many_partitions, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        (None, "é"),
        (3, "twice"),
        (3, "twice"),
        (4, random_text(1, 10**6)),
        *make_varied_documents(50)[5:],
    ]
    df = with_clashing_columns(documents(spark, rows))
    sharded_df = with_shards(df, shards=3, tokens=F.length("text"))
    manifest = build_shard_manifest(sharded_df).orderBy("shard", "slot").collect()
    expected = [
        (doc_id, len((text or "").encode()) + 16, crc32((text or "").encode()))
        for doc_id, text in rows
    ]
    assert sorted_rows(row[:3] for row in manifest) == sorted_rows(expected)
    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    written_rows = [
        row for file in files for row in pq.ParquetFile(file).read()["row"].to_pylist()
    ]
    assert [row["doc_id"] for row in written_rows] == [
        row.doc_id for row in manifest
    ] and list(written_rows[0]) == df.columns


def test_empty_input_returns_empty_manifest(spark):
    assert build_shard_manifest(with_shards(documents(spark, []))).collect() == []
