from random import Random

import pytest

from tests.llm.support import (
    documents,
    sorted_rows,
    random_text,
    run_sql,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_rows, collect_rows
from vigia.llm.decontamination import drop_contaminated, find_contamination
from vigia.llm.plain_sql import BENCHMARK_CONTAMINATION
from vigia.llm.queries import benchmark_contamination
from vigia.session import create_small_dataframe


def benchmark(spark, rows):
    return create_small_dataframe(spark, list(rows), "item_id bigint, text string")


def brute_force_contamination(doc_id, text, items, ngram_size=13):
    doc_words = words(text)
    hits = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = words(item_text)
        size = min(ngram_size, len(item_words))
        ngrams = {
            tuple(item_words[i : i + size])
            for i in range(len(item_words) - size + 1)
            if size
        }
        for i in range(len(doc_words)):
            if tuple(doc_words[i : i + size]) in ngrams:
                hits |= set(range(i, i + size))
                item_ids |= {item_id} - {None}
    return (
        doc_id,
        len(doc_words),
        len(hits),
        sorted(item_ids),
        bool(hits) and 20 * len(hits) >= len(doc_words),
    )


def found(spark, doc_rows, items, **options):
    result = find_contamination(
        with_clashing_columns(documents(spark, doc_rows)),
        benchmark(spark, items),
        **options,
    )
    return sorted_rows(
        result.select(
            "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
        ).collect()
    )


def test_query_matches_reference_sql(spark, medium_dir):
    expected = run_sql(BENCHMARK_CONTAMINATION, medium_dir)
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(collect_rows(benchmark_contamination(spark, medium_dir)), expected)


@pytest.mark.parametrize("gram_words", [2, 8, 13])
def test_finds_all_shared_ngrams_with_many_ties(spark, many_partitions, gram_words):
    rng = Random(gram_words)
    items = [
        (item_id, random_text(item_id, rng.choice([9, 12, 13, 14, 40]), vocabulary=2))
        for item_id in range(25)
    ]
    doc_rows = [
        (doc_id, random_text(100 + doc_id, rng.randrange(200), vocabulary=2))
        for doc_id in range(60)
    ]
    expected = sorted_rows(brute_force_contamination(*row, items) for row in doc_rows)
    assert found(spark, doc_rows, items, gram_words=gram_words) == expected


def test_edge_case_rows(spark):
    passage = random_text(1, 30)
    items = [
        (1, passage),
        (1, passage),
        (None, "Zebra, Crossing"),
        (3, None),
        (4, "?!"),
        (10, "ÉCHO"),
        (5, "la " * 20),
    ]
    short_prefix = " ".join(passage.split()[:12])
    doc_rows = [
        *[
            (1, None),
            (2, ""),
            (None, passage),
            (None, "zebra crossing"),
            (3, passage.upper()),
            (3, passage.upper()),
        ],
        *[
            (3, "écho"),
            (4, "Écho"),
            (5, short_prefix),
            (6, " ".join(passage.split()[12:24])),
            (7, "la " * 3000),
        ],
        (8, f"{random_text(2, 400_000)} {passage}"),
    ]
    assert found(spark, doc_rows, items) == sorted_rows(
        brute_force_contamination(*row, items) for row in doc_rows
    )


def test_saturated_bit_filter_does_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr("vigia.llm.bit_filter.MOST_BITS", 64)
    items = [(item_id, random_text(item_id, 60)) for item_id in range(20)]
    doc_rows = [
        (1, random_text(50, 300)),
        (2, f"{random_text(51, 30)} {random_text(7, 20)}"),
    ]
    assert found(spark, doc_rows, items) == [
        (1, 300, 0, [], False),
        (2, 50, 20, [7], True),
    ]


def test_merges_spans_and_drops_at_five_percent_overlap(spark):
    passage = random_text(1, 13)
    prefixes = [random_text(2, 247), random_text(2, 248), f"{passage} {passage} x"]
    doc_rows = [
        (doc_id, f"{prefix} {passage}")
        for doc_id, prefix in enumerate(prefixes, start=1)
    ]
    docs_df = with_clashing_columns(documents(spark, doc_rows))
    benchmark_df = benchmark(spark, [(1, passage)])
    spans = dict(
        find_contamination(docs_df, benchmark_df).select("doc_id", "spans").collect()
    )
    assert spans == {1: [(247, 260)], 2: [(248, 261)], 3: [(0, 26), (27, 40)]}
    assert (
        drop_contaminated(docs_df, benchmark_df).collect()
        == docs_df.filter("doc_id = 2").collect()
    )


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a b")]) == []
    assert found(spark, [(1, "a b")], []) == [(1, 2, 0, [], False)]
