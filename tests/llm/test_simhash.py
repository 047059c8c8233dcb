from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    connected_components,
    documents,
    sorted_rows,
    random_text,
    with_clashing_columns,
)
from vigia.llm.components import component_roots
from vigia.llm.corpus import read_documents
from vigia.llm.queries import simhash_components
from vigia.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
)
from vigia.session import create_small_dataframe


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def within(radius, fingerprints):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= radius
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_hamming_radius(radius):
    for fixed_bits in (0, build_covering_masks(3)[4]):
        masks = build_covering_masks(radius, fixed_bits)
        assert len(masks) == 2 ** (radius + 1) - 1 and all(
            mask & fixed_bits == fixed_bits != mask for mask in masks
        )
        for flipped_bits in combinations(
            [1 << bit for bit in range(64) if not fixed_bits >> bit & 1], radius
        ):
            assert any(not mask & sum(flipped_bits) for mask in masks)


def test_simhash_components_match_brute_force(spark, small_dir):
    fingerprints = {
        row.doc_id: fingerprint(row.text)
        for row in read_documents(spark, small_dir).collect()
    }
    roots = connected_components(fingerprints, within(3, fingerprints))
    expected = [
        (doc_id, f"{value:016x}", roots[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert len(set(roots.values())) < len(roots)
    assert sorted_rows(simhash_components(spark, small_dir).collect()) == sorted_rows(
        expected
    )


@pytest.mark.parametrize("bucket_rows", [12, 1000])
def test_oversized_buckets_preserve_connected_components(
    spark, many_partitions, bucket_rows
):
    rng = Random(1)
    centres = [rng.getrandbits(64) for _ in range(3)]
    variants = {
        rng.choice(centres) ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), 5))
        for _ in range(700)
    }
    fingerprints = {value - 2**63: value - 2**63 for value in variants}
    df = create_small_dataframe(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    expected = connected_components(fingerprints, within(3, fingerprints))
    assert 10 < len(set(expected.values())) < len(fingerprints) - 100
    assert (
        connected_components(
            fingerprints, find_near_duplicate_edges(df, 3, bucket_rows).collect()
        )
        == expected
    )


def test_component_roots_handles_chains_stars_and_degenerate_edges(
    spark, many_partitions
):
    chain = Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (-5, -6),
        (-6, -5),
        (700, 700),
    ]
    roots_df = component_roots(
        create_small_dataframe(spark, [*edges, (None, 3)], "one bigint, other bigint")
    )
    expected = connected_components({node for edge in edges for node in edge}, edges)
    assert sorted(roots_df.collect()) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_deduplicates_edge_case_rows(spark):
    long_text = random_text(1, 300_000)
    unique_text = random_text(2, 50)
    rows = [
        *[
            (5, None),
            (4, ""),
            (6, " \n"),
            (8, long_text),
            (7, f"{long_text} one more"),
            (9, "Two\tWORDS"),
            (9, "Two\tWORDS"),
        ],
        *[(None, "two words"), (None, unique_text), (9, random_text(3, 50))],
    ]
    df = with_clashing_columns(documents(spark, rows))
    groups = find_near_duplicate_groups(df).select("doc_id", "component_id").collect()
    expected = [
        (5, 4),
        (4, 4),
        (6, 4),
        (8, 7),
        (7, 7),
        (9, 9),
        (9, 9),
        (None, 9),
        (None, None),
        (9, 9),
    ]
    assert sorted_rows(groups) == sorted_rows(expected)
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert sorted_rows(
        deduplicated_df.select("doc_id", "text").collect()
    ) == sorted_rows(rows[i] for i in (1, 4, 5, 8, 9))


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
