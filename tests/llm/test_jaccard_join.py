"""Test the grouped prefix-filter Jaccard join against a brute-force all-pairs comparison."""

import random
import re
from fractions import Fraction

import pytest

from shelfcast.llm import shingles
from shelfcast.llm.components import connected_components
from shelfcast.llm.jaccard_join import jaccard_join
from shelfcast.llm.shingles import SimilarityConfig
from shelfcast.sources.staging import scratch_tables
from tests.llm.support import (
    documents,
    replace_words,
    near_duplicates_with_different_footers,
    generate_text,
    texts_by_id,
    with_edge_case_rows,
)
from tests.support import rows_of


def brute_force_clusters(rows, similarity=SimilarityConfig()):
    shingle_sets, shingle_size = {}, similarity.words
    for doc_id, text in texts_by_id(rows).items():
        words = re.findall(rb"[^\x20\x09-\x0d]+", text.encode().lower())
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingle_sets[doc_id] = {tuple(words[n : n + shingle_size]) for n in starts}

    def is_similar(x, y):
        return x and len(x & y) >= similarity.threshold * len(x | y)

    neighbours = {
        a: [
            b
            for b in shingle_sets
            if a != b and is_similar(shingle_sets[a], shingle_sets[b])
        ]
        for a in shingle_sets
    }
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for _ in shingle_sets:
        component_ids = {
            a: min(component_ids[b] for b in [a, *neighbours[a]]) for a in shingle_sets
        }
    return [
        (a, len(shingle_sets[a]), component_ids[a], len(neighbours[a]))
        for a in sorted(shingle_sets)
    ]


def corpus():
    rng = random.Random(0)
    base_text = generate_text(1, 90)
    chain_words = generate_text(2, 400).split()
    near_duplicates = [
        replace_words(
            base_text,
            {
                rng.randrange(90): rng.choice(["x", "y", f"own{n}"])
                for _ in range(num_edits)
            },
        )
        for n, num_edits in enumerate([0, 0, *[1, 1, 2, 3] * 15])
    ]
    chain = [" ".join(chain_words[start : start + 80]) for start in range(0, 300, 10)]
    long_text = generate_text(3, 150_000)
    return with_edge_case_rows(
        [
            *near_duplicates,
            *rng.sample(chain, len(chain)),
            *(generate_text(4, 40) + " " + generate_text(n, 9) for n in range(10, 22)),
            *(long_text, replace_words(long_text, {149_000: "changed"})),
            *(
                "a b c d e f g h",
                "A\tb  c\x0bd e f g",
                "one two",
                "ONE\ntwo",
                "É",
                "é",
                "a\xa0b",
            ),
        ]
    )


@pytest.mark.parametrize("block_weight", [1 << 18, 2500])
def test_links_and_components_match_brute_force(spark, block_weight):
    rows = corpus()
    result = jaccard_join(documents(spark, rows), block_weight=block_weight)
    assert rows_of(result) == brute_force_clusters(rows)


def test_links_isolated_pair_differing_only_in_frequent_footers(spark):
    rows = near_duplicates_with_different_footers()
    expected = brute_force_clusters(rows)
    assert [row[2:] for row in expected[:3]] == [(0, 1), (0, 1), (2, 0)]
    assert rows_of(jaccard_join(documents(spark, rows))) == expected


def test_resolving_large_clusters_first_preserves_components(spark):
    rows = corpus()
    similarity = SimilarityConfig(3, Fraction(9, 10))
    result = jaccard_join(
        documents(spark, rows), similarity, count_links=False, block_weight=2500
    )
    assert rows_of(result) == [
        row[:3] for row in brute_force_clusters(rows, similarity)
    ]


def test_counts_links_in_large_dense_cluster_without_pairwise_comparison(
    spark, monkeypatch
):
    def fail_if_called(tile, similarity):
        raise AssertionError("a tile was compared")

    monkeypatch.setattr(shingles, "link_tile", fail_if_called)
    rows = [
        (n, replace_words(generate_text(1, 300), {n % 300: f"x{n}", n * 7 % 293: "y"}))
        for n in range(1500)
    ]
    result = jaccard_join(documents(spark, rows), block_weight=50_000)
    assert set(rows_of(result, "component_id", "n_links")) == {(0, 1499)}


def test_empty_input_returns_no_rows(spark):
    assert rows_of(jaccard_join(documents(spark, []))) == []


def test_components_merge_through_node_with_higher_id_than_neighbours(spark):
    edges = spark.createDataFrame(
        [(9, 1), (2, 9), (9, 3), (7, 7), (5, 4), (4, 5)], ["a", "b"]
    )
    with scratch_tables(spark, "test") as store:
        assert rows_of(connected_components(edges, store)) == [
            (2, 1),
            (3, 1),
            (5, 4),
            (9, 1),
        ]
