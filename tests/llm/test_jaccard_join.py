"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from matinee.llm import metric_join
from matinee.llm.components import connected_components
from matinee.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from matinee.llm.metric_join import JoinSettings
from matinee.llm.scratch import scratch_tables
from matinee.sources.inputs import create_literal_df
from tests.llm.samples import (
    as_text,
    documents,
    replace_random_words,
    sort_null_safe,
    edge_case_rows,
    random_words,
)

SMALL_BLOCK_SETTINGS = JoinSettings(n_pivots=3, block_sets=4)


def shingles(text):
    words = as_text(text).encode().lower().split()
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def brute_force_similar_pairs(sets):
    pairs = combinations(sorted(key for key in sets if sets[key]), 2)
    return {
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    }


def find_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(roots[endpoint] for endpoint in edge)
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def make_near_duplicate_corpus():
    """Build a corpus with a near-duplicate cluster, sliding windows, a shared passage, duplicates and borderline pairs."""
    original = random_words("original", 120)
    long_text = random_words("river", 400)
    passage = random_words("passage", 70)
    borderline = random_words("edge", 54)
    texts = [replace_random_words(original, n, n % 5) for n in range(60)]
    texts += [long_text[start : start + 100] for start in range(0, 300, 9)]
    texts += [passage + random_words(n, n) for n in range(25)]
    texts += [
        borderline,
        borderline[:44],
        random_words("miss", 54),
        random_words("miss", 54)[:43],
        "Two Words",
        "two  WORDS",
        "two",
        "",
        None,
    ]
    random.Random(1).shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("settings", [JoinSettings(), SMALL_BLOCK_SETTINGS])
def test_near_duplicate_groups_match_brute_force(spark, settings):
    rows = make_near_duplicate_corpus()
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    roots = find_component_roots(sets, brute_force_similar_pairs(sets))
    actual = (
        find_near_duplicate_groups(documents(spark, rows), settings=settings)
        .drop("class_id")
        .collect()
    )
    assert sorted(actual) == [
        (doc_id, len(shingle_set), roots[doc_id])
        for doc_id, shingle_set in sets.items()
    ]


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = make_near_duplicate_corpus()
    classes = {
        doc_id: shingle_set
        for shingle_set, doc_id in {
            shingles(text): doc_id for doc_id, text in reversed(rows)
        }.items()
    }
    actual = find_similar_pairs(
        documents(spark, rows), settings=SMALL_BLOCK_SETTINGS
    ).collect()
    expected = [
        (a, b, len(classes[a] & classes[b]) / len(classes[a] | classes[b]))
        for a, b in brute_force_similar_pairs(classes)
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("every_link", [True, False])
@pytest.mark.parametrize("seed", range(8))
def test_region_join_matches_brute_force(seed, every_link):
    rng = random.Random(seed)
    starts = (rng.randrange(40 * (seed + 1)) for _ in range(150))
    sets = dict(
        enumerate(
            frozenset(rng.sample(range(start, start + 32), 30)) for start in starts
        )
    )
    table = pa.table(
        {
            "node": list(sets),
            "label": list(sets),
            "shingles": [sorted(shingle_set) for shingle_set in sets.values()],
        }
    )
    region = metric_join._Region(table, JoinSettings(n_pivots=1 + seed), every_link)
    region.join()
    actual = {tuple(sorted(edge[:2])) for edge in region.links}
    expected = brute_force_similar_pairs(sets)
    assert (
        actual == expected
        if every_link
        else actual <= expected
        and find_component_roots(sets, actual) == find_component_roots(sets, expected)
    )


def test_keeps_one_row_per_group_with_edge_case_ids_and_columns(spark):
    words = random_words("group", 200)
    docs = documents(
        spark,
        [
            *edge_case_rows(),
            (None, words),
            (3, replace_random_words(words, 1, 1)),
            (2, replace_random_words(words, 2, 1)),
        ],
        True,
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sort_null_safe(deduped_df.select("doc_id").collect()) == sort_null_safe(
        zip([2, *range(901, 908), 907, None, None])
    )


def test_connected_components_on_path_and_star_graphs(spark):
    path_nodes = random.Random(2).sample(range(300), 300)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
    ]
    with scratch_tables(spark) as store:
        actual = dict(
            connected_components(
                create_literal_df(spark, edges, "a long, b long"), store
            ).collect()
        )
    assert actual == dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )
