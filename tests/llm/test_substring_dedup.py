"""Test substring deduplication against a brute-force count of all sliding windows."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from matinee.llm import substring_dedup
from matinee.llm.documents import to_keyed_texts
from matinee.llm.substring_dedup import SuffixTree, remove_repeated_substrings
from tests.llm.samples import (
    as_text,
    documents,
    sort_null_safe,
    edge_case_rows,
    random_words,
)


def brute_force_dedup(rows, size):
    tokenized_docs = [(doc_id, as_text(text).encode().split()) for doc_id, text in rows]
    windows = [
        [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
        for _, words in tokenized_docs
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, words), doc_windows in zip(tokenized_docs, windows):
        removed_indices = {
            i + offset
            for i, window in enumerate(doc_windows)
            if counts[window] > 1
            for offset in range(size)
        }
        yield doc_id, len(words), len(removed_indices), [
            word for i, word in enumerate(words) if i not in removed_indices
        ]


def assert_matches_brute_force(spark, rows, size, **options):
    result_rows = remove_repeated_substrings(
        documents(spark, rows, clashing=True), size, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, row.text.encode().split())
        for row in result_rows
    ]
    assert sort_null_safe(actual) == sort_null_safe(brute_force_dedup(rows, size))
    assert all(row.key == row["a.b"] == "other" for row in result_rows)


@pytest.mark.parametrize(
    ("size", "vocabulary", "group_size"), [(2, 60, 4096), (8, 3, 64), (12, 2, 8)]
)
def test_removes_random_repeats_with_small_vocabulary(
    spark, size, vocabulary, group_size
):
    rows = [
        (doc_id, random_words(doc_id, doc_id * 3, vocabulary)) for doc_id in range(50)
    ]
    assert_matches_brute_force(
        spark, rows, size, group_size=group_size, bucket_bytes=200
    )


def test_handles_injected_passages_and_edge_case_rows(spark):
    passages = [random_words(-length, length) for length in (34, 35, 36, 80)]
    rows = [
        (
            doc_id,
            random_words(doc_id, doc_id % 50)
            + passages[doc_id % 4]
            + random_words(~doc_id, doc_id % 7),
        )
        for doc_id in range(100, 220)
    ]
    rows += [
        (1, ["again"] * 36),
        (2, ["once"] * 35),
        (3, random_words(3, 40) * 2),
        (4, "\r\n".join(random_words(5, 40))),
    ]
    assert_matches_brute_force(
        spark, [*rows, (5, random_words(5, 40)), *edge_case_rows()], 35, group_size=16
    )


def test_preserves_remaining_whitespace_and_merges_removed_spans(spark):
    rows = [(1, " One\ttwo a b c\n d\nthree  "), (2, "a b c"), (3, "b c d")]
    cleaned = (
        remove_repeated_substrings(documents(spark, rows), 3)
        .where("doc_id = 1")
        .first()
    )
    assert (cleaned.text, cleaned.removed_spans) == (" One\ttwo three  ", [(2, 6)])


def test_passage_shared_by_all_documents_does_not_cause_skew(spark):
    passage = random_words("everywhere", 60)
    texts = to_keyed_texts(
        documents(spark, [(n, random_words(n, 40) + passage) for n in range(2_000)]),
        "doc_id",
        "text",
    )
    hot_prefixes = pd.Index(substring_dedup._find_hot_prefixes(texts, 35, 64))
    blocks = substring_dedup._build_suffix_blocks(
        texts.toArrow().combine_chunks().to_batches()[0], hot_prefixes, 35, 500
    )
    assert max(blocks["keys"].value_lengths().to_pylist()) < 200


def test_suffix_tree_reports_branch_depths_and_shared_nodes():
    tree = SuffixTree(
        np.array([[7, 1, 2], [300, 1, 2], [7, 1, 3], [7, 0, 0], [7, 1, 2]], np.int32)
    )
    assert tree.branch_depths().tolist() == [3, 0, 2, 1, 3]
    assert (tree.nodes_at(2) == tree.nodes_at(2)[0]).tolist() == [
        True,
        False,
        True,
        False,
        True,
    ]
