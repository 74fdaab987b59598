"""Test decontamination components against brute force, and detection of injected benchmark items (all synthetic)."""

import numpy as np
import pytest

from matinee.llm.decontamination import (
    HammingIndex,
    LeakSettings,
    SimHasher,
    decontaminate,
    with_leaks,
)
from tests.llm.samples import (
    documents,
    replace_random_words,
    sort_null_safe,
    edge_case_rows,
    random_words,
)


def benchmark(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def leaks(spark, docs, items, **options):
    rows = with_leaks(
        documents(spark, docs), benchmark(spark, items), LeakSettings(**options)
    ).collect()
    return {row.doc_id: row.leaks for row in rows if row.contaminated}


@pytest.mark.parametrize("radius", [0, 5, 11])
def test_hamming_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(2**64, size=50, dtype=np.uint64)
    flip_masks = np.packbits(rng.random((2_000, 64)) < rng.random((2_000, 1)) / 4).view(
        np.uint64
    )
    queries = rng.choice(fingerprints, 2_000) ^ flip_masks
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert (
        set(zip(*HammingIndex(fingerprints, radius).search(queries)))
        == set(zip(*expected))
        != set()
    )


@pytest.mark.parametrize("size", [1, 20, 255, 300])
def test_simhash_matches_bitwise_majority_vote(size):
    hashes = np.random.default_rng(1).integers(2**64, size=2_000, dtype=np.uint64)
    starts = np.arange(0, 1_700, 99)
    has_vote = hashes % 50 > 0
    votes = (
        np.where(np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64), 1, -1)
        * has_vote[:, None]
    )
    expected = np.packbits(
        [votes[start : start + size].sum(axis=0) > 0 for start in starts]
    ).view(np.uint64)
    assert (SimHasher(hashes, has_vote, size).of(starts, size) == expected).all()


@pytest.mark.parametrize("index_bytes", [2**26, 2**20])
def test_detects_items_of_any_length_at_any_offset(spark, index_bytes):
    items = [
        (length, random_words(f"item {length}", length))
        for length in (*range(5, 70), 400)
    ]
    docs = [
        (
            100 * item_id + pos,
            random_words(pos, pos) + item + random_words(item_id, pos % 3),
        )
        for item_id, item in items
        for pos in range(12)
    ]
    clean_docs = [(-n, random_words(f"clean {n}", 300)) for n in range(1, 50)]
    actual = leaks(spark, docs + clean_docs, items, index_bytes=index_bytes)
    assert actual == {
        doc_id: [(1.0, doc_id // 100, doc_id % 100)] for doc_id, _ in docs
    }


def test_detects_minor_edits_but_not_truncated_or_reordered_items(spark):
    items = [(item_id, random_words(item_id, 60)) for item_id in range(100)]
    perturbations = {
        "restyled": lambda item, _: [f"“{word.upper()}”,\n" for word in item],
        "one word changed": lambda item, item_id: replace_random_words(
            item, item_id, 1
        ),
        "one word added": lambda item, item_id: [
            *item[: item_id % 60],
            "indeed",
            *item[item_id % 60 :],
        ],
        "half": lambda item, _: item[:30],
        "shuffled": lambda item, _: sorted(item),
    }
    docs = [
        (
            1_000 * i + item_id,
            random_words(f"before {item_id}", 30 + item_id)
            + perturb(item, item_id)
            + random_words(f"after {item_id}", 30),
        )
        for i, perturb in enumerate(perturbations.values())
        for item_id, item in items[1:]
    ]
    counts = np.bincount(
        [doc_id // 1_000 for doc_id in leaks(spark, docs, items)],
        minlength=len(perturbations),
    )
    assert counts[0] == 99 and counts[1:3].min() >= 97 and counts[3:].sum() == 0


def test_ignores_boilerplate_shared_by_all_items(spark):
    instruction = random_words("instruction", 80)
    items = [
        (item_id, instruction + random_words(item_id, 12)) for item_id in range(20)
    ]
    actual = leaks(
        spark, [(1, instruction + random_words("other", 12)), (2, items[7][1])], items
    )
    assert actual == {2: [(1.0, 7, 0)]}


def test_decontaminate_handles_edge_case_documents_and_items(spark):
    items = [
        (1, None),
        (2, "..."),
        (None, random_words("twice", 50)),
        (3, "Yes"),
        *[(4, random_words("long", 60_000)[-20:])] * 2,
    ]
    docs = documents(
        spark, [*edge_case_rows(), (1, "yes!"), (2, "yes, it is")], clashing=True
    )
    clean_df = decontaminate(docs, benchmark(spark, items))
    assert clean_df.columns == docs.columns
    assert sort_null_safe(clean_df.select("doc_id").collect()) == sort_null_safe(
        zip([2, 901, 902, 903, 904, 906, 907, None, None])
    )
    assert decontaminate(docs, benchmark(spark, [])).count() == docs.count()
