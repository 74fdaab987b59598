"""Test fast encoding, sequence packing and incremental token counts against the reference tokenizer."""

import random
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from matinee.llm.packing import BinPacker, pack_documents, build_sequences
from matinee.llm.token_counts import (
    TokenCountTree,
    _build_batch_trees,
    apply_edits,
    build_count_trees,
)
from matinee.llm.tokenization import Encoder, get_tokenizer_path
from matinee.sources.inputs import create_literal_df
from tests.llm.samples import (
    as_text,
    documents,
    sort_null_safe,
    edge_case_rows,
    random_words,
)

TEXT_FRAGMENTS = [*"  \n\t.,!'aZs1é\u0301\u00a0\u2003\x1cİΣß🍿", "The", " word", "'re"]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>", "x y z " * 9]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=30
).map("".join)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoder(request):
    return Encoder(Path(get_tokenizer_path(request.param)).read_text("utf-8"))


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path("word_bpe_49k.json")


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(as_text(text), add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(st.lists(st.none() | TEXTS, max_size=4))
def test_pre_token_encoding_matches_full_text_encoding(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:])[:-1]
    ] == encoder.ids_of(list(map(as_text, texts)))


def test_rejects_tokenizer_whose_tokens_span_words():
    with pytest.raises(ValueError, match="cross white space"):
        Encoder(Tokenizer(models.WordLevel({"?": 0}, unk_token="?")).to_str())


@settings(deadline=None, max_examples=300)
@given(
    TEXTS,
    st.lists(st.tuples(st.integers(0, 200), st.integers(0, 60), TEXTS), max_size=5),
)
def test_count_tree_matches_full_recount_after_edits(encoder, text, edits):
    [tree] = _build_batch_trees(pa.array([text]), encoder)
    for start, length, replacement in edits:
        tree = TokenCountTree.from_bytes(tree.to_bytes())
        tree.edit(start, length, replacement, encoder)
        text = text[:start] + replacement + text[start + length :]
    assert (tree.text, tree.n_tokens) == (text, len(encoder.ids_of([text])[0]))


def test_token_counts_update_across_two_batches_of_edge_case_edits(spark, path, ids_of):
    schema = "doc_id int, edit_no int, start int, length int, replacement string"
    first_batch = [
        (905, 1, 9_000, 3, "new words"),
        (901, 2, 0, 1, "W"),
        (901, None, None, None, "was null"),
    ]
    first_batch += [
        (907, 1, -5, 10**6, None),
        (None, 1, 0, 9, ""),
        (5, 1, 0, 0, "unknown"),
        *[(904, 1, 99, 0, "!")] * 2,
    ]
    trees = build_count_trees(documents(spark, edge_case_rows(), clashing=True), path)
    edited_df = apply_edits(
        trees, create_literal_df(spark, first_batch, schema), path
    ).cache()
    texts = {doc_id: as_text(text) for doc_id, text in edge_case_rows()}
    edited_texts = {
        901: "Was null",
        904: "?!!",
        905: texts[905][:9_000] + "new words" + texts[905][9_003:],
        907: "",
    }
    expected = [
        (doc_id, edited_texts.get(doc_id, as_text(text)), len(ids_of(text)))
        for doc_id, text in edge_case_rows()
    ]
    assert sort_null_safe(
        edited_df.select("doc_id", "text", "tokens_before").collect()
    ) == sort_null_safe(expected)
    final_rows = apply_edits(
        edited_df, create_literal_df(spark, [(905, 1, 200_000, 40, " ")], schema), path
    ).collect()
    assert all(row.n_tokens == len(ids_of(row.text)) for row in final_rows)
    assert 0 < max(row.chars_encoded for row in final_rows) < 200
    edited_df.unpersist()


@given(st.lists(st.integers(1, 20), max_size=80))
def test_tournament_tree_matches_naive_first_fit(sizes):
    packer, bin_loads = BinPacker(20), []
    for size in sorted(sizes, reverse=True):
        bin_loads.append(0)
        bin_index = next(i for i, load in enumerate(bin_loads) if load + size <= 20)
        assert packer.place(size) == (bin_index, bin_loads[bin_index])
        bin_loads[bin_index] += size


def test_every_token_is_packed_once_with_little_padding(spark, path, ids_of):
    rng = random.Random(3)
    rows = [
        *edge_case_rows(),
        *(
            (doc_id, random_words(doc_id, int(rng.lognormvariate(2.5, 1))))
            for doc_id in range(900)
        ),
    ]
    docs = documents(spark, rows, clashing=True)
    pieces = pack_documents(
        docs, path, end_id=1, capacity=256, docs_per_group=300
    ).collect()
    tokenized_docs = [(doc_id, [*ids_of(text), 1]) for doc_id, text in rows]
    expected = [
        (doc_id, i, len(ids), ids[i : i + 256])
        for doc_id, ids in tokenized_docs
        for i in range(0, len(ids), 256)
    ]
    actual = [
        (
            row.doc_id,
            row.start,
            row.doc_tokens,
            np.frombuffer(row.token_ids, "<u4").tolist(),
        )
        for row in pieces
    ]
    assert sort_null_safe(actual) == sort_null_safe(expected)
    by_sequence = defaultdict(list)
    for row in sorted(pieces, key=lambda row: row.offset):
        by_sequence[row.sequence_id].append(row)
    for sequence_pieces in by_sequence.values():
        *offsets, total = accumulate((row.length for row in sequence_pieces), initial=0)
        assert [row.offset for row in sequence_pieces] == offsets and total <= 256
    assert sum(row.length for row in pieces) > 0.99 * 256 * len(by_sequence)
    assert sort_null_safe(
        pack_documents(docs.repartition(2), path, 1, 256, 300).collect()
    ) == sort_null_safe(pieces)


def test_sequences_are_padded_unless_length_is_power_of_two(spark, path, ids_of):
    [token_id] = ids_of("a")
    pieces = pack_documents(
        documents(spark, [(1, "a " * 8), (2, "a " * 7), (3, "a")]),
        path,
        end_id=1,
        capacity=16,
    )
    sequences = (
        build_sequences(pieces, pad_id=7, capacity=16).orderBy("sequence_id").collect()
    )
    assert [
        (row.piece_offsets, np.frombuffer(row.token_ids, "<u4").tolist())
        for row in sequences
    ] == [
        ([0, 9], [token_id] * 8 + [1, token_id, 1] + [7] * 5),
        ([0], [token_id] * 7 + [1]),
    ]
