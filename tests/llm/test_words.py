"""Test word splitting and shingling against pure Python reference implementations."""

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from matinee.llm.words import Words, shingle_sets, iter_slices

TEXTS = st.lists(
    st.none() | st.text("ab é\0\n\u00a0", max_size=40) | st.text("a ", max_size=40),
    max_size=6,
)


def decode_words(words):
    flat_words = [words.data[start:end] for start, end in zip(words.starts, words.ends)]
    return [flat_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@given(TEXTS)
def test_words_split_on_ascii_whitespace_and_hash_one_to_one(texts):
    words = Words.between_spaces(pa.array(["skipped", *texts], pa.string())[1:])
    assert decode_words(words) == [(text or "").encode().split() for text in texts]
    flat_words = sum(decode_words(words), [])
    hashes = words.hashes().tolist()
    assert len(set(flat_words)) == len(set(hashes)) == len(set(zip(flat_words, hashes)))


@given(TEXTS, st.integers(1, 5))
def test_hashed_shingle_overlap_matches_ngram_overlap(texts, size):
    def ngrams(text):
        words = (text or "").encode().split()
        return {
            tuple(words[i : i + size])
            for i in range(max(len(words) - size + 1, bool(words)))
        }

    hashed_sets = shingle_sets(
        Words.between_spaces(pa.array(texts, pa.string())), size
    ).to_pylist()
    assert all(hashes == sorted(set(hashes)) for hashes in hashed_sets)
    assert [len({*a} & {*b}) for a in hashed_sets for b in hashed_sets] == [
        len(ngrams(a) & ngrams(b)) for a in texts for b in texts
    ]


def test_normalisation_lowercases_and_strips_punctuation():
    [words] = decode_words(Words.normalised(pa.array(["«ÉTÉ»\u00a0it’s—2,5。ok"])))
    assert [word.decode() for word in words] == ["été", "it", "s", "2", "5", "ok"]


def test_slices_cover_every_text_once():
    texts = pa.array(["aaa", None, "b" * 50, "", "cc", "dddd"])
    batches = [texts[batch_slice].to_pylist() for batch_slice in iter_slices(texts, 4)]
    assert batches == [["aaa", None, "b" * 50], ["", "cc", "dddd"]]
