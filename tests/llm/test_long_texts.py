"""Check that processing a multi-block text in slices gives the same results as processing it whole."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlehouse.llm import quality, simhash
from candlehouse.llm.bigrams import iter_bigrams
from candlehouse.llm.language import BUCKET_BITS, LanguageIdentifier
from candlehouse.llm.pieces import normalise
from candlehouse.llm.tables import load_multilingual_tokenizer
from candlehouse.llm.texts import BLOCK_BYTES, hash_strings, iter_text_slices
from tests.llm.corpus import GERMAN, generate_text

LONG_TEXT = "".join(
    f"{generate_text(seed % 50, 200, GERMAN).title()}  {seed}\n" for seed in range(4000)
)

# A text is only sliced when it is the sole text in its block.
SLICED = pa.array([LONG_TEXT])
WHOLE = pa.array([LONG_TEXT, ""])


def test_slicing_splits_on_whitespace_and_is_lossless():
    slices = [
        text
        for text_slice in iter_text_slices(
            pa.array(["a", LONG_TEXT, "x" * 3 * BLOCK_BYTES])
        )
        for text in text_slice.to_pylist()
    ]
    assert (
        len(slices) == 5
        and "".join(slices[1:-1]) == LONG_TEXT
        and all(text_slice[0].isspace() for text_slice in slices[2:-1])
    )


def test_slicing_preserves_quality_statistics():
    assert np.array_equal(quality.statistics(SLICED)[0], quality.statistics(WHOLE)[0])


def word_statistics_by_counting(text):
    words = text.split()
    lines = list(filter(None, text.split("\n")))
    lengths = list(map(len, words))
    features = [
        lengths,
        [length**2 for length in lengths],
        [length <= 3 for length in lengths],
        [length >= 20 for length in lengths],
    ]
    features += [
        map(str.isalpha, words),
        [word == next_word for word, next_word in pairwise(words)],
    ]
    stats = [sum(feature) / max(len(words), 1) for feature in features]
    for counts in map(Counter, (words, zip(words, words[1:], words[2:]), lines)):
        total = max(counts.total(), 1)
        stats += [
            (counts.total() - len(counts)) / total,
            (max(counts.values(), default=1) - 1) / total,
        ]
    return stats


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*"ab7  \n", "grün", "x" * 20])).map("".join),
        min_size=1,
        max_size=3,
    )
)
def test_batched_word_statistics_match_reference(texts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(quality, "_ITEMS_AT_ONCE", 3)
        for row, expected in zip(
            quality.statistics(pa.array(texts)), map(word_statistics_by_counting, texts)
        ):
            assert row[-len(expected) :].tolist() == pytest.approx(expected)


@pytest.mark.parametrize(
    "texts", [[LONG_TEXT.lower()], [""], ["a b a", "", " ", generate_text(1, 9000)]]
)
def test_bigrams_are_preserved_across_block_boundaries(texts):
    actual = np.hstack(
        [
            [word_hashes[left], word_hashes[right], rows]
            for word_hashes, left, right, rows in iter_bigrams(pa.array(texts), 4096)
        ]
    )
    token_hashes = [
        hash_strings(pa.array([" ", *text.split(), " "])).view(np.int64)
        for text in texts
    ]
    expected = np.hstack(
        [
            [hashes[:-1], hashes[1:], np.full(len(hashes) - 1, row)]
            for row, hashes in enumerate(token_hashes)
        ]
    )
    assert np.array_equal(actual, expected)


def test_slicing_preserves_language_probabilities():
    rng = np.random.default_rng(0)
    model = LanguageIdentifier(
        "xy", rng.normal(size=(2**BUCKET_BITS, 2)), np.eye(2), np.zeros(2), 0
    )
    assert model.probabilities(SLICED)[0] == pytest.approx(
        model.probabilities(WHOLE)[0]
    )


def test_slicing_preserves_token_ids_and_round_trips():
    tokenizer = load_multilingual_tokenizer()
    token_ids = tokenizer.encode_texts(SLICED)
    assert token_ids.values.equals(tokenizer.encode_texts(WHOLE).values)
    assert tokenizer.decode_ids(token_ids).to_pylist() == [LONG_TEXT.encode()]


@pytest.mark.parametrize("shingle_words", [1, 3, 5])
@pytest.mark.parametrize("text", ["a  b c", generate_text(1, 200)], ids=len)
def test_slicing_preserves_simhash_fingerprint(text, shingle_words):
    slices = [
        text_slice[0].as_py()
        for text_slice in iter_text_slices(pa.array([text.encode()]), limit=1)
    ]
    assert simhash._compute_fingerprint(
        slices, shingle_words
    ) == simhash._compute_fingerprint([text.encode()], shingle_words)


def test_normalises_long_text():
    assert normalise(LONG_TEXT) == " ".join(LONG_TEXT.casefold().split())
