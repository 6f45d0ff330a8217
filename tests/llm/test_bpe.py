import base64
import hashlib
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from candlehouse.llm.bpe import SPLIT_PATTERN, Tokenizer, tokenize
from candlehouse.llm.queries import token_round_trip
from candlehouse.llm.tables import VOCABULARY_FILE, load_multilingual_tokenizer
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def tokenizer():
    return load_multilingual_tokenizer()


@pytest.fixture(scope="module")
def expected():
    lines = map(
        bytes.split,
        Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text() | st.text("ab 'st\n\t\x1c\x85 　é7.!한"), min_size=1, max_size=4)
)
def test_encoding_matches_tiktoken_and_round_trips(tokenizer, expected, texts):
    token_ids = tokenizer.encode_texts(pa.array(texts))
    assert token_ids.to_pylist() == list(map(expected, texts))
    assert tokenizer.decode_ids(token_ids).to_pylist() == [
        text.encode() for text in texts
    ]


def test_ties_merge_leftmost_and_exact_vocabulary_match_skips_merges():
    tokenizer = Tokenizer({**BYTE_VOCABULARY, b"aa": 256, b"xyz": 257})
    assert tokenizer.encode_texts(pa.array(["aaa", "xyz", "xyzx"])).to_pylist() == [
        [256, 97],
        [257],
        list(b"xyzx"),
    ]


def test_rejects_invalid_vocabulary_and_token_ids():
    with pytest.raises(ValueError):
        Tokenizer({b"a": 0})
    with pytest.raises(ValueError):
        Tokenizer({**BYTE_VOCABULARY, b"aa": 300}).decode_ids(pa.array([[299]]))


def test_tokenize_handles_edge_cases(spark, tokenizer, expected):
    texts = [
        None,
        "",
        "<|endoftext|>",
        "a" * 20_001,
        " " * 3000 + "x",
        generate_text(1, 60_000),
        "same",
        "same",
    ]
    encoded_df = tokenize(
        with_conflicting_columns(documents(spark, texts, [*range(7), None])), tokenizer
    )
    rows = collect_by_id(
        encoded_df.withColumn("decoded", tokenizer.decode("token_ids"))
    )
    for doc_id, text in zip([*range(7), None], texts):
        row = rows[doc_id]
        expected_ids = expected(text or "")
        assert (row.token_ids, row.n_tokens, row.decoded, row.score) == (
            expected_ids,
            len(expected_ids),
            (text or "").encode(),
            "extra",
        )
    assert tokenize(documents(spark, []), tokenizer).collect() == []


def test_token_round_trip_matches_tiktoken_on_sample_corpus(spark, data_root, expected):
    rows = collect_by_id(token_round_trip(spark, str(data_root / "sf0.01")))
    for doc in spark.read.parquet(
        str(data_root / "sf0.01" / "documents.parquet")
    ).collect():
        expected_ids = np.array(expected(doc.text), "<u4")
        digests = (
            hashlib.sha256(expected_ids).hexdigest(),
            hashlib.sha256(doc.text.encode()).hexdigest(),
        )
        assert tuple(rows[doc.doc_id]) == (doc.doc_id, len(expected_ids), *digests)
