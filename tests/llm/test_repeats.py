import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlehouse.llm.queries import repeated_passages
from candlehouse.llm.repeats import (
    remove_repeated_bytes,
    remove_repeated_bytes_and_passages,
    remove_repeated_passages,
    remove_repeated_text,
)
from candlehouse.llm.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)


def find_repeated_bytes(texts, length):
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[offset : offset + length]
        for text in encoded_texts
        for offset in range(len(text) - length + 1)
    )
    for text in encoded_texts:
        repeat_mask = np.zeros(len(text), bool)
        for offset in range(len(text) - length + 1):
            repeat_mask[offset : offset + length] |= (
                window_counts[text[offset : offset + length]] > 1
            )
        yield np.frombuffer(text, np.uint8), repeat_mask


def brute_force_remove_repeats(texts, length):
    for text, repeat_mask in find_repeated_bytes(texts, length):
        yield text[~repeat_mask].tobytes(), int(
            np.sum(np.diff(repeat_mask.astype(int), prepend=0) == 1)
        )


def brute_force_remove_passages(texts):
    for text, repeat_mask in find_repeated_bytes(texts, 200):
        for start, stop in np.flatnonzero(
            np.diff(repeat_mask, prepend=False, append=False)
        ).reshape(-1, 2):
            repeat_mask[start:stop] = (
                stop - start >= 400 or len(text[start:stop].tobytes().split()) > 50
            )
        yield text[~repeat_mask].tobytes().decode(errors="ignore")


def assert_matches_brute_force(spark, texts, length, **options):
    rows = collect_by_id(
        remove_repeated_bytes(documents(spark, texts), length, **options)
    )
    actual = [
        (rows[doc_id].kept, len(rows[doc_id].spans)) for doc_id in range(len(texts))
    ]
    assert actual == list(brute_force_remove_repeats(texts, length))
    assert all(row.n_bytes - row.n_removed == len(row.kept) for row in rows.values())


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.tuples(st.binary(max_size=4), st.integers(1, 150)), max_size=5),
    st.sampled_from([4, 50, 10_000]),
)
def test_sorts_suffixes_regardless_of_ties_and_bucket_size(runs, bucket_size):
    text = b"".join(chunk * count for chunk, count in runs) * 2
    suffix_array = SuffixSorter(text, bucket_size).sort(np.arange(len(text)))
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda offset: text[offset:]
    )


def test_duplicates_overlaps_and_edge_cases_match_brute_force(spark):
    passage = generate_text(1, 120)
    duplicate_text = generate_text(2, 200)
    texts = [
        f"{generate_text(3, 50)} {passage} {generate_text(4, 50)}",
        f"{passage} {generate_text(5, 90)}",
        *[duplicate_text] * 3,
        f"{generate_text(6, 100)} / {generate_text(6, 100)}",
        "a" * 400,
        "b" * 401,
        "héllo " * 40_000,
        f"<{generate_text(7, 200)[:400]}>",
        f"[{generate_text(7, 200)[:400]}]",
        f"<{generate_text(8, 200)[:399]}>",
        f"[{generate_text(8, 200)[:399]}]",
        duplicate_text[:200],
        duplicate_text[200:400],
        generate_text(9, 40_000) + passage,
        "",
        None,
    ]
    assert_matches_brute_force(spark, texts, 400)


def test_repartitions_oversized_buckets_without_missing_repeats(spark):
    rng = random.Random(0)
    shared_text = generate_text(0, 30)[:22]
    texts = [
        "".join(rng.choices("ab", k=9)) + shared_text + "".join(rng.choices("ab", k=9))
        for _ in range(80)
    ]
    assert_matches_brute_force(spark, texts, 30, max_bucket_segments=3)


def test_preserves_valid_utf8_edge_case_ids_and_extra_columns(spark):
    shared_text = generate_text(1, 30)
    texts = [
        f"xé{shared_text}é",
        f"y©{shared_text}è",
        "short",
        None,
        generate_text(2, 30),
        generate_text(3, 30),
        generate_text(3, 30),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [0, None, 2, 3, 0, 5, 5])
    )
    deduplicated_df = remove_repeated_text(docs_df, 50)
    assert deduplicated_df.columns == docs_df.columns
    rows = deduplicated_df.collect()
    expected = [
        (0, "x"),
        (None, "y"),
        (2, "short"),
        (3, None),
        (0, generate_text(2, 30)),
        (5, ""),
        (5, ""),
    ]
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(expected)
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"extra"}


def test_removes_repeats_over_50_words_or_at_least_400_bytes(spark):
    unspaced_texts = [
        "".join(generate_text(seed, 200).split())[:size]
        for seed, size in ((3, 400), (4, 399))
    ]
    should_remove = {
        generate_text(1, 51): True,
        generate_text(2, 50): False,
        unspaced_texts[0]: True,
        unspaced_texts[1]: False,
    }
    assert all(200 <= len(passage) <= 400 for passage in should_remove)
    cases = [
        (passage, prefix, suffix)
        for passage in should_remove
        for prefix, suffix in ("<>", "[]")
    ]
    texts = [f"{prefix}{passage}{suffix}" for passage, prefix, suffix in cases]
    expected = [
        prefix + suffix if should_remove[passage] else text
        for text, (passage, prefix, suffix) in zip(texts, cases)
    ]
    mixed_text = f"({generate_text(2, 50)}) and ({generate_text(1, 51)})"
    rows = collect_by_id(
        remove_repeated_passages(
            with_conflicting_columns(documents(spark, [*texts, mixed_text, "", None]))
        )
    )
    assert [rows[doc_id].text for doc_id in range(len(rows))] == [
        *expected,
        f"({generate_text(2, 50)}) and ()",
        "",
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_repeated_bytes(with_conflicting_columns(documents(spark, []))).collect()
        == []
    )


def test_rejects_zero_length_window(spark):
    with pytest.raises(ValueError):
        remove_repeated_bytes(documents(spark, []), 0)


def test_rejects_window_larger_than_min_bytes(spark):
    with pytest.raises(ValueError):
        remove_repeated_passages(documents(spark, []), min_bytes=100, window=200)


def test_query_matches_brute_force_on_sample_corpus(spark, data_root):
    docs = spark.read.parquet(
        str(data_root / "sf0.001" / "documents.parquet")
    ).collect()
    rows = collect_by_id(repeated_passages(spark, str(data_root / "sf0.001")))
    for doc, (retained_bytes, num_spans) in zip(
        docs, brute_force_remove_repeats([doc.text for doc in docs], 400), strict=True
    ):
        assert (rows[doc.doc_id].kept_sha256, rows[doc.doc_id].n_spans) == (
            hashlib.sha256(retained_bytes).hexdigest(),
            num_spans,
        )
    for doc, text in zip(
        docs, brute_force_remove_passages([doc.text for doc in docs]), strict=True
    ):
        row = rows[doc.doc_id]
        assert (row.text or "", row.n_passage_bytes) == (
            text,
            row.n_bytes - len(text.encode()),
        )


def test_combined_byte_and_passage_removal_matches_separate_results(spark):
    short_passage = generate_text(1, 51)
    long_passage = generate_text(2, 200)[:400]
    texts = [
        f"<{short_passage}>",
        f"[{short_passage}]",
        f"<{long_passage}>",
        f"[{long_passage}]({short_passage})",
        "a" * 400,
        "b" * 401,
        "alone",
        "",
        None,
    ]
    rows = collect_by_id(
        remove_repeated_bytes_and_passages(
            with_conflicting_columns(documents(spark, texts))
        )
    )
    rows = [rows[doc_id] for doc_id in range(len(texts))]
    assert [(row.kept, len(row.spans)) for row in rows] == list(
        brute_force_remove_repeats(texts, 400)
    )
    assert [row.text for row in rows] == [
        "<>",
        "[]",
        "<>",
        "[]()",
        "",
        "",
        "alone",
        "",
        None,
    ]
    assert [row.n_passage_bytes for row in rows] == [len(short_passage)] * 2 + [
        400,
        400 + len(short_passage),
        400,
        401,
        0,
        0,
        0,
    ]
