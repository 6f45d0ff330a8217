import hashlib
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlehouse.llm.infilling import Infilling, rotate
from candlehouse.llm.queries import infilling_round_trip
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    collect_by_id,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)

COLUMNS = ["n", "form", "prefix_chars", "middle_chars", "output"]
EDGE_CASE_FRAGMENTS = st.lists(
    st.sampled_from([*"<>PSM é語😀\n\0@", "<P", "S>", "<M>", "ab"])
)


def reference_infill(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(
        f"1:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    h1, h2, h3, h4 = (
        int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)
    )
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return len(units), "plain", None, None, text
    middle_start, middle_end = sorted([h1 % (len(units) + 1), h2 % (len(units) + 1)])
    prefix, middle, suffix = map(
        "".join,
        (units[:middle_start], units[middle_start:middle_end], units[middle_end:]),
    )
    if h4 % 100 < 20:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


@pytest.mark.parametrize("size", [0, 1, 7, 2**17, 2**17 + 1, 2**19 + 3])
def test_rotate_swaps_adjacent_blocks(size):
    data = bytes(i * i % 251 for i in range(size))
    for start, split in [
        (0, 0),
        (0, size),
        (size // 5, size // 2),
        (size // 3, size // 3),
    ]:
        rotated = bytearray(data)
        rotate(rotated, start, split)
        assert rotated == data[:start] + data[split:] + data[start:split]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(-5, 10**12), EDGE_CASE_FRAGMENTS.map("".join) | st.text()
        ),
        min_size=1,
        max_size=5,
    )
)
def test_rearrange_matches_reference_and_round_trips(docs):
    infilling = Infilling()
    texts = [text for _, text in docs]
    rearranged = infilling._rearrange_texts(
        pa.array(texts), pa.array([str(doc_id) for doc_id, _ in docs])
    )
    assert [tuple(row.values()) for row in rearranged.to_pylist()] == [
        reference_infill(*doc) for doc in docs
    ]
    assert (
        infilling._restore_texts(
            rearranged.field("output"), rearranged.field("form")
        ).to_pylist()
        == texts
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "word"),
        (None, generate_text(1, 20)),
        (5, "a <S> b"),
        *[(6, generate_text(2, 30))] * 2,
    ]
    rows += [(7, generate_text(3, 1000) * 1000), (8, "語" * 10**6), (-9, "x" * 10**6)]
    docs_df = with_conflicting_columns(
        documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    )
    infilling = Infilling()
    rearranged_df = infilling.rearrange(
        docs_df.selectExpr("*", "0 AS form", "'old' AS n")
    )
    actual = rearranged_df.withColumn(
        "restored", infilling.restore("output", "form")
    ).collect()
    assert Counter(tuple(row[name] for name in COLUMNS) for row in actual) == Counter(
        reference_infill(*row) for row in rows
    )
    assert all(row.restored == (row.text or "") for row in actual)
    assert {row[name] for row in actual for name in CONFLICTING_COLUMNS} == {"extra"}


def test_empty_input_returns_no_rows(spark):
    assert Infilling().rearrange(documents(spark, [])).collect() == []


def test_restore_returns_null_for_malformed_input(spark):
    # These rows are intentionally malformed.
    rows = [
        ("<P>a<S>c", "psm"),
        ("<P>a<S>c<M>b", "spm"),
        ("x<P>a<S>c<M>b", "psm"),
        (None, "psm"),
        ("a", None),
    ]
    restored_df = table(spark, rows, "output string, form string").select(
        Infilling().restore("output", "form")
    )
    assert [row[0] for row in restored_df.collect()] == [None] * len(rows)


def test_supports_custom_sentinels_and_rates():
    infilling = Infilling(
        7, 100, 50, b"<|fim_prefix|>", b"<|mid|>", b"<|fim_suffix_here|>"
    )
    texts = [generate_text(seed, 12) + "<P>" for seed in range(200)]
    rearranged = infilling._rearrange_texts(
        pa.array(texts), pa.array(map(str, range(200)))
    )
    form_counts = Counter(rearranged.field("form").to_pylist())
    assert form_counts.keys() == {"psm", "spm"} and 70 < form_counts["spm"] < 130
    assert (
        infilling._restore_texts(
            rearranged.field("output"), rearranged.field("form")
        ).to_pylist()
        == texts
    )


@pytest.mark.parametrize("middle", [b"<P>", b"", b"##", b"x<S>y", b">m"])
def test_rejects_sentinels_that_can_overlap(middle):
    with pytest.raises(ValueError):
        Infilling(middle=middle)


def test_query_matches_reference_on_sample_corpus(spark, data_root):
    rows = collect_by_id(infilling_round_trip(spark, str(data_root / "sf0.01")))
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet")).collect()
    assert len(rows) == len(docs)
    for doc in docs:
        *split_metadata, output = reference_infill(doc.doc_id, doc.text)
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (output, doc.text or "")
        ]
        assert list(rows[doc.doc_id]) == [doc.doc_id, *split_metadata, *digests]
