import pickle
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlehouse.llm.decontamination import find_benchmark_matches, decontaminate
from candlehouse.llm.edit_distance import min_substring_distance
from candlehouse.llm.pieces import ItemIndex, normalise
from candlehouse.llm.queries import benchmark_contamination
from tests.llm.corpus import documents, generate_text, table, with_conflicting_columns

ITEMS_SCHEMA = "item_id long, text string"


def reference_edit_distance(pattern, text, match_substring=True):
    row = [0 if match_substring else j for j in range(len(text) + 1)]
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row) if match_substring else row[-1]


def corrupt_text(text, num_edits, rng):
    """Apply random character deletions, substitutions and insertions to create synthetic test data."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "q", "é" + text[pos]]) + text[pos + 1 :]
    return text


@settings(max_examples=200, deadline=None)
@given(st.text("abc", min_size=1, max_size=90), st.text("abc", max_size=120))
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert min_substring_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize("error_rate", [0, 0.01, 0.1, 0.3])
def test_search_returns_exactly_the_matches_within_error_rate(error_rate):
    rng = random.Random(0)
    items = [
        (item_id, generate_text(item_id, num_words))
        for item_id, num_words in enumerate([5, 9, 14, 26])
    ]
    texts = [
        generate_text(rng.random(), rng.choice([0, 6]))
        + corrupt_text(item, rng.randrange(3 + int(1.4 * error_rate * len(item))), rng)
        + generate_text(rng.random(), rng.choice([0, 6]))
        for _, item in items * 15
    ]
    results = ItemIndex(items, error_rate).search(pa.array(texts)).to_pylist()
    for text, matches in zip(texts, results):
        distances = [
            (item_id, reference_edit_distance(item, normalise(text)), len(item))
            for item_id, item in items
        ]
        expected = {
            (item_id, edits)
            for item_id, edits, length in distances
            if edits <= int(error_rate * length)
        }
        assert {(match["item_id"], match["edits"]) for match in matches} == expected
    assert 0 < sum(map(bool, results)) < len(texts)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("ab é?š", max_size=12), max_size=5),
    st.lists(st.text("ab é?š", max_size=30), max_size=4),
)
def test_short_items_match_exactly_as_whole_words(items, texts):
    results = (
        ItemIndex(list(enumerate(items)), 0.3, min_chars=20)
        .search(pa.array(texts, pa.string()))
        .to_pylist()
    )
    normalised_items = enumerate(map(normalise, items))
    patterns = {
        item_id: rf"(?<!\w){re.escape(item)}(?!\w)"
        for item_id, item in normalised_items
        if item
    }
    for text, matches in zip(texts, results, strict=True):
        expected = {
            (item_id, 0)
            for item_id, pattern in patterns.items()
            if re.search(pattern, normalise(text))
        }
        assert {(match["item_id"], match["edits"]) for match in matches} == expected


def test_large_benchmark_index_is_compact():
    rng = random.Random(0)
    items = [(item_id, rng.randbytes(100).hex()) for item_id in range(10_000)]
    index = ItemIndex(items, 0.1)
    assert len(pickle.dumps(index)) < 5 * 200 * len(items)
    results = index.search(
        pa.array(
            [f"{generate_text(1, 80_000)} {corrupt_text(items[7777][1], 15, rng)}"]
        )
    ).to_pylist()
    assert [match["item_id"] for match in results[0]] == [7777]


def test_query_matches_reference_on_corrupted_items(spark, tmp_path):
    rng = random.Random(1)
    items = [(item_id, generate_text(item_id, 12)) for item_id in range(3)]
    texts = [
        f"{generate_text(10 + edits, 4)} {corrupt_text(item, edits, rng)}"
        for _, item in items
        for edits in range(0, 12, 2)
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, items, ITEMS_SCHEMA).write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = benchmark_contamination(spark, str(tmp_path)).collect()
    for row in rows:
        distances = [
            (reference_edit_distance(item, normalise(texts[row.doc_id])), len(item))
            for _, item in items
        ]
        match_distances = [
            edits for edits, length in distances if edits <= length // 10
        ]
        assert tuple(row)[1:] == (
            bool(match_distances),
            len(match_distances),
            min(match_distances, default=None),
        )
    assert any(row.fewest_edits for row in rows) and not all(
        row.contaminated for row in rows
    )


@pytest.mark.parametrize("block_chars", [10_000, 150])
def test_handles_edge_case_documents_and_items(spark, block_chars):
    first_item = generate_text(1, 30)
    second_item = generate_text(2, 30)
    items_df = table(
        spark,
        [
            (1, first_item),
            (1, first_item),
            (None, second_item),
            (3, None),
            (4, ""),
            (5, "Six? Seven"),
        ],
        ITEMS_SCHEMA,
    )
    unnormalised_item = first_item.upper().replace(" ", "\n ")
    texts = [
        unnormalised_item,
        generate_text(3, 50_000) + second_item,
        generate_text(4, 100),
        None,
        "",
        first_item[:70],
        first_item[70:],
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*texts, "(six?  seven)", texts[0]], [*range(8), None])
    )
    matches = find_benchmark_matches(
        docs_df, items_df, block_chars=block_chars
    ).collect()
    assert sorted(map(tuple, matches), key=repr) == [
        (0, 1, 0),
        (1, None, 0),
        (7, 5, 0),
        (None, 1, 0),
    ]
    clean_df = decontaminate(docs_df, items_df, block_chars=block_chars)
    assert clean_df.columns == docs_df.columns and sorted(
        row.doc_id for row in clean_df.collect()
    ) == [2, 3, 4, 5, 6]


def test_handles_empty_inputs(spark):
    docs_df = documents(spark, [generate_text(1, 30)] * 2, [1, 1])
    items_df = table(spark, [(1, generate_text(1, 30))], ITEMS_SCHEMA)
    assert find_benchmark_matches(docs_df, items_df).count() == 2
    assert (
        find_benchmark_matches(docs_df, items_df.limit(0)).collect()
        == find_benchmark_matches(docs_df.limit(0), items_df).collect()
        == []
    )
    assert decontaminate(docs_df, items_df.limit(0)).count() == 2


def test_query_flags_contaminated_sample_documents(spark, data_root):
    data_dir = data_root / "sf0.01"
    items = [
        normalise(row.text)
        for row in spark.read.parquet(str(data_dir / "benchmark.parquet")).collect()
    ]
    texts_by_id = {
        row.doc_id: normalise(row.text)
        for row in spark.read.parquet(str(data_dir / "documents.parquet")).collect()
    }
    expected = {
        doc_id: any(item in text for item in items)
        for doc_id, text in texts_by_id.items()
    }
    assert {
        row.doc_id: row.contaminated
        for row in benchmark_contamination(spark, str(data_dir)).collect()
    } == expected
