import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pytest

from candlehouse.llm import stirling
from candlehouse.llm.bigrams import Shard
from candlehouse.llm.packing import PAYLOAD_SCHEMA, pack, unpack
from candlehouse.llm.perplexity import (
    DISCOUNT,
    STRENGTH,
    fit_language_model,
    score_texts,
)
from candlehouse.llm.queries import language_model_scores
from candlehouse.llm.routing import ShardRouter
from candlehouse.llm.seating import MAX_TABULATED_CUSTOMERS, TableCountSampler
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def assert_counts_and_base(rows, texts_by_id, train_texts):
    counts = Counter(token for text in train_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text in texts_by_id.items():
        tokens, row = tokenize(text), rows[doc_id]
        base_score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert (
            row.base_score == pytest.approx(base_score, rel=1e-10)
            and -math.inf < row.score <= 0
        )


def test_pack_unpack_round_trip():
    arrays = [
        np.arange(-5, 70_000),
        np.zeros(0, np.uint8),
        np.linspace(0, 1, 9, dtype=np.float32)[::2],
    ]
    for original, unpacked in zip(arrays, unpack(pack(*arrays)), strict=True):
        assert original.dtype == unpacked.dtype and np.array_equal(original, unpacked)


def test_payload_count_scales_with_data_not_blocks_times_shards(spark):
    router = ShardRouter(60, 4, lambda block: block[0] % 60)

    def route_batches(batches):
        for block_id in (
            row_id for batch in batches for row_id in batch["id"].to_pylist()
        ):
            yield from router.send(
                [np.arange(120 * block_id, 120 * (block_id + 1))]
            ).to_batches()

    payloads_df = spark.range(100).mapInArrow(route_batches, PAYLOAD_SCHEMA)
    shard_payloads = [
        (row.shard, *unpack(row.payload))
        for row in router.deliver(payloads_df).collect()
    ]
    assert payloads_df.count() == 100 * 4 and len(shard_payloads) <= 100 * 4
    assert all(set(values % 60) == {shard} for shard, values in shard_payloads)
    assert sorted(np.concatenate([values for _, values in shard_payloads])) == list(
        range(12_000)
    )


def test_sampled_table_counts_match_exhaustive_enumeration():
    discount = 0.6
    concentration = 2.0
    parent_prob = 0.3
    num_customers = 5
    weights = np.zeros(num_customers + 1)
    for assignments in product(
        *(range(num_seated + 1) for num_seated in range(num_customers))
    ):
        table_sizes, weight = [], 1.0
        for table_idx in assignments:
            if table_idx == len(table_sizes):
                weight *= (concentration + discount * len(table_sizes)) * parent_prob
                table_sizes.append(1)
            elif table_idx < len(table_sizes):
                weight *= table_sizes[table_idx] - discount
                table_sizes[table_idx] += 1
            else:
                weight = 0
        weights[len(table_sizes)] += weight
    sampler_args = [
        np.full(50_000, value) for value in (num_customers, concentration, parent_prob)
    ]
    samples = TableCountSampler(discount).draw(*sampler_args, np.arange(50_000))
    assert np.bincount(samples) / len(samples) == pytest.approx(
        weights / weights.sum(), abs=0.01
    )


@pytest.mark.parametrize("discount", [0, 0.5, DISCOUNT, stirling.MAX_DISCOUNT])
def test_stirling_integral_matches_recurrence(discount):
    num_customers = MAX_TABULATED_CUSTOMERS + 1
    table_counts = np.arange(1, MAX_TABULATED_CUSTOMERS + 2)
    from_integral = stirling.log_scaled_stirling(
        discount, np.full(num_customers, num_customers), table_counts
    ) + math.lgamma(num_customers)
    assert from_integral == pytest.approx(
        stirling.log_stirling_table(discount, num_customers)[num_customers, 1:],
        abs=1e-6,
    )
    customer_counts = np.full(60, 10**8)
    table_counts = np.geomspace(2, 10**8, 60).astype(np.int64)
    new_table_term = stirling.log_scaled_stirling(
        discount, customer_counts, table_counts - 1
    )
    existing_table_term = stirling.log_scaled_stirling(
        discount, customer_counts, table_counts
    )
    from_recurrence = np.logaddexp(
        new_table_term,
        existing_table_term + np.log(customer_counts - discount * table_counts),
    ) - np.log(customer_counts)
    assert stirling.log_scaled_stirling(
        discount, customer_counts + 1, table_counts
    ) == pytest.approx(from_recurrence, abs=1e-5)


@pytest.mark.parametrize(
    ("opening", "parent"),
    [(10, 1e-4), (1000, 0.01), (5000, 0.08), (1e7, 0.3), (10, 0.99)],
)
def test_sampler_matches_exact_distribution_for_large_customer_count(opening, parent):
    weights = np.ones(1)
    table_counts = np.arange(1, 4001)
    for num_seated in range(1, 4000):
        existing_table_weights = num_seated - DISCOUNT * table_counts[:num_seated]
        new_table_weights = (opening + DISCOUNT * table_counts[:num_seated]) * parent
        weights = np.append(weights * existing_table_weights, 0) + np.append(
            0, weights * new_table_weights
        )
        weights /= weights.sum()
    samples = TableCountSampler(DISCOUNT).draw(
        *(np.full(2000, value) for value in (4000, opening, parent)), np.arange(2000)
    )
    # Compare against the Kolmogorov-Smirnov critical value at significance level 0.001.
    assert np.abs(
        np.cumsum(np.bincount(samples, minlength=4001)[1:] / 2000 - weights)
    ).max() < 1.95 / math.sqrt(2000)


def reference_gibbs_scores(train_texts, texts, num_sweeps=300):
    rng = random.Random(0)
    bigrams = [
        bigram for text in train_texts for bigram in pairwise([None, *tokenize(text)])
    ]
    restaurants = defaultdict(lambda: defaultdict(list))
    uniform_prob = 1 / (len({word for _, word in bigrams}) + 1)

    def compute_table_weights(context, word):
        """Return the weights of the word's existing tables and a new table. Context () is the shared root restaurant."""
        new_table_weight = STRENGTH + DISCOUNT * sum(
            map(len, restaurants[context].values())
        )
        parent_prob = uniform_prob if context == () else compute_probability((), word)
        return [
            *(size - DISCOUNT for size in restaurants[context][word]),
            new_table_weight * parent_prob,
        ]

    def compute_probability(context, word):
        return sum(compute_table_weights(context, word)) / (
            STRENGTH + sum(map(sum, restaurants[context].values()))
        )

    def update_seating(context, word, delta):
        table_sizes = restaurants[context][word]
        weights = compute_table_weights(context, word) if delta > 0 else table_sizes
        (table_idx,) = rng.choices(range(len(weights)), weights)
        if context != () and (
            table_idx == len(table_sizes) or table_sizes[table_idx] + delta == 0
        ):
            update_seating((), word, delta)
        table_sizes.append(0)
        table_sizes[table_idx] += delta
        table_sizes[:] = filter(None, table_sizes)

    mean_probs = Counter()
    for sweep in range(-20, num_sweeps):
        for bigram, delta in product(bigrams, [1] if sweep == -20 else [-1, 1]):
            update_seating(*bigram, delta)
        for bigram in (
            {bigram for text in texts for bigram in pairwise([None, *tokenize(text)])}
            if sweep >= 0
            else ()
        ):
            mean_probs[bigram] += compute_probability(*bigram) / num_sweeps
    return [
        sum(
            math.log10(mean_probs[bigram])
            for bigram in pairwise([None, *tokenize(text)])
        )
        for text in texts
    ]


def test_scores_match_reference_sampler_regardless_of_sharding(spark):
    train_texts = [
        *(generate_text(seed, 25) for seed in range(6)),
        *["the river is green"] * 15,
    ]
    texts = [
        train_texts[0],
        train_texts[-1],
        generate_text(9, 25),
        "the river is unheard of",
    ]
    layouts = [{}, {"shard_bytes": 25, "fan_out": 7}]
    models = [
        fit_language_model(documents(spark, train_texts), **layout)
        for layout in layouts
    ]
    default_scores, small_shard_scores = (
        [
            row.score
            for row in sorted(score_texts(documents(spark, texts), model).collect())
        ]
        for model in models
    )
    assert models[0].layout.shards != models[
        1
    ].layout.shards and default_scores == pytest.approx(small_shard_scores, rel=1e-12)
    assert default_scores == pytest.approx(
        reference_gibbs_scores(train_texts, texts), rel=0.03
    )


def test_sampled_table_counts_are_within_bounds():
    customer_counts = np.array(
        [0, 1, 2, MAX_TABULATED_CUSTOMERS, MAX_TABULATED_CUSTOMERS + 1, 10**9] * 2
    )
    table_counts = TableCountSampler(0.8).draw(
        customer_counts, np.repeat([1e-3, 1e12], 6), np.full(12, 0.5), np.arange(12)
    )
    assert np.all(
        (np.minimum(customer_counts, 1) <= table_counts)
        & (table_counts <= customer_counts)
    )


def test_hierarchical_probabilities_sum_to_one(spark):
    """Each word depends only on the previous word (Markov property), so text probabilities satisfy a linear identity."""
    train_texts = ["a b a a b", "a a a a a a a a c", "B c", "", None, "a b", "a b"]
    model = fit_language_model(documents(spark, train_texts), burn_in=1, samples=2)
    assert model.layout.spreads.max() > 1
    shards = [Shard(*unpack(row.payload)) for row in model.shards.collect()]
    assert (
        sum(shard.customers.sum() for shard in shards) == model.tokens == 27
        and model.vocabulary == 4
    )
    words = ["a", "b", "c", "unseen"]
    texts = ["", *words, *map(" ".join, product(words, repeat=2))]
    rows = collect_by_id(score_texts(documents(spark, texts), model))
    assert_counts_and_base(rows, dict(enumerate(texts)), train_texts)
    text_probs = {text: 10 ** rows[doc_id].score for doc_id, text in enumerate(texts)}
    # With e(v) = p(end | v) and s(v) = p(v | start): P(v w) / P(v) = p(w | v) e(w) / e(v), and each row of p sums to 1.
    ratios = np.array(
        [
            [text_probs[f"{context} {word}"] / text_probs[context] for word in words]
            for context in words
        ]
    )
    inverse_end_probs = np.linalg.solve(np.eye(4) - ratios, np.ones(4))
    assert text_probs[""] + inverse_end_probs @ [
        text_probs[word] for word in words
    ] == pytest.approx(1, abs=1e-4)
    assert text_probs["a b"] > text_probs["b a"]


def test_handles_edge_case_rows_and_bigram_skew(spark):
    texts = [
        None,
        "",
        "É é x\x0by",
        "la " * 100_000,
        generate_text(1, 300),
        generate_text(1, 300),
        generate_text(2, 40),
    ]
    model = fit_language_model(
        with_conflicting_columns(documents(spark, texts[:-1])), burn_in=0, samples=2
    )
    docs_df = with_conflicting_columns(
        documents(spark, [*texts, "x"], [None, 1, 2, 3, 4, 5, 6, 1])
    )
    rows = collect_by_id(score_texts(docs_df, model))
    assert_counts_and_base(
        rows, {None: None, **dict(list(enumerate(texts))[2:])}, texts[:-1]
    )
    assert (
        rows[4].score == pytest.approx(rows[5].score)
        and rows[3].perplexity < 1.01
        and rows[1].n_tokens == 3
    )


def test_handles_empty_inputs(spark):
    model = fit_language_model(documents(spark, []), burn_in=0, samples=1)
    assert score_texts(documents(spark, []), model).collect() == []
    assert tuple(score_texts(documents(spark, ["a b"]), model).first()) == (
        0,
        3,
        0,
        0,
        0,
        1,
    )


def test_query_matches_reference_and_beats_unigram_baseline_on_held_out_documents(
    spark, data_root
):
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet")).collect()
    train_texts = [
        doc.text for doc in docs if zlib.crc32(str(doc.doc_id).encode()) % 5 != 1
    ]
    rows = collect_by_id(language_model_scores(spark, str(data_root / "sf0.01")))
    assert_counts_and_base(rows, {doc.doc_id: doc.text for doc in docs}, train_texts)
    assert {row.train_tokens for row in rows.values()} == {
        sum(len(tokenize(text)) for text in train_texts)
    }
    held_out = [row for row in rows.values() if row.held_out]
    assert len(held_out) == len(docs) - len(train_texts)
    assert sum(row.score for row in held_out) > 0.95 * sum(
        row.base_score for row in held_out
    )
