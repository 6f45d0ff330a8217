"""Score texts with a hierarchical Pitman-Yor bigram model trained on the full corpus.

The model uses the Chinese restaurant process representation. Each context word has a restaurant whose dishes are the
words that follow it. Each table adds a customer to a shared parent restaurant, whose base distribution is uniform over
the vocabulary plus one unknown word. Gibbs sweeps resample the table counts, and predictions use each restaurant's
probabilities averaged over the sweeps after burn-in.

Neither counts nor words are pruned. Restaurants are sharded, with hot keys split across several shards, and the driver
collects only the hot words. In each sweep, every shard sends its table counts to each word's home shard, which
resamples the word's parent table count and returns the totals. All dishes are then resampled in parallel, conditioned
on the previous sweep's totals.

Texts are split on ASCII whitespace, A to Z are lowercased, and an end-of-text token is appended. Tokens are identified
by a 64-bit hash. A null or blank text yields only the end token. Without training data, every token is unknown and has
probability one. Duplicate rows each count in training. Rows with the same ``doc_id``, including null, are scored as one
document by summing their metrics. Long texts are counted and scored in bounded blocks of tokens, without truncation.
Empty input produces no scores. Other columns are ignored.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlehouse.llm.bigrams import (
    BLOCK_BYTES,
    SHARD_SCHEMA,
    ShardLayout,
    Shard,
    build_count_shards,
    find_sorted_indices,
    joined_pairs,
    plan_shard_layout,
    lean_jobs,
    compact_vocabulary,
    iter_bigrams,
    serialize_shard,
)
from candlehouse.llm.packing import PAYLOAD_SCHEMA, unpack_payloads
from candlehouse.llm.routing import FAN_OUT, Arrays, ShardRouter
from candlehouse.llm.seating import TableCountSampler, mix_seeds
from candlehouse.llm.stirling import MAX_DISCOUNT
from candlehouse.llm.texts import (
    split_into_blocks,
    sizes_to_offsets,
    value_lengths,
    sanitize_text,
)
from candlehouse.operators.joins import join_lookup
from candlehouse.storage import RunFolder, stage

DISCOUNT = 0.85
STRENGTH = 10.0
BURN_IN = 1
SAMPLES = 3
SHARD_BYTES = 12 * 2**20

_NULL_ID_SENTINEL = -(2**63)
_METRIC_COLUMNS = ("n_tokens", "n_known", "base_score", "score")


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``shards`` is a staged table; ``unknown`` is the parent's out-of-vocabulary probability."""

    shards: DataFrame
    layout: ShardLayout
    discount: float
    strength: float
    tokens: int
    vocabulary: int
    unknown: float


def fit_language_model(
    docs: DataFrame,
    discount: float = DISCOUNT,
    strength: float = STRENGTH,
    burn_in: int = BURN_IN,
    samples: int = SAMPLES,
    shard_bytes: int = SHARD_BYTES,
    fan_out: int = FAN_OUT,
) -> LanguageModel:
    """Count all bigrams in ``text`` and estimate table counts by Gibbs sampling.

    Random seeds are derived from the words, so the same input produces the same model regardless of sharding.
    """
    if not (
        0 <= discount <= MAX_DISCOUNT and strength > 0 and burn_in >= 0 and samples > 0
    ):
        raise ValueError(
            f"the discount must be from 0 to {MAX_DISCOUNT}, and the strength and the samples positive"
        )
    spark = docs.sparkSession
    texts = docs.select(sanitize_text("text").alias("text"))
    sampler = _GibbsSampler(
        plan_shard_layout(texts, shard_bytes, max(fan_out, 2)), discount, strength
    )
    with lean_jobs(spark), RunFolder(spark, "seating") as run:
        state = run.stage(build_count_shards(texts, sampler.layout, discount))
        parent, unknown_prob = _ParentRestaurant(0, 0, 0), 0.0
        # The initial table counts are a heuristic rather than a draw, so they never count as a sample.
        for sweep in range(1 + burn_in + samples):
            word_totals = run.stage(sampler.reseat_parent(state, parent, sweep))
            parent = _ParentRestaurant(
                *word_totals.agg(
                    *(
                        F.coalesce(F.sum(name), F.lit(0))
                        for name in _ParentRestaurant._fields
                    )
                ).first()
            )
            weight, is_last = (sweep > burn_in) / samples, sweep == burn_in + samples
            unknown_prob += weight * sampler.unknown(parent)
            next_state = sampler.reseat_contexts(
                state, word_totals, parent, sweep, weight, is_last
            )
            state, prev_state = (stage if is_last else run.stage)(next_state), state
            run.release(prev_state, word_totals)
    n_tokens = state.agg(F.sum("tokens")).first()[0]
    return LanguageModel(
        state,
        sampler.layout,
        discount,
        strength,
        n_tokens,
        parent.vocabulary,
        unknown_prob,
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``n_tokens``, ``n_known``, ``score`` (log10 probability) and ``perplexity`` per integer ``doc_id``.

    ``base_score`` is a baseline for comparison: the score under a unigram model with add-0.5 smoothing.
    """
    layout = model.layout
    compute_metrics = partial(
        _compute_partial_metrics, model=replace(model, shards=None)
    )
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL)).alias(
            "doc_id"
        ),
        sanitize_text("text"),
    )
    token_router = layout.route_of_pairs(_take_tokens, _concat_tokens)
    metric_router = layout.route(
        lambda block: (block[0] * 0x5851F42D4C957F2D >> 32) % layout.shards
    )
    tokens = token_router.deliver(
        texts.toDF("doc_id", "text").mapInArrow(
            partial(_partition_tokens, route=token_router), PAYLOAD_SCHEMA
        )
    )
    # Salt shards skewed by a frequent bigram. Each salt ("lane") gets a shard replica and a subset of the documents.
    n_salts = F.ceil(F.col("tokens") * layout.shards / (2 * model.tokens + 1)).cast(
        "int"
    )
    salt_counts = model.shards.select(
        "shard", F.greatest(n_salts, F.lit(1)).alias("lanes")
    )
    tokens = join_lookup(
        tokens.withColumn("lane", F.spark_partition_id()),
        salt_counts,
        ["shard"],
        F.col("lane"),
    )
    tokens = tokens.select(
        "shard", (F.col("lane") % F.col("lanes")).alias("lane"), "payload"
    )
    replicas = model.shards.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.greatest(n_salts, F.lit(1)) - 1))
    )

    def score_shard(state: pa.Table, dealt: pa.Table) -> pa.Table:
        return metric_router.send(
            _sum_metrics_by_id(
                compute_metrics(Shard(*next(unpack_payloads(state))), dealt)
            )
        )

    def aggregate_metrics(table: pa.Table) -> pa.Table:
        return pa.table(
            _sum_metrics_by_id(unpack_payloads(table)), ["doc_id", *_METRIC_COLUMNS]
        )

    partial_metrics = (
        replicas.groupBy("shard", "lane")
        .cogroup(tokens.groupBy("shard", "lane"))
        .applyInArrow(score_shard, PAYLOAD_SCHEMA)
    )
    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    with lean_jobs(docs.sparkSession):
        doc_metrics = stage(
            metric_router.deliver(partial_metrics)
            .groupBy("shard")
            .applyInArrow(aggregate_metrics, schema)
        )
    perplexity = F.pow(10, -F.col("score") / F.col("n_tokens"))
    return doc_metrics.withColumns(
        {
            "doc_id": F.nullif("doc_id", F.lit(_NULL_ID_SENTINEL)),
            "perplexity": perplexity,
        }
    )


class _ParentRestaurant(NamedTuple):
    """Aggregate counts for the shared parent restaurant."""

    vocabulary: int
    customers: int
    tables: int


class _GibbsSampler:
    """Runs the two phases of a Gibbs sweep, each as a Spark job over the shards."""

    def __init__(self, layout: ShardLayout, discount: float, strength: float):
        self.layout = layout
        self.discount = discount
        self.strength = strength
        self.seating = TableCountSampler(discount)
        # Both record types start with the source shard id and the word's index in that shard. Reports have the word next.
        self.reports = layout.route(lambda block: layout.home(block[2]))
        self.replies = layout.route(itemgetter(0))

    def unknown(self, parent: _ParentRestaurant) -> float:
        """Return the probability that the parent restaurant assigns to any single word by opening a new table."""
        new_table_weight = self.strength + self.discount * parent.tables
        return (
            new_table_weight
            / (self.strength + parent.customers)
            / (parent.vocabulary + 1)
        )

    def reseat_parent(
        self, state: DataFrame, prev_parent: _ParentRestaurant, sweep: int
    ) -> DataFrame:
        """Resample the parent's table counts and return the global totals for each shard's words.

        The extra columns sum to the fields of a ``_ParentRestaurant``.
        """

        def aggregate_and_resample(key: tuple, table: pa.Table) -> pa.Table:
            source_shards, word_indices, words, *partial_counts = self.reports.join(
                list(unpack_payloads(table))
            )
            unique_words, inverse = np.unique(words, return_inverse=True)
            counts, restaurant_tables, customers = (
                np.bincount(inverse, values).astype(np.int64)
                for values in partial_counts
            )
            tables = np.minimum(customers, 1)
            if sweep:
                new_table_weights = np.full(
                    len(unique_words),
                    self.strength + self.discount * max(prev_parent.tables - 1, 0),
                )
                uniform_probs = np.full(
                    len(unique_words), 1 / (prev_parent.vocabulary + 1)
                )
                tables = self.seating.draw(
                    customers,
                    new_table_weights,
                    uniform_probs,
                    mix_seeds(unique_words, 2 * sweep),
                )
            totals = counts, restaurant_tables, customers, tables
            replies = self.replies.send(
                [source_shards, word_indices, *(total[inverse] for total in totals)]
            )
            for name, total in zip(
                _ParentRestaurant._fields,
                (np.count_nonzero(counts), customers.sum(), tables.sum()),
            ):
                replies = replies.append_column(
                    name, pa.array(np.where(np.arange(len(replies)) == 0, total, 0))
                )
            return replies

        reports = self.reports.deliver(
            state.select("shard", "payload").mapInArrow(self._report, PAYLOAD_SCHEMA)
        )
        return reports.groupBy("shard").applyInArrow(
            aggregate_and_resample,
            f"{PAYLOAD_SCHEMA}, vocabulary long, customers long, tables long",
        )

    def reseat_contexts(
        self,
        state: DataFrame,
        word_totals: DataFrame,
        parent: _ParentRestaurant,
        sweep: int,
        weight: float,
        is_last: bool,
    ) -> DataFrame:
        """Add the current sample to the running means with ``weight``, then resample table counts unless ``is_last``."""

        def sweep_shard(
            key: tuple, shard_state: pa.Table, replies: pa.Table
        ) -> pa.Table:
            shard = Shard(*next(unpack_payloads(shard_state)))
            totals = np.zeros((4, len(shard.words)), np.int64)
            for _, word_indices, *reply_totals in unpack_payloads(replies):
                totals[:, word_indices] = reply_totals
            counts, restaurant_tables, customers, tables = totals
            parent_probs = (customers - self.discount * tables) / (
                self.strength + parent.customers
            ) + self.unknown(parent)
            shard.mean_restaurant_tables[:] += weight * restaurant_tables
            shard.mean_parent[:] += weight * parent_probs
            shard.mean_tables[:] += weight * shard.tables
            shard.counts[:] = counts
            if not is_last:
                # Most dishes have a single customer and so exactly one table; skip them.
                repeated = np.flatnonzero(shard.customers > 1)
                contexts = shard.contexts[repeated]
                dishes = shard.dishes[repeated]
                new_table_weights = self.strength + self.discount * (
                    restaurant_tables[contexts] - shard.tables[repeated]
                )
                seeds = (
                    mix_seeds(shard.words, 2 * sweep + 1).view(np.int64)[contexts]
                    ^ shard.words[dishes]
                )
                shard.tables[repeated] = self.seating.draw(
                    shard.customers[repeated],
                    new_table_weights,
                    parent_probs[dishes],
                    seeds,
                )
            return serialize_shard(key[0].as_py(), shard)

        routed_replies = self.replies.deliver(word_totals.select("shard", "payload"))
        return (
            state.groupBy("shard")
            .cogroup(routed_replies.groupBy("shard"))
            .applyInArrow(sweep_shard, SHARD_SCHEMA)
        )

    def _report(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each word's local counts to its home shard: customers and tables as a context, and tables as a dish."""
        for batch in batches:
            for shard_id, arrays in zip(
                batch["shard"].to_pylist(), unpack_payloads(batch)
            ):
                shard = Shard(*arrays)
                bincount_args = (
                    (shard.contexts, shard.customers),
                    (shard.contexts, shard.tables),
                    (shard.dishes, shard.tables),
                )
                partial_counts = (
                    np.bincount(*args, len(shard.words)).astype(np.int64)
                    for args in bincount_args
                )
                word_indices = np.arange(len(shard.words), dtype=np.int32)
                yield from self.reports.send(
                    [
                        np.full_like(word_indices, shard_id),
                        word_indices,
                        shard.words,
                        *partial_counts,
                    ]
                ).to_batches()


def _partition_tokens(
    batches: Iterator[pa.RecordBatch], route: ShardRouter
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in split_into_blocks(value_lengths(batch["text"]), BLOCK_BYTES):
            for bigrams in iter_bigrams(batch["text"][block]):
                yield from route.send(
                    [*bigrams, batch["doc_id"][block].to_numpy()]
                ).to_batches()


def _take_tokens(block: Arrays, at: np.ndarray) -> Arrays:
    """Select tokens for a payload. Each document's tokens are contiguous, so document ids are run-length encoded."""
    words, contexts, dishes, rows, doc_ids = block
    unique_rows, token_counts = np.unique(rows[at], return_counts=True)
    return (
        *compact_vocabulary(words, contexts[at], dishes[at]),
        doc_ids[unique_rows],
        token_counts,
    )


def _concat_tokens(contents: Sequence[Arrays]) -> Arrays:
    *bigrams, doc_ids, token_counts = joined_pairs(contents)
    return *bigrams, np.repeat(np.arange(len(doc_ids)), token_counts), doc_ids


def _compute_partial_metrics(
    shard: Shard, dealt: pa.Table, model: LanguageModel
) -> Iterator[list[np.ndarray]]:
    """Yield document ids and their partial metrics for each block of bigrams routed to this shard.

    A bigram's probability is the product of its word's parent probability, the context's backoff weight, and a gain
    that is 1 for unseen bigrams. Every token is a context exactly once, so its parent probability is counted there.
    """
    counts = np.append(shard.counts, 0)
    parent_probs = np.append(shard.mean_parent.astype(float), model.unknown)
    new_table_weights = model.strength + model.discount * np.append(
        shard.mean_restaurant_tables.astype(float), 0
    )
    log_unigram = np.log10(
        (counts + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1))
    )
    log_backoff = np.log10(parent_probs * new_table_weights / (model.strength + counts))
    discounted_counts = shard.customers - model.discount * shard.mean_tables.astype(
        float
    )
    log_gains = np.append(
        np.log10(
            1
            + discounted_counts
            / (new_table_weights[shard.contexts] * parent_probs[shard.dishes])
        ),
        0,
    )
    bigram_keys = shard.contexts.astype(np.int64) << 32 | shard.dishes

    is_known = np.sign(counts)
    for words, contexts, dishes, doc_ids, token_counts in unpack_payloads(dealt):
        word_indices = find_sorted_indices(shard.words, words)
        contexts = word_indices[contexts]
        bigram_indices = find_sorted_indices(
            bigram_keys, contexts << 32 | word_indices[dishes]
        )
        metrics = (
            is_known[contexts],
            log_unigram[contexts],
            log_backoff[contexts] + log_gains[bigram_indices],
        )
        yield [
            doc_ids,
            token_counts,
            *(
                np.add.reduceat(metric, sizes_to_offsets(token_counts)[:-1])
                for metric in metrics
            ),
        ]


def _sum_metrics_by_id(partial_metrics: Iterable[list[np.ndarray]]) -> list[np.ndarray]:
    """Return the distinct document ids, followed by each metric summed by id."""
    empty_columns = [
        np.zeros(0, dtype) for dtype in (np.int64, np.int64, np.int64, float, float)
    ]
    doc_ids, *metrics = (
        np.concatenate(column) for column in zip(empty_columns, *partial_metrics)
    )
    unique_ids, inverse = np.unique(doc_ids, return_inverse=True)
    return [
        unique_ids,
        *(np.bincount(inverse, metric).astype(metric.dtype) for metric in metrics),
    ]
