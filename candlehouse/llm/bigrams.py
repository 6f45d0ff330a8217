"""Bigram counts for a corpus, stored in shards of bounded size.

Bigrams are partitioned by their first word, the *context*. A context with too many bigrams for one shard is salted
across several. Tasks pre-aggregate each block of text, so a frequent bigram is shuffled only once per block.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlehouse.llm.packing import (
    PAYLOAD_SCHEMA,
    unpack_payloads,
    pack,
    build_payload_table,
)
from candlehouse.llm.routing import Arrays, ShardRouter
from candlehouse.llm.texts import (
    split_into_blocks,
    hash_strings,
    sizes_to_offsets,
    value_lengths,
    tokenize_block,
)
from candlehouse.session import eager_shuffle_cleanup, session_setting

BLOCK_BYTES = 10 * 2**20
BLOCK_TOKENS = 2**21
SHARD_SCHEMA = f"{PAYLOAD_SCHEMA}, tokens long"

# Words never contain whitespace, so a space can mark both the start and the end of a text.
_BOUNDARY_TOKEN = " "
_BATCH_BYTES = "9m"
_SAMPLE_BYTES_PER_SHARD = 2**16


class ShardLayout(NamedTuple):
    """Maps bigrams to shards. A hot context in ``busy`` spans ``spreads`` consecutive shards from its home shard."""

    shards: int
    busy: np.ndarray
    spreads: np.ndarray
    fan_out: int

    def home(self, words: np.ndarray) -> np.ndarray:
        return words % self.shards

    def shard_of(
        self, words: np.ndarray, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the shard ID of each bigram. ``contexts`` and ``targets`` are indices into ``words``."""
        spreads = np.append(self.spreads, 1)[find_sorted_indices(self.busy, words)]
        home, spread, salt = (
            array.astype(np.uint32)
            for array in (self.home(words), spreads, words >> 33)
        )
        return (home[contexts] + salt[targets] % spread[contexts]) % np.uint32(
            self.shards
        )

    def busy_in(self, shard_id: int) -> np.ndarray:
        return self.busy[(shard_id - self.home(self.busy)) % self.shards < self.spreads]

    def route(self, *callbacks: Callable) -> ShardRouter:
        return ShardRouter(self.shards, self.fan_out, *callbacks)

    def route_of_pairs(self, take: Callable, merge: Callable) -> ShardRouter:
        """Build a router for blocks whose first three arrays are words, contexts and targets."""
        return self.route(lambda block: self.shard_of(*block[:3]), take, merge)


class Shard(NamedTuple):
    """Sorted ``words`` and sorted bigrams that index into them. The ``mean`` arrays accumulate over sampled sweeps."""

    words: np.ndarray
    counts: np.ndarray
    mean_restaurant_tables: np.ndarray
    mean_parent: np.ndarray
    contexts: np.ndarray
    dishes: np.ndarray
    customers: np.ndarray
    tables: np.ndarray
    mean_tables: np.ndarray


def plan_shard_layout(
    texts_df: DataFrame, shard_bytes: int, fan_out: int
) -> ShardLayout:
    """Choose the shard count and sample for hot keys: the few words that would fill over a quarter of a shard."""
    total_bytes = texts_df.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    num_shards = max(
        -(-total_bytes // shard_bytes),
        texts_df.sparkSession.sparkContext.defaultParallelism,
    )
    sample_df = texts_df.sample(
        min(1.0, num_shards * _SAMPLE_BYTES_PER_SHARD / total_bytes), seed=0
    )
    words_df = sample_df.select(
        F.explode(F.split(F.concat(F.lower("text"), F.lit(" ")), r"\s+")).alias("word")
    )
    spread = F.least(
        F.ceil(4 * num_shards * F.count("*") / max(words_df.count(), 1)),
        F.lit(num_shards),
    )
    rows = (
        words_df.groupBy("word")
        .agg(spread.alias("spread"))
        .filter(F.col("spread") > 1)
        .collect()
    )
    hot_keys = hash_strings(
        pa.array([row.word or _BOUNDARY_TOKEN for row in rows], pa.string())
    ).view(np.int64)
    return ShardLayout(
        num_shards,
        np.sort(hot_keys),
        np.array([row.spread for row in rows], np.int64)[hot_keys.argsort()],
        fan_out,
    )


def build_count_shards(
    texts_df: DataFrame, layout: ShardLayout, discount: float
) -> DataFrame:
    """Return one row per shard, including empty shards, with initial table counts estimated from ``discount``."""
    route = layout.route_of_pairs(_take_counts, joined_pairs)
    counts_df = route.deliver(
        texts_df.mapInArrow(partial(_count_bigrams, route=route), PAYLOAD_SCHEMA)
    )
    empty_payload = F.lit(pack(*np.zeros((4, 0), np.int64))).alias("payload")
    empty_shards_df = texts_df.sparkSession.range(layout.shards).select(
        F.col("id").cast("int").alias("shard"), empty_payload
    )

    def build_shard(key: tuple, table: pa.Table) -> pa.Table:
        return serialize_shard(
            key[0].as_py(), _merged(table, layout.busy_in(key[0].as_py()), discount)
        )

    return (
        counts_df.unionByName(empty_shards_df)
        .groupBy("shard")
        .applyInArrow(build_shard, SHARD_SCHEMA)
    )


def serialize_shard(shard_id: int, shard: Shard) -> pa.Table:
    return build_payload_table([(shard_id, pack(*shard))]).append_column(
        "tokens", pa.array([shard.customers.sum()], pa.int64())
    )


@contextmanager
def lean_jobs(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to about one block of text and clean up shuffle files as each job finishes."""
    with eager_shuffle_cleanup(spark), session_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES
    ):
        yield


def find_sorted_indices(sorted_values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``sorted_values``, or ``len(sorted_values)`` if the key is missing."""
    if not len(sorted_values):
        return np.zeros(len(keys), np.int64)
    # Searching for keys in sorted order improves CPU cache locality.
    indices = np.empty(len(keys), np.int64)
    order = keys.argsort()
    positions = np.searchsorted(sorted_values, keys[order])
    indices[order] = np.where(
        sorted_values.take(positions, mode="clip") == keys[order],
        positions,
        len(sorted_values),
    )
    return indices


def iter_bigrams(texts: pa.Array, limit: int = BLOCK_TOKENS) -> Iterator[Arrays]:
    """Yield blocks of vocabulary hashes with each token's context ID, target ID and text index.

    Each block holds at most ``limit`` tokens, so a very long text spans several blocks.
    """
    vocabulary, token_ids, row_indices = tokenize_block(pc.ascii_lower(texts))
    sizes = np.bincount(row_indices, minlength=len(texts)) + 1
    is_word = np.ones(sizes.sum(), bool)
    targets = np.zeros(sizes.sum(), np.int32)
    is_word[np.cumsum(sizes) - 1] = False
    targets[is_word] = token_ids + 1
    token_arrays = (
        np.roll(targets, 1),
        targets,
        np.repeat(np.arange(len(texts), dtype=np.int32), sizes),
    )
    words = np.concatenate(
        [hash_strings(pa.array([_BOUNDARY_TOKEN])), hash_strings(vocabulary)]
    ).view(np.int64)
    return (
        [words, *(array[start : start + limit] for array in token_arrays)]
        for start in range(0, len(targets), limit)
    )


def compact_vocabulary(
    words: np.ndarray, contexts: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Drop unused words from the vocabulary and reindex the bigrams."""
    used_ids = np.concatenate([contexts, targets], dtype=np.intp)
    index_map = np.empty(len(words), np.int32)
    # Each word retains the position of exactly one occurrence, which deduplicates without hashing.
    positions = np.arange(len(used_ids), dtype=np.int32)
    index_map[used_ids[::-1]] = positions[::-1]
    distinct_ids = used_ids.compress(index_map.take(used_ids) == positions)
    index_map[distinct_ids] = positions[: len(distinct_ids)]
    return words[distinct_ids], *np.split(index_map.take(used_ids), 2)


def joined_pairs(contents: Sequence[Arrays]) -> Arrays:
    """Reindex the bigrams of several payloads against a shared vocabulary and concatenate their remaining arrays."""
    vocabularies, contexts, targets, *extra_arrays = zip(*contents)
    words = pa.array(np.concatenate(vocabularies)).dictionary_encode()
    offsets = np.repeat(
        sizes_to_offsets(list(map(len, vocabularies)))[:-1], list(map(len, contexts))
    )
    indices = (
        words.indices.to_numpy()[offsets + np.concatenate(arrays)]
        for arrays in (contexts, targets)
    )
    return [words.dictionary.to_numpy(), *indices, *map(np.concatenate, extra_arrays)]


def _take_counts(block: Arrays, at: np.ndarray) -> Arrays:
    words, contexts, targets, counts = block
    return *compact_vocabulary(words, contexts[at], targets[at]), counts[at]


def _count_bigrams(
    batches: Iterator[pa.RecordBatch], route: ShardRouter
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in split_into_blocks(value_lengths(batch["text"]), BLOCK_BYTES):
            for words, contexts, targets, _ in iter_bigrams(batch["text"][block]):
                keys, counts = np.unique(
                    contexts.astype(np.int64) << 32 | targets, return_counts=True
                )
                yield from route.send(
                    [words, keys >> 32, keys & 0xFFFFFFFF, counts.astype(np.int32)]
                ).to_batches()


def _merged(table: pa.Table, hot_keys: np.ndarray, discount: float) -> Shard:
    """Merge per-block counts into a shard. Its vocabulary includes ``hot_keys`` even if it has no bigrams for them."""
    vocabularies, contexts, targets, counts = zip(*unpack_payloads(table))
    encoded = pa.array(np.concatenate([*vocabularies, hot_keys])).dictionary_encode()
    words, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    indices = ranks[encoded.indices.to_numpy()]
    index_maps = np.split(
        indices, sizes_to_offsets([len(vocabulary) for vocabulary in vocabularies])[1:]
    )
    keys = [
        index_map[context_ids] << 32 | index_map[target_ids]
        for index_map, context_ids, target_ids in zip(index_maps, contexts, targets)
    ]
    # A plain sort is much faster than an argsort, so only keys with counts above one are looked up.
    keys = np.concatenate(keys)
    counts = np.concatenate(counts)
    repeated_keys, (keys, bigram_counts) = keys[counts > 1], np.unique(
        keys, return_counts=True
    )
    np.add.at(
        bigram_counts,
        find_sorted_indices(keys, repeated_keys),
        counts[counts > 1].astype(np.int64) - 1,
    )
    table_counts = np.rint(bigram_counts**discount).astype(np.int64)
    word_arrays = np.zeros(len(words), np.int64), *np.zeros((2, len(words)), np.float32)
    bigram_arrays = (
        (keys >> 32).astype(np.int32),
        keys.astype(np.int32),
        bigram_counts,
        table_counts,
        np.zeros(len(keys), np.float32),
    )
    return Shard(words, *word_arrays, *bigram_arrays)
