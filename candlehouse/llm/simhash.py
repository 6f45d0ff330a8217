"""Group near-duplicate documents by SimHash fingerprints (Charikar, 2002), searched with vantage-point trees.

Fingerprints are deduplicated before the search. The top levels of a tree, fitted on a bounded sample, partition the
fingerprints into shards that overlap at their boundaries, and each task builds the rest of the tree for its shard.
The sample affects only load balancing: no match is ever missed.

A pair within the maximum distance is within half that distance in at least one half of the fingerprint, so each half
gets its own tree with half the radius. This reduces the overlap per level from 29% to 14%, and the work from n^1.6 to
n^1.2.

Null or blank texts have fingerprint zero and are matched like any other. Repeated rows are treated as duplicates. A
null id is a group's minimum only if the group has no other id. Very long texts are hashed one slice at a time. Empty
input produces empty output. Columns other than ``doc_id`` and ``text`` are ignored.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlehouse.llm import vantage
from candlehouse.llm.sampling import draw
from candlehouse.llm.texts import (
    blockwise_udf,
    iter_text_slices,
    row_key,
    unused_column_name,
)
from candlehouse.operators.components import smallest_connected
from candlehouse.operators.joins import join_skewed
from candlehouse.session import eager_shuffle_cleanup
from candlehouse.storage import RunFolder, scratch, stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
SHARD_FINGERPRINTS = 4096
MAX_TASK_FINGERPRINTS = 2**20
MAX_SAMPLE = 2**20

_SAMPLE_PER_SHARD = 64
_VOTE_BLOCK_SIZE = 2**15


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash as a long, setting each bit that is set in over half of the word shingles' XXH64 hashes.

    Only ASCII letters are lower-cased. A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        sliced_texts = (
            [(part[0].as_py() for part in iter_text_slices(texts))]
            if len(texts) == 1
            else zip(texts.to_pylist())
        )
        return pa.array(
            [_compute_fingerprint(parts, shingle_words) for parts in sliced_texts],
            pa.int64(),
        )

    return blockwise_udf(compute_fingerprints, "long")(
        F.coalesce(text, F.lit("")).cast("binary")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id`` (its connected component's minimum id)."""
    fingerprints = stage(
        docs.select(
            row_key(docs).alias("key"),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    grouped = join_skewed(
        fingerprints,
        _with_group_min_key(fingerprints, max_distance),
        ["fingerprint"],
        F.col("key"),
    )
    return grouped.select(
        "key.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the document with the smallest id in each near-duplicate group, unchanged."""
    with RunFolder(docs.sparkSession, "simhash") as run_folder:
        fingerprints = run_folder.stage(
            docs.select(
                row_key(docs).alias("key"),
                simhash("text", shingle_words).alias("fingerprint"),
            )
        )
        min_keys = (
            _with_group_min_key(fingerprints, max_distance).select("first").distinct()
        )
    temp_col = unused_column_name(docs)
    keyed_docs = docs.withColumn(temp_col, row_key(docs))
    representatives = keyed_docs.join(
        min_keys.hint("merge"), keyed_docs[temp_col] == min_keys["first"], "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy(temp_col).orderBy(temp_col))
    return (
        representatives.withColumn(temp_col, row_number)
        .filter(F.col(temp_col) == 1)
        .drop(temp_col)
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_FINGERPRINTS,
    task_size: int = MAX_TASK_FINGERPRINTS,
) -> DataFrame:
    """Return edges (``a``, ``b``) that link distinct fingerprints into near-duplicate groups.

    The edges have the same connected components as the graph of all pairs within ``max_distance``.
    """
    total = fingerprints.count()
    fraction = min(
        _SAMPLE_PER_SHARD / max(shard_size, 2 * _SAMPLE_PER_SHARD),
        MAX_SAMPLE / max(total, 1),
    )
    sample_df = (
        fingerprints.select("fingerprint")
        .filter(draw("fingerprint") < fraction)
        .limit(2 * MAX_SAMPLE)
    )
    sample = np.sort(sample_df.toArrow()["fingerprint"].to_numpy()).view(np.uint64)
    full_metric = vantage.Metric(vantage.ALL_BITS, max_distance)
    metrics = [
        (vantage.Metric(mask, max_distance // 2), full_metric)
        for mask in vantage.HALF_MASKS
    ]
    leaf_points, task_points = (
        max(16, int(size * fraction)) for size in (shard_size, task_size)
    )
    trees = [
        vantage.fit_tree(sample, tree_metrics, leaf_points, task_points)
        for tree_metrics in metrics
    ]

    def find_shard_edges(key: tuple, shard: pa.Table) -> pa.Table:
        points = np.sort(shard["fingerprint"].to_numpy())
        roots = points[
            vantage.find_connected_components(
                points.view(np.uint64), metrics[key[0].as_py()], max_distance
            )
        ]
        return pa.table({"a": points[roots != points], "b": roots[roots != points]})

    schema = "tree long, leaf long, tile long, fingerprint long"
    partitioned = fingerprints.select("fingerprint").mapInArrow(
        partial(_partition_fingerprints, trees=trees), schema
    )
    return partitioned.groupBy("tree", "leaf", "tile").applyInArrow(
        find_shard_edges, "a long, b long"
    )


def _compute_fingerprint(parts: Iterable[bytes], shingle_words: int) -> int:
    """Compute the fingerprint of a text supplied as parts split at whitespace."""
    words, votes, n_shingles = [], np.zeros(64, np.int64), 0
    for part in parts:
        words = words[max(len(words) - shingle_words + 1, 0) :] + part.lower().split()
        n_shingles += _accumulate_votes(
            zip(*(words[offset:] for offset in range(shingle_words))), votes
        )
    if words and not n_shingles:
        n_shingles = _accumulate_votes([words], votes)
    return int(np.packbits(2 * votes > n_shingles).view("<i8")[0])


def _accumulate_votes(shingles: Iterable[Sequence[bytes]], votes: np.ndarray) -> int:
    """Add the bits of each shingle's hash to ``votes`` in place, and return the number of shingles."""
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    for start in range(0, len(hashes), _VOTE_BLOCK_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BLOCK_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return len(hashes)


def _partition_fingerprints(
    batches: Iterator[pa.RecordBatch], trees: list[vantage.Node | vantage.Leaf]
) -> Iterator[pa.RecordBatch]:
    """Assign each fingerprint to its shards. A shard split into several parts gets one tile per pair of parts."""
    for batch in batches:
        assignments = []
        for tree_index, tree in enumerate(trees):
            for leaf, points in vantage.route(
                tree, batch["fingerprint"].to_numpy().view(np.uint64)
            ):
                own_part = (
                    (points * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32))
                    % leaf.parts
                ).astype(np.int64)
                for other_part in range(leaf.parts):
                    tile = np.minimum(own_part, other_part) * leaf.parts + np.maximum(
                        own_part, other_part
                    )
                    assignments.append(
                        np.stack(
                            np.broadcast_arrays(
                                tree_index, leaf.number, tile, points.view(np.int64)
                            )
                        )
                    )
        if assignments:
            yield pa.record_batch(
                list(np.hstack(assignments)), ["tree", "leaf", "tile", "fingerprint"]
            )


def _with_group_min_key(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct fingerprint with ``first``, the minimum key in its group."""
    spark = fingerprints.sparkSession
    with eager_shuffle_cleanup(spark), RunFolder(spark, "simhash") as run_folder:
        deduplicated = run_folder.stage(
            fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key"))
        )
        with scratch(spark):
            roots = smallest_connected(
                find_near_duplicate_edges(deduplicated, max_distance)
            ).withColumnRenamed("node", "fingerprint")
            with_roots = deduplicated.join(roots, "fingerprint", "left")
            members = run_folder.stage(
                with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
            )
        min_keys = members.groupBy("root").agg(F.min("key").alias("first"))
        return stage(
            join_skewed(members, min_keys, ["root"], F.col("fingerprint")).select(
                "fingerprint", "first"
            )
        )
