"""Detect benchmark contamination by fuzzy matching test items against documents.

An item of n characters matches a substring within ``k = floor(error_rate * n)`` edits, ignoring case and spacing. Each
item is split into k + 1 pieces, so k edits must leave at least one intact. Hashing at every text position finds exact
piece matches, and each hit is verified with Myers' bit-parallel edit distance: first for a few neighbouring pieces,
which fit in a machine word and are checked for all hits at once, and then for the whole item. No match within the edit
budget is missed. Items shorter than ``min_chars`` would cause false positives, so they must match exactly, as whole words.

The search does not shuffle the corpus. The index is broadcast and takes about five bytes per benchmark character. Each
pass covers ``block_chars`` characters (67 million by default), so larger benchmarks need multiple passes.

Null or empty documents and null or blank items never match. Items are deduplicated, and duplicate documents get the
same result. Very long texts are searched in chunks. If either table is empty, there are no matches. Other columns pass
through unchanged.
"""

from collections.abc import Iterable
from functools import reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlehouse.llm.pieces import ItemIndex
from candlehouse.llm.texts import blockwise_udf, row_key, sanitize_text
from candlehouse.storage import stage

ERROR_RATE = 0.1
MIN_CHARS = 20
BLOCK_CHARS = 2**26


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_chars: int = MIN_CHARS,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return one row per matching document and item: ``doc_id``, ``item_id`` and the minimum edit distance, ``edits``."""
    return _find_matches(
        docs,
        F.col("doc_id"),
        _split_benchmark(benchmark, block_chars),
        error_rate,
        min_chars,
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_chars: int = MIN_CHARS,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Drop documents that contain a benchmark item. With multiple blocks, only the keys of those documents are staged."""
    blocks = _split_benchmark(benchmark, block_chars)
    if len(blocks) == 1:
        return docs.filter(
            F.size(_search_index(_broadcast_index(blocks[0], error_rate, min_chars)))
            == 0
        )
    matched_keys = (
        _find_matches(docs, row_key(docs).alias("key"), blocks, error_rate, min_chars)
        .select("key")
        .distinct()
    )
    return docs.join(matched_keys, row_key(docs) == matched_keys["key"], "left_anti")


def _split_benchmark(benchmark: DataFrame, block_chars: int) -> list[DataFrame]:
    """Deduplicate the items and hash-partition them into one or more blocks of up to roughly ``block_chars`` characters."""
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text("text").alias("text")
    ).distinct()
    num_blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 1) // block_chars)
    return [
        items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block)
        for block in range(num_blocks)
    ]


def _broadcast_index(block: DataFrame, error_rate: float, min_chars: int) -> Broadcast:
    """Build a block's index and broadcast only its arrays, since executors may be unable to import ``ItemIndex``."""
    return block.sparkSession.sparkContext.broadcast(
        vars(ItemIndex(block.collect(), error_rate, min_chars))
    )


def _search_index(index: Broadcast) -> Column:
    def search_batch(texts: pa.Array) -> pa.Array:
        return ItemIndex.of_arrays(index.value).search(texts)

    return blockwise_udf(search_batch, "array<struct<item_id: long, edits: int>>")(
        sanitize_text("text")
    )


def _find_matches(
    docs: DataFrame,
    key: Column,
    blocks: Iterable[DataFrame],
    error_rate: float,
    min_chars: int,
) -> DataFrame:
    block_matches = []
    for block in blocks:
        index = _broadcast_index(block, error_rate, min_chars)
        results = docs.select(key, _search_index(index).alias("matches"))
        block_matches.append(
            stage(results.select("*", F.inline("matches")).drop("matches"))
        )
        index.destroy()
    return reduce(DataFrame.union, block_matches)
