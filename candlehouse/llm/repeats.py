"""Exact substring deduplication: use suffix arrays to remove every long byte string that is repeated in a corpus.

A *window* is the first ``min_bytes`` bytes of a suffix. Equal windows are adjacent in a suffix array, but an array of
the whole corpus does not fit on one machine, so Spark partitions the suffixes into independently sortable buckets:

1. Each window is bucketed by its *anchor* (minimizer), the fixed-size substring with the smallest hash. Equal windows
   have equal anchors. Consecutive windows usually share an anchor, so they are shuffled as one *segment* of the text.
2. Buckets whose anchor occurs only once are skipped. In the rest, segments are deduplicated by a 128-bit digest and
   weighted by their copy count, so a text with a billion copies is sorted once.
3. Each task concatenates a few megabytes of whole buckets, sorts their suffixes with ``suffix_array``, and compares
   adjacent suffixes.
4. Skewed buckets with too many distinct segments, such as those around a widely quoted sentence, are repartitioned
   using longer anchors.

Null texts are treated as empty, and texts shorter than a window are unchanged. Every occurrence is removed, including
the first, so duplicate rows lose their text like any other copy. Ids may be duplicated or null. Other columns pass
through unless an output column of the same name replaces them. Very long texts are searched in 128 kB chunks and are
held whole only for slicing. Empty input produces empty output.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from candlehouse.llm.suffix_array import SuffixSorter
from candlehouse.llm.texts import (
    BLOCK_BYTES,
    split_into_blocks,
    blockwise_udf,
    sizes_to_offsets,
    concat_ranges,
    row_key,
    value_lengths,
    unused_column_name,
    with_fields,
)
from candlehouse.operators.joins import join_lookup, join_skewed
from candlehouse.session import eager_shuffle_cleanup
from candlehouse.storage import RunFolder, stage

MIN_BYTES = 400
MAX_SHARED_WORDS = 50
PASSAGE_WINDOW = 200
MAX_BUCKET_SEGMENTS = 2048
SHARD_BYTES = 2 * 2**20

_SEGMENT_WINDOWS = 1024
_POSITION_BITS = 18
_BYTE_HASHES = np.random.default_rng(0).integers(2**64, size=256, dtype=np.uint64)
_RESULT_SCHEMA = "n_bytes long, n_removed long, spans array<struct<start: long, stop: long>>, kept binary"

_Runs = list[list[int]] | None


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_bucket_segments: int = MAX_BUCKET_SEGMENTS,
) -> DataFrame:
    """Add the columns ``n_bytes``, ``n_removed``, ``spans`` (maximal removed ranges) and ``kept`` (remaining bytes).

    A byte is removed if it lies in a substring of ``min_bytes`` bytes that also occurs at another position in the
    corpus. Matches never cross document boundaries.
    """
    docs_with_runs, runs_col = _with_runs(
        docs, _find_repeated_runs(_texts(docs), min_bytes, max_bucket_segments)
    )
    return with_fields(
        docs_with_runs,
        _make_text_udf(partial(_cut, length=min_bytes), _RESULT_SCHEMA)(
            _text_bytes(), runs_col
        ),
    ).drop(runs_col)


def remove_repeated_text(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    unwanted: Callable[[bytes], bool] = bool,
) -> DataFrame:
    """Remove repeated substrings from ``text``, along with any multi-byte character that a removal splits.

    ``unwanted`` is called on each maximal span of repeated bytes and returns whether to remove it. By default all
    spans are removed.
    """
    docs_with_runs, runs_col = _with_runs(
        docs, _find_repeated_runs(_texts(docs), min_bytes)
    )
    strip_repeats_udf = _make_text_udf(
        partial(_strip_repeats, length=min_bytes, unwanted=unwanted), "string"
    )
    affected_text = F.when(F.col(runs_col).isNotNull(), _text_bytes()).otherwise(
        F.lit(b"")
    )
    return docs_with_runs.withColumn(
        "text", F.coalesce(strip_repeats_udf(affected_text, runs_col), "text")
    ).drop(runs_col)


def remove_repeated_passages(
    docs: DataFrame,
    max_words: int = MAX_SHARED_WORDS,
    min_bytes: int = MIN_BYTES,
    window: int = PASSAGE_WINDOW,
) -> DataFrame:
    """Remove repeated spans that have more than ``max_words`` words or at least ``min_bytes`` bytes.

    Fifty words of prose are about 300 bytes, so a byte threshold alone misses such passages, while a word threshold
    misses scripts without spaces. Spans are built from repeats of ``window`` bytes, so that is their minimum length.
    """
    return remove_repeated_text(
        docs, window, _make_passage_predicate(max_words, min_bytes, window)
    )


def remove_repeated_bytes_and_passages(
    docs: DataFrame,
    max_words: int = MAX_SHARED_WORDS,
    min_bytes: int = MIN_BYTES,
    window: int = PASSAGE_WINDOW,
) -> DataFrame:
    """Combine the columns of ``remove_repeated_bytes`` with the ``text`` of ``remove_repeated_passages``.

    Also adds ``n_passage_bytes``, the number of bytes removed from ``text``. Every occurrence of a long repeat consists
    of short repeats, so the search for long repeats only scans documents that have enough short ones.
    """
    is_passage = _make_passage_predicate(max_words, min_bytes, window)
    texts = _texts(docs)
    short_repeats = _find_repeated_runs(texts, window)
    window_count = F.aggregate(
        "runs", F.lit(0).cast("long"), lambda acc, run: acc + run[1] - run[0] + 1
    )
    with eager_shuffle_cleanup(docs.sparkSession), RunFolder(
        docs.sparkSession, "suspects"
    ) as run_folder:
        candidates = run_folder.stage(
            texts.join(
                short_repeats.where(window_count > min_bytes - window).hint("merge"),
                "id",
                "left_semi",
            )
        )
        long_repeats = _find_repeated_runs(candidates, min_bytes)
    all_repeats = short_repeats.join(
        long_repeats.withColumnRenamed("runs", "long").hint("merge"), "id", "left"
    )
    docs_with_runs, runs_col = _with_runs(
        docs, all_repeats.select("id", F.array("long", "runs").alias("runs"))
    )

    def apply_removals(text: bytes, run_lists: list[_Runs] | None) -> tuple:
        long_runs, short_runs = run_lists or (None, None)
        cleaned_text = _strip_repeats(text, short_runs, window, is_passage)
        n_passage_bytes = (
            0 if cleaned_text is None else len(text) - len(cleaned_text.encode())
        )
        return _cut(text, long_runs, min_bytes), cleaned_text, n_passage_bytes

    result = _make_text_udf(
        apply_removals, f"long struct<{_RESULT_SCHEMA}>, shortened string, lost long"
    )(_text_bytes(), runs_col)
    passage_columns = {
        "text": F.coalesce(F.col(runs_col)["shortened"], "text"),
        "n_passage_bytes": F.col(runs_col)["lost"],
    }
    return with_fields(
        docs_with_runs.withColumn(runs_col, result).withColumns(passage_columns),
        F.col(runs_col)["long"],
    ).drop(runs_col)


def _make_passage_predicate(
    max_words: int, min_bytes: int, window: int
) -> Callable[[bytes], bool]:
    if window > min_bytes:
        raise ValueError("the window may not be longer than min_bytes")
    return lambda span: len(span) >= min_bytes or len(span.split()) > max_words


def _make_text_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap ``func``, which takes one text's bytes and its runs, as a UDF."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_block(texts: pa.Array, runs: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, texts.to_pylist(), runs.to_pylist())), arrow_type
        )

    return blockwise_udf(process_block, return_type)


def _cut(text: bytes, runs: _Runs, length: int) -> tuple:
    spans = _spans(runs, length)
    remaining = b"".join(_split_around_spans(text, spans))
    return len(text), len(text) - len(remaining), spans, remaining


def _strip_repeats(
    text: bytes, runs: _Runs, length: int, unwanted: Callable[[bytes], bool]
) -> str | None:
    """Return the text without the repeats that match ``unwanted``, or None if none match."""
    spans = [
        (start, stop)
        for start, stop in _spans(runs, length)
        if unwanted(text[start:stop])
    ]
    return (
        "".join(
            part.decode(errors="ignore") for part in _split_around_spans(text, spans)
        )
        if spans
        else None
    )


def _text_bytes() -> Column:
    return F.coalesce(F.col("text"), F.lit("")).cast("binary")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        row_key(docs).alias("id"),
        _text_bytes().alias("text"),
        F.lit(1).cast("long").alias("copies"),
    )


def _find_repeated_runs(
    texts: DataFrame, length: int, max_bucket_segments: int = MAX_BUCKET_SEGMENTS
) -> DataFrame:
    """Return the ``id`` and sorted ``runs`` of repeated windows for each text that has any."""
    if length < 1 or max_bucket_segments < 1:
        raise ValueError("min_bytes and max_bucket_segments must be positive")
    anchor_sizes = sorted(
        {max(1, size) for size in (length // 3, length * 11 // 12, length - 3, length)}
    )
    with eager_shuffle_cleanup(texts.sparkSession), RunFolder(
        texts.sparkSession, "repeats"
    ) as run_folder:
        runs = _find_repeated_windows(
            texts, length, anchor_sizes, max_bucket_segments, run_folder
        )
        return stage(
            runs.groupBy("id").agg(
                F.sort_array(F.collect_set(F.array("first", "last"))).alias("runs")
            )
        )


def _with_runs(docs: DataFrame, repeats: DataFrame) -> tuple[DataFrame, str]:
    """Left-join the ``runs`` in ``repeats`` onto the documents, and return the result and the new column's name."""
    runs_col = unused_column_name(docs)
    repeats = repeats.withColumnRenamed("runs", runs_col)
    # Both sides grow with the corpus, so use a sort-merge join, which can spill to disk.
    return (
        docs.join(repeats.hint("merge"), row_key(docs) == repeats["id"], "left").drop(
            repeats["id"]
        ),
        runs_col,
    )


def _find_repeated_windows(
    texts: DataFrame,
    length: int,
    anchor_sizes: Sequence[int],
    limit: int,
    run_folder: RunFolder,
) -> DataFrame:
    """Return runs of repeated windows as the start offsets of their ``first`` and ``last`` windows.

    ``texts`` must have the columns ``id``, ``text`` and ``copies``.
    """
    segment_schema = (
        "copies long, start long, size long, bucket long, anchors long, digest binary"
    )
    segment_fn = partial(_segment_batches, length=length, anchor=anchor_sizes[0])
    segments = run_folder.stage(
        texts.mapInArrow(
            segment_fn,
            f"id {texts.schema['id'].dataType.simpleString()}, {segment_schema}",
        )
    )
    location = F.struct("id", "start")
    bucket_counts = segments.groupBy("bucket").agg(
        F.sum(F.col("anchors") * F.col("copies")).alias("occurrences")
    )
    candidate_buckets = bucket_counts.where(F.col("occurrences") > 1).select("bucket")
    candidates = run_folder.stage(
        join_skewed(segments, candidate_buckets, ["bucket"], location)
    )
    run_folder.release(segments)

    distinct_segments = run_folder.stage(_deduplicate_segments(candidates, texts))
    skewed_buckets = run_folder.stage(
        distinct_segments.groupBy("bucket").count().where(F.col("count") > limit)
    )
    if len(anchor_sizes) == 1 or skewed_buckets.isEmpty():
        repeats = _find_repeats_in_buckets(distinct_segments, length)
    else:
        flagged_segments = join_lookup(
            distinct_segments, skewed_buckets, ["bucket"], F.col("digest"), "left"
        )
        skewed_segments = flagged_segments.where(F.col("count").isNotNull()).select(
            F.col("digest").alias("id"), "text", "copies"
        )
        skewed_repeats = _find_repeated_windows(
            run_folder.stage(skewed_segments),
            length,
            anchor_sizes[1:],
            limit,
            run_folder,
        ).withColumnRenamed("id", "digest")
        repeats = _find_repeats_in_buckets(
            flagged_segments.where(F.col("count").isNull()), length
        ).unionByName(skewed_repeats)
    occurrences = join_skewed(
        candidates.select("id", "start", "digest"),
        run_folder.stage(repeats),
        ["digest"],
        location,
    )
    run_folder.release(distinct_segments)
    return occurrences.select(
        "id",
        *((F.col("start") + F.col(bound)).alias(bound) for bound in ("first", "last")),
    )


def _segment_batches(
    batches: Iterator[pa.RecordBatch], length: int, anchor: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in split_into_blocks(value_lengths(batch["text"]), BLOCK_BYTES):
            row_indices, chunks, digests = [], [], []
            for row_index, text in enumerate(
                batch["text"][block].to_pylist(), block.start
            ):
                for chunk in _segment_text(text, length, anchor):
                    digests += [
                        xxhash.xxh3_128_digest(text[start : start + size])
                        for start, size in chunk[:2].T.tolist()
                    ]
                    row_indices += [row_index] * chunk.shape[1]
                    chunks.append(chunk)
            if chunks:
                source_columns = (
                    batch.select(["id", "copies"]).take(row_indices).columns
                )
                names = ["id", "copies", "start", "size", "bucket", "anchors", "digest"]
                yield pa.record_batch(
                    [
                        *source_columns,
                        *np.hstack(chunks),
                        pa.array(digests, pa.binary()),
                    ],
                    names,
                )


def _segment_text(text: bytes, length: int, anchor: int) -> Iterator[np.ndarray]:
    """Yield arrays with one column per segment and four rows: start, size, anchor hash and anchor occurrence count."""
    stride = 2 ** (_POSITION_BITS - 1)
    for chunk_start in range(0, len(text) - length + 1, stride):
        hashes = _BYTE_HASHES[
            np.frombuffer(
                text[chunk_start : chunk_start + stride + length - 1], np.uint8
            )
        ]
        for step in _doubling_steps(anchor):
            hashes = (
                hashes[:-step] * np.uint64(0x9E3779B97F4A7C15 * (2 * step + 1) % 2**64)
                + hashes[step:]
            )
        # Store the position in the low bits so that a window's minimum key also locates its anchor.
        position_mask = np.uint64(2 ** (stride + length).bit_length() - 1)
        keys = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        for step in _doubling_steps(length - anchor + 1):
            keys = np.minimum(keys[:-step], keys[step:])
        anchor_changes = np.concatenate(
            [[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1]
        )
        buckets = hashes[keys[anchor_changes] & position_mask].view(np.int64)
        # In periodic text the same anchor recurs consecutively. Merge those segments, up to a bounded size.
        is_boundary = (buckets[1:] != buckets[:-1]) | (
            anchor_changes[1:] // _SEGMENT_WINDOWS
            != anchor_changes[:-1] // _SEGMENT_WINDOWS
        )
        boundaries = np.concatenate(
            [[0], np.flatnonzero(is_boundary) + 1, [len(anchor_changes)]]
        )
        starts = np.append(anchor_changes, len(keys))[boundaries]
        yield np.stack(
            [
                chunk_start + starts[:-1],
                np.diff(starts) + length - 1,
                buckets[boundaries[:-1]],
                np.diff(boundaries),
            ]
        )


def _doubling_steps(width: int) -> list[int]:
    """Return the shifts that build a sliding-window aggregate over ``width`` positions by repeated doubling."""
    return [
        min(2**power, width - 2**power) for power in range((width - 1).bit_length())
    ]


def _deduplicate_segments(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per distinct segment, with its copy count and its bytes, read from one of its occurrences."""
    representative = F.min(F.struct("id", "start", "size")).alias("one")
    deduplicated = candidates.groupBy("bucket", "digest").agg(
        F.sum("copies").alias("copies"), representative
    )
    segment = F.struct("bucket", "digest", "copies", "one.start", "one.size")
    segments_by_text = deduplicated.groupBy("one.id").agg(
        F.sort_array(F.collect_list(segment)).alias("segments")
    )
    sources = (
        texts.select("id", "text")
        .join(segments_by_text.hint("merge"), "id")
        .select("text", "segments")
    )
    return sources.mapInArrow(
        _fetch_segments, "bucket long, digest binary, copies long, text binary"
    )


def _fetch_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in split_into_blocks(value_lengths(batch["text"]), BLOCK_BYTES):
            texts, segment_lists = (
                batch["text"][block].to_pylist(),
                batch["segments"][block],
            )
            *metadata_columns, starts, sizes = segment_lists.flatten().flatten()
            row_indices = np.repeat(np.arange(len(texts)), value_lengths(segment_lists))
            locations = zip(row_indices.tolist(), starts.to_pylist(), sizes.to_pylist())
            segment_texts = pa.array(
                [
                    texts[row_index][start : start + size]
                    for row_index, start, size in locations
                ],
                pa.binary(),
            )
            yield pa.record_batch(
                [*metadata_columns, segment_texts],
                ["bucket", "digest", "copies", "text"],
            )


def _find_repeats_in_buckets(distinct_segments: DataFrame, length: int) -> DataFrame:
    partitioned = (
        distinct_segments.select("bucket", "digest", "copies", "text")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    return partitioned.mapInArrow(
        partial(_search_shards, length=length), "digest binary, first long, last long"
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Group whole buckets into shards of bounded size, and search each shard with its own suffix array."""
    blocks = (
        batch[block]
        for batch in batches
        for block in split_into_blocks(value_lengths(batch["text"]), BLOCK_BYTES)
    )
    rows = (
        row
        for block in blocks
        for row in zip(*(column.to_pylist() for column in block.columns))
    )
    shard, shard_bytes = [], 0
    for _, bucket in groupby(rows, itemgetter(0)):
        for row in bucket:
            shard.append(row)
            shard_bytes += len(row[-1])
        if shard_bytes >= SHARD_BYTES:
            yield _find_repeats_in_shard(shard, length)
            shard, shard_bytes = [], 0
    if shard:
        yield _find_repeats_in_shard(shard, length)


def _find_repeats_in_shard(shard: Sequence[tuple], length: int) -> pa.RecordBatch:
    _, digests, copies, texts = zip(*shard)
    sizes = np.array([len(text) for text in texts])
    boundaries = sizes_to_offsets(sizes)
    window_counts = sizes - length + 1
    starts = concat_ranges(boundaries[:-1], window_counts)
    sorter = SuffixSorter(b"".join(texts))
    sorted_starts = sorter.sort(starts)
    weights = np.zeros(boundaries[-1], np.int64)
    weights[starts] = np.repeat(np.minimum(copies, 2), window_counts)
    group_ids = np.concatenate(
        [[0], np.cumsum(~sorter.neighbours_share(sorted_starts, length))]
    )
    repeated_starts = np.sort(
        sorted_starts[np.bincount(group_ids, weights[sorted_starts])[group_ids] > 1]
    )
    segment_indices = np.searchsorted(boundaries, repeated_starts, "right") - 1
    is_run_start = np.diff(repeated_starts + segment_indices, prepend=-2) != 1
    offsets = repeated_starts - boundaries[segment_indices]
    columns = [
        pa.array(digests, pa.binary()).take(segment_indices[is_run_start]),
        offsets[is_run_start],
        offsets[np.roll(is_run_start, -1)],
    ]
    return pa.record_batch(columns, ["digest", "first", "last"])


def _spans(runs: _Runs, length: int) -> list[tuple[int, int]]:
    """Merge sorted runs of windows into the maximal byte ranges they cover."""
    spans: list[tuple[int, int]] = []
    for first, last in runs or ():
        if spans and first <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], last + length))
        else:
            spans.append((first, last + length))
    return spans


def _split_around_spans(text: bytes, spans: Sequence[tuple[int, int]]) -> list[bytes]:
    boundaries = [0, *(boundary for span in spans for boundary in span), len(text)]
    return [text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])]
