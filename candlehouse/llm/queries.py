"""Queries that apply each operator to a full table in a corpus directory. Each takes ``(spark, data_dir)``.

Models are trained on all but one fold of the documents. The ``held_out`` column flags that fold, so the results can be
used to evaluate a model on unseen documents.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlehouse.llm import (
    alignment,
    bpe,
    credentials,
    decontamination,
    language,
    main_text,
    perplexity,
    quality,
    repeats,
    simhash,
    toxicity,
)
from candlehouse.llm.infilling import Infilling
from candlehouse.llm.sampling import in_fold
from candlehouse.llm.tables import (
    load_multilingual_tokenizer,
    read_table,
    load_alignment_vocabularies,
)
from candlehouse.llm.texts import (
    blockwise_udf,
    sizes_to_offsets,
    value_lengths,
    build_struct_array,
    with_fields,
)
from candlehouse.storage import RunFolder, scratch


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability and predicted label."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 5, 0)
    model = quality.fit_quality(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is covered by duplicate 400-byte substrings, and a digest of the remainder.

    Many passages of over 50 words are shorter than 400 bytes. ``text`` also has those duplicates removed, and
    ``n_passage_bytes`` is the number of bytes removed from it.
    """
    deduplicated = repeats.remove_repeated_bytes_and_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_spans = F.size("spans").cast("long").alias("n_spans")
    digest = F.sha2("kept", 256).alias("kept_sha256")
    return deduplicated.select(
        "doc_id", "n_bytes", "n_removed", n_spans, digest, "n_passage_bytes", "text"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 4, 2)
    model = toxicity.fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items, and minimum edit distance."""
    docs = read_table(spark, data_dir, "documents")
    matches = decontamination.find_benchmark_matches(
        docs, read_table(spark, data_dir, "benchmark")
    )
    match_stats = matches.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), F.min("edits").alias("fewest_edits")
    )
    doc_stats = (
        docs.select("doc_id").join(match_stats, "doc_id", "left").fillna({"n_items": 0})
    )
    return doc_stats.select(
        "doc_id",
        (F.col("n_items") > 0).alias("contaminated"),
        "n_items",
        "fewest_edits",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main content as plain text, one block per line."""
    return main_text.extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded bytes."""
    tokenizer = load_multilingual_tokenizer()
    encoded = bpe.tokenize(read_table(spark, data_dir, "documents"), tokenizer)

    def compute_digests(token_ids: pa.Array) -> pa.Array:
        decoded_digests = [
            hashlib.sha256(text).hexdigest()
            for text in tokenizer.decode_ids(token_ids).to_pylist()
        ]
        return build_struct_array(
            ids_sha256=_hash_token_ids(token_ids),
            decoded_sha256=pa.array(decoded_digests),
        )

    with_digests = with_fields(
        encoded,
        blockwise_udf(
            compute_digests, "ids_sha256 string, decoded_sha256 string", 2**20
        )("token_ids"),
    )
    return with_digests.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, its probability, and whether it meets the confidence threshold."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 5, 0)
    predictions = language.identify_languages(
        docs, language.fit_language_identifier(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability and perplexity under a corpus language model, plus a unigram baseline."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 5, 1)
    with scratch(spark):
        model = perplexity.fit_language_model(docs.filter(~held_out))
        scores = RunFolder(spark, "scores").stage(perplexity.score_texts(docs, model))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    metric_columns = [
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    ]
    return scores.select("doc_id", held_out.alias("held_out"), *metric_columns)


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and report how frequent their links are."""
    aligned = alignment.align_tokens(
        read_table(spark, data_dir, "documents"), *load_alignment_vocabularies()
    )
    summary_columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    digest = (
        F.when(F.col("n_groups") > 0, F.sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    support_stats = alignment.with_support(
        aligned.select(*summary_columns, digest, "links")
    )
    return support_stats.select(
        *summary_columns, "n_best", "count_sum", "groups_sha256"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of secrets in each document: known pattern matches and hard-to-guess credentials.

    A pattern's span covers the full match, so an assignment's span starts at the variable name.
    """
    docs = read_table(spark, data_dir, "documents")
    detections = credentials.find_secrets(
        docs, credentials.fit_strength_estimator(docs)
    )
    pattern_kinds = (credentials.ASSIGN, credentials.ACCESS, credentials.HEX)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def build_span(secret: Column) -> Column:
        start = secret.start - secret.lead
        rank = F.array_position(F.lit(list(credentials.KINDS)), secret.kind)
        return F.struct(
            start, rank, F.concat_ws(":", secret.kind, start, secret.stop).alias("text")
        )

    def format_spans(secrets: Column) -> Column:
        return F.array_join(F.sort_array(F.transform(secrets, build_span))["text"], ",")

    *pattern_counts, credential_count = (
        F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in credentials.KINDS
    )
    digest = F.sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias(
        "base_sha256"
    )
    return detections.select(
        "doc_id",
        *pattern_counts,
        digest,
        format_spans(F.col("secrets")).alias("spans"),
        credential_count,
    )


def infilling_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with digests of the rearranged and restored texts."""
    infilling = Infilling()
    rearranged = infilling.rearrange(read_table(spark, data_dir, "documents"))
    restored_digest = F.sha2(infilling.restore("output", "form"), 256).alias(
        "restored_sha256"
    )
    split_columns = ["n", "form", "prefix_chars", "middle_chars"]
    return rearranged.select(
        "doc_id",
        *split_columns,
        F.sha2("output", 256).alias("output_sha256"),
        restored_digest,
    )


def _hash_token_ids(token_ids: pa.Array) -> pa.Array:
    """Return the SHA-256 digest of each id list, encoded as little-endian unsigned 32-bit integers."""
    values = token_ids.flatten().to_numpy().astype("<u4")
    offsets = sizes_to_offsets(value_lengths(token_ids))
    return pa.array(
        [
            hashlib.sha256(values[start:stop]).hexdigest()
            for start, stop in zip(offsets, offsets[1:])
        ]
    )
