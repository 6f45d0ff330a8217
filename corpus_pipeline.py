"""Turn raw documents into token IDs: filter by quality, deduplicate documents and passages, decontaminate, tokenize.

Each stage consumes the full output of the previous one. Its result is written as Parquet to the shared folder and read
back, so losing an executor recomputes at most part of one stage. All but the last return the columns of ``documents``.

Every stage treats null text as empty, reads long text without truncation, and returns no rows for empty input. IDs
may be null or duplicated. Extra columns, whatever their names, pass through all stages but the last.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlehouse.llm import bpe, decontamination, quality, repeats, simhash
from candlehouse.llm.tables import load_multilingual_tokenizer, read_table
from candlehouse.session import eager_shuffle_cleanup
from candlehouse.storage import RunFolder, scratch, stage


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``. Without labels, keep them all.

    Null and empty texts are scored like any other, and duplicate rows are either all kept or all dropped.
    """
    return quality.filter_by_quality(
        docs, quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, linking SimHash fingerprints within Hamming distance 3.

    Clustering is transitive. Duplicate rows are reduced to one, and null and blank texts form a single cluster.
    """
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages longer than 50 words or 400 bytes and recompute ``n_chars``. No rows are dropped.

    Every occurrence is removed, so duplicate rows also lose their text. Null text stays null, with a null ``n_chars``.
    """
    return repeats.remove_repeated_passages(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item from ``sf_dir``. Null texts are kept; duplicates are treated alike."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ID, ``token_ids`` and ``n_tokens``. Null text has no tokens; duplicate rows are kept."""
    return bpe.tokenize(docs, load_multilingual_tokenizer()).select(
        "doc_id", "token_ids", "n_tokens"
    )


STAGES = [
    ("quality", drop_low_quality),
    ("near_dedup", drop_near_copies),
    ("suffix_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("tokenization", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Only the last stage's files are retained."""
    docs = read_table(spark, sf_dir, "documents")
    with eager_shuffle_cleanup(spark), RunFolder(spark, "pipeline") as run_folder:
        for _, transform in STAGES[:-1]:
            with scratch(spark):
                docs, previous_docs = (
                    run_folder.stage(transform(spark, docs, sf_dir)),
                    docs,
                )
            run_folder.release(previous_docs)
        return stage(STAGES[-1][1](spark, docs, sf_dir))
