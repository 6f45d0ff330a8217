import pickle
import subprocess
import sys

from pyspark import cloudpickle

from candlehouse.llm import (
    alignment,
    bigrams,
    bpe,
    credentials,
    decontamination,
    fingerprints,
    infilling,
    language,
    main_text,
    perplexity,
    pieces,
    quality,
    repeats,
    simhash,
    toxicity,
)

EXECUTOR_CALLABLES = [
    alignment.Aligner,
    bigrams._count_bigrams,
    bpe.Tokenizer,
    credentials._count_words,
    credentials._scan,
    fingerprints.likenesses,
    infilling.Infilling(),
    language.LanguageIdentifier,
    main_text.main_text,
    perplexity._partition_tokens,
    perplexity._compute_partial_metrics,
    perplexity._GibbsSampler,
    pieces.ItemIndex,
    quality.statistics,
    repeats._search_shards,
    simhash._partition_fingerprints,
    toxicity.ToxicityModel,
]


def unpickle_without_library(pickled, working_dir):
    script = "import pickle, sys; sys.modules['candlehouse'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=pickled, cwd=working_dir, check=True
    )


def test_executor_callables_unpickle_without_library_installed(tmp_path):
    unpickle_without_library(cloudpickle.dumps(EXECUTOR_CALLABLES), tmp_path)


def test_broadcast_benchmark_index_unpickles_without_library_installed(spark, tmp_path):
    broadcast_index = decontamination._broadcast_index(
        spark.sql("SELECT 1L, 'an item'"), 0.1, 20
    )
    unpickle_without_library(pickle.dumps(broadcast_index.value), tmp_path)
