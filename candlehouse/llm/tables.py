"""Load corpus tables and vocabularies. Each table is a file or folder named ``<table>.parquet`` in the corpus folder."""

import os

from pyspark.sql import DataFrame, SparkSession

from candlehouse.llm.bpe import Tokenizer
from candlehouse.llm.vocabularies import ByteVocabulary, SentencePieceVocabulary

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark`` or ``pages``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def load_multilingual_tokenizer(folder: str | None = None) -> Tokenizer:
    """Load the 50,000-token multilingual tokenizer from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Tokenizer.from_file(_vocabulary_path(folder, VOCABULARY_FILE))


def load_alignment_vocabularies(
    folder: str | None = None,
) -> tuple[ByteVocabulary, SentencePieceVocabulary]:
    """Load the 50,000-token byte-level and 32,000-token SentencePiece vocabularies.

    Both are read from ``folder``, which defaults to ``$TOKENIZER_DIR``.
    """
    byte_path, piece_path = (
        _vocabulary_path(folder, name) for name in (BYTE_VOCABULARY, PIECE_VOCABULARY)
    )
    return ByteVocabulary(byte_path), SentencePieceVocabulary(piece_path)


def _vocabulary_path(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
