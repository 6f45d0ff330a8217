"""Builders for small test corpora. All texts are synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candlehouse.session import create_local_dataframe

ENGLISH = "the of and to in is that with water stone river house green light walk think small under road".split()
GERMAN = "der die und ist nicht mit auf wasser stein fluss haus grün licht gehen denken klein unter straße".split()
SPANISH = "el los que de una por con agua piedra río casa verde luz andar pensar pequeño bajo mañana camino".split()

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score",
    "predicted",
    "label",
    "key",
    "id",
    "first",
    "count",
    "kept",
    "_",
    "_salt",
    "shard",
    "token_ids",
)


def generate_text(
    seed: int, num_words: int, vocabulary: Sequence[str] = ENGLISH
) -> str:
    rng = random.Random(seed)
    return " ".join(
        rng.choice(vocabulary) + rng.choice(["", "", "", "", ",", "."])
        for _ in range(num_words)
    )


def table(spark: SparkSession, rows: Sequence[Sequence], schema: str) -> DataFrame:
    return create_local_dataframe(spark, rows, StructType.fromDDL(schema))


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Build a documents DataFrame with three partitions. IDs are sequential from 0 unless provided."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    return table(spark, rows, "doc_id long, text string").repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    return {row[id_col]: row for row in df.collect()}
