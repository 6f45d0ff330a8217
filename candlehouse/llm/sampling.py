"""Bounded, deterministic sampling of classifier training data. Scoring always uses the full data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlehouse.llm.texts import sanitize_text

_SAMPLING_RANGE = 2**30


def in_fold(doc_id: Column | str, folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id as a string, modulo ``folds``, equals ``fold``. Null ids are in no fold."""
    id_string = (F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string")
    return F.coalesce(F.crc32(id_string.cast("binary")) % folds == fold, F.lit(False))


def draw(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return F.pmod(F.xxhash64(*columns), F.lit(_SAMPLING_RANGE)) / _SAMPLING_RANGE


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` rows of ``labels`` and return the ``text`` and ``label`` of the matching documents.

    Null labels and ids are dropped, and a document with several labels gets the highest. The sample is broadcast to
    avoid shuffling the texts.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).dropna()
    fraction = 1.1 * max_rows / max(valid_labels.count(), 1)
    candidates = (
        valid_labels.filter(draw("doc_id") < fraction)
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sample = candidates.orderBy(draw("doc_id"), "doc_id").limit(max_rows)
    return (
        docs.select("doc_id", sanitize_text("text").alias("text"))
        .join(F.broadcast(sample), "doc_id")
        .drop("doc_id")
    )


def collect_by_label(
    examples: DataFrame, max_bytes: int
) -> dict[object, tuple[list[str], int]]:
    """Collect a stratified sample, mapping each ``label`` to distinct texts in random order and its total row count.

    ``max_bytes`` is split equally between the labels. Texts are never truncated, and any text longer than a quarter of
    its label's budget is excluded.
    """
    text_bytes = F.octet_length("text")
    totals = examples.groupBy("label").agg(F.sum(text_bytes), F.count("*")).collect()
    if not totals:
        return {}
    label_budget = max_bytes // len(totals)
    fractions = F.create_map(
        *(
            F.lit(item)
            for label, total, _ in totals
            for item in (label, 2 * label_budget / max(total, 1))
        )
    )
    candidates = examples.filter(
        (draw("text") < fractions[F.col("label")]) & (text_bytes <= label_budget // 4)
    ).distinct()
    cumulative_bytes = F.sum(text_bytes).over(
        Window.partitionBy("label").orderBy(draw("text"), "text")
    )
    rows = (
        candidates.select("label", "text", cumulative_bytes.alias("so_far"))
        .filter(F.col("so_far") <= label_budget)
        .collect()
    )
    sample = {label: ([], count) for label, _, count in sorted(totals)}
    for row in sorted(rows, key=lambda row: row.so_far):
        sample[row.label][0].append(row.text)
    return sample
