"""Detect and redact passwords, keys and tokens in documents.

Three kinds of secret are detected by format: ``assign`` (a value of at least eight characters assigned to a
credential-like name), ``access`` (a cloud access key) and ``hex`` (a long hex string). The fourth, ``unguessable``, is
any value in a credential context, regardless of format, that ``guessing`` scores as too strong to be a word, example or
placeholder. This check makes contexts as loose as "the password is ..." usable. Each kind is matched independently, so
spans may overlap.

Null text is treated as empty and has no secrets. Rows are scanned independently and need no id, so duplicate rows get
identical spans. Texts and values of any length are scanned in full, in linear time. Empty input produces empty output.
Other columns pass through, unless an output column of the same name replaces them.
"""

import re
import string
from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlehouse.llm.guessing import LONGEST, SHORTEST, StrengthEstimator
from candlehouse.llm.texts import (
    blockwise_udf,
    iter_text_slices,
    sanitize_text,
    words_of,
)
from candlehouse.storage import RunFolder

ASSIGN, ACCESS, HEX, UNGUESSABLE = KINDS = ("assign", "access", "hex", "unguessable")
MIN_BITS = 40
MAX_WORDS = 50_000

_LEVELS_PER_DOUBLING = 8

# For each format-based kind: a regex that captures the secret, and the secret's minimum length.
_SECRET_FORMATS = {
    ASSIGN: (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    ACCESS: (r"(AKIA[A-Z0-9]+)", 16),
    HEX: (r"([0-9a-f]{32,})", 32),
}

# Credential contexts: config settings, CLI options, prose, HTTP headers and URLs. One group in each captures the value.
_CREDENTIAL_NAME_PATTERN = "(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|private|secret|auth)[_-]?key)"
_PREFIX_PATTERNS = (
    rf"""{_CREDENTIAL_NAME_PATTERN}["']?[ \t]*(?::=|=>|[:=])[ \t]*""",
    rf"--{_CREDENTIAL_NAME_PATTERN} +",
    r"pass(?:word|phrase|code) (?:is|was):? +",
    r"(?:bearer|authorization: basic) +",
)
_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|["']?([^\s"']*[^\s"',.;]))"""
_CONTEXT_PATTERN = (
    rf"(?i:{'|'.join(_PREFIX_PATTERNS)}){_VALUE_PATTERN}|://[^\s/:@]*:([^\s/@]+)@"
)

# Values that only reference a secret: variables, template fields, function calls and subscripts.
_REFERENCE_PATTERN = re.compile(
    r"\$[A-Z_][A-Z0-9_]*|\$?\{.*\}|\$\(.*|<.*>|%\w+%|[a-z_][a-z_.]*[(\[](?:[\w.]*[)\]])?",
    re.ASCII,
)

_ANY_PATTERN = "|".join(
    [*(pattern for pattern, _ in _SECRET_FORMATS.values()), _CONTEXT_PATTERN]
)
_SECRETS_SCHEMA = (
    "array<struct<kind: string, start: long, stop: long, bits: double, lead: long>>"
)
_SECRET_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "stop": pa.int64(),
        "bits": pa.float64(),
        "lead": pa.int64(),
    }
)


class Secret(NamedTuple):
    """A secret spanning code points ``[start, stop)``. Only unguessable secrets have ``bits``, the estimated strength.

    A format match starts ``lead`` code points before the secret itself. For an assignment, it starts at the name.
    """

    kind: str
    start: int
    stop: int
    bits: float | None = None
    lead: int = 0


def fit_strength_estimator(
    docs: DataFrame, max_words: int = MAX_WORDS
) -> StrengthEstimator:
    """Fit an estimator on the ``max_words`` most frequent words in the corpus, breaking ties lexicographically."""
    partial_counts = docs.select(sanitize_text("text").alias("text")).mapInArrow(
        _count_words, "word string, times long"
    )
    frequency_bucket = F.floor(_LEVELS_PER_DOUBLING * F.log2("times"))
    with RunFolder(docs.sparkSession, "words") as run:
        word_counts = run.stage(
            partial_counts.groupBy("word").agg(F.sum("times").alias("times"))
        )
        # Without a frequency cutoff, every task would send its own top words to the driver.
        histogram = sorted(
            word_counts.groupBy(frequency_bucket).count().collect(), reverse=True
        )
        cumulative_counts = accumulate(count for _, count in histogram)
        min_bucket = next(
            (
                bucket
                for (bucket, _), count in zip(histogram, cumulative_counts)
                if count >= max_words
            ),
            0,
        )
        top_words = (
            word_counts.filter(frequency_bucket >= min_bucket)
            .orderBy(F.desc("times"), "word")
            .limit(max_words)
        )
        return StrengthEstimator(row.word for row in top_words.collect())


def find_secrets(
    docs: DataFrame, guesser: StrengthEstimator, min_bits: float = MIN_BITS
) -> DataFrame:
    """Add a ``secrets`` array of ``Secret`` structs, sorted by start offset and then in ``KINDS`` order."""
    scan = partial(_scan, guesser=guesser, min_bits=min_bits)

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(scan(texts), pa.list_(_SECRET_ARROW_TYPE))

    return docs.withColumn(
        "secrets", blockwise_udf(scan_batch, _SECRETS_SCHEMA)(sanitize_text("text"))
    )


def redact(
    docs: DataFrame,
    guesser: StrengthEstimator,
    min_bits: float = MIN_BITS,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, merging overlapping secrets into one span."""
    scan = partial(_scan, guesser=guesser, min_bits=min_bits)

    def redact_batch(texts: pa.Array) -> pa.Array:
        scanned = zip(texts, scan(texts))
        masked = [
            mask.join(_split_around_secrets(text.as_py(), secrets)) if secrets else None
            for text, secrets in scanned
        ]
        return pa.array(masked, pa.string())

    return docs.withColumn(
        "text",
        F.coalesce(
            blockwise_udf(redact_batch, "string")(sanitize_text("text")), "text"
        ),
    )


def find_secrets_in_text(
    text: str, guesser: StrengthEstimator, min_bits: float = MIN_BITS
) -> list[Secret]:
    """Find the secrets in a text. Matches of each kind are leftmost and non-overlapping, even those rejected as too short."""
    secrets = [
        Secret(kind, *match.span(1), lead=match.start(1) - match.start())
        for kind, (pattern, min_length) in _SECRET_FORMATS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    ]
    for match in re.finditer(_CONTEXT_PATTERN, text, re.ASCII):
        value = match[match.lastindex]
        if (
            not _REFERENCE_PATTERN.fullmatch(value)
            and (bits := guesser.bits(value)) >= min_bits
        ):
            secrets.append(Secret(UNGUESSABLE, *match.span(match.lastindex), bits))
    return sorted(secrets, key=lambda secret: secret.start)


def _scan(
    texts: pa.Array, guesser: StrengthEstimator, min_bits: float
) -> list[list[Secret]]:
    """Find the secrets in each text. Most texts match no pattern, so prefilter with Arrow's much faster regex engine."""
    candidate_mask = pc.match_substring_regex(texts, _ANY_PATTERN).to_pylist()
    return [
        find_secrets_in_text(text.as_py(), guesser, min_bits) if is_candidate else []
        for text, is_candidate in zip(texts, candidate_mask)
    ]


def _split_around_secrets(text: str, secrets: list[Secret]) -> Iterator[str]:
    yield text[: secrets[0].start]
    span_end = secrets[0].stop
    for secret in secrets:
        if secret.start > span_end:
            yield text[span_end : secret.start]
        span_end = max(span_end, secret.stop)
    yield text[span_end:]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in (
        text_slice
        for batch in batches
        for text_slice in iter_text_slices(batch["text"])
    ):
        tokens = words_of(texts)
        words = pc.utf8_lower(pc.ascii_trim(tokens.vocabulary, string.punctuation))
        lengths = pc.utf8_length(words).to_numpy()
        is_valid = (
            pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
            & (SHORTEST <= lengths)
            & (lengths <= LONGEST)
        )
        yield pa.record_batch(
            {"word": words, "times": np.bincount(tokens.ids, minlength=len(words))}
        ).filter(is_valid)
