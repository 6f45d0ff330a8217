"""Apply a lossless, reversible fill-in-the-middle (FIM) transform to training documents.

Each text is split at two token boundaries, where a token is a run of ASCII letters or any other single character.
Sentinels are inserted at the start and at both split points, giving ``<P>prefix<M>middle<S>suffix``. An in-place byte
rotation (three reversals) then moves the suffix before the middle (``psm``) or to the front (``spm``). The inverse
rotation restores the original order.

Sampling of split points and format uses only the SHA-256 of the seed and ``doc_id``, so results are deterministic
across duplicate rows and task retries. Null ids and texts are treated as empty strings. A text that is empty or already
contains a sentinel stays ``plain``. Equal split points give an empty middle. Very long texts are scanned and reversed
in chunks, so memory use is a small multiple of the text size. Empty input produces an empty DataFrame. Other columns
pass through unless overwritten by an output column of the same name.
"""

import hashlib
import struct
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlehouse.llm.texts import (
    blockwise_udf,
    flatten_to_bytes,
    sanitize_text,
    with_fields,
)

PLAIN, PSM, SPM = "plain", "psm", "spm"

_CHUNK_SIZE = 2**16
_OUTPUT_SCHEMA = (
    "n long, form string, prefix_chars long, middle_chars long, output string"
)
_OUTPUT_ARROW_TYPE = pa.struct(
    {
        "n": pa.int64(),
        "form": pa.string(),
        "prefix_chars": pa.int64(),
        "middle_chars": pa.int64(),
        "output": pa.string(),
    }
)


@dataclass(frozen=True)
class Infilling:
    """FIM transform applied to ``percent`` of documents, with ``spm_percent`` of those in suffix-first format."""

    seed: int = 1
    percent: int = 90
    spm_percent: int = 20
    prefix: bytes = b"<P>"
    middle: bytes = b"<M>"
    suffix: bytes = b"<S>"

    def __post_init__(self):
        sentinels = self._sentinels
        has_nested = sum(a in b for a, b in product(sentinels, repeat=2)) > len(
            sentinels
        )
        tails = (
            sentinel[i:] for sentinel in sentinels for i in range(1, len(sentinel))
        )
        if has_nested or any(
            sentinel.startswith(tail) for tail in tails for sentinel in sentinels
        ):
            raise ValueError("sentinels that can overlap could not be found again")

    def rearrange(self, docs: DataFrame) -> DataFrame:
        """Add ``n`` (token count), ``form``, ``output``, ``prefix_chars`` and ``middle_chars`` columns.

        The last two are lengths in code points and are null for plain documents.
        """
        doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
        return with_fields(
            docs,
            blockwise_udf(self._rearrange_texts, _OUTPUT_SCHEMA)(
                sanitize_text("text"), doc_id
            ),
        )

    def restore(self, output: Column | str, form: Column | str) -> Column:
        """Return the original text, or null if either argument is null or ``output`` does not match ``form``."""
        return blockwise_udf(self._restore_texts, "string")(output, form)

    @property
    def _sentinels(self) -> tuple[bytes, bytes, bytes]:
        return self.prefix, self.middle, self.suffix

    def _rearrange_texts(self, texts: pa.Array, doc_ids: pa.Array) -> pa.Array:
        data, offsets = flatten_to_bytes(texts)
        is_char_start, is_token_start = _starts(data, offsets)
        spans = map(slice, offsets[:-1].tolist(), offsets[1:].tolist())
        rows = [
            self._rearranged(
                bytearray(data[span]), doc_id, is_char_start[span], is_token_start[span]
            )
            for span, doc_id in zip(spans, doc_ids.to_pylist())
        ]
        return pa.array(rows, _OUTPUT_ARROW_TYPE)

    def _rearranged(
        self,
        text: bytearray,
        doc_id: str,
        is_char_start: np.ndarray,
        is_token_start: np.ndarray,
    ) -> tuple:
        n_tokens = int(np.count_nonzero(is_token_start))
        *draws, fim_draw, spm_draw = struct.unpack_from(
            ">4I", hashlib.sha256(f"{self.seed}:{doc_id}".encode()).digest()
        )
        if (
            not text
            or fim_draw % 100 >= self.percent
            or any(sentinel in text for sentinel in self._sentinels)
        ):
            return n_tokens, PLAIN, None, None, text
        start, end = sorted(
            _find_unit_offset(is_token_start, draw % (n_tokens + 1)) for draw in draws
        )
        text[end:end] = self.suffix
        text[start:start] = self.middle
        text[:0] = self.prefix
        form = SPM if spm_draw % 100 < self.spm_percent else PSM
        rotate(
            text,
            0 if form == SPM else start + len(self.prefix),
            end + len(self.prefix) + len(self.middle),
        )
        return (
            n_tokens,
            form,
            np.count_nonzero(is_char_start[:start]),
            np.count_nonzero(is_char_start[start:end]),
            text,
        )

    def _restore_texts(self, outputs: pa.Array, forms: pa.Array) -> pa.Array:
        restored = map(
            self._restored, outputs.cast(pa.binary()).to_pylist(), forms.to_pylist()
        )
        return pa.array(list(restored), pa.string())

    def _restored(
        self, output: bytes | None, form: str | None
    ) -> bytes | bytearray | None:
        if form == PLAIN or output is None:
            return output
        if form not in (PSM, SPM) or any(
            output.count(sentinel) != 1 for sentinel in self._sentinels
        ):
            return None
        prefix_pos, middle_pos, suffix_pos = map(output.index, self._sentinels)
        if not (
            0 == prefix_pos < suffix_pos < middle_pos
            if form == PSM
            else 0 == suffix_pos < prefix_pos < middle_pos
        ):
            return None
        text = bytearray(output)
        rotate(text, suffix_pos, middle_pos if form == PSM else prefix_pos)
        for pos, size in [
            (text.index(sentinel), len(sentinel))
            for sentinel in reversed(self._sentinels)
        ]:
            del text[pos : pos + size]
        return text


def rotate(data: bytearray, start: int, split: int) -> None:
    """Swap ``data[start:split]`` and ``data[split:]`` in place."""
    _reverse(data, start, split)
    _reverse(data, split, len(data))
    _reverse(data, start, len(data))


def _reverse(data: bytearray, start: int, stop: int) -> None:
    while stop - start > 2 * _CHUNK_SIZE:
        head = slice(start, start + _CHUNK_SIZE)
        tail = slice(stop - _CHUNK_SIZE, stop)
        data[head], data[tail] = data[tail][::-1], data[head][::-1]
        start, stop = head.stop, tail.start
    data[start:stop] = data[start:stop][::-1]


def _starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks marking the first byte of each UTF-8 character and of each token."""
    is_letter = (data | 0x20) - ord("a") < 26
    is_char_start = data & 0xC0 != 0x80
    is_token_start = is_char_start.copy()
    is_token_start[1:] &= ~(is_letter[1:] & is_letter[:-1])
    is_token_start[offsets[offsets < len(data)]] = True
    return is_char_start, is_token_start


def _find_unit_offset(is_token_start: np.ndarray, n_tokens: int) -> int:
    """Return the byte offset just after the first ``n_tokens`` tokens."""
    for chunk_start in range(0, len(is_token_start), _CHUNK_SIZE):
        token_offsets = np.flatnonzero(
            is_token_start[chunk_start : chunk_start + _CHUNK_SIZE]
        )
        if n_tokens < len(token_offsets):
            return chunk_start + int(token_offsets[n_tokens])
        n_tokens -= len(token_offsets)
    return len(is_token_start)
