"""A common interface to byte-level BPE and SentencePiece tokenizers: encode words and look up each token's bytes.

A *word* here starts with a space or a line feed, so scripts without spaces have one word per line. Neither tokenizer
has tokens that cross word boundaries, so a text can be tokenized word by word and a frequent word only needs to be
encoded once. A vocabulary is serialised with its file's contents, so executors do not need a copy of the file.
"""

from abc import ABC, abstractmethod
from functools import partial
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from candlehouse.llm.texts import sizes_to_offsets, value_lengths

_SPACE, _LINE_FEED = 0x20, 0x0A
_SPACE_MARK = "\u2581"
_WORDS_PER_CALL = 256

# Leading UTF-8 bytes of whitespace characters, both in ASCII and from U+0085 to U+3000.
_MAYBE_WHITESPACE = np.isin(
    np.arange(256), [*range(_SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3]
)

# Byte-level vocabularies map these bytes to their Latin-1 characters, and the rest to U+0100 and up, in order.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_TO_LATIN1 = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE)), 0x100))


class Encoded(NamedTuple):
    """Word ``i`` has the tokens ``ids[bounds[i]:bounds[i + 1]]``. ``faithful[i]`` is true if they decode back to it."""

    ids: np.ndarray
    bounds: np.ndarray
    faithful: np.ndarray

    def followed_by(self, other: "Encoded") -> "Encoded":
        shifted = other._replace(bounds=other.bounds[1:] + len(self.ids))
        return Encoded(*map(np.concatenate, zip(self, shifted)))


class Vocabulary(ABC):
    """A tokenizer vocabulary in which token ``i`` decodes to the bytes ``tokens[i]``, of length ``sizes[i]``."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = pa.array(tokens, pa.large_binary())
        self.sizes = value_lengths(self.tokens)
        if any(
            len(find_word_starts(np.frombuffer(token, np.uint8)))
            for token in tokens
            if b" " in token[1:]
        ):
            raise ValueError("the vocabulary has tokens of several words")

    def encode(self, words: pa.Array) -> Encoded:
        """Encode each word without special tokens."""
        ids, offsets = self._encode(words)
        tokens = pa.LargeListArray.from_arrays(offsets, self.tokens.take(ids))
        decoded = pc.binary_join(tokens, pa.scalar(b"", pa.large_binary()))
        return Encoded(
            ids,
            offsets,
            pc.equal(decoded, words.cast(pa.large_binary())).to_numpy(
                zero_copy_only=False
            ),
        )

    @abstractmethod
    def _encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and the offsets that delimit each word."""


class ByteVocabulary(Vocabulary):
    """Byte-level BPE in the JSON format of the ``tokenizers`` library."""

    def __init__(self, path: str | Path):
        self._tokenizer = Tokenizer.from_file(str(path))
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if self._tokenizer.normalizer or not (
            isinstance(pre_tokenizer, ByteLevel) and pre_tokenizer.use_regex
        ):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        self._tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        super().__init__(
            [
                token.translate(_TO_LATIN1).encode("latin-1", "replace")
                for token in tokens
            ]
        )

    def _encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # This flag is lost when the tokenizer is pickled for an executor, so set it here.
        self._tokenizer.encode_special_tokens = True
        batches = (
            _to_string_list(words[i : i + _WORDS_PER_CALL])
            for i in range(0, len(words), _WORDS_PER_CALL)
        )
        encode = partial(
            self._tokenizer.encode_batch_fast,
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = np.fromiter(
            chain.from_iterable(encode([batch])[0].ids for batch in batches), np.int32
        )
        return ids, np.searchsorted(
            np.cumsum(self.sizes[ids]), sizes_to_offsets(value_lengths(words)), "right"
        )


class SentencePieceVocabulary(Vocabulary):
    """A SentencePiece model that prepends a space (the dummy prefix) to its input."""

    def __init__(self, path: str | Path):
        self._model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        pieces = enumerate(
            map(self._model.id_to_piece, range(self._model.get_piece_size()))
        )
        tokens = [self._bytes_of(token_id, piece) for token_id, piece in pieces]
        if any(_LINE_FEED in token for token in tokens if len(token) > 1):
            raise ValueError(
                f"{path} has pieces that join a line feed to something else"
            )
        super().__init__(tokens)

    def _bytes_of(self, token_id: int, piece: str) -> bytes:
        return (
            bytes.fromhex(piece[3:-1])
            if self._model.is_byte(token_id)
            else piece.replace(_SPACE_MARK, " ").encode()
        )

    def _encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words using the dummy prefix as their leading space. Before a line feed, drop that extra token."""
        word_list = _to_string_list(words)
        prefixed_ids = self._model.encode(
            [word.removeprefix(" ") for word in word_list], num_threads=1
        )
        encoded = [
            ids[1:] if word[0] == "\n" else ids
            for word, ids in zip(word_list, prefixed_ids)
        ]
        return np.fromiter(chain.from_iterable(encoded), np.int32), sizes_to_offsets(
            list(map(len, encoded))
        )


def find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte offsets of spaces and line feeds neither preceded by a space nor followed by whitespace."""
    offsets = 1 + np.flatnonzero((data[1:-1] == _SPACE) | (data[1:-1] == _LINE_FEED))
    return offsets[
        (data[offsets - 1] != _SPACE) & ~_MAYBE_WHITESPACE[data[offsets + 1]]
    ]


def _to_string_list(words: pa.Array) -> list[str]:
    """Convert to a list of strings via NumPy, which is many times faster than ``to_pylist``."""
    return words.to_numpy(zero_copy_only=False).tolist()
