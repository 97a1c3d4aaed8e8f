"""Encoding of texts as packed token ids, using a tokenizer file from the `tokenizers` library."""

import os
import re
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from rampwise.llm.batches import as_list, split_words

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Per-worker token cache limits: approximate word count and maximum word size (about 150 MB total).
REMEMBERED_WORDS = 1_000_000
MAX_CACHED_WORD_BYTES = 32

_PLAIN_WORD = re.compile(rb"([A-Za-z]+)([.,;:!?]?)")
_VALIDATION_TEXT = "It's  a\tProbe,\r\n of 12 wörds:\x0bone \x0c\u0301two\n\n  THREE . why? so! a; b: zq."


class TokenEncoder:
    """Encodes text as little-endian token ids of `id_bytes` each, without adding special tokens.

    Use `by_word` with tokenizers that lowercase, discard whitespace and split on punctuation. It
    produces the same ids several times faster: each worker caches the ids of frequent words, and
    words of ASCII letters are passed directly to the tokenizer's model. Raises `ValueError` if
    validation on sample text shows that the tokenizer is incompatible with this mode.
    """

    def __init__(
        self, file_name: str, folder: str | None = None, by_word: bool = False
    ):
        path = str(Path(folder or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), file_name))
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        self._known: dict[bytes, bytes] = {}
        self.id_bytes = 2 if max(self._tokenizer.get_vocab().values()) < 1 << 16 else 4
        sample_texts = [
            _VALIDATION_TEXT,
            *map(str, self._tokenizer.get_added_tokens_decoder().values()),
        ]
        if self.encode(pa.array(sample_texts)) != self._encode_each(sample_texts):
            raise ValueError(
                f"{file_name} does not encode words independently of each other"
            )

    def encode(self, texts: pa.Array) -> list[bytes]:
        if not self._by_word:
            return self._encode_each(as_list(texts))
        words = split_words(texts)
        vocabulary = as_list(words.vocabulary)
        encoded = list(map(self._known.get, vocabulary))
        cache_misses = [idx for idx, ids in enumerate(encoded) if ids is None]
        if len(self._known) + len(cache_misses) > REMEMBERED_WORDS:
            self._known = {
                word: ids for word, ids in zip(vocabulary, encoded) if ids is not None
            }
        for idx, ids in zip(
            cache_misses, self._learn([vocabulary[idx] for idx in cache_misses])
        ):
            encoded[idx] = ids

        _, word_starts, ids = (
            pa.array(encoded, pa.large_binary()).take(words.codes).buffers()
        )
        return _split_at_offsets(
            ids.to_pybytes(), np.frombuffer(word_starts, np.int64)[words.offsets]
        )

    def _learn(self, words: list[bytes]) -> list[bytes]:
        """Encode and cache new words. Case and punctuation variants reuse their ASCII stem's ids."""
        cache = self._known
        matches = map(_PLAIN_WORD.fullmatch, words)
        word_parts = [
            (m[1].lower(), m[2]) if m else (word, b"")
            for word, m in zip(words, matches)
        ]
        missing = {
            part for part in chain.from_iterable(word_parts) if part not in cache
        }
        alpha_parts = set(filter(bytes.isalpha, missing))
        tokenize = self._tokenizer.model.tokenize
        alpha_ids = [
            [token.id for token in tokenize(word.decode())] for word in alpha_parts
        ]
        cache.update(zip(alpha_parts, self._packed(alpha_ids)))
        non_alpha_parts = missing - alpha_parts
        cache.update(
            zip(
                non_alpha_parts,
                self._encode_each(list(map(bytes.decode, non_alpha_parts))),
            )
        )
        encoded = [cache[stem] + cache[suffix] for stem, suffix in word_parts]
        cache.update(zip(words, encoded))
        for word in chain(words, missing):
            if len(word) > MAX_CACHED_WORD_BYTES:
                cache.pop(word, None)
        return encoded

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return self._packed([encoding.ids for encoding in encodings])

    def _packed(self, sequences: list[list[int]]) -> list[bytes]:
        ids = np.fromiter(chain.from_iterable(sequences), f"<u{self.id_bytes}")
        return _split_at_offsets(
            ids.tobytes(), np.cumsum([0, *map(len, sequences)]) * self.id_bytes
        )


def _split_at_offsets(data: bytes, offsets: np.ndarray) -> list[bytes]:
    return [data[start:end] for start, end in pairwise(offsets.tolist())]
