"""Vectorized text processing in size-bounded chunks within a Spark task."""

import pickle
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# Intermediate arrays take about 20x the chunk size in memory. Longer texts are not split.
CHUNK_BYTES = 2 << 20

WHITESPACE_TRANSLATION = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")


def slice_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Split a sequence into slices that may exceed `limit` by less than their last weight."""
    slice_ids = (np.cumsum(weights, dtype=np.int64) - weights) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return [slice(*bounds) for bounds in pairwise([*starts, len(weights)])]


def chunk_texts(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    return slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + 64, chunk_bytes
    )


def make_text_udf(
    func: Callable[..., pa.Array],
    return_type: pa.DataType,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Build an Arrow UDF that applies `func` to chunks of the named columns.

    The first column is the text, with nulls replaced by empty strings.
    """

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        texts, *extra_cols = columns
        chunks = chunk_texts(texts, chunk_bytes)
        results = [
            func(texts[chunk].fill_null(""), *(col[chunk] for col in extra_cols))
            for chunk in chunks
        ]
        return pa.chunked_array(results, return_type).combine_chunks()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it when filtering on its result.
    udf = arrow_udf(apply_in_chunks, from_arrow_type(return_type)).asNondeterministic()
    return lambda text_col, *extra_cols: udf(
        F.col(text_col).cast("string"), *extra_cols
    )


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size, using cloudpickle to include its class definition."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def as_list(values: pa.Array) -> list:
    """Convert to a Python list, several times faster than `to_pylist` for strings and bytes."""
    return values.to_numpy(zero_copy_only=False).tolist()


@dataclass(frozen=True)
class TokenizedTexts:
    """The tokens of a batch of texts, stored as a flat array of vocabulary indices."""

    codes: np.ndarray
    vocabulary: pa.LargeBinaryArray
    # Start offset of each text in `codes`, followed by the end offset of the last text.
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the source text for each token."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def split_words(
    texts: pa.Array, translation_table: bytes = WHITESPACE_TRANSLATION
) -> TokenizedTexts:
    """Apply `translation_table` to the UTF-8 bytes of non-null texts, then tokenize on spaces."""
    raw_texts = as_list(texts.cast(pa.large_binary()))
    text_offsets = np.cumsum([0, *(len(text) + 1 for text in raw_texts)])
    data = b" ".join([*raw_texts, b""]).translate(translation_table)
    is_word_byte = np.frombuffer(data, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    buffers = [None, pa.py_buffer(np.append(boundaries, len(data))), pa.py_buffer(data)]
    words_and_separators = pa.Array.from_buffers(
        pa.large_binary(), len(boundaries), buffers
    )
    encoded = words_and_separators.take(
        np.arange(0, len(boundaries), 2)
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.indices.to_numpy(),
        encoded.dictionary,
        np.searchsorted(boundaries[::2], text_offsets),
    )
