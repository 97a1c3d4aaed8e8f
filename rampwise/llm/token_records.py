"""Token ids stored as length-delimited binary records, with an offset index for random access.

Directory layout:

``records/part-<n>.rec``
    One record per document, sorted by `doc_id` within and across files. A record consists of the
    payload length (8 bytes), a checksum of that length (4), the payload, and a checksum of the
    payload (4). The payload is the token ids. All integers are unsigned and little-endian.
``index``
    Parquet, one row per record: `doc_id`, `part`, byte `offset`, and token offset within the part.
``parts``
    Parquet, one row per file: record count, token count, global token offset, and bytes per id.
    Written last, so a directory without it is incomplete.

The checksum is a masked CRC-32, rotated and offset to stay robust on data that embeds checksums.
The framing matches TFRecord, but TFRecord uses a different CRC polynomial.
"""

import os
import zlib
from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, lit, xxhash64
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    StructField,
    StructType,
)

from rampwise.llm.batches import (
    CHUNK_BYTES,
    broadcast_object,
    slice_by_weight,
    chunk_texts,
)
from rampwise.llm.columns import text_or_empty
from rampwise.llm.prefix_sums import range_partition_and_sort, exclusive_prefix_sum
from rampwise.llm.token_encoder import TokenEncoder
from rampwise.sources.files import Location

_MASK_OFFSET = 0xA282EAD8


def masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + _MASK_OFFSET & 0xFFFFFFFF).to_bytes(4, "little")


def encode_frame(payload: bytes) -> bytes:
    length = len(payload).to_bytes(8, "little")
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def read_frame(file: BinaryIO) -> bytes:
    """Read the record payload at the current file position. Raises `ValueError` if corrupt."""

    def read_verified(size: int, field_name: str) -> bytes:
        data = file.read(size + 4)
        if data[size:] != masked_checksum(data[:size]):
            raise ValueError(f"a record's {field_name} is damaged")
        return data[:size]

    return read_verified(
        int.from_bytes(read_verified(8, "length"), "little"), "payload"
    )


def write_records(
    documents: DataFrame, path: str, encoder: TokenEncoder, end_id: int
) -> None:
    """Tokenize each text in full, append `end_id`, and write records to the new directory `path`.

    A null or empty text produces a record containing only `end_id`. Null document ids sort first,
    ties are broken by text hash, and duplicate rows are all written. Other columns are ignored.
    Empty input produces a directory with an empty index.

    Each task writes to its own temporary file and renames it on completion. Retries write the same
    bytes, so executor failures cause no missing or duplicate records.
    """
    spark = documents.sparkSession
    output_dir = Location(spark, path)
    if output_dir.exists():
        raise FileExistsError(path)
    texts_df = documents.select("doc_id", text_or_empty().alias("text"))
    end = end_id.to_bytes(encoder.id_bytes, "little")
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    write_partition = partial(
        _write_partition, output_dir.uri, broadcast_object(spark, encoder), end
    )
    id_type = texts_df.schema["doc_id"].dataType.simpleString()
    index_schema = (
        f"doc_id {id_type}, part int, offset long, n_tokens long, start_in_part long"
    )
    range_partition_and_sort(texts_df, ["doc_id", xxhash64("text")]).mapInArrow(
        write_partition, index_schema
    ).write.parquet(f"{path}/index")
    (
        spark.read.parquet(f"{path}/index")
        .groupBy("part")
        .agg(count("*").alias("records"), F.sum("n_tokens").alias("tokens"))
        .withColumn(
            "tokens_before", exclusive_prefix_sum("tokens", Window.orderBy("part"))
        )
        .withColumn("id_bytes", lit(encoder.id_bytes))
        .write.parquet(f"{path}/parts")
    )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's record location, `n_tokens`, and global token offset `start`."""
    # Small enough to broadcast: one row per output file.
    parts_df = broadcast(spark.read.parquet(f"{path}/parts"))
    index_df = spark.read.parquet(f"{path}/index").join(parts_df, "part")
    return index_df.selectExpr(
        "doc_id",
        "tokens_before + start_in_part AS start",
        "n_tokens",
        "part",
        "offset",
        "id_bytes",
    )


def shuffled(index_df: DataFrame, seed: int, partitions: int) -> DataFrame:
    """Shuffle the index deterministically by `seed` to set the read order for an epoch."""
    shuffle_key = xxhash64(lit(seed), "start")
    return index_df.repartitionByRange(partitions, shuffle_key).sortWithinPartitions(
        shuffle_key
    )


def read_records(index_df: DataFrame, path: str, packed: bool = False) -> DataFrame:
    """Add token `ids` to any rows from `read_index`, preserving order and verifying both checksums.

    The ids are returned as an array or, if `packed`, as binary little-endian 32-bit integers.
    """
    ids_type = BinaryType() if packed else ArrayType(IntegerType())
    output_schema = StructType([*index_df.schema, StructField("ids", ids_type)])
    uri = Location(index_df.sparkSession, path).uri
    return index_df.mapInArrow(
        partial(_read_indexed_records, uri, packed), output_schema
    )


def _part_name(part: int) -> str:
    return f"part-{part:06d}.rec"


def _write_partition(
    uri: str, encoder: Broadcast, end: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer threads because Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    fs, base_dir = FileSystem.from_uri(uri)
    part = TaskContext.get().partitionId()
    temp_path = f"{base_dir}/records/.{uuid4().hex}.draft"
    file, token_offset = None, 0
    with ExitStack() as stack:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in chunk_texts(batch["text"])
        ):
            if file is None:
                fs.create_dir(f"{base_dir}/records")
                file = stack.enter_context(
                    fs.open_output_stream(temp_path, compression=None)
                )
            payloads = [ids + end for ids in encoder.value.encode(chunk["text"])]
            records = [encode_frame(payload) for payload in payloads]
            byte_offsets = np.cumsum([file.tell(), *map(len, records)])
            token_starts = np.cumsum(
                [token_offset, *(len(ids) // len(end) for ids in payloads)]
            )
            file.write(b"".join(records))
            token_offset = token_starts[-1]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "part": np.full(len(chunk), part, np.int32),
                    "offset": byte_offsets[:-1],
                    "n_tokens": np.diff(token_starts),
                    "start_in_part": token_starts[:-1],
                }
            )
    if file is not None:
        fs.move(temp_path, f"{base_dir}/records/{_part_name(part)}")


def _read_indexed_records(
    uri: str, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, base_dir = FileSystem.from_uri(uri)

    def read_sequences(index_batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        locations = zip(
            *(
                index_batch[name].to_numpy().tolist()
                for name in ("part", "offset", "id_bytes")
            )
        )
        for part, part_locations in groupby(locations, itemgetter(0)):
            with fs.open_input_file(f"{base_dir}/records/{_part_name(part)}") as file:
                for _, offset, id_bytes in part_locations:
                    file.seek(offset)
                    try:
                        yield np.frombuffer(read_frame(file), f"<u{id_bytes}")
                    except ValueError as error:
                        raise ValueError(
                            f"{_part_name(part)} at byte {offset}: {error}"
                        ) from None

    for batch in batches:
        for row_slice in slice_by_weight(batch["n_tokens"].to_numpy(), CHUNK_BYTES):
            sequences = list(read_sequences(batch[row_slice]))
            ids = np.concatenate(sequences, dtype="<u4")
            offsets = np.cumsum([0, *map(len, sequences)], dtype=np.int32)
            if packed:
                buffers = [
                    None,
                    pa.py_buffer(offsets * ids.itemsize),
                    pa.py_buffer(ids),
                ]
                column = pa.Array.from_buffers(pa.binary(), len(sequences), buffers)
            else:
                column = pa.ListArray.from_arrays(offsets, ids.view(np.int32))
            yield batch[row_slice].append_column("ids", column)
