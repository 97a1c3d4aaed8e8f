import io
import os
import random
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from rampwise.llm import token_encoder
from rampwise.llm.token_encoder import TokenEncoder
from rampwise.llm.token_records import (
    encode_frame,
    read_frame,
    read_index,
    read_records,
    shuffled,
    write_records,
)
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"


def reference_token_ids(file_name: str, texts: list[str]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], file_name)))
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def unpacked(payload: bytes) -> list[int]:
    return [token for (token,) in struct.iter_unpack("<H", payload)]


def test_per_word_encoding_matches_full_text_encoding(monkeypatch):
    monkeypatch.setattr(token_encoder, "REMEMBERED_WORDS", 3000)
    rng = random.Random(1)
    fragments = [
        *" \t\n\r\x0b\x0c\x1c\x85\xa0\u2028\u0301\u1100\u1161\x00ΣİeA1.'s字\U0001f600",
        " ",
        " ",
    ]
    fragments += ["'ll", "word", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    encoder = TokenEncoder(WORD_LEVEL, by_word=True)
    payloads = [
        ids
        for start in range(0, 3000, 500)
        for ids in encoder.encode(pa.array(texts[start:][:500]))
    ]
    assert list(map(unpacked, payloads)) == reference_token_ids(WORD_LEVEL, texts)
    assert encoder.encode(pa.array(["", " "])) == [b"", b""]


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="independently"):
        TokenEncoder(BYTE_LEVEL, by_word=True)


def test_frame_matches_documented_layout():
    def compute_masked_crc(data: bytes) -> int:
        bits = f"{zlib.crc32(data):032b}"
        return (int(bits[-15:] + bits[:-15], 2) + 0xA282EAD8) % 2**32

    length = struct.pack("<Q", 3)
    assert struct.unpack("<QI3sI", encode_frame(b"abc")) == (
        3,
        compute_masked_crc(length),
        b"abc",
        compute_masked_crc(b"abc"),
    )


def test_detects_truncated_and_corrupt_frames():
    record = encode_frame(b"payload")
    assert read_frame(io.BytesIO(record)) == b"payload"
    for i in range(len(record)):
        for corrupted in (
            record[:i],
            record[:i] + bytes([record[i] ^ 4]) + record[i + 1 :],
        ):
            with pytest.raises(ValueError, match="damaged"):
                read_frame(io.BytesIO(corrupted))


@pytest.mark.parametrize("file_name", [WORD_LEVEL, BYTE_LEVEL])
def test_round_trip(spark, many_partitions, tmp_path, file_name):
    rows = [(i, prose(i, i % 50)) for i in range(200, 0, -1)] + make_edge_case_rows()
    path = str(tmp_path / "my tökens")
    encoder = TokenEncoder(file_name, by_word=file_name == WORD_LEVEL)
    write_records(
        with_conflicting_columns(make_documents(spark, rows)), path, encoder, end_id=2
    )

    shuffled_rows = read_records(
        shuffled(read_index(spark, path), seed=1, partitions=3), path
    ).collect()
    expected = reference_token_ids(file_name, [text or "" for _, text in rows])
    assert_same_rows(
        [(r.doc_id, r.ids) for r in shuffled_rows],
        [(r[0], [*ids, 2]) for r, ids in zip(rows, expected)],
    )
    sorted_rows = sorted(shuffled_rows, key=lambda row: row.start)
    assert sorted_rows != shuffled_rows
    assert [row.doc_id for row in sorted_rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id),
    ]
    assert [row.start for row in sorted_rows] == [
        0,
        *accumulate(len(row.ids) for row in sorted_rows[:-1]),
    ]

    files = sorted(Path(path, "records").iterdir())
    stream = io.BytesIO(b"".join(file.read_bytes() for file in files))
    assert [unpacked(read_frame(stream)) for _ in rows] == [
        row.ids for row in sorted_rows
    ]
    assert len(files) > 3 and not stream.read()


def test_reports_corrupt_file_and_refuses_to_overwrite_output(spark, tmp_path):
    path = str(tmp_path / "tokens")
    encoder = TokenEncoder(WORD_LEVEL)
    write_records(make_documents(spark, [(1, "some words")]), path, encoder, end_id=2)
    (file,) = Path(path, "records").iterdir()
    file.write_bytes(file.read_bytes()[:-1])
    with pytest.raises(PythonException, match=f"{file.name} at byte 0"):
        read_records(read_index(spark, path), path).collect()
    with pytest.raises(FileExistsError):
        write_records(make_documents(spark, []), path, encoder, end_id=2)


def test_empty_input_writes_empty_index(spark, tmp_path):
    path = str(tmp_path / "tokens")
    write_records(make_documents(spark, []), path, TokenEncoder(WORD_LEVEL), end_id=2)
    assert read_records(read_index(spark, path), path).collect() == []
