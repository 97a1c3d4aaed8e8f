"""Tests for secret scanning. All credentials and card numbers are synthetic."""

import random
import re
import string
import zlib

from rampwise.llm.secret_scan import GENERIC_RULES, format_secret_spans, scan_secrets
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_column

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_PATTERNS = (
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
)


def reference_scan(text: str) -> str:
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(
            REFERENCE_PATTERNS
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    return ",".join(span for _, _, span in spans)


def detect_secret_kinds(spark, texts: list[str]) -> list[list[str]]:
    secrets_per_doc = collect_column(
        scan_secrets(make_documents(spark, enumerate(texts))), "secrets", "doc_id"
    )
    return [[secret.kind for secret in secrets] for secrets in secrets_per_doc]


def test_prefiltered_scan_matches_full_scan(spark):
    rng = random.Random(1)
    fragments = "token ToKeN= paſſword= api_Key apikey: secret passwd = : ' \" AKIA akia ABCDEF".split()
    fragments += [
        " ",
        "\n",
        "é",
        "\U0001f600",
        "0123456789abcdef",
        "5" * 25,
        "AKIA12345678",
        "deadbee",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    texts += [
        "a" * 31,
        "a" * 32,
        "AKIA" + "B" * 11,
        "AKIA" + "B" * 12,
        "token=token: 12345678",
    ]
    rows = [
        *enumerate([*texts, "f" * 200_000, "token " * 30_000 + "=12345678"]),
        *make_edge_case_rows(),
    ]
    scanned_df = scan_secrets(
        with_conflicting_columns(make_documents(spark, rows)), GENERIC_RULES
    )
    expected = [(doc_id, reference_scan(text or "")) for doc_id, text in rows]
    assert_same_rows(
        scanned_df.select("doc_id", format_secret_spans(scanned_df.secrets)).collect(),
        expected,
    )
    assert all(
        sum(kind in spans for _, spans in expected) > 50
        for kind, *_ in REFERENCE_PATTERNS
    )
    assert_extra_columns_preserved(scanned_df)


def test_checksum_validation_rejects_false_positives(spark):
    body = "MadeUpForThisTestOnlyXyzXyzXyz"
    base62_digits = string.digits + string.ascii_letters.swapcase()
    checksum = "".join(
        base62_digits[zlib.crc32(body.encode()) // 62**power % 62]
        for power in range(5, -1, -1)
    )
    valid_secrets = {
        "service_token": f"ghp_{body}{checksum}",
        "payment_card": "4111-1111-1111-1111",
        "age_key": "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX",
    }
    assert detect_secret_kinds(
        spark, [f"é {text}." for text in valid_secrets.values()]
    ) == [[kind] for kind in valid_secrets]
    assert detect_secret_kinds(
        spark, [f"é {text[:-1]}7." for text in valid_secrets.values()]
    ) == [[], [], []]


def test_detects_private_keys_and_unformatted_card_numbers(spark):
    pem = "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    texts = [
        pem,
        pem.replace("PRIVATE", "PUBLIC"),
        "4111111111111111",
        "0.4111111111111111",
    ]
    assert detect_secret_kinds(spark, texts) == [
        ["private_key"],
        [],
        ["payment_card"],
        [],
    ]


def test_redaction_merges_overlapping_secrets(spark):
    rows = enumerate([f"é token={'ab' * 20}zz, AKIA{'Q' * 16}!", "nothing here", None])
    redacted = collect_column(
        scan_secrets(make_documents(spark, rows)), "redacted_text", "doc_id"
    )
    assert redacted == ["é [SECRET], [SECRET]!", "nothing here", None]


def test_empty_input_returns_no_secrets(spark):
    assert scan_secrets(make_documents(spark, [])).collect() == []
