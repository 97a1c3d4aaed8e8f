"""Detect and redact credentials using a keyword prefilter, anchored patterns and checksums.

An Aho-Corasick automaton finds all keywords in one pass, regardless of the number of rules. A
rule's pattern is tried only where one of its keywords starts, and a match must pass the rule's
validator, which for most vendor formats verifies an embedded checksum. No shuffle is required.
"""

import re
import string
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat_ws, transform

from rampwise.llm.batches import as_list, make_text_udf
from rampwise.llm.columns import with_struct_fields

_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
_FINDINGS = pa.struct([("secrets", pa.list_(_SPAN)), ("redacted_text", pa.string())])

_BASE62_DIGITS = string.digits + string.ascii_uppercase + string.ascii_lowercase
# Bech32 alphabet and checksum generator, from BIP 173.
_BECH32_DIGITS = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def _build_mask_table(alphabet: str) -> bytes:
    """Build a translation table that maps `alphabet` to "0" and all other bytes to a space."""
    return bytes(ord("0" if chr(code) in alphabet else " ") for code in range(256))


# Offset-preserving translation tables, applied before the keyword search. Secrets without a fixed
# prefix are found by searching the masked text for runs of their alphabet.
LOWERCASE_TABLE = bytes(range(256)).lower()
HEX_MASK_TABLE = _build_mask_table("0123456789abcdef")


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret.

    `keywords` are the possible prefixes of a match after applying the `view` translation table.
    Leading spaces in a keyword are not part of the match.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    accepts: Callable[[re.Match], bool] = bool
    view: bytes = LOWERCASE_TABLE


def _has_crc32(match: re.Match) -> bool:
    """Check that the second capture group is the base62-encoded CRC-32 of the first."""
    checksum = 0
    for digit in match[2]:
        checksum = checksum * 62 + _BASE62_DIGITS.index(digit)
    return checksum == zlib.crc32(match[1].encode())


def _has_luhn_digit(match: re.Match) -> bool:
    digits = [int(digit) for digit in reversed(match[0]) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _has_bech32_checksum(match: re.Match) -> bool:
    prefix, _, data = match[0].lower().rpartition("1")
    high_bits, low_bits = zip(*(divmod(ord(char), 32) for char in prefix))
    remainder = 1
    for value in (*high_bits, 0, *low_bits, *map(_BECH32_DIGITS.index, data)):
        overflow, remainder = divmod(remainder << 5 | value, 1 << 30)
        for bit, term in enumerate(_BECH32_GENERATOR):
            remainder ^= term * (overflow >> bit & 1)
    return remainder == 1


GENERIC_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    SecretRule(
        "access", ("akia",), r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16
    ),
    SecretRule("hex", (" " + "0" * 32,), r"[0-9a-f]{32,}", view=HEX_MASK_TABLE),
)
FORMAT_RULES = (
    SecretRule(
        "service_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        r"(?:gh[pousr]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})",
        _has_crc32,
    ),
    SecretRule(
        "age_key",
        ("age-secret-key-1",),
        rf"AGE-SECRET-KEY-1[{_BECH32_DIGITS.upper()}]{{58}}",
        _has_bech32_checksum,
    ),
    SecretRule(
        "payment_card",
        (" " + "0" * 15, " 0000 0000 0000 0000"),
        r"(?<![\w.-])(?:3[47]\d{13}|[2-6]\d{3}([ -]?)\d{4}\1\d{4}\1\d{4})(?![\w-])",
        _has_luhn_digit,
        HEX_MASK_TABLE,
    ),
    SecretRule(
        "private_key",
        ("-----begin ",),
        r"-----BEGIN ([A-Z ]{0,20}PRIVATE KEY)-----[A-Za-z0-9+/=\s]+-----END \1-----",
    ),
)
RULES = (*GENERIC_RULES, *FORMAT_RULES)


def scan_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Scan each full text and add `secrets` and `redacted_text` columns.

    Each secret has a `kind`, a `start` and an exclusive `end` in code points. Secrets are sorted by
    start, then by rule order. Each rule takes its leftmost non-overlapping matches, and a match
    consumes its span even if it fails validation. Matches from different rules may overlap, in
    which case they are redacted as a single span.

    Rows are scanned independently, regardless of ID. A null or empty text has no secrets and is
    left unchanged. Empty input returns no rows.
    """

    def scan(texts: pa.Array) -> pa.Array:
        scanner, findings = _Scanner(rules), []
        for text in as_list(texts):
            spans = scanner.spans(text)
            findings.append(
                (spans, _redact_spans(text, spans, placeholder) if spans else None)
            )
        return pa.array(findings, _FINDINGS)

    scanned_df = with_struct_fields(documents, make_text_udf(scan, _FINDINGS)("text"))
    return scanned_df.withColumn("redacted_text", coalesce("redacted_text", "text"))


def format_secret_spans(secrets: Column) -> Column:
    """Format secrets as comma-separated ``kind:start:end`` entries."""
    return concat_ws(
        ",", transform(secrets, lambda s: concat_ws(":", s.kind, s.start, s.end))
    )


class _Scanner:
    def __init__(self, rules: Sequence[SecretRule]):
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._automata = defaultdict(ahocorasick.Automaton)
        for rule_idx, rule in enumerate(rules):
            automaton = self._automata[rule.view]
            for keyword in rule.keywords:
                entries = [
                    *automaton.get(keyword, []),
                    (rule_idx, len(keyword.lstrip(" "))),
                ]
                automaton.add_word(keyword, entries)
        for automaton in self._automata.values():
            automaton.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        spans, last_ends = [], [0] * len(self._rules)
        for start, rule_idx in sorted(self._keyword_hits(text)):
            if start >= last_ends[rule_idx] and (
                match := self._patterns[rule_idx].match(text, start)
            ):
                last_ends[rule_idx] = match.end()
                if self._rules[rule_idx].accepts(match):
                    spans.append((self._rules[rule_idx].kind, start, match.end()))
        return spans

    def _keyword_hits(self, text: str) -> Iterator[tuple[int, int]]:
        # Encode one byte per code point, with a leading space to mark the start of the text.
        ascii_bytes = b" " + text.encode("ascii", "replace")
        for table, automaton in self._automata.items():
            for end_idx, entries in automaton.iter(
                ascii_bytes.translate(table).decode("ascii")
            ):
                for rule_idx, length in entries:
                    yield end_idx - length, rule_idx


def _redact_spans(
    text: str, spans: Sequence[tuple[str, int, int]], placeholder: str
) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
