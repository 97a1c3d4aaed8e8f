"""String matching helpers for free-text columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_replace

from rampwise.functions.columns import column, quoted

_WORD_CHARACTERS = r"\p{L}\p{N}_"


def contains_any(name: str, substrings: Sequence[str]) -> Column:
    """Return whether the column contains any of `substrings`; false for null."""
    condition = " OR ".join(
        f"contains({quoted(name)}, {substring!r})" for substring in substrings
    )
    return expr(f"coalesce({condition}, false)")


def contains_word(name: str, words: Sequence[str]) -> Column:
    """Return whether the column contains any of `words` as a whole word; false for null.

    A match must not be adjacent to a letter, digit or underscore. A substring check runs first,
    so the regex is only evaluated on candidate rows.
    """
    # Avoid a lookbehind, which would see only half of a UTF-16 surrogate pair.
    pattern = (
        f"(?:^|[^{_WORD_CHARACTERS}])(?:{'|'.join(words)})(?![{_WORD_CHARACTERS}])"
    )
    return contains_any(name, words) & column(name).rlike(pattern)


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` only removes plain spaces."""
    return regexp_replace(text, r"(?U)^\s++|(?<!\s)\s++\z", "")
