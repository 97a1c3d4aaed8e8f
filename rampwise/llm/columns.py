"""Column expressions for document text."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    sha2,
    substring,
    transform,
    unhex,
)

from rampwise.functions.columns import get_unique_column_name

# The six ASCII whitespace characters. A word is a sequence of any other characters.
WHITESPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
# Characters that are common in markup and spam, and rare in prose.
SYMBOL = r"[#*$%&|<>]"


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD), 0)


def fingerprint(text: Column) -> Column:
    """Return a 128-bit hash of the text; 64 bits would collide across billions of documents."""
    return unhex(substring(sha2(text, 256), 1, 32))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` uses it in a loop."""
    return transform(array(value), lambda x: func(x))[0]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns."""
    struct_col = get_unique_column_name(df, "fields")
    packed_df = df.withColumn(struct_col, struct)
    fields = packed_df.schema[struct_col].dataType.names
    return packed_df.withColumns(
        {field: col(struct_col)[field] for field in fields}
    ).drop(struct_col)
