"""Column name helpers. Input column names may contain dots, spaces or backticks."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, lit, struct


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with this literal name."""
    return col(quoted(name))


def get_unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that is not already in `df`, ignoring case."""
    existing_names, name = {name.lower() for name in df.columns}, f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def alias_columns(expressions: Mapping[str, Column]) -> list[Column]:
    return [expression.alias(name) for name, expression in expressions.items()]


def sum_columns(names: Iterable[str]) -> list[Column]:
    """Return a sum aggregate per column, aliased to the column name and defaulting to 0."""
    return [expr(f"coalesce(sum({name}), 0) AS {name}") for name in map(quoted, names)]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from query plan literals, so reading it needs no Python worker."""
    structs = array(*(struct(*map(lit, row)) for row in rows))
    return spark.tvf.inline(structs.cast(f"array<struct<{schema}>>"))
