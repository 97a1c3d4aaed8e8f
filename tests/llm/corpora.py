"""Small, fully synthetic test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "size",
        "Shard",
        "slot",
        "quality",
        "copies",
        "kept",
        "spans",
        "items",
        "n_words",
        "node",
    ),
    *(
        "key",
        "value",
        "level",
        "count",
        "document",
        "label",
        "class_id",
        "a.b",
        "_part",
        "_fields",
    ),
    *(
        "_position",
        "_key_0",
        "_right_0",
        "_salt",
        "_tasks",
        "_class",
        "_plan",
        "_tree",
        "_origin",
    ),
)


def prose(seed: int, words: int, line_words: int = 12) -> str:
    """Generate sentences of synthetic words. Different seeds share almost no phrases."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru ta vo si pe du ga fé on el ar".split()
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    ]
    lines = (
        " ".join(tokens[start : start + line_words])
        for start in range(0, words, line_words)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


def junk(seed: int, words: int) -> str:
    """Generate low-quality text using one of four corruption patterns."""
    tokens = prose(seed, words).split()
    return (
        " ".join(f"{word}###" for word in tokens),
        " ".join(f"{word.upper()}!!" for word in tokens),
        " | ".join(tokens),
        " ".join(word for word in tokens[: words // 4] for _ in range(4)),
    )[seed % 4]


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering null, blank, Unicode and very long text, null IDs, and duplicates."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "one"),
        (9005, "İstanbul ΣΑΣ ſ K 字字字\u00a0x\u2028y \U0001f600\x00z\x1c\x85\n\n"),
        (9006, prose(9006, 60_000)),
        (9007, "x" * 300_000),
        (9008, prose(9008, 50)),
        (9008, prose(9008, 50)),
        (9008, prose(9009, 50)),
        (None, prose(9010, 50)),
        (None, None),
        (-(2**63), prose(9011, 30)),
        (2**63 - 1, prose(9012, 30)),
    ]


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_cols: str
) -> DataFrame:
    """Create a DataFrame with `doc_id`, `text` and the given extra string columns."""
    schema = ", ".join(
        ["doc_id long", "text string", *(f"{name} string" for name in extra_cols)]
    )
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = {name: lit("extra") for name in CONFLICTING_COLUMNS}
    return df.withColumns(extra_cols | {"tags": create_map(lit("k"), lit(1))})


def assert_extra_columns_preserved(result_df: DataFrame, *replaced_cols: str) -> None:
    """Assert names are unique and `CONFLICTING_COLUMNS` are unchanged, except `replaced_cols`."""
    names = [name.lower() for name in result_df.columns]
    assert len(names) == len(set(names))
    preserved_cols = [
        f"`{name}`" for name in CONFLICTING_COLUMNS if name.lower() not in replaced_cols
    ]
    assert set(result_df.select(*preserved_cols).first()) == {"extra"}
