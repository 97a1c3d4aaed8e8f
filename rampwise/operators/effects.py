"""Ridge regression on categorical factors of any cardinality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    expr,
    inline,
    lit,
    struct,
)

from rampwise.functions.columns import alias_columns
from rampwise.operators.joins import join_on, with_aggregates
from rampwise.operators.linear import solve_sparse
from rampwise.sources.scratch import materialize


def fit_ridge_effects(
    df: DataFrame,
    factors: Sequence[str],
    target: str,
    penalty: float,
    tolerance: float = 1e-7,
) -> DataFrame:
    """Model the target as its mean plus one effect per string factor, with an L2 penalty.

    Returns `factor`, `level`, `rows`, `mean` and `effect`, with `effect` accurate to `tolerance`.
    Rows are aggregated by level combination, then reduced to the sparse normal equations. Every
    eigenvalue is at least `penalty`, so a residual below ``penalty * tolerance`` is sufficient.
    """
    grouped_df = materialize(
        df.filter(col(target).isNotNull())
        .groupBy(*factors)
        .agg(count("*").alias("rows"), F.sum(target).alias("total"))
    )
    # Identify each unknown by a non-null string so it works as an ordinary join and shuffle key.
    unknown_ids = [concat_ws(":", lit(i), factor) for i, factor in enumerate(factors)]
    level_structs = (
        struct(
            *alias_columns(
                {"unknown": unknown_id, "factor": lit(factor), "level": col(factor)}
            )
        )
        for unknown_id, factor in zip(unknown_ids, factors)
    )
    levels_df = (
        grouped_df.select(inline(array(*level_structs)), "rows", "total")
        .groupBy("unknown", "factor", "level")
        .agg(F.sum("rows").alias("rows"), expr("sum(total) / sum(rows) AS mean"))
    )

    index_pairs = (
        struct(a.alias("unknown"), b.alias("other"))
        for a in unknown_ids
        for b in unknown_ids
    )
    with_mean_df = with_aggregates(
        grouped_df, [], {"overall": expr("sum(total) / sum(rows)")}
    )
    equations_df = (
        with_mean_df.select(inline(array(*index_pairs)), "rows", "total", "overall")
        .groupBy("unknown", "other")
        .agg(
            expr(f"sum(rows) + IF(unknown = other, double({penalty}), 0) AS entry"),
            expr("IF(unknown = other, sum(total - rows * overall), 0) AS goal"),
        )
    )
    effects_df = solve_sparse(equations_df, max_residual=penalty * tolerance).toDF(
        "unknown", "effect"
    )
    return join_on(levels_df, effects_df, ["unknown"]).drop("unknown")
