"""Mix sources to target weights using weighted sampling without replacement.

Each source first contributes as many full epochs as fit its budget. The remainder is sampled as in
Efraimidis and Spirakis ("Weighted random sampling with a reservoir", 2006): every document gets an
exponential key divided by its quality, and the lowest keys are selected until the budget is spent.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    greatest,
    least,
    lit,
    log,
    nanvl,
    regexp_count,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from rampwise.functions.columns import get_unique_column_name
from rampwise.llm.columns import (
    SYMBOL,
    bind_once,
    text_or_empty,
    with_struct_fields,
    extract_words,
)
from rampwise.llm.prefix_sums import SortedTable
from rampwise.operators.joins import Lookup, join_on
from rampwise.sources.scratch import materialize

MIN_QUALITY = 0.01

# Weights keyed by source name, or a sequence of weights cycled over the sources in name order.
SourceWeights = Mapping[str | None, float] | Sequence[float]


def with_size_and_quality(documents: DataFrame) -> DataFrame:
    """Add the `size` in words and a `quality` score that penalizes repeated words and symbols."""
    text = text_or_empty()

    def compute_metrics(words: Column) -> Column:
        size = F.size(words).cast("long")
        distinct_ratio = try_divide(F.size(array_distinct(words)), size)
        symbol_factor = try_divide(
            size, size + 4 * regexp_count(text, lit(SYMBOL)).cast("long")
        )
        return struct(
            size.alias("size"), (sqrt(distinct_ratio) * symbol_factor).alias("quality")
        )

    return with_struct_fields(
        documents, bind_once(extract_words(text), compute_metrics)
    )


def mix_sources(
    documents: DataFrame,
    weights: SourceWeights,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each document's number of `copies` in the mix, plus its `source_size` and `target`.

    Requires the columns `doc_id`, `source`, `size` (in tokens) and `quality` (sampling weight). The
    budget is `budget_share` of the total size, allocated to sources by weight. Each target is
    capped at `max_epochs` times the source size, and the excess is redistributed to the other
    sources by weight. Documents are never split, so a source misses its target by at most half the
    size of the document at the budget cutoff.

    Null counts as its own source and sorts last. Sources missing from a weight mapping get weight
    0. A null size is treated as 0, and documents of size 0 get no copies. A null quality is treated
    as `MIN_QUALITY`. The sampling key depends only on the seed, ID, size and quality, so results
    are deterministic, and rows that match on those values are selected or skipped together. Empty
    input returns no rows.

    The documents are read twice, and only their keys are sorted. Each source's sample reduces to a
    cutoff (its highest selected key), which is joined back to the documents.
    """
    size = greatest(col("size").cast("long"), lit(0))
    key = _sampling_key(seed)
    grouped = documents.groupBy("source", key.alias("key"))
    sorted_keys = SortedTable.of(
        grouped.agg(F.sum(size).alias("size"), count("*").alias("rows")),
        ["source", "key"],
    )
    sources = sorted_keys.rows.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum("rows").alias("rows")
    )
    targets = _with_targets(
        materialize(_with_weights(sources, weights)), budget_share, max_epochs
    )
    epochs = expr("coalesce(floor(try_divide(target, source_size)), 0)")
    budgets = Lookup.of(targets.withColumn("epochs", epochs), ["source"], demand="rows")
    cutoff_keys = (
        budgets.attach(
            sorted_keys.prefix_sums("size", ["source"], "key"), "budget", "source"
        )
        .filter(
            "before + value / 2 < budget.target - budget.epochs * budget.source_size"
        )
        .groupBy("source")
        .agg(F.max("key").alias("last_key"))
    )
    plans = Lookup.of(
        join_on(budgets.rows, cutoff_keys, ["source"]), ["source"], demand="rows"
    )

    temp_col = get_unique_column_name(documents, "plan")
    plan = col(temp_col)
    extra_copy = when(key <= plan["last_key"], 1).otherwise(0)
    output_columns = {
        "source_size": plan["source_size"],
        "target": plan["target"],
        "copies": when(size > 0, plan["epochs"] + extra_copy).otherwise(0).cast("int"),
    }
    return (
        plans.attach(documents, temp_col, "source")
        .withColumns(output_columns)
        .drop(temp_col)
    )


def explode_epochs(documents: DataFrame) -> DataFrame:
    """Explode each document into `copies` rows, numbered from 0 in the `epoch` column."""
    return documents.filter("copies > 0").withColumn(
        "epoch", expr("explode(sequence(0, copies - 1))")
    )


def _sampling_key(seed: int) -> Column:
    hash_bits = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "size", "quality"), 12)
    quality = greatest(nanvl(col("quality").cast("double"), lit(0.0)), lit(MIN_QUALITY))
    return -log((hash_bits + 0.5) / float(1 << 52)) / quality


def _with_weights(sources: DataFrame, weights: SourceWeights) -> DataFrame:
    values = [
        float(w)
        for w in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("source weights must be given, and must not be negative")
    if isinstance(weights, Mapping):
        weight_exprs = (
            when(col("source").eqNullSafe(name), w) for name, w in zip(weights, values)
        )
        return sources.withColumn("weight", coalesce(*weight_exprs, lit(0.0)))
    sorted_sources = SortedTable.of(
        sources.withColumn("one", lit(1)), [asc_nulls_last("source")]
    )
    weight = get(lit(values), (col("before") % len(values)).cast("int"))
    indexed_sources = sorted_sources.prefix_sums("one", (), *sources.columns)
    return indexed_sources.select(*sources.columns, weight.alias("weight"))


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add `target`, raising the tokens per unit weight until uncapped sources absorb the excess."""
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    tokens_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * tokens_per_weight > cap
        n_capped, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * budget_share
            - F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(weight * tokens_per_weight, cap))
        tokens_per_weight = remaining_budget / uncapped_weight
        prev_n_capped = n_capped
