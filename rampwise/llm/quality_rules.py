"""Quality rules with a provably bounded false rejection rate, using only DataFrame functions.

A fixed base rule rejects texts that are too short or too repetitive. The other rules share a
sequence of increasingly strict levels, defined independently of the labels. Labelled documents
are used only as a holdout set to test each stratum's level, following "Learn then Test"
(Angelopoulos et al., 2021).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    log1p,
    regexp_count,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from rampwise.functions.columns import column, alias_columns, get_unique_column_name
from rampwise.llm.columns import (
    SYMBOL,
    WORD,
    bind_once,
    text_or_empty,
    with_struct_fields,
    extract_words,
)
from rampwise.operators.joins import Lookup
from rampwise.sources.scratch import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8
NUM_LEVELS = 24


@dataclass(frozen=True)
class Rule:
    """A rule that rejects a text when `count / per` exceeds a cutoff between two bounds."""

    name: str
    count: str
    per: str
    loosest: float
    tightest: float

    def cutoff(self, level: Column) -> Column:
        """Return the cutoff, which decreases geometrically from level 1 to `NUM_LEVELS`.

        Level 0 has an infinite cutoff and rejects nothing.
        """
        exponents = (step / (NUM_LEVELS - 1) for step in range(NUM_LEVELS))
        cutoffs = [
            self.loosest * (self.tightest / self.loosest) ** exp for exp in exponents
        ]
        return get(lit([math.inf, *cutoffs]), level)

    def rejects(self, level: Column) -> Column:
        return col(self.count) / greatest(self.per, lit(1)) > self.cutoff(level)


RULES = (
    Rule("symbols", "n_symbols", "n_words", 1.0, 0.03),
    Rule("capitals", "n_capitals", "word_chars", 0.8, 0.15),
    Rule("non_letters", "n_non_letters", "word_chars", 0.9, 0.25),
    Rule("stutters", "n_stutters", "n_words", 0.6, 0.08),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0.9, 0.3),
    Rule("long_words", "word_chars", "n_words", 60.0, 10.0),
)


def with_text_metrics(documents: DataFrame) -> DataFrame:
    """Add the metrics used by the rules, computed over each full text, and a `base_failed` flag.

    ``n_words``, ``word_chars``
        Words delimited by ASCII whitespace, and their total length in code points.
    ``n_symbols``, ``n_capitals``, ``n_non_letters``
        Characters in ``#*$%&|<>``, uppercase letters, and non-letter characters in words.
    ``n_lines``, ``n_dup_lines``
        Non-blank lines, and those that duplicate an earlier line.
    ``n_repeat_words``
        Words in any 8-gram that occurs more than once, including its first occurrence.
    ``n_stutters``
        Words equal to the preceding word.

    All counts are 0 for a null or empty text. A text fails the base rule if it has fewer than 20
    words, or if more than 30% of them are in repeated 8-grams.
    """
    text = text_or_empty()

    def build_metrics(words: Column, lines: Column) -> Column:
        consecutive_repeats = F.filter(
            words, lambda word, idx: word == get(words, idx - 1)
        )
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(text, lit(r"[^\p{L}\p{M}\x20\x09-\x0D]")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_stutters": size(consecutive_repeats),
        }
        return struct(
            *alias_columns({name: count.cast("long") for name, count in counts.items()})
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    metrics = bind_once(
        extract_words(text),
        lambda words: bind_once(
            non_blank_lines, lambda lines: build_metrics(words, lines)
        ),
    )
    base_failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return with_struct_fields(documents, metrics).withColumn(
        "base_failed", expr(base_failed_sql)
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    N-grams are compared by 64-bit hash, and sorted only for texts that contain a duplicate.
    """

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def equals_neighbour(ngram: Column, idx: Column) -> Column:
            prev_hash, next_hash = (
                get(sorted_ngrams, idx + step)["hash"] for step in (-1, 1)
            )
            return (ngram["hash"] == prev_hash) | (ngram["hash"] == next_hash)

        return sort_array(F.filter(sorted_ngrams, equals_neighbour)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_until_next(start: Column, idx: Column) -> Column:
            return least(get(starts, idx + 1) - start, lit(WINDOW_WORDS))

        return aggregate(
            transform(starts, count_until_next), lit(0), lambda acc, n: acc + n
        )

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = transform(
            hashes, lambda h, start: struct(h.alias("hash"), start.alias("start"))
        )
        has_duplicates = size(array_distinct(hashes)) < size(hashes)
        return when(
            has_duplicates,
            bind_once(
                bind_once(sort_array(ngrams), find_duplicate_starts),
                count_covered_words,
            ),
        ).otherwise(0)

    starts = sequence(lit(1), size(words) - (WINDOW_WORDS - 1))
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, WINDOW_WORDS))
    )
    return when(
        size(words) > WINDOW_WORDS, bind_once(hashes, count_from_hashes)
    ).otherwise(0)


def calibrate(
    metrics_df: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Choose a `level` per `stratum`, with its `cutoffs`, `p_value` and holdout counts.

    `labels` has `doc_id` and `quality` (1 for good, 0 for bad). With probability `confidence`,
    jointly across all strata, the chosen level rejects at most `max_false_rejection` of the good
    documents that pass the base rule, provided that the labelled documents are a random sample.

    A level is certified if the exact binomial test rejects a higher rate. The significance level
    is Bonferroni-corrected across strata. Within a stratum, p-values increase with the level, so
    this is a fixed-sequence test that needs no further correction. The certified level with the
    fewest holdout errors is chosen, with ties going to the least strict.

    Strata with too few labels to certify any level are omitted. Null is treated as a separate
    stratum. Labels with a null ID or quality are ignored, IDs are deduplicated per stratum, and an
    ID with conflicting labels counts as bad.
    """
    all_levels = sequence(lit(1), lit(NUM_LEVELS))
    passed_levels = F.filter(
        all_levels, lambda level: size(_get_violated_rules(rules, level)) == 0
    )
    deduped_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.min("quality") == 1).alias("is_good"))
    )
    counts_df = materialize(
        metrics_df.filter(~col("base_failed"))
        .groupBy("doc_id", column(stratum).alias("stratum"))
        .agg(F.min(size(passed_levels)).alias("survived"))
        .join(deduped_labels, "doc_id")
        .groupBy("stratum", "survived", "is_good")
        .count()
    )
    adjusted_alpha = (1 - confidence) / max(
        counts_df.select("stratum").distinct().count(), 1
    )
    outcomes = {
        "good": "is_good",
        "bad": "NOT is_good",
        "good_rejected": "is_good AND level > survived",
        "bad_rejected": "NOT is_good AND level > survived",
    }
    error_rank_window = Window.partitionBy("stratum").orderBy(
        expr("good_rejected - bad_rejected"), "level"
    )
    cutoffs = struct(
        *alias_columns({rule.name: rule.cutoff(col("level")) for rule in rules})
    )
    return (
        counts_df.withColumn("level", explode(all_levels))
        .groupBy("stratum", "level")
        .agg(
            *(
                expr(f"sum(IF({cond}, count, 0)) AS {name}")
                for name, cond in outcomes.items()
            )
        )
        .filter(col("good_rejected") < col("good") * max_false_rejection)
        .withColumn(
            "p_value", binomial_tail("good_rejected", "good", max_false_rejection)
        )
        .filter(col("p_value") <= adjusted_alpha)
        .withColumn("choice", row_number().over(error_rank_window))
        .filter("choice = 1")
        .select("stratum", "level", cutoffs.alias("cutoffs"), "p_value", *outcomes)
    )


def binomial_tail(successes: str, trials: str, rate: float) -> Column:
    """Return the exact probability of at most `successes` in `trials`, summed in log space."""
    log_p_zero = col(trials) * math.log1p(-rate)

    def add_term(acc: Column, count: Column) -> Column:
        term = acc["term"] + log(
            (col(trials) - count + 1) / count * (rate / (1 - rate))
        )
        total = greatest(term, acc["total"]) + log1p(F.exp(-F.abs(term - acc["total"])))
        return struct(term.alias("term"), total.alias("total"))

    counts = array_remove(sequence(lit(0), successes), 0)
    initial = struct(log_p_zero.alias("term"), log_p_zero.alias("total"))
    return F.exp(aggregate(counts, initial, add_term)["total"])


def apply_rules(
    metrics_df: DataFrame,
    levels: DataFrame,
    stratum: str = "lang",
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Add `broken_rules` and a `kept` flag, evaluating each document at its stratum's level.

    `metrics_df` comes from `with_text_metrics` and should be materialized; `levels` comes from
    `calibrate`. Strata without a level use only the base rule. Rows are evaluated independently,
    regardless of ID, and a value equal to a cutoff passes. Empty input returns no rows.
    """
    stratum_counts = metrics_df.groupBy(column(stratum).alias("known")).count()
    lookup_df = levels.join(stratum_counts, expr("stratum <=> known")).select(
        "stratum", "level", "count"
    )
    calibration_col = get_unique_column_name(metrics_df, "calibration")
    level = coalesce(col(calibration_col)["level"], lit(0))
    return (
        Lookup.of(lookup_df, ["stratum"], demand="count")
        .attach(metrics_df, calibration_col, stratum)
        .withColumn("broken_rules", _get_violated_rules(rules, level))
        .withColumn("kept", expr("NOT base_failed AND size(broken_rules) = 0"))
        .drop(calibration_col)
    )


def _get_violated_rules(rules: Sequence[Rule], level: Column) -> Column:
    return array_compact(
        array(*(when(rule.rejects(level), rule.name) for rule in rules))
    )
