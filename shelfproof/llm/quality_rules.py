"""Quality rules with thresholds fitted per language and source.

Each rule's metric is summarised in a quantile sketch: a histogram with logarithmic buckets that
estimates any quantile to within about one percent. Sketches are merged across tasks, groups and
runs by summing their counts, so the result is order-independent. A document fails a rule if its
metric is outside its group's Tukey fences (IQR outlier bounds), so a clean group loses no rows.

Uses only built-in DataFrame functions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    expm1,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log1p,
    percentile,
    sequence,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from shelfproof.llm.corpus import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    bind_once,
    select_key_and_text,
    find_matches,
    safe_ratio,
)
from shelfproof.llm.joins import join_skewed_groups, anti_join_documents
from shelfproof.operators.joins import join_groups
from shelfproof.operators.reuse import (
    materialize,
    broadcast_or_materialize,
    ensure_min_partitions,
)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

GROUP_COLUMNS = ("lang", "source")

_BUCKET_WIDTH = math.log(1.02)
_RESOLUTION = 0.001


@dataclass(frozen=True)
class QualityRule:
    """An outlier check on the ratio of two counts, relative to the document's group.

    Attributes:
        part, whole: numerator and denominator columns from `compute_quality_metrics`.
        margin: minimum distance between a fence and its quartile, for low-variance groups.
        two_sided: whether low outliers also fail.
        least_whole: minimum denominator. Below it the ratio is too noisy and the rule is skipped.
    """

    name: str
    part: str
    whole: str
    margin: float
    two_sided: bool = False
    least_whole: int = 1


QUALITY_RULES = (
    QualityRule(
        "word_length",
        "word_chars",
        "n_words",
        margin=2.0,
        two_sided=True,
        least_whole=30,
    ),
    QualityRule("symbols", "n_symbols", "n_words", margin=0.1),
    QualityRule("capitals", "n_capitals", "word_chars", margin=0.2),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", margin=0.35),
    QualityRule("repeated_words", "n_repeat_words", "n_words", margin=0.2),
)


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    fence_width: float = 3.0,
    min_group: int = 50,
) -> DataFrame:
    """Compute document metrics, fit fences per `lang` and `source`, and apply them.

    Returns one row per input row: the `compute_quality_metrics` columns, `failed_rules` and `kept`.
    Documents with `base_failed`, including null and empty texts, are never kept and are excluded
    from fitting. A null language or source forms its own group. Fences are inclusive. Duplicate
    rows are all counted and get the same result. Empty input returns no rows.
    """
    metrics_df = materialize(compute_quality_metrics(documents))
    fences = fit_fences(
        build_metric_sketch(metrics_df, rules), rules, fence_width, min_group
    )
    return apply_fences(metrics_df, fences, rules)


def drop_low_quality(documents: DataFrame, **kwargs) -> DataFrame:
    """Return the documents that pass `evaluate_quality`, with all their columns.

    Rows with the same ID and text are all dropped if any of them fails in its own group.
    """
    return anti_join_documents(
        documents, evaluate_quality(documents, **kwargs).filter(~col("kept"))
    )


def compute_quality_metrics(documents: DataFrame) -> DataFrame:
    """Compute the counts used by the quality rules, over full texts and without a shuffle.

    Words are split on ASCII whitespace. `n_dup_lines` counts non-blank lines that duplicate an
    earlier line, and `n_repeat_words` counts words covered by 5-grams that occur more than once.
    `base_failed` flags texts that are too short or too repetitive regardless of group.
    """
    words, lines = col("words"), col("lines")
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": _count_matching_chars(r"[#*$%&|<>]+"),
        "n_capitals": _count_matching_chars(r"\p{Lu}+"),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
    }
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return (
        ensure_min_partitions(
            select_key_and_text(
                documents, *(col(name).cast("string") for name in GROUP_COLUMNS)
            )
        )
        .withColumn("words", find_matches("text", WORD_PATTERN))
        .withColumn(
            "lines",
            F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
        )
        .select(
            *DOCUMENT_KEY,
            *GROUP_COLUMNS,
            *(n.cast("long").alias(name) for name, n in counts.items()),
        )
        .withColumn("base_failed", (col("n_words") < MIN_WORDS) | is_repetitive)
    )


def build_metric_sketch(
    metrics_df: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES
) -> DataFrame:
    """Count `documents` per `lang`, `source`, `rule` and metric `bucket`."""
    buckets = [
        struct(
            lit(rule.name).alias("rule"),
            F.round(
                log1p(safe_ratio(rule.part, rule.whole) / _RESOLUTION) / _BUCKET_WIDTH
            )
            .cast("int")
            .alias("bucket"),
        )
        for rule in rules
    ]
    eligible_df = metrics_df.filter(~col("base_failed"))
    return merge_sketches(
        eligible_df.select(
            *GROUP_COLUMNS, inline(array(*buckets)), lit(1).alias("documents")
        )
    )


def merge_sketches(
    sketches: DataFrame, group_cols: Sequence[str] = GROUP_COLUMNS
) -> DataFrame:
    """Merge sketches from finer-grained groups or multiple runs into one per `group_cols` key."""
    return sketches.groupBy(*group_cols, "rule", "bucket").agg(
        F.sum("documents").alias("documents")
    )


def fit_fences(
    sketches: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    fence_width: float = 3.0,
    min_group: int = 50,
) -> DataFrame:
    """Compute `fences`, the `low` and `high` bounds of every rule, per `lang` and `source`.

    Each fence is `fence_width` interquartile ranges beyond its quartile. A source with fewer than
    `min_group` documents in a language falls back to the language-level fences.
    """
    sketches = materialize(sketches)
    group_fences = _compute_fences(sketches, GROUP_COLUMNS, rules, fence_width)
    lang_fences = _compute_fences(
        merge_sketches(sketches, ["lang"]), ["lang"], rules, fence_width
    )
    lang_fences = broadcast_or_materialize(
        lang_fences.select("lang", col("fences").alias("shared"))
    )
    fences = when(col("documents") >= min_group, col("fences")).otherwise(col("shared"))
    return join_groups(group_fences, lang_fences, ["lang"]).select(
        *GROUP_COLUMNS, fences.alias("fences")
    )


def apply_fences(
    metrics_df: DataFrame,
    fences: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
) -> DataFrame:
    """Add `failed_rules` and `kept` to precomputed metrics. Groups without fences fail no rules."""
    group_key = to_json(struct(*GROUP_COLUMNS)).alias("group")
    groups_df = join_groups(
        metrics_df.groupBy(*GROUP_COLUMNS).count(), fences, GROUP_COLUMNS, "left"
    )
    groups_df = materialize(groups_df.select(group_key, "count", "fences"))

    def check_rule(rule: QualityRule) -> Column:
        fence = col("fences")[rule.name]
        is_outlier = ~safe_ratio(rule.part, rule.whole).between(fence.low, fence.high)
        return when(is_outlier & (col(rule.whole) >= rule.least_whole), rule.name)

    return (
        join_skewed_groups(
            metrics_df.select("*", group_key), groups_df, ["group"], "count"
        )
        .withColumn("failed_rules", array_compact(array(*map(check_rule, rules))))
        .drop(*groups_df.columns)
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
    )


def _compute_fences(
    sketches: DataFrame,
    group_cols: Sequence[str],
    rules: Sequence[QualityRule],
    fence_width: float,
) -> DataFrame:
    bucket_value = expm1(col("bucket") * _BUCKET_WIDTH) * _RESOLUTION

    def build_fence(rule: QualityRule) -> Column:
        rule_value = when(col("rule") == rule.name, bucket_value)
        quartiles = percentile(rule_value, [0.25, 0.75], col("documents"))
        tolerance = greatest(
            fence_width * (quartiles[1] - quartiles[0]), lit(rule.margin)
        )
        low = quartiles[0] - tolerance if rule.two_sided else lit(0.0)
        return struct(low.alias("low"), (quartiles[1] + tolerance).alias("high")).alias(
            rule.name
        )

    return sketches.groupBy(*group_cols).agg(
        (F.sum("documents") / len(rules)).alias("documents"),
        struct(*map(build_fence, rules)).alias("fences"),
    )


def _count_matching_chars(pattern: str) -> Column:
    return length(array_join(find_matches("text", pattern), ""))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-gram windows.

    Windows are compared by 64-bit hash, and are only sorted for texts that contain a duplicate.
    """

    def count_covered(hashes: Column) -> Column:
        windows = arrays_zip(hashes.alias("window"), starts.alias("start"))
        has_duplicates = size(array_distinct(hashes)) < size(hashes)
        return when(
            has_duplicates,
            bind_once(
                bind_once(sort_array(windows), _duplicate_window_starts),
                _count_covered_words,
            ),
        )

    starts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)
    window_hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )
    return coalesce(
        when(size(words) > REPEAT_WINDOW, bind_once(window_hashes, count_covered)),
        lit(0),
    )


def _duplicate_window_starts(ordered: Column) -> Column:
    """Return the sorted start positions of duplicate windows, given windows ordered by hash."""

    def is_duplicate(entry: Column, i: Column) -> Column:
        return entry.window.isin(get(ordered, i - 1).window, get(ordered, i + 1).window)

    return sort_array(F.filter(ordered, is_duplicate).start)


def _count_covered_words(starts: Column) -> Column:
    word_counts = transform(
        starts, lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW))
    )
    return aggregate(word_counts, lit(0), lambda acc, x: acc + x)
