"""Evaluate the keyword filter against reader labels to tune thresholds and dictionary terms."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
)

from shelfproof.functions.numeric import rate, sum_or_zero
from shelfproof.operators.evaluation import confusion_counts, with_rates
from shelfproof.operators.keywords import KeywordDictionary
from shelfproof.operators.reuse import (
    create_literal_df,
    materialize,
    broadcast_or_materialize,
)
from shelfproof.plans.feeds.selection import passes_threshold
from shelfproof.settings import DEFAULT_FEED_POLICY, FeedPolicy

ALL_AXES = "(all)"

# Minimal regularization that keeps a term's weight finite under perfect separation.
_L2_PENALTY = 1e-6


def scored_labels(labels: DataFrame, dictionary: KeywordDictionary) -> DataFrame:
    """Add keyword `matches` and `score` to labeled entries, which must already be plain text."""
    filled = labels.fillna("", ["title", "summary"])
    return dictionary.match(filled, concat_ws(" ", "title", "summary"))


def evaluate_filter(
    scored: DataFrame, policy: FeedPolicy = DEFAULT_FEED_POLICY
) -> DataFrame:
    """Compute the filter's confusion counts and rates, per theme and overall."""
    predicted = passes_threshold(col("score"), policy)
    by_theme = broadcast_or_materialize(
        confusion_counts(scored, predicted, col("relevant"), ["axe"])
    )
    overall = by_theme.agg(lit(ALL_AXES), *map(sum_or_zero, ["tp", "fp", "fn", "tn"]))
    return with_rates(by_theme.union(overall))


def sweep_thresholds(scored: DataFrame) -> DataFrame:
    """Compute precision and recall per theme, using each distinct score as the threshold."""
    # The windows run over distinct scores, so the dictionary bounds their partition size.
    score_window = Window.partitionBy("axe").orderBy(desc("threshold"))
    predicted_positives = F.sum("labels").over(score_window)
    tp = F.sum("relevant").over(score_window)
    return (
        scored.groupBy("axe", col("score").alias("threshold"))
        .agg(count("*").alias("labels"), count_if("relevant").alias("relevant"))
        .select(
            "axe",
            "threshold",
            predicted_positives.alias("kept"),
            tp.alias("tp"),
            (tp / predicted_positives).alias("precision"),
            rate(tp, F.sum("relevant").over(Window.partitionBy("axe"))).alias("recall"),
        )
    )


def compute_term_diagnostics(
    scored: DataFrame,
    dictionary: KeywordDictionary,
    policy: FeedPolicy = DEFAULT_FEED_POLICY,
) -> DataFrame:
    """Count each term's matches and the predictions that dropping it would fix or break."""
    score = col("score")
    relevant = col("relevant")
    correct_with_term = passes_threshold(score, policy) == relevant
    correct_without_term = passes_threshold(score - col("weight"), policy) == relevant
    counts = (
        scored.select("axe", score, relevant, inline("matches"))
        .groupBy("term_id")
        .agg(
            count("*").alias("matches"),
            count_if(relevant).alias("relevant_matches"),
            count_if(~correct_with_term & correct_without_term).alias(
                "fixed_if_dropped"
            ),
            count_if(correct_with_term & ~correct_without_term).alias(
                "broken_if_dropped"
            ),
        )
    )
    return dictionary.terms.join(counts, "term_id", "left").fillna(0)


def fit_weights(scored: DataFrame, dictionary: KeywordDictionary) -> DataFrame:
    """Fit a weight per term by logistic regression of the labels on the matched terms.

    Rows with the same terms and label are aggregated into one weighted example before fitting.
    """
    spark = scored.sparkSession
    examples = materialize(
        scored.groupBy(
            col("matches")["term_id"].cast("array<string>").alias("term_ids"),
            col("relevant").cast("double").alias("label"),
        ).agg(count("*").alias("verdicts"))
    )
    term_counts = (
        examples.select(explode("term_ids"), "verdicts").groupBy("col").sum("verdicts")
    )
    # Safe to collect: one row per model coefficient, and those must fit in a single vector anyway.
    match_counts = dict(sorted(term_counts.collect()))

    weights, intercept = _fit_logistic_regression(examples, list(match_counts))
    fitted = create_literal_df(
        spark,
        zip(map(int, match_counts), match_counts.values(), weights),
        "term_id bigint, matches bigint, fitted_weight double",
    )
    terms = dictionary.terms.join(fitted, "term_id", "left").fillna(0)
    return terms.withColumn("intercept", lit(intercept))


def _fit_logistic_regression(
    examples: DataFrame, term_ids: list[str]
) -> tuple[list[float], float]:
    # One pseudo-observation per class keeps the intercept finite when all labels are the same.
    pseudo_examples = create_literal_df(
        examples.sparkSession,
        [([], 0.0, 1), ([], 1.0, 1)],
        "term_ids array<string>, label double, verdicts bigint",
    )
    encoder = CountVectorizerModel.from_vocabulary(
        term_ids or [""], "term_ids", "features"
    )
    regression = LogisticRegression(
        weightCol="verdicts", regParam=_L2_PENALTY, tol=1e-5
    )
    model = regression.fit(encoder.transform(examples.unionByName(pseudo_examples)))
    return model.coefficients.toArray().tolist(), model.intercept
