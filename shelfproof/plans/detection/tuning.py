"""Tune the z-score limit and IQR fence width using injected errors.

Candidate thresholds are indexed: candidate i is i / 100. A price is flagged by every candidate
whose index is below the price's `level`. A single pass over the draws counts prices by level, and
running totals then give the metrics for any number of candidates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    desc,
    greatest,
    least,
    lit,
    max_by,
    rint,
    struct,
    try_divide,
    when,
)

from shelfproof.functions.numeric import rate, sum_or_zero
from shelfproof.operators import outliers
from shelfproof.operators.evaluation import with_rates
from shelfproof.operators.ranking import with_running_totals
from shelfproof.operators.reshape import explode_rows, union_all
from shelfproof.operators.reuse import create_literal_df
from shelfproof.plans.detection.benchmark import REQUIRED_RECALL
from shelfproof.plans.detection.detectors import with_price_zscores
from shelfproof.plans.detection.injection import (
    DRAWS,
    clean_base,
    marked_prices,
    plant_errors,
)
from shelfproof.settings import DEFAULT_LIMITS, OutlierLimits

STEPS_PER_UNIT = 100

# Sentinel level for a price outside the quartiles when the IQR is zero: any fence width flags it.
_ALWAYS_FLAGGED_LEVEL = 2**52


def tune_thresholds(
    catalog: DataFrame,
    num_draws: int = DRAWS,
    limits: OutlierLimits = DEFAULT_LIMITS,
    required_recall: float = REQUIRED_RECALL,
) -> DataFrame:
    """Return a threshold per `method` and `setting`, with true and false positives over all draws.

    'default' is the threshold from `limits`, 'best_f1' is the smallest with the highest F1, and
    'required_recall' is the largest that meets that recall (omitted if no largest one exists).
    """
    z_index, width_index = (
        round(x * STEPS_PER_UNIT) for x in (limits.z_limit, limits.fence_width)
    )
    default_indices = {"zscore": z_index, "zscore_log": z_index, "iqr": width_index}
    # Always evaluate the zero and default thresholds, even if no price has those levels.
    required_rows = [
        (method, i, i == default)
        for method, default in default_indices.items()
        for i in (0, default)
    ]
    required_df = create_literal_df(
        catalog.sparkSession, required_rows, "method string, level long, usual boolean"
    )
    counts = (
        union_all([_compute_threshold_levels(catalog, num_draws), required_df])
        .groupBy("method", "level")
        .agg(
            sum_or_zero("altered").alias("errors"),
            sum_or_zero(1 - col("altered")).alias("others"),
            bool_or("usual").alias("usual"),
        )
    )
    totals = with_running_totals(
        counts, [desc("level")], ["errors", "others"], ["method"]
    )

    def build_candidate(index: Column, suffix: str) -> Column:
        tp = col(f"errors_{suffix}")
        fp = col(f"others_{suffix}")
        fn = col("errors_total") - tp
        metrics = struct(
            index.alias("number"), tp.alias("tp"), fp.alias("fp"), fn.alias("fn")
        )
        return when((index >= 0) & (col("level") < _ALWAYS_FLAGGED_LEVEL), metrics)

    # A price's level is the first candidate that does not flag it; the previous one still does.
    at_level = build_candidate(col("level"), "before")
    below_level = build_candidate(col("level") - 1, "through")
    f1 = rate(2 * at_level.tp, 2 * at_level.tp + at_level.fp + at_level.fn)
    recall_met_below, recall_met_at = (
        rate(c.tp, c.tp + c.fn) >= required_recall for c in (below_level, at_level)
    )
    settings = {
        "default": F.max(when(col("usual"), at_level)),
        "best_f1": max_by(at_level, struct(f1, -col("level"))),
        "required_recall": F.max(when(recall_met_below & ~recall_met_at, below_level)),
    }
    return with_rates(
        totals.groupBy("method")
        .agg(explode_rows(["setting", "chosen"], settings.items()))
        .select("method", "setting", "chosen.*")
        .dropna()
        .withColumn("number", col("number") / STEPS_PER_UNIT)
        .withColumnRenamed("number", "threshold")
    )


def _compute_threshold_levels(catalog: DataFrame, num_draws: int) -> DataFrame:
    """Return the `level` and 0/1 `altered` label for each price, draw and `method`."""
    base_df = clean_base(catalog)
    price = col("price")
    injected_errors = plant_errors(base_df, range(num_draws))
    prices = marked_prices(base_df, injected_errors, range(num_draws))

    def zscore_level(zscore_col: str) -> Column:
        return _threshold_level(
            F.abs(zscore_col), lambda limit: outliers.is_extreme(col(zscore_col), limit)
        )

    def is_outside_fences(width: Column) -> Column:
        return outliers.fence_side(price, outliers.fences(width)).isNotNull()

    quartile_distance = (
        greatest(col("q1") - price, price - col("q3")) - outliers.FENCE_TOLERANCE
    )
    iqr_score = try_divide(quartile_distance, col("q3") - col("q1"))
    is_always_flagged = iqr_score.isNull() & is_outside_fences(lit(0.0))
    levels = {
        "zscore": zscore_level("z"),
        "zscore_log": zscore_level("z_log"),
        "iqr": when(is_always_flagged, _ALWAYS_FLAGGED_LEVEL).otherwise(
            _threshold_level(iqr_score, is_outside_fences)
        ),
    }
    return (
        outliers.with_fences(with_price_zscores(prices), "price", ["seed"])
        .select(
            col("altered").cast("int"),
            *(level.alias(method) for method, level in levels.items()),
        )
        .unpivot("altered", list(levels), "method", "level")
    )


def _threshold_level(score: Column, is_flagged: Callable[[Column], Column]) -> Column:
    """Return the index of the first candidate threshold that does not flag the row.

    Rounding matters at the candidate nearest to `score`, so the detector's own predicate is used.
    """
    nearest_index = least(
        greatest(rint(score * STEPS_PER_UNIT), lit(0.0)),
        lit(float(_ALWAYS_FLAGGED_LEVEL)),
    )
    return nearest_index.cast("long") + is_flagged(nearest_index / STEPS_PER_UNIT).cast(
        "long"
    )
