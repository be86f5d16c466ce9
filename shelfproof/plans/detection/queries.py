"""Named queries for price error detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfproof.plans.catalog.build import clean_products, read_catalog
from shelfproof.plans.detection import detectors, tuning
from shelfproof.plans.detection.detectors import PriceSets
from shelfproof.sources.tables import read_table
from shelfproof.storage import create_work_folder


def price_zscore_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return prices more than three standard deviations from the mean on the linear or log scale.

    One row per listed product with a positive purchase price that is flagged on either scale. The
    linear scale detects only high prices; the log scale also detects low ones.
    """
    return detectors.find_zscore_outliers(_read_price_sets(spark, folder)).select(
        "product_id", "price", "z", "z_log", "by_z", "by_log"
    )


def price_iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return prices outside the IQR fences.

    One row per listed product with a positive purchase price whose tax-inclusive price is more than
    1.5 interquartile ranges beyond the exact quartiles.
    """
    return detectors.by_fences(_read_price_sets(spark, folder)).select(
        "product_id", "price", "side", "fence_low", "fence_high"
    )


def price_outlier_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the upper z-score and IQR cutoffs for ERP prices, with their outlier counts.

    One row, aggregated over all ERP products with a price, whether or not they are listed in the
    shop. Only high outliers are counted.
    """
    return detectors.compute_upper_thresholds(
        clean_products(read_table(spark, folder, "erp_products"))
    )


def detector_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the overlap between statistical outliers and ratio rule violations.

    One row per combination of flags from the four formula detectors on the unmodified catalog
    prices. Fine wines are correctly priced outliers, while a mistyped price is often not an outlier.
    """
    return detectors.compute_detector_agreement(_read_price_sets(spark, folder)).drop(
        "seed"
    )


def anomaly_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the four standardised features used by the isolation forest and LOF detectors.

    One row per listed product with a price and a positive purchase price. The features are the logs
    of both prices, the price ratio and log sales, each scaled to mean 0 and standard deviation 1.
    """
    return (
        _read_price_sets(spark, folder)
        .features()
        .select("product_id", *detectors.FEATURES)
    )


def isolation_forest_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's isolation forest score and flag the top 5%.

    Fits 200 trees of 256 products each on `anomaly_features`. Scores range from 0 to 1, and higher
    is more anomalous. The seed is fixed, so results are reproducible.
    """
    scores = _read_price_sets(spark, folder).forest_scores()
    return scores.select("product_id", "price", "score", "is_outlier")


def lof_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's local outlier factor from exact neighbours and flag the top 5%.

    Compares a product's local density with that of its 20 nearest neighbours on `anomaly_features`.
    A value near 1 indicates an inlier, and a value well above 1 an outlier.
    """
    return (
        _read_price_sets(spark, folder)
        .outlier_factors()
        .select("product_id", "lof", "is_outlier")
    )


def lof_outliers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the local outlier factor from approximate neighbours to avoid the joins.

    The feature space is partitioned into independently processed cells, so a few products near cell
    boundaries score slightly differently than in `lof_outliers`. The cells do not depend on the
    cluster configuration.
    """
    lof_scores = _read_price_sets(spark, folder).outlier_factors(exact=False)
    return lof_scores.select("product_id", "price", "lof", "is_outlier")


def hybrid_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ratio rule flag, the isolation forest flag and whether either is set.

    One row per product in `anomaly_features`. The rule is applied to the tax-inclusive price, as in
    the benchmark.
    """
    prices = _read_price_sets(spark, folder)
    rule_flag = prices.breaks_rule()
    forest_flag = col("is_outlier")
    return prices.forest_scores().select(
        "product_id",
        rule_flag.alias("by_rule"),
        forest_flag.alias("by_forest"),
        (rule_flag | forest_flag).alias("is_outlier"),
    )


def detector_threshold_tuning(spark: SparkSession, folder: str) -> DataFrame:
    """Tune the z-score limit or fence width of each statistical detector and report its metrics.

    Evaluates each method over the draws of `price_error_injection` at the 'default' threshold, the
    one with the 'best_f1', and the largest that meets the 'required_recall' of 0.85, if any does.
    """
    return tuning.tune_thresholds(read_catalog(spark, folder))


def _read_price_sets(spark: SparkSession, folder: str) -> PriceSets:
    return PriceSets.of_catalog(read_catalog(spark, folder))
